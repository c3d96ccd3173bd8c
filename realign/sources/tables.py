"""Declared schemas of the listing tables and their readers.

Schemas are declared rather than inferred so that a scan never samples the
data, column pruning reaches the Parquet reader, and an input whose columns
drift fails loudly.  Every reader takes the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, LongType, MapType, StringType, StructField,
    StructType, TimestampType,
)

S = StringType()
DESCRIPTION_TYPE = StructType([StructField("ar", S), StructField("en", S)])
HASHES_TYPE = MapType(S, BinaryType())

LISTING_ROWS = StructType([
    StructField("listing_id", S), StructField("segment", S), StructField("SK", S),
    StructField("created_at", S), StructField("updated_at", S), StructField("data", S),
    StructField("quality_score", DoubleType()),
    StructField("client_id", S), StructField("location_id", S),
    StructField("assigned_to_id", S), StructField("broker_id", S),
    StructField("created_by_id", S), StructField("updated_by_id", S),
    StructField("reference", S), StructField("client_reference", S),
    StructField("web_id", S), StructField("listing_advertisement_number", S),
    StructField("first_published_at", S), StructField("published_at", S),
    StructField("web_ids", ArrayType(S)), StructField("version", LongType()),
    StructField("hashes", HASHES_TYPE),
    StructField("bathrooms", S), StructField("bedrooms", S),
    StructField("category", S), StructField("type", S),
    StructField("description", DESCRIPTION_TYPE),
    StructField("price_type", S), StructField("state_type", S),
    StructField("change_seq", LongType()), StructField("exported_at", TimestampType()),
])

REFERENCE_ROWS = StructType([
    StructField("PK", S), StructField("SK", S),
    StructField("listing_id", S), StructField("client_id", S),
])

CATALOG_ROWS = StructType([
    StructField("catalog_id", S), StructField("segment", S),
    StructField("created_at", S), StructField("updated_at", S), StructField("data", S),
    StructField("client_id", S), StructField("location_id", S), StructField("reference", S),
    StructField("first_published_at", S), StructField("published_at", S),
    StructField("version", LongType()), StructField("hashes", HASHES_TYPE),
    StructField("bathrooms", S), StructField("bedrooms", S),
    StructField("category", S), StructField("type", S),
    StructField("description", DESCRIPTION_TYPE),
    StructField("price_type", S), StructField("state_type", S),
])

CATALOG_REFS = StructType([
    StructField("PK", S), StructField("SK", S),
    StructField("catalog_id", S), StructField("client_id", S),
])

SEARCH_ROWS = StructType([
    StructField("PK", S), StructField("SK", S), StructField("country", S),
    StructField("data", S), StructField("status", S), StructField("updated_at", S),
    StructField("version", LongType()),
])

SCOPE_LISTINGS = StructType([StructField("listing_id", S)])
SCOPE_CLIENTS = StructType([StructField("client_id", S)])
ITEM_LINES = StructType([StructField("line", S), StructField("export_file", S)])
EXPORT_LINES = StructType([StructField("line_no", LongType()), StructField("export_file", S), StructField("line", S)])
STATE_MAP = StructType([StructField("from_state", S), StructField("to_state", S)])

SCHEMAS = {
    "listing_rows": LISTING_ROWS,
    "reference_rows": REFERENCE_ROWS,
    "catalog_rows": CATALOG_ROWS,
    "catalog_refs": CATALOG_REFS,
    "target_refs": CATALOG_REFS,
    "search_rows": SEARCH_ROWS,
    "scope_listings": SCOPE_LISTINGS,
    "scope_clients": SCOPE_CLIENTS,
    "item_lines": ITEM_LINES,
    "export_lines": EXPORT_LINES,
    "state_map": STATE_MAP,
}


def table_path(base: str, name: str) -> str:
    """Path of a table under a folder: ``<base>/<name>.parquet``, else ``<base>/<name>``."""
    p = os.path.join(base, f"{name}.parquet")
    if os.path.exists(p) or "://" in base:
        return p
    return os.path.join(base, name)


def stream_source(spark: SparkSession, base: str, name: str) -> tuple[str, str]:
    """The folder to stream a table from, and the pattern of its file names.

    A table is a folder of files, or a single file beside other tables.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(f"no table {name} in {base}")
    if files.getFileStatus(path).isDirectory():
        return str(path), "*.parquet"
    return base, path.getName()


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).listing_rows``.

    Each table is read once per ``Tables`` object, so every branch of a job
    plans over the same relation and Spark can reuse its scans and shuffles.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = read_table(self.spark, self.base, name)
            setattr(self, name, df)
            return df
        raise AttributeError(name)
