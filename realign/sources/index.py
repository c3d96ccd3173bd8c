"""Indexes for lookups by listing, client or reference owner that read only the files that can hold the answer.

An index is built once from the change export and the reference table.  Its
tables are written in folders by a hash of their key, sorted by key, so that a
lookup of a few ids opens the folders of these ids alone:

* ``items``      -- the current version of every listing segment, by listing id;
* ``owners``     -- the listings of every client, by client id;
* ``references`` -- source reference rows, by client id.

Only the hashes of the looked-up ids, at most one a folder, come to the
driver; ids and rows stay distributed.  A client that owns a third of all
listings spreads over many files of its folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.functions.keys import REFERENCE_PREFIX, seg
from realign.operators.broadcast import bounded_broadcast
from realign.operators.latest import RANKED_ROWS_SQL, latest_per_segment

BUCKET = "key_bucket"
CLIENT_PREFIX = "CLIENT#"
# Folders of a table.  More of them make lookups read less; each takes at least one file.
BUCKETS = 64


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, path: str, key: str, then: Sequence[str], buckets: int) -> None:
    """Write rows in folders by the hash of ``key``, sorted by it; hot keys are split by the columns ``then``."""
    (rows.withColumn(BUCKET, _bucket(F.col(key), buckets)).repartitionByRange(BUCKET, key, *then)
     .sortWithinPartitions(BUCKET, key, *then).write.partitionBy(BUCKET).parquet(path))


def build_index(rows: DataFrame, references: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write the indexes of the change export and the source references to a new folder.

    Rows without a listing id or segment are in no index, and neither are
    listings without an owner.  Repeated rows count once.
    """
    _write(latest_per_segment(rows), os.path.join(path, "items"), "listing_id", ["segment"], buckets)
    items = rows.sparkSession.read.parquet(os.path.join(path, "items"))
    owners = items.where((F.col("segment") == seg("METADATA")) & F.col("client_id").isNotNull())
    _write(owners.select("client_id", "listing_id", "change_seq"), os.path.join(path, "owners"), "client_id", ["listing_id"], buckets)
    owned = references.where(F.col("PK").startswith(REFERENCE_PREFIX) & F.col("SK").startswith(CLIENT_PREFIX)).distinct()
    _write(owned.withColumn("owner_id", F.substring("SK", len(CLIENT_PREFIX) + 1, 1 << 30)),
           os.path.join(path, "references"), "owner_id", ["PK"], buckets)


class LookupIndex:
    """Lookups through the indexes that :func:`build_index` wrote to a folder.

    Every method gives the same rows as a search of the whole tables.  Ids are
    matched exactly; nulls and unknown ids give nothing, and repeats change
    nothing.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS) -> None:
        self.spark, self.path, self.buckets = spark, path, buckets

    def table(self, name: str) -> DataFrame:
        """A whole index table, without the column of its folders."""
        return self.spark.read.parquet(os.path.join(self.path, name)).drop(BUCKET)

    def _find(self, name: str, key: str, ids: DataFrame) -> DataFrame:
        """The rows of an index table whose key is in the first column of ``ids``."""
        wanted = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
        folders = [r[0] for r in wanted.select(_bucket(F.col(key), self.buckets)).distinct().collect()]
        rows = self.spark.read.parquet(os.path.join(self.path, name)).where(F.col(BUCKET).isin(folders))
        return rows.drop(BUCKET).join(bounded_broadcast(wanted), key, "left_semi")

    def items(self, listing_ids: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
        """The current items of some listings, of all segments or the given ones."""
        found = self._find("items", "listing_id", listing_ids)
        return found if segments is None else found.where(F.col("segment").isin([seg(s) for s in segments]))

    def listings_of(self, client_ids: DataFrame) -> DataFrame:
        """``(listing_id, client_id)`` of the listings that some clients own."""
        return self._find("owners", "client_id", client_ids).select("listing_id", "client_id")

    def references_of(self, client_ids: DataFrame) -> DataFrame:
        """The source reference rows of some clients."""
        return self._find("references", "owner_id", client_ids).drop("owner_id")

    def entries(self) -> DataFrame:
        """Every entry of the three indexes: ``(index_name, lookup_key, item_id, change_seq)``."""
        return (self.table("items").select(F.lit("listing").alias("index_name"), F.col("listing_id").alias("lookup_key"),
                                           F.col("segment").alias("item_id"), "change_seq")
                .union(self.table("owners").select(F.lit("client"), "client_id", "listing_id", "change_seq"))
                .union(self.table("references").select(F.lit("reference"), "owner_id", "PK", F.lit(None).cast("bigint"))))


# Every index entry, from the tables themselves (DuckDB).
INDEX_ENTRIES_SQL = f"""
WITH latest AS ({RANKED_ROWS_SQL})
SELECT 'listing' AS index_name, listing_id AS lookup_key, seg AS item_id, change_seq FROM latest WHERE rn = 1
UNION ALL
SELECT 'client', client_id, listing_id, change_seq FROM latest
WHERE rn = 1 AND seg = 'SEGMENT#METADATA' AND client_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'reference', substr(SK, 8), PK, NULL::BIGINT FROM reference_rows
WHERE starts_with(PK, 'REFERENCE#') AND starts_with(SK, 'CLIENT#')"""
