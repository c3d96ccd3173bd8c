"""Ingest of the raw listing export: validate, de-duplicate, normalise, partition.

The export is read with its declared schema.  Rows without a listing id or
with an unknown segment go to a quarantine table with their reason; exact
repeats (which share their ``change_seq``) count once.  Every payload is
normalised to plain JSON whatever its encoding, and the result is written as
Parquet partitioned by segment, so later jobs prune by segment at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realign.functions.keys import ALL_SEGMENTS, seg, segment_name
from realign.functions.payload_udfs import decode_payload
from realign.functions.times import instant

INGEST_COLUMNS = ("listing_id", "segment", "change_seq", "exported_at", "created_ts", "updated_ts", "data")


def _checked(rows: DataFrame) -> DataFrame:
    deduped = rows.dropDuplicates(["change_seq"])
    name = segment_name(rows)
    reason = (F.when(F.col("listing_id").isNull(), F.lit("null listing_id"))
              .when(name.isNull(), F.lit("no segment"))
              .when(~name.isin([seg(s) for s in ALL_SEGMENTS]), F.lit("unknown segment")))
    return deduped.withColumn("_segment", name).withColumn("_reason", reason)


def ingest_listings(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted rows, quarantined rows with a reason)`` of the raw export."""
    checked = _checked(rows)
    accepted = checked.where(F.col("_reason").isNull()).select(
        "listing_id", F.col("_segment").alias("segment"), "change_seq", "exported_at",
        instant("created_at").alias("created_ts"), instant("updated_at").alias("updated_ts"),
        decode_payload("data", F.col("_segment")).alias("data"))
    quarantine = checked.where(F.col("_reason").isNotNull()).drop("quality_score", "_segment") \
        .withColumnRenamed("_reason", "reason")
    return accepted, quarantine


def run_ingest(rows: DataFrame, out_dir: str) -> dict[str, int]:
    """Write accepted rows partitioned by segment and the quarantine; return row counts."""
    accepted, quarantine = ingest_listings(rows)
    accepted.write.mode("overwrite").partitionBy("segment").parquet(f"{out_dir}/listings")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    spark = rows.sparkSession
    return {
        "accepted": spark.read.parquet(f"{out_dir}/listings").count(),
        "quarantined": spark.read.parquet(f"{out_dir}/quarantine").count(),
    }
