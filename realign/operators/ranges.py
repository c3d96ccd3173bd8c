"""Comparing two large tables by checksums, so that only the parts that differ are joined row by row.

Keys are dealt to a fixed number of ranges by their hash.  Each side sums up
every range in one aggregate whose result doesn't depend on the order of rows;
where the sums agree, so do the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 4096


def _with_range(rows: DataFrame, key: str, ranges: int) -> DataFrame:
    return rows.withColumn("_range", F.pmod(F.xxhash64(key), F.lit(ranges)))


def _checksums(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per range the number of rows and two independent checksums of their columns, nulls told apart from values."""
    parts = [c for name in columns for c in (F.col(name).isNull(), F.col(name))]
    first = F.xxhash64(*parts)
    return rows.groupBy("_range").agg(F.struct(
        F.count(F.lit(1)), F.bit_xor(first), F.bit_xor(F.xxhash64(first, F.lit("again"), *parts))).alias("_sum"))


def differing_ranges(one: DataFrame, two: DataFrame, key: str, columns: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """``(_range)`` of every range of ``key`` in which the two tables differ in any of the columns; at most ``ranges`` rows."""
    sums = _checksums(_with_range(one, key, ranges), columns).withColumnRenamed("_sum", "_one")
    others = _checksums(_with_range(two, key, ranges), columns).withColumnRenamed("_sum", "_two")
    return sums.join(others, "_range", "full").where(~F.col("_one").eqNullSafe(F.col("_two"))).select("_range")


def rows_in(rows: DataFrame, key: str, found: DataFrame, ranges: int = RANGES) -> DataFrame:
    """The rows whose key lies in one of the ranges that :func:`differing_ranges` found."""
    return _with_range(rows, key, ranges).join(F.broadcast(found), "_range", "left_semi").drop("_range")
