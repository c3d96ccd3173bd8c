"""Null handling over whole tables: empty containers, all-null columns and fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType


def empty_to_null(col: Column) -> Column:
    """An empty map or array becomes null; other values pass unchanged."""
    return F.when(F.size(col) > 0, col)


def strip_map_keys(col: Column, keys: Sequence[str]) -> Column:
    """The map without the given keys (exact, case-sensitive)."""
    banned = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(col, lambda k, v: ~F.array_contains(banned, k))


def column_presence(df: DataFrame) -> DataFrame:
    """One row per column: its non-null row count and whether any row holds a value.

    A single aggregate computes every count in one scan.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("bigint").alias("non_null"))
        for c in df.columns])).alias("p"))
    return stacked.select("p.column", "p.non_null", (F.col("p.non_null") > 0).alias("present"))


def present_columns(df: DataFrame) -> set[str]:
    """Names of the columns that hold a value in at least one row (one small job)."""
    row = df.agg(*[(F.count(F.col(f"`{c}`")) > 0).alias(c) for c in df.columns]).first()
    return {c for c in df.columns if row[c]}


def drop_null_columns(df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Drop top-level columns that are null in every row, keeping the required ones."""
    keep = present_columns(df) | set(required)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in keep])


def drop_null_struct_fields(df: DataFrame, column: str) -> DataFrame:
    """Drop fields of a struct column that are null in every row; drop the struct if none is left."""
    dtype = df.schema[column].dataType
    if not isinstance(dtype, StructType):
        raise ValueError(f"{column} is not a struct column")
    names = [f.name for f in dtype.fields]
    row = df.agg(*[(F.count(F.col(column)[n]) > 0).alias(n) for n in names]).first()
    keep = [n for n in names if row[n]]
    if not keep:
        return df.drop(column)
    return df.withColumn(column, F.when(F.col(column).isNotNull(),
                                        F.struct(*[F.col(column)[n].alias(n) for n in keep])))


def columns_of_first_row(df: DataFrame, order_by: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """Keep the required columns plus those set in the first row by key order."""
    first = df.orderBy(*order_by).limit(1)
    keep = present_columns(first) | set(required)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in keep])


def drop_void_fields(df: DataFrame) -> DataFrame:
    """Remove columns of the null type, which a writer cannot store."""
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields
                       if not isinstance(f.dataType, NullType)])
