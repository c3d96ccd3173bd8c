"""Key expressions: segment names, country prefixes and target key layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_PREFIX = "SEGMENT#"
# The seven segments of a listing; the first six are migrated to the catalog.
MIGRATED_SEGMENTS = ("AMENITIES", "ATTRIBUTES", "DESCRIPTION", "PRICE", "METADATA", "STATE")
ALL_SEGMENTS = MIGRATED_SEGMENTS + ("MEDIA",)
REFERENCE_PREFIX = "REFERENCE#"


def seg(name: str) -> str:
    """Full segment value, ``SEGMENT#<NAME>``."""
    return name if name.startswith(SEGMENT_PREFIX) else SEGMENT_PREFIX + name


def segment_name(df: DataFrame) -> Column:
    """The segment of a source row: the ``segment`` column, else ``SK``."""
    cols = set(df.columns)
    if "segment" in cols and "SK" in cols:
        return F.coalesce(F.col("segment"), F.col("SK"))
    if "segment" in cols:
        return F.col("segment")
    if "SK" in cols:
        return F.col("SK")
    raise ValueError("input has neither a segment nor an SK column")


def prefix_id(country: str, listing_id: Column | str) -> Column:
    """``<COUNTRY>#<listing_id>``; a null id stays null so key checks catch it."""
    c = F.col(listing_id) if isinstance(listing_id, str) else listing_id
    return F.concat(F.lit(country.upper() + "#"), c)


def strip_prefix(country: str, catalog_id: Column | str) -> Column:
    """The listing id of a catalog id carrying the country prefix, else null."""
    c = F.col(catalog_id) if isinstance(catalog_id, str) else catalog_id
    p = country.upper() + "#"
    return F.when(c.startswith(p), F.substring(c, len(p) + 1, 1 << 30))


def rekey_reference(country: str, pk: Column | str) -> Column:
    """``<COUNTRY>#REFERENCE#`` plus the source key from its 11th character on."""
    c = F.col(pk) if isinstance(pk, str) else pk
    return F.concat(F.lit(f"{country.upper()}#{REFERENCE_PREFIX}"),
                    F.substring(c, len(REFERENCE_PREFIX) + 1, 1 << 30))


def align_catalog_keys(df: DataFrame, hash_key: str = "PK", range_key: str | None = "SK",
                       segment_col: str = "segment") -> DataFrame:
    """Copy ``catalog_id`` and the segment into the target's key columns.

    An existing non-null key value is kept.  A missing ``catalog_id`` column
    is an error.
    """
    if "catalog_id" not in df.columns:
        raise ValueError("catalog_id column is required to build target keys")
    out = df.withColumn(
        hash_key,
        F.coalesce(F.col(hash_key), F.col("catalog_id")) if hash_key in df.columns else F.col("catalog_id"))
    if range_key:
        out = out.withColumn(
            range_key,
            F.coalesce(F.col(range_key), F.col(segment_col)) if range_key in df.columns
            else F.col(segment_col))
    return out


def align_reference_keys(df: DataFrame, hash_key: str = "PK", range_key: str | None = "SK",
                         missing_range: str = "SK#NONE") -> DataFrame:
    """Reference rows keyed for the target; a missing or null range key becomes ``SK#NONE``."""
    if hash_key not in df.columns:
        raise ValueError(f"{hash_key} column is required to build reference keys")
    if range_key:
        rk = F.coalesce(F.col(range_key), F.lit(missing_range)) if range_key in df.columns \
            else F.lit(missing_range)
        df = df.withColumn(range_key, rk)
    return df
