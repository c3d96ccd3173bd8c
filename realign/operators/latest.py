"""Choosing the current version of each item of the change export.

The export holds every version of every ``(listing_id, segment)`` item.  The
current version is the one with the greatest instant of ``updated_at``, else
``created_at`` (nulls last), ties broken by the greatest ``change_seq``.

The choice is an aggregate, ``max_by(row, order key)``, rather than a window:
Spark computes it with a partial hash aggregate before the shuffle, so a hot
listing with millions of versions is reduced to one row per map task before
any data moves, instead of sorting all its versions in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realign.functions.keys import seg, segment_name
from realign.functions.times import epoch_micros

SEG = "segment"


def version_order(updated: str = "updated_at", created: str = "created_at",
                  seq: str = "change_seq") -> Column:
    """Order key of a version: timed rows first, then newest instant, then change_seq."""
    t = F.coalesce(epoch_micros(updated), epoch_micros(created))
    return F.struct(t.isNotNull().alias("timed"), t.alias("t"), F.col(seq).alias("seq"))


def keyed_rows(rows: DataFrame, segments: Iterable[str] | None = None) -> DataFrame:
    """Rows with a non-null listing id and a resolved ``segment``, optionally narrowed."""
    out = rows.withColumn(SEG, segment_name(rows)).where(
        F.col("listing_id").isNotNull() & F.col(SEG).isNotNull())
    if segments is not None:
        out = out.where(F.col(SEG).isin([seg(s) for s in segments]))
    return out


def latest_per_segment(rows: DataFrame, columns: Sequence[str] | None = None,
                       segments: Iterable[str] | None = None) -> DataFrame:
    """The current version of each ``(listing_id, segment)`` item.

    ``columns`` are carried from the chosen row (default: every column).  An
    item whose rows all lack a usable time still yields its greatest
    ``change_seq`` row; exact repeats count once.
    """
    keyed = keyed_rows(rows, segments)
    cols = [c for c in (columns or keyed.columns) if c not in ("listing_id", SEG)]
    picked = keyed.groupBy("listing_id", SEG).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), version_order()).alias("_row"))
    return picked.select("listing_id", SEG, *[F.col("_row")[c].alias(c) for c in cols])


def latest_of_segment(rows: DataFrame, segment: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of one segment per listing (one row per listing)."""
    return latest_per_segment(rows, columns, [segment])


# Priority of segments when the same base column is set on several of them.
ENTITY_PRIORITY = ("METADATA", "AMENITIES", "ATTRIBUTES", "DESCRIPTION", "MEDIA", "PRICE", "STATE")


def _priority(segment_col: Column) -> Column:
    rank = F.lit(len(ENTITY_PRIORITY))
    for i, name in reversed(list(enumerate(ENTITY_PRIORITY))):
        rank = F.when(segment_col == seg(name), F.lit(i)).otherwise(rank)
    return rank


def entity_rows(rows: DataFrame, segment_columns: Mapping[str, Sequence[str]],
                base_columns: Sequence[str] = (), latest_update: bool = True) -> DataFrame:
    """One row per listing with the current version of several segments side by side.

    ``segment_columns`` maps a segment name to the columns carried from its
    current row; each becomes a struct column named after the segment in
    lower case (null when the listing lacks that segment).  ``base_columns``
    are merged over all versions: the first non-null value ordering METADATA
    first, then the other segments by name, newest version first.  With
    ``latest_update`` the text of the newest ``updated_at`` over all segments
    is added as ``updated_at``.

    Rows without a segment still count for the merged columns and the
    newest update time (with the lowest priority), never for a segment.

    Everything is one aggregate over ``listing_id``: one shuffle, with
    map-side partial aggregation absorbing listings that hold many versions.
    """
    keyed = rows.withColumn(SEG, segment_name(rows)).where(F.col("listing_id").isNotNull())
    order = version_order()
    aggs = []
    for name, cols in segment_columns.items():
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in cols]),
                             F.when(F.col(SEG) == seg(name), order)).alias(name.lower()))
    prio = _priority(F.col(SEG))
    for c in base_columns:
        key = F.struct((-prio).alias("p"), order.alias("o"))
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), key)).alias(c))
    if latest_update:
        up = epoch_micros("updated_at")
        aggs.append(F.max_by(F.col("updated_at"),
                             F.when(up.isNotNull(), F.struct(up, F.col("change_seq")))).alias("updated_at"))
    return keyed.groupBy("listing_id").agg(*aggs)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def sql_instant(col: str) -> str:
    """DuckDB expression of a text time as an instant: no zone is UTC, unparsable is null."""
    t = f"regexp_replace(trim({col}), 'z$', 'Z')"
    return (f"try_cast(CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') "
            f"THEN {t} ELSE {t} || 'Z' END AS TIMESTAMPTZ)")


# Rows of the export keyed by (listing_id, segment) with their version instant.
KEYED_ROWS_SQL = f"""
SELECT *, coalesce(segment, SK) AS seg,
       coalesce({sql_instant('updated_at')}, {sql_instant('created_at')}) AS t
FROM listing_rows WHERE listing_id IS NOT NULL AND coalesce(segment, SK) IS NOT NULL"""

# The current version of every (listing_id, segment) item as a ranked CTE body.
RANKED_ROWS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY listing_id, seg ORDER BY t DESC NULLS LAST, change_seq DESC) AS rn
FROM ({KEYED_ROWS_SQL})"""

LATEST_PER_SEGMENT_SQL = f"""
SELECT listing_id, seg AS segment, change_seq, updated_at, created_at
FROM ({RANKED_ROWS_SQL}) WHERE rn = 1"""

MERGE_ENTITY_COLUMNS_SQL = f"""
WITH p AS (
  SELECT *, coalesce(segment, SK) AS seg, {sql_instant('updated_at')} AS u,
         coalesce({sql_instant('updated_at')}, {sql_instant('created_at')}) AS t,
         CASE seg WHEN 'SEGMENT#METADATA' THEN 0 WHEN 'SEGMENT#AMENITIES' THEN 1
                  WHEN 'SEGMENT#ATTRIBUTES' THEN 2 WHEN 'SEGMENT#DESCRIPTION' THEN 3
                  WHEN 'SEGMENT#MEDIA' THEN 4 WHEN 'SEGMENT#PRICE' THEN 5 WHEN 'SEGMENT#STATE' THEN 6
                  ELSE 7 END AS pr
  FROM listing_rows WHERE listing_id IS NOT NULL)
SELECT listing_id,
  arg_max(updated_at, (u, change_seq)) FILTER (WHERE u IS NOT NULL) AS updated_at,
  (array_agg(client_id ORDER BY pr, t DESC NULLS LAST, change_seq DESC) FILTER (WHERE client_id IS NOT NULL))[1] AS client_id,
  (array_agg(reference ORDER BY pr, t DESC NULLS LAST, change_seq DESC) FILTER (WHERE reference IS NOT NULL))[1] AS reference,
  (array_agg(created_at ORDER BY pr, t DESC NULLS LAST, change_seq DESC) FILTER (WHERE created_at IS NOT NULL))[1] AS created_at
FROM p GROUP BY listing_id"""
