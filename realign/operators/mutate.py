"""Deletes, purges, tombstones and keyed upserts over table states.

Files cannot be rewritten in place while they are read, so each operator
returns the next table state (and, for deletes, the removed keys) as
DataFrames; the caller writes them to a new location.  Deletes join the table
to the scope alone, so a scope small enough to broadcast moves no table row.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realign.functions.keys import prefix_id
from realign.functions.times import run_time_text, run_version
from realign.operators.broadcast import bounded_broadcast
from realign.session import materialize
from realign.sources.sinks import write_keyed_table

log = logging.getLogger(__name__)

# Deleting more keys than this logs a warning before the delete is written.
LARGE_DELETE_WARNING = 100_000


class ScopeRequired(ValueError):
    """A whole-country or whole-table delete was asked for without its explicit flag."""


def delete_catalog(catalog: DataFrame, scope_ids: DataFrame | None, country: str = "AE",
                   segments: Sequence[str] | None = None, delete_all: bool = False
                   ) -> tuple[DataFrame, DataFrame]:
    """Remove the scoped listings of one country from the catalog.

    Returns ``(remaining rows, deleted (catalog_id, segment) keys)``.  Without
    a scope the whole country is removed, which needs ``delete_all``.
    """
    gone = F.coalesce(F.col("catalog_id").startswith(country.upper() + "#"), F.lit(False))
    if segments:
        gone = gone & F.coalesce(F.col("segment").isin(list(segments)), F.lit(False))
    if scope_ids is None:
        if not delete_all:
            raise ScopeRequired("deleting a whole country needs delete_all=True")
        return catalog.where(~gone), catalog.where(gone).select("catalog_id", "segment")
    keys = bounded_broadcast(scope_ids.select(prefix_id(country, "listing_id").alias("_key")).distinct())
    hit = (F.col("catalog_id") == F.col("_key")) & gone
    return catalog.join(keys, hit, "left_anti"), catalog.join(keys, hit, "left_semi").select("catalog_id", "segment")


def warn_if_large(deleted: DataFrame, limit: int = LARGE_DELETE_WARNING) -> int:
    """Count deleted keys and log a warning above the limit; returns the count."""
    n = deleted.count()
    if n > limit:
        log.warning("deleting %d keys, more than %d", n, limit)
    return n


def delete_references(refs: DataFrame, scope_ids: DataFrame, client_ids: DataFrame,
                      country: str = "AE") -> tuple[DataFrame, DataFrame]:
    """Remove migrated references matching both the listing and the client filters.

    Returns ``(remaining rows, deleted (PK, SK) keys)``; null ``catalog_id`` or
    ``client_id`` never matches.
    """
    keys = scope_ids.select(prefix_id(country, "listing_id").alias("catalog_id")).where("catalog_id is not null").distinct()
    marked = (refs.join(bounded_broadcast(keys.withColumn("_listing", F.lit(True))), "catalog_id", "left")
              .join(bounded_broadcast(client_ids.select("client_id").distinct().withColumn("_client", F.lit(True))),
                    "client_id", "left"))
    gone = F.coalesce(F.col("PK").startswith(f"{country.upper()}#REFERENCE#") & F.col("_listing") & F.col("_client"),
                      F.lit(False))
    return marked.where(~gone).select(refs.columns), marked.where(gone).select("PK", "SK")


def tombstone_and_delete(search: DataFrame, ids: DataFrame | None, country: str = "ae",
                         run_time: str = "2025-01-01T00:00:00Z", status: str = "listing.updated",
                         catalog_sk: str = "SEGMENT#catalog", delete_all: bool = False
                         ) -> tuple[DataFrame, DataFrame]:
    """Tombstone envelopes for the scoped catalog documents, and the search table without them.

    Media documents stay.  Without ids the whole country is tombstoned, which
    needs ``delete_all``.  Returns ``(tombstones, remaining rows)``.
    """
    c = country.lower()
    gone = F.coalesce((F.col("SK") == catalog_sk) & (F.col("country") == c), F.lit(False))
    if ids is None:
        if not delete_all:
            raise ScopeRequired("tombstoning a whole country needs delete_all=True")
        hit, remaining = search.where(gone), search.where(~gone)
    else:
        keys = bounded_broadcast(ids.select(F.col("listing_id").alias("_key")).where("_key is not null").distinct())
        gone = (F.col("PK") == F.col("_key")) & gone
        hit, remaining = search.join(keys, gone, "left_semi"), search.join(keys, gone, "left_anti")
    tombstones = hit.select("PK").distinct().select(
        F.col("PK"), F.lit(catalog_sk).alias("SK"), F.lit(c).alias("country"),
        F.lit("{}").alias("data"), F.lit(status).alias("status"),
        F.lit(run_time_text(run_time)).alias("updated_at"),
        F.lit(run_version(run_time)).cast("bigint").alias("version"))
    return tombstones, remaining


def purge_country(search: DataFrame, country: str) -> DataFrame:
    """Search rows of every other country (exact match; null countries remain)."""
    if not country:
        raise ScopeRequired("a country is required")
    return search.where(~F.col("country").eqNullSafe(F.lit(country)))


def purge_all(table: DataFrame, confirm: bool = False) -> DataFrame:
    """An empty table with the same schema; needs ``confirm``."""
    if not confirm:
        raise ScopeRequired("emptying a table needs confirm=True")
    return table.where(F.lit(False))


def assert_unique_keys(incoming: DataFrame, keys: Sequence[str]) -> None:
    """Fail when incoming rows hold a null key or a repeated key (one small aggregate)."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    stats = incoming.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(null_key).alias("null_key")) \
        .agg(F.count_if(F.col("n") > 1).alias("repeated"),
             F.count_if(F.col("null_key")).alias("nulls")).first()
    if stats["nulls"]:
        raise ValueError(f"{stats['nulls']} incoming keys are null")
    if stats["repeated"]:
        raise ValueError(f"{stats['repeated']} incoming keys are repeated")


def checked_rows(incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The incoming rows, computed once and written to the checkpoint folder, after :func:`assert_unique_keys`."""
    incoming = materialize(incoming)
    assert_unique_keys(incoming, keys)
    return incoming


def upsert_by_key(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                  check: bool = True) -> DataFrame:
    """The target with each incoming row replacing the whole row with its key.

    Columns the incoming rows lack are null, never kept from the old row.
    Applying the same incoming rows twice gives the same result.
    """
    if check:
        incoming = checked_rows(incoming, keys)
    kept = target.join(incoming.select(*keys), list(keys), "left_anti")
    aligned = incoming.select(*[F.col(c) if c in incoming.columns else F.lit(None).cast(
        target.schema[c].dataType).alias(c) for c in target.columns],
        *[c for c in incoming.columns if c not in target.columns])
    return kept.unionByName(aligned, allowMissingColumns=True)


def upsert_keyed_table(name: str, incoming: DataFrame, into: str, path: str, keys: Sequence[str], buckets: int) -> None:
    """Upsert rows into a table written by ``write_keyed_table`` and write the result as such a table again.

    Only the incoming rows are moved, to the buckets of their keys.  The target
    ``name`` is left as it is.
    """
    target = incoming.sparkSession.table(name)
    placed = checked_rows(incoming, keys).repartition(buckets, *keys)
    write_keyed_table(upsert_by_key(target, placed, keys, check=False), into, path, keys, buckets)
