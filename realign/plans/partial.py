"""Runs that renew part of a table: given listings or clients, documents that went wrong, or one country.

Each writes its results under a new folder ``out`` and returns them as read
back from there.  The tables it reads stay as they are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realign.functions.keys import prefix_id
from realign.operators import mutate as X
from realign.operators import scope as S
from realign.plans import documents as D
from realign.plans import migrate as M
from realign.plans import reconcile as V
from realign.sources.items import exported_listings
from realign.sources.sinks import write_report, write_table
from realign.sources.tables import Tables

log = logging.getLogger(__name__)

DOCUMENT_KEY = ["PK", "SK"]


def _written(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def covered_listings(rows: DataFrame, scope_listings: DataFrame | None,
                     scope_clients: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The ids of a scope and the rows of its listings; a scope without any listing in ``rows`` is refused.

    A listing list that holds an id decides alone, else the clients' listings count.
    """
    ids = S.bounded_broadcast(S.run_scope(rows, scope_listings, scope_clients))
    chosen = rows.join(ids, "listing_id", "left_semi")
    if not S.has_rows(chosen.select("listing_id")):
        raise X.ScopeRequired("the scope selects no listing")
    return ids, chosen


def publish_documents(t: Tables, out: str, scope_listings: DataFrame | None = None,
                      scope_clients: DataFrame | None = None, country: str = "ae",
                      run_time: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """The search table with fresh catalog documents of the scoped listings, or of all without a scope."""
    rows = t.listing_rows
    if scope_listings is not None or scope_clients is not None:
        _, rows = covered_listings(rows, scope_listings, scope_clients)
    docs = D.search_documents(rows, t.state_map, country, run_time)
    return _written(X.upsert_by_key(t.search_rows, docs, DOCUMENT_KEY), f"{out}/search")


def resync_documents(t: Tables, out: str, country: str = "ae", run_time: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """The search table with those catalog documents rebuilt that are missing or disagree with their listing.

    ``out/repairs`` lists the repaired listings and what was wrong in each.
    """
    checks = V.diff_documents(t.listing_rows, t.search_rows, t.state_map, country)
    repairs = _written(checks.where("needs_resync"), f"{out}/repairs")
    rows = t.listing_rows.join(repairs.select("listing_id"), "listing_id", "left_semi")
    docs = D.search_documents(rows, t.state_map, country, run_time)
    return _written(X.upsert_by_key(t.search_rows, docs, DOCUMENT_KEY), f"{out}/search")


def retire_clients(t: Tables, out: str, scope_clients: DataFrame, country: str = "ae",
                   run_time: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Tombstones of the clients' catalog documents (``events``) and the search table without them (``table``).

    Tombstones are written first, so that a run that stops halfway loses no
    event.  Clients that own no listing change nothing, and nothing is written.
    """
    ids = S.run_scope(t.listing_rows, None, scope_clients)
    if not S.has_rows(ids):
        log.warning("the clients own no listing; no document is retired")
        return t.search_rows.select(F.lit("table").alias("output_to"), "*")
    tombstones, remaining = X.tombstone_and_delete(t.search_rows, ids, country, run_time)
    events = _written(tombstones, f"{out}/events")
    table = _written(remaining, f"{out}/search")
    return table.select(F.lit("table").alias("output_to"), "*").unionByName(
        events.select(F.lit("events").alias("output_to"), "*"))


def rebuild_country(t: Tables, out: str, country: str = "AE", clear: bool = False) -> tuple[DataFrame, DataFrame]:
    """The catalog and the reference target with all rows of one country loaded afresh.

    Nothing that earlier runs left for the country stays, which needs
    ``clear``.  Source rows without a listing id go to ``out/quarantine``.
    Null or repeated new keys fail the run before anything is written.
    """
    if not clear:
        raise X.ScopeRequired("clearing a whole country needs clear=True")
    rows = X.checked_rows(M.migrate_segments(t.listing_rows, t.state_map, country), ["catalog_id", "segment"])
    references = X.checked_rows(M.migrate_references(t.reference_rows, country), ["PK", "SK"])
    others, _ = X.delete_catalog(t.catalog_rows, None, country, delete_all=True)
    own = F.col("PK").startswith(f"{country.upper()}#REFERENCE#")
    other_references = t.target_refs.where(~F.coalesce(own, F.lit(False)))
    aside = _written(t.listing_rows.where(F.col("listing_id").isNull()), f"{out}/quarantine")
    log.info("%d source rows without a listing id were set aside", aside.count())
    return (_written(others.unionByName(rows, allowMissingColumns=True), f"{out}/catalog"),
            _written(other_references.unionByName(references), f"{out}/references"))


def rebuild_search(t: Tables, out: str, country: str = "ae", run_time: str = "2025-01-01T00:00:00Z",
                   trace_id: str | None = None, limit: int = D.MEDIA_DOCUMENT_LIMIT, clear: bool = False) -> DataFrame:
    """The search table with all documents of one country built afresh from the raw export lines.

    Nothing that earlier runs left for the country stays, which needs
    ``clear``.  Each line is parsed once, into ``out/lines``; those that hold
    no listing item are set aside there under ``quarantined=true``.  New
    documents are in ``out/documents``, with the length of media documents;
    those over ``limit`` characters don't reach the search table.
    """
    if not clear:
        raise X.ScopeRequired("clearing a whole country needs clear=True")
    lines = exported_listings(t.export_lines)
    write_table(lines, f"{out}/lines", ("quarantined",))
    lines = t.spark.read.schema(lines.schema).parquet(f"{out}/lines")
    rows = lines.where("not quarantined").drop("export_file", "line", "quarantined")
    trace = None if trace_id is None else F.lit(trace_id)
    media = D.sized_media_of_view(D.media_view(rows), country, run_time, trace)
    built = _written(D.search_documents(rows, t.state_map, country, run_time).unionByName(media, allowMissingColumns=True),
                     f"{out}/documents")
    fits = F.coalesce(F.col("chars") <= limit, F.lit(True))
    incoming = built.where(fits).drop("chars")
    X.assert_unique_keys(incoming, DOCUMENT_KEY)
    n = built.agg(F.count_if(F.col("SK") == D.CATALOG_SK), F.count_if((F.col("SK") == D.MEDIA_SK) & fits), F.count_if(~fits)).first()
    log.info("%d lines set aside; %d catalog and %d media documents written, %d media documents over %d characters left out",
             lines.where("quarantined").count(), *n, limit)
    return _written(X.upsert_by_key(X.purge_country(t.search_rows, country.lower()), incoming, DOCUMENT_KEY, check=False),
                    f"{out}/search")


def validate_scope(t: Tables, prefix: str, scope_listings: DataFrame | None, scope_clients: DataFrame | None,
                   country: str = "AE", run_time: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Validation metrics of the scoped listings alone, published as JSON under ``prefix``.

    Every missing pair and every state mismatch in the scope is published too.
    """
    ids, source = covered_listings(t.listing_rows, scope_listings, scope_clients)
    target = t.catalog_rows.where(F.col("segment").isin(V.SIX)).join(
        ids.select(prefix_id(country, "listing_id").alias("catalog_id")), "catalog_id", "left_semi")
    metrics = V.validation_report(source, target, t.state_map, country)
    folder = write_report({
        "metrics": metrics,
        "missing": V.reconcile_ids(source, target, country).where("not present").drop("present"),
        "state_mismatches": V.state_pairs(source, target, t.state_map, country).where("differs").select(
            "listing_id", "source_state", "target_state"),
    }, prefix, country, run_time, single=("metrics",))
    return t.spark.read.schema(metrics.schema).json(f"{folder}/metrics")
