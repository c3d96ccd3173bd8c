"""Complete runs: read, transform, check, write new table states, audit what was written.

Each run reads its inputs from one folder and writes every output under a new
output folder (a table that is being read is never overwritten).  Checks that
must hold before a write (keys present and unique, a scope for a delete) fail
the run before anything is written; audits read back what was written.
Every run returns a small dictionary of counts for logging.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.operators import mutate as X
from realign.operators import scope as S
from realign.plans import documents as D
from realign.plans import migrate as M
from realign.plans import reconcile as V
from realign.session import materialize, path_exists, publish
from realign.sources.sinks import write_report, write_table
from realign.sources.tables import CATALOG_ROWS, Tables

log = logging.getLogger(__name__)

# A written catalog whose listing count differs from the expected one by more
# than this share is reported with a warning.
COVERAGE_TOLERANCE = 0.10


class CoverageError(RuntimeError):
    """Expected listings are missing from the written catalog."""


def _catalog_shape(df: DataFrame) -> DataFrame:
    """Rows aligned to the catalog columns, extra migrated columns kept after them."""
    cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in CATALOG_ROWS.fields]
    extra = [c for c in df.columns if c not in {f.name for f in CATALOG_ROWS.fields}]
    return df.select(*cols, *extra)


def coverage(written: DataFrame, expected_rows: DataFrame, country: str) -> dict[str, int]:
    """Audit written catalog rows against the expected listings; fail on missing ones."""
    audit = V.coverage_audit(expected_rows, written, country)
    counts = {r.side: r.n for r in audit.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = expected_rows.agg(F.count_distinct("listing_id").alias("e")).first()["e"]
    got = written.where(F.col("catalog_id").startswith(country.upper() + "#")) \
        .agg(F.count_distinct("catalog_id").alias("w")).first()["w"]
    if sizes and abs(got - sizes) > COVERAGE_TOLERANCE * sizes:
        log.warning("written listings %d differ from expected %d by more than %.0f%%",
                    got, sizes, COVERAGE_TOLERANCE * 100)
    if counts.get("missing"):
        raise CoverageError(f"{counts['missing']} expected listings were not written")
    return {"missing": counts.get("missing", 0), "extra": counts.get("extra", 0),
            "expected_listings": sizes, "written_listings": got}


def run_catalog(spark: SparkSession, base: str, out: str, country: str = "AE",
                scope_ids: DataFrame | None = None, scoped: bool = False) -> dict[str, int]:
    """Migrate the export into new catalog and reference tables, check them as written and publish them at ``out``.

    Everything is written to an attempt's folder beside ``out``, which gets its
    final name when all checks have passed.  So ``out`` either is missing or
    holds a finished run: after a stop the same call runs again, and where the
    run had finished it only gives the counts.  Attempts that were stopped are
    left for the caller to remove.

    With ``scoped`` the run covers the listing list, else the client list, of
    the folder's scope tables; ``scope_ids`` gives listing ids directly.  A
    scope that selects no listing is refused.  Rows without a listing id are
    set aside in ``quarantine``.
    """
    summary = os.path.join(out, "summary")
    if path_exists(spark, out):
        return spark.read.json(summary).first().asDict()
    t = Tables(spark, base)
    source, refs_in = t.listing_rows.where(F.col("listing_id").isNotNull()), t.reference_rows
    if scoped:
        scope_ids = S.run_scope(t.listing_rows, t.scope_listings, t.scope_clients)
    if scope_ids is not None:
        scope_ids = S.bounded_broadcast(scope_ids)
        source = source.join(scope_ids, "listing_id", "left_semi")
        refs_in = refs_in.join(scope_ids, "listing_id", "left_semi")
        if not S.has_rows(source):
            raise X.ScopeRequired("the scope selects no listing")
    attempt = f"{out.rstrip('/')}-attempt-{uuid.uuid4().hex}"
    write_table(t.listing_rows.where(F.col("listing_id").isNull()).drop("quality_score"), os.path.join(attempt, "quarantine"))
    incoming = {
        "catalog": (t.catalog_rows, _catalog_shape(M.migrate_segments(source, t.state_map, country)), ["catalog_id", "segment"]),
        "references": (t.target_refs, M.migrate_references(refs_in, country), ["PK", "SK"])}
    counts = {}
    for name, (target, rows, keys) in incoming.items():
        rows = X.checked_rows(rows, keys)
        path = os.path.join(attempt, name)
        write_table(X.upsert_by_key(target, rows, keys, check=False), path, ("segment",) if name == "catalog" else ())
        written = spark.read.parquet(path)
        X.assert_unique_keys(written, keys)
        if S.has_rows(rows.join(written, keys, "left_anti")):
            raise CoverageError(f"rows are missing from the written {name}")
        counts[name] = written.count()
    catalog = spark.read.parquet(os.path.join(attempt, "catalog"))
    audit = coverage(catalog, source, country)
    V.validation_report(source, catalog, t.state_map, country).write.json(os.path.join(attempt, "validation"))
    found = {"quarantined": spark.read.parquet(os.path.join(attempt, "quarantine")).count(),
             "catalog_rows": counts["catalog"], "reference_rows": counts["references"], **audit}
    spark.createDataFrame([found]).coalesce(1).write.json(os.path.join(attempt, "summary"))
    publish(spark, attempt, out)
    return found


def written_items(spark: SparkSession, out: str, rows: DataFrame, country: str = "AE") -> DataFrame:
    """What :func:`run_catalog` wrote to ``out``, both tables and the audit against the source rows, one row an item."""
    catalog, references = (spark.read.parquet(os.path.join(out, name)) for name in ("catalog", "references"))
    return (catalog.select(F.lit("catalog").alias("written_table"), F.col("catalog_id").alias("item_id"), F.col("segment").alias("item_part"),
                           "catalog_id", "client_id", "updated_at", "data", "state_type", "category", "price_type")
            .unionByName(references.select(F.lit("references").alias("written_table"), F.col("PK").alias("item_id"),
                                           F.col("SK").alias("item_part"), "catalog_id", "client_id"), allowMissingColumns=True)
            .unionByName(V.coverage_audit(rows, catalog, country).select(
                F.lit("audit").alias("written_table"), F.col("listing_id").alias("item_id"), F.col("side").alias("item_part")),
                allowMissingColumns=True))


def run_replace_scope(spark: SparkSession, base: str, out: str, country: str = "AE",
                      delete_only: bool = False, delete_all: bool = False) -> dict[str, int]:
    """Delete the run scope from the catalog and references, then migrate it again.

    An empty scope is refused.  With ``delete_all`` the scope is ignored, and
    the catalog and references of the whole country are deleted.
    """
    t = Tables(spark, base)
    scope = S.run_scope(t.listing_rows, t.scope_listings, t.scope_clients)
    if not delete_all and not S.has_rows(scope):
        raise X.ScopeRequired("the scope selects no listing; set delete_all to replace the whole country")
    remaining, deleted = X.delete_catalog(t.catalog_rows, None if delete_all else scope, country,
                                          delete_all=delete_all)
    if delete_all:
        own = F.col("PK").startswith(f"{country.upper()}#")
        refs_left, refs_deleted = t.catalog_refs.where(~own), t.catalog_refs.where(own)
    else:
        refs_left, refs_deleted = X.delete_references(t.catalog_refs, scope, S.client_ids(t.scope_clients), country)
    n_deleted = X.warn_if_large(deleted)
    if delete_only:
        catalog, refs = remaining, refs_left
    else:
        source = t.listing_rows if delete_all else t.listing_rows.join(S.bounded_broadcast(scope), "listing_id", "left_semi")
        fresh = _catalog_shape(M.migrate_segments(source, t.state_map, country))
        catalog = X.upsert_by_key(remaining, fresh, ["catalog_id", "segment"])
        refs_src = t.reference_rows if delete_all else t.reference_rows.join(S.bounded_broadcast(scope), "listing_id",
                                                                        "left_semi")
        refs = X.upsert_by_key(refs_left, M.migrate_references(refs_src, country), ["PK", "SK"])
    write_table(catalog, os.path.join(out, "catalog"), partition_by=("segment",))
    write_table(refs, os.path.join(out, "references"))
    return {"deleted_catalog_keys": n_deleted, "deleted_reference_keys": refs_deleted.count(),
            "catalog_rows": spark.read.parquet(os.path.join(out, "catalog")).count()}


def run_search(spark: SparkSession, base: str, out: str, country: str = "ae",
               run_time: str = "2025-01-01T00:00:00Z", limit: int = D.MEDIA_DOCUMENT_LIMIT) -> dict[str, int]:
    """Build catalog and media documents and upsert them into a new search table by (PK, SK).

    Media documents over ``limit`` characters are listed with their sizes in ``out/oversized`` instead.
    """
    t = Tables(spark, base)
    docs = D.search_documents(t.listing_rows, t.state_map, country, run_time)
    sized = materialize(D.media_documents_sized(t.listing_rows, country, run_time))
    media = sized.where(F.col("chars") <= limit).select(*D.ENVELOPE_COLUMNS)
    incoming = X.checked_rows(docs.unionByName(media), ["PK", "SK"])
    write_table(sized.where(F.col("chars") > limit).select("PK", "SK", "chars"), os.path.join(out, "oversized"))
    write_table(X.upsert_by_key(t.search_rows, incoming, ["PK", "SK"], check=False), os.path.join(out, "search"))
    oversized = spark.read.parquet(os.path.join(out, "oversized")).count()
    if oversized:
        log.warning("%d media documents exceed %d characters and were not written", oversized, limit)
    built = incoming.agg(F.count_if(F.col("SK") == D.CATALOG_SK).alias("documents"),
                         F.count_if(F.col("SK") == D.MEDIA_SK).alias("media")).first()
    return {"documents": built["documents"], "media_migrated": built["media"], "media_oversized": oversized,
            "search_rows": spark.read.parquet(os.path.join(out, "search")).count()}


def run_search_delete(spark: SparkSession, base: str, out: str, country: str = "ae",
                      run_time: str = "2025-01-01T00:00:00Z", delete_all: bool = False) -> dict[str, int]:
    """Write tombstones for the scoped listings to an event folder and the search table without them."""
    t = Tables(spark, base)
    ids = S.listing_ids(t.scope_listings)
    tombstones, remaining = X.tombstone_and_delete(t.search_rows, None if delete_all else ids, country,
                                                   run_time, delete_all=delete_all)
    write_table(tombstones, os.path.join(out, "events"))
    write_table(remaining, os.path.join(out, "search"))
    return {"tombstones": spark.read.parquet(os.path.join(out, "events")).count()}


def run_validation(spark: SparkSession, base: str, prefix: str, country: str = "AE",
                   run_time: str = "2025-01-01T00:00:00Z") -> str:
    """Publish the catalog validation and the document reconciliation as JSON reports."""
    t = Tables(spark, base)
    checks = V.document_checks(t.listing_rows, t.search_rows, t.state_map, country.lower())
    ids = V.reconcile_ids(t.listing_rows, t.catalog_rows, country)
    pairs = V.state_pairs(t.listing_rows, t.catalog_rows, t.state_map, country)
    media = V.diff_media(None, None, checks=checks)
    docs = V.diff_documents(None, None, None, checks=checks)
    frames = {
        "summary": V.summary_from_checks(checks),
        "counts": V.reconcile_counts(t.listing_rows, t.catalog_rows, country),
        "ids": V.id_counts(ids),
        "shapes": V.check_shapes(t.catalog_rows, country),
        "metrics": V.validation_report(t.listing_rows, t.catalog_rows, t.state_map, country),
        "states": V.reconcile_states(t.listing_rows, t.catalog_rows, t.state_map, country)
        .orderBy(F.col("state").asc_nulls_first()),
        "missing": ids.where("not present").select("catalog_id", "segment"),
        "state_mismatches": pairs.where("differs").select("listing_id", "source_state", "target_state"),
        "samples": V.sample_failures(V.listing_failures(t.listing_rows, t.catalog_rows, t.search_rows, t.state_map, country)),
        "resync": docs.where("needs_resync").select(F.lit("catalog").alias("kind"), "listing_id")
        .unionByName(media.where("needs_resync").select(F.lit("media").alias("kind"), "listing_id")),
    }
    return write_report(frames, prefix, country, run_time)
