"""Complete runs write new table states and audit them."""

import os
from types import SimpleNamespace

import pytest

from realign import jobs
from realign.operators.mutate import ScopeRequired
from realign.plans import runs
from realign.sources.tables import Tables


def test_catalog_run_writes_quarantine_catalog_and_references(spark, sf001, scratch):
    out = os.path.join(scratch, "catalog-run")
    got = runs.run_catalog(spark, sf001, out)
    assert got["missing"] == 0 and got["quarantined"] >= 1
    catalog = spark.read.parquet(os.path.join(out, "catalog"))
    assert catalog.groupBy("catalog_id", "segment").count().where("count > 1").count() == 0
    assert "quality_score" not in catalog.columns and "web_ids" in catalog.columns
    assert runs.run_catalog(spark, sf001, out) == got  # a finished run isn't done again
    assert [f for f in os.listdir(scratch) if "attempt" in f] == []


def test_stopped_catalog_run_is_finished_by_the_same_call(spark, sf0001, scratch, monkeypatch):
    out, write = os.path.join(scratch, "run"), runs.write_table

    def stop(df, path, *more):
        if path.endswith("references"):
            raise KeyboardInterrupt
        write(df, path, *more)

    monkeypatch.setattr(runs, "write_table", stop)
    with pytest.raises(KeyboardInterrupt):
        runs.run_catalog(spark, sf0001, out)
    assert not os.path.exists(out)
    monkeypatch.undo()
    runs.run_catalog(spark, sf0001, out)
    t = Tables(spark, sf0001)
    rows = runs.written_items(spark, out, t.listing_rows)
    counts = {r.written_table: r["count"] for r in rows.groupBy("written_table").count().collect()}
    new = jobs.migrate_references(spark, sf0001).select("PK", "SK")
    assert counts["references"] == new.union(t.target_refs.select("PK", "SK")).distinct().count()
    assert counts["catalog"] == jobs.upsert_by_key(spark, sf0001).count()
    assert {r.item_part for r in rows.where("written_table = 'audit'").collect()} <= {"extra"}


def test_missing_listings_fail_the_run_and_publish_nothing(spark, sf0001, scratch, monkeypatch):
    migrate = runs.M.migrate_segments
    monkeypatch.setattr(runs.M, "migrate_segments", lambda *a, **k: migrate(*a, **k).where("catalog_id > 'AE#30000005'"))
    t = Tables(spark, sf0001)
    monkeypatch.setattr(runs, "Tables", lambda *a: SimpleNamespace(
        listing_rows=t.listing_rows, reference_rows=t.reference_rows, state_map=t.state_map, target_refs=t.target_refs,
        catalog_rows=t.catalog_rows.limit(0)))
    with pytest.raises(runs.CoverageError):
        runs.run_catalog(spark, sf0001, os.path.join(scratch, "run"))
    assert not os.path.exists(os.path.join(scratch, "run"))


def test_scope_without_listings_is_refused(spark, sf0001, scratch):
    none = spark.createDataFrame([("unknown",)], "listing_id string")
    with pytest.raises(ScopeRequired):
        runs.run_catalog(spark, sf0001, os.path.join(scratch, "run"), scope_ids=none)
    assert os.listdir(scratch) == []


def test_search_run_counts_media_and_upserts(spark, sf001, scratch):
    got = runs.run_search(spark, sf001, os.path.join(scratch, "search"))
    assert got["media_oversized"] == 0 and got["media_migrated"] > 0
    table = spark.read.parquet(os.path.join(scratch, "search", "search"))
    assert table.groupBy("PK", "SK").count().where("count > 1").count() == 0


def test_search_run_lists_oversized_media(spark, sf0001, scratch):
    got = runs.run_search(spark, sf0001, scratch, limit=2000)
    rejected = spark.read.parquet(os.path.join(scratch, "oversized"))
    assert got["media_oversized"] == rejected.where("chars > 2000").count() == rejected.count() > 0


def test_replace_and_delete_runs(spark, sf001, scratch):
    got = runs.run_replace_scope(spark, sf001, os.path.join(scratch, "replace"))
    assert got["catalog_rows"] > 0
    assert runs.run_search_delete(spark, sf001, os.path.join(scratch, "delete"))["tombstones"] >= 0
    folder = runs.run_validation(spark, sf001, os.path.join(scratch, "reports"))
    assert sorted(os.listdir(folder)) == ["counts", "ids", "metrics", "missing", "resync", "samples", "shapes",
                                          "state_mismatches", "states", "summary"]


def test_empty_scope_is_refused(spark, sf001, scratch):
    empty = os.path.join(scratch, "tables")
    for name in ("listing_rows", "catalog_rows", "catalog_refs", "reference_rows", "state_map"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(empty, name))
    for name in ("scope_listings", "scope_clients"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).limit(0).write.parquet(os.path.join(empty, name))
    with pytest.raises(ScopeRequired):
        runs.run_replace_scope(spark, empty, os.path.join(scratch, "refused"))


def test_deleting_a_country_ignores_the_scope_and_takes_its_references(spark, sf001, scratch):
    runs.run_replace_scope(spark, sf001, os.path.join(scratch, "gone"), delete_only=True, delete_all=True)
    for table, key in (("catalog", "catalog_id"), ("references", "PK")):
        left = {x[0].split("#")[0] for x in spark.read.parquet(os.path.join(scratch, "gone", table)).select(key).collect()}
        assert "AE" not in left
