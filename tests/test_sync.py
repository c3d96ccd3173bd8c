"""Catalog sync: planted faults are found and mended, and only their ranges are joined."""

import json
import os

import pytest
from pyspark.sql import functions as F

from realign import jobs
from realign.operators.ranges import differing_ranges
from realign.plans import sync
from realign.plans.migrate import migrate_segments
from realign.sources.tables import CATALOG_ROWS, Tables

from tests.rows import catalog


def row(i, **cols):
    return {"catalog_id": f"AE#{i}", "segment": "SEGMENT#PRICE", "data": '{"a":1,"b":[2.50]}', **cols}


def test_planted_faults_are_found_whatever_their_kind(spark):
    rows = [row(i, updated_at="2024-01-01T00:00:00Z", hashes={"x": bytearray(b"1"), "y": bytearray(b"2")}) for i in range(2000)]
    old = [dict(r) for r in rows]
    old[3] |= {"data": '{"b":[2.5e0],"a":1.0}', "updated_at": "2024-01-01 00:00:00", "hashes": {"y": bytearray(b"2"), "x": bytearray(b"1")}}
    old[5] |= {"data": '{"a":2,"b":[2.5]}', "client_id": "c"}
    old[7] |= {"data": None}
    del old[9]
    old += [row("gone"), row(1, segment="SEGMENT#MEDIA"), row(1, catalog_id="SA#1")]
    new, there = catalog(spark, rows), catalog(spark, old)
    changes = sync.catalog_changes(new, there)
    assert {(r.catalog_id, r.action, tuple(r.changed or ())) for r in changes.collect()} == {
        ("AE#5", "replace", ("client_id", "data")), ("AE#7", "replace", ("data",)), ("AE#9", "insert", ()), ("AE#gone", "delete", ())}
    after = sync.mended(new, there, changes)
    assert after.count() == 2002 and sync.catalog_changes(new, after).count() == 0


def test_few_faults_touch_few_ranges(spark):
    new = spark.range(20000).select(F.col("id").cast("string").alias("k"), F.when(F.col("id") % 3 > 0, "v").alias("v"))
    old = new.where("k <> '17'").withColumn("v", F.when(F.col("k") == "600", "x").when(F.col("k") != "700", F.col("v")))
    assert 1 <= differing_ranges(new, old, "k", ["k", "v"]).count() <= 3
    assert differing_ranges(new, new.orderBy(F.desc("k")), "k", ["k", "v"]).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changes_equal_a_comparison_in_plain_python(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    t = Tables(spark, folder)
    new = migrate_segments(t.listing_rows, t.state_map)
    segments = {r.segment for r in new.select("segment").distinct().collect()}

    def plain(frame):
        out = {}
        for r in sync._comparable(frame).collect():
            data = r.data
            try:
                data = json.loads(data) if data is not None else None
            except ValueError:
                pass
            out[r.catalog_id, r.segment] = {**r.asDict(), "data": data}
        return out

    one, two = plain(new), plain(t.catalog_rows.where(F.col("catalog_id").startswith("AE#") & F.col("segment").isin(*segments)))
    want = {(*k, "insert", ()) for k in one.keys() - two.keys()} | {(*k, "delete", ()) for k in two.keys() - one.keys()}
    for k in one.keys() & two.keys():
        if changed := tuple(sorted(f.name for f in CATALOG_ROWS.fields if one[k][f.name] != two[k][f.name])):
            want.add((*k, "replace", changed))
    found = {(r.catalog_id, r.segment, r.action, tuple(r.changed or ())) for r in jobs.sync_catalog(spark, folder).collect()}
    assert found == want and len(want) > 10
