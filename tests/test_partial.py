"""Runs that renew part of a table (rows made up for the test)."""

import json
import os

import pytest

from realign.operators.mutate import ScopeRequired
from realign.plans import partial
from realign.plans.reconcile import diff_documents
from realign.sources.tables import Tables
from tests.rows import catalog, listing_row, listings, search

DOC, MEDIA = "SEGMENT#catalog", "SEGMENT#media"


@pytest.fixture()
def tables(spark):
    """Listings 1 and 2 of the clients c1 and c2, and what earlier runs left of them and of others."""
    day = "2024-01-01T00:00:00Z"
    t = Tables(spark, "")
    t.listing_rows = listings(spark, [
        listing_row("1", "SEGMENT#METADATA", day, day, client_id="c1"),
        listing_row("1", "SEGMENT#STATE", day, day, '{"type": "live"}'),
        listing_row("2", "SEGMENT#METADATA", day, day, client_id="c2"),
        listing_row(None, "SEGMENT#METADATA", day, day, client_id="c1")])
    t.search_rows = search(spark, [
        {"PK": "1", "SK": DOC, "country": "ae", "data": "{}"}, {"PK": "1", "SK": MEDIA, "country": "ae", "data": "{}"},
        {"PK": "2", "SK": DOC, "country": "sa", "data": "{}"}, {"PK": "9", "SK": DOC, "country": "ae", "data": "{}"}])
    t.catalog_rows = catalog(spark, [
        {"catalog_id": "AE#1", "segment": "SEGMENT#MEDIA"}, {"catalog_id": "AE#1", "segment": "SEGMENT#METADATA"},
        {"catalog_id": "AE#2", "segment": None}, {"catalog_id": "SA#1", "segment": "SEGMENT#METADATA"}])
    t.reference_rows = spark.createDataFrame([("REFERENCE#A", "CLIENT#c1", "1", "c1")],
                                             "PK string, SK string, listing_id string, client_id string")
    t.target_refs = spark.createDataFrame(
        [("AE#REFERENCE#OLD", "CLIENT#c1", "AE#1", "c1"), ("ae#REFERENCE#A", "CLIENT#c1", "AE#1", "c1")],
        "PK string, SK string, catalog_id string, client_id string")
    t.state_map = spark.createDataFrame([("live", "live")], "from_state string, to_state string")
    return t


def ids(spark, column, *values):
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def documents(table):
    return {(r.PK, r.SK): (r.country, json.loads(r.data).get("id")) for r in table.collect()}


def test_publishing_replaces_only_the_scoped_documents(spark, tables, scratch):
    got = documents(partial.publish_documents(tables, f"{scratch}/a", ids(spark, "listing_id", "2", "2", "7", None),
                                              ids(spark, "client_id", "c1")))
    assert got == {("1", DOC): ("ae", None), ("1", MEDIA): ("ae", None), ("2", DOC): ("ae", "2"), ("9", DOC): ("ae", None)}
    by_client = documents(partial.publish_documents(tables, f"{scratch}/b", ids(spark, "listing_id", None),
                                                    ids(spark, "client_id", "c1")))
    assert by_client[("1", DOC)] == ("ae", "1") and by_client[("2", DOC)] == ("sa", None)
    everything = documents(partial.publish_documents(tables, f"{scratch}/c"))
    assert (everything[("1", DOC)], everything[("2", DOC)]) == (("ae", "1"), ("ae", "2"))


def test_a_scope_without_listings_is_refused(spark, tables, scratch):
    for listing, client in (("7", "c1"), (None, "c7"), (None, None)):
        with pytest.raises(ScopeRequired):
            partial.publish_documents(tables, f"{scratch}/out", ids(spark, "listing_id", listing), ids(spark, "client_id", client))
    with pytest.raises(ScopeRequired):
        partial.validate_scope(tables, f"{scratch}/out", None, ids(spark, "client_id", "c7"))
    assert not os.path.exists(f"{scratch}/out")


def test_resync_leaves_nothing_wrong_and_then_changes_nothing(spark, tables, scratch):
    once = partial.resync_documents(tables, f"{scratch}/a")
    repairs = {r.listing_id: r.present for r in spark.read.parquet(f"{scratch}/a/repairs").collect()}
    assert repairs == {"1": True, "2": False}
    tables.search_rows = once
    assert diff_documents(tables.listing_rows, once, tables.state_map).where("needs_resync").count() == 0
    again = partial.resync_documents(tables, f"{scratch}/b", run_time="2025-02-02T00:00:00Z")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_retired_documents_become_events(spark, tables, scratch):
    got = partial.retire_clients(tables, f"{scratch}/a", ids(spark, "client_id", "c1", "c1", "c2", None)).collect()
    assert sorted((r.output_to, r.PK, r.SK, r.country) for r in got) == [
        ("events", "1", DOC, "ae"), ("table", "1", MEDIA, "ae"), ("table", "2", DOC, "sa"), ("table", "9", DOC, "ae")]
    same = partial.retire_clients(tables, f"{scratch}/b", ids(spark, "client_id", "c7")).collect()
    assert {r.output_to for r in same} == {"table"} and len(same) == 4
    assert not os.path.exists(f"{scratch}/b")


def test_a_rebuilt_country_keeps_nothing_old(spark, tables, scratch):
    with pytest.raises(ScopeRequired):
        partial.rebuild_country(tables, f"{scratch}/a")
    rows, references = partial.rebuild_country(tables, f"{scratch}/a", clear=True)
    assert sorted((r.catalog_id, r.segment) for r in rows.collect()) == [
        ("AE#1", "SEGMENT#METADATA"), ("AE#1", "SEGMENT#STATE"), ("AE#2", "SEGMENT#METADATA"), ("SA#1", "SEGMENT#METADATA")]
    assert sorted(r.PK for r in references.collect()) == ["AE#REFERENCE#A", "ae#REFERENCE#A"]
    assert spark.read.parquet(f"{scratch}/a/quarantine").count() == 1


def test_validation_sees_the_scope_alone(spark, tables, scratch):
    got = {(r.section, r.segment, r.metric): r.value for r in partial.validate_scope(
        tables, scratch, None, ids(spark, "client_id", "c1")).collect()}
    total = {m: got["ids", "TOTAL", m] for m in ("expected", "present", "missing")}
    assert total == {"expected": 2, "present": 1, "missing": 1}
    assert ("shapes", "SEGMENT#MEDIA", "rows") not in got
    missing = spark.read.json(f"{scratch}/ae/20250101T000000Z/missing").collect()
    assert [(r.catalog_id, r.segment) for r in missing] == [("AE#1", "SEGMENT#STATE")]


def export_line(n, segment, day, listing="1", **attributes):
    """A made-up export line; every attribute comes with its type tag."""
    item = {"listing_id": {"S": listing}, "segment": {"S": f"SEGMENT#{segment}"}, "updated_at": {"S": f"2024-01-0{day}T00:00:00Z"}}
    return n, "f1", json.dumps({"Item": item | attributes})


def test_a_rebuilt_search_table_comes_from_the_export_lines_alone(spark, tables, scratch):
    image = {"M": {"original": {"M": {"url": {"S": "a"}, "height": {"N": "3"}, "width": {"N": "4"}}}, "watermarked": {"NULL": True}}}
    lines = [
        export_line(1, "METADATA", 1, client_id={"S": "c1"}, version={"N": "7"}, web_ids={"L": [{"S": "w"}]}, reference={"NULL": True}),
        export_line(2, "STATE", 1, data={"M": {"type": {"S": "LIVE"}}}), export_line(3, "STATE", 2, data={"S": '{"type": "draft"}'}),
        export_line(4, "MEDIA", 1, client_id={"S": "c1"}, data={"M": {"images": {"L": [image]}}}),
        export_line(5, "MEDIA", 1, listing="3", data={"M": {"images": {"L": [image] * 9}}}), export_line(6, "METADATA", 1, listing="2"),
        (7, "f2", '{"Item": {"listing_id": {"S": "8"'), (8, "f2", '{"Item": {"listing_id": {"NULL": true}}}'), (9, "f3", '{"Item": [1]}'),
        (10, "f3", "[]"), (11, "f3", None)]
    lines += [(n + 20, *rest) for n, *rest in lines[:4]]
    tables.export_lines = spark.createDataFrame(lines, "line_no long, export_file string, line string")
    tables.state_map = spark.createDataFrame([("draft", "draft"), ("live", "live")], "from_state string, to_state string")
    with pytest.raises(ScopeRequired):
        partial.rebuild_search(tables, f"{scratch}/a")
    once = partial.rebuild_search(tables, f"{scratch}/a", trace_id="t", limit=1500, clear=True)
    found = {(r.PK, r.SK): r for r in once.collect()}
    assert {k: r.country for k, r in found.items()} == {("1", DOC): "ae", ("1", MEDIA): "ae", ("2", DOC): "ae"}
    listing, media = (json.loads(found["1", sk].data) for sk in (DOC, MEDIA))
    assert (listing["client"], listing["reference"], listing["state"]["type"]) == ({"id": "c1"}, "1", "draft")
    assert media["audit"]["trace_id"] == "t" and media["images"][0]["original"] == {"url": "a", "height": 3, "width": 4}
    aside = spark.read.parquet(f"{scratch}/a/lines/quarantined=true").collect()
    assert sorted((r.change_seq, r.export_file) for r in aside) == [(7, "f2"), (8, "f2"), (9, "f3"), (10, "f3"), (11, "f3")]
    tables.search_rows = once
    again = partial.rebuild_search(tables, f"{scratch}/b", trace_id="t", limit=1500, clear=True)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_no_lines_clear_the_country(spark, tables, scratch):
    tables.export_lines = spark.createDataFrame([], "line_no long, export_file string, line string")
    assert [r.country for r in partial.rebuild_search(tables, scratch + "/a", clear=True).collect()] == ["sa"]
