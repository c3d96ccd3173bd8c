"""Deletes, purges, tombstones and upserts (rows made up for the test)."""

import os

import pytest

from realign.operators.mutate import (
    ScopeRequired, delete_catalog, delete_references, purge_all, purge_country, tombstone_and_delete,
    upsert_by_key,
)
from tests.rows import catalog, search


def ids(spark, *xs):
    return spark.createDataFrame([(x,) for x in xs], "listing_id string")


def test_delete_catalog_splits_the_input(spark):
    cat = catalog(spark, [{"catalog_id": "AE#1", "segment": "SEGMENT#STATE"},
                          {"catalog_id": "AE#1", "segment": "SEGMENT#PRICE"},
                          {"catalog_id": "SA#1", "segment": "SEGMENT#STATE"},
                          {"catalog_id": "AE#2", "segment": "SEGMENT#STATE"}])
    remaining, deleted = delete_catalog(cat, ids(spark, "1", "1", "9"), "AE")
    assert sorted(x.catalog_id for x in remaining.collect()) == ["AE#2", "SA#1"]
    assert deleted.count() == 2
    assert remaining.count() + deleted.count() == cat.count()
    with pytest.raises(ScopeRequired):
        delete_catalog(cat, None, "AE")
    everything, _ = delete_catalog(cat, None, "AE", delete_all=True)
    assert [x.catalog_id for x in everything.collect()] == ["SA#1"]


def test_delete_references_needs_both_filters(spark):
    refs = spark.createDataFrame([("AE#REFERENCE#A", "CLIENT#1", "AE#1", "1"),
                                  ("AE#REFERENCE#B", "CLIENT#2", "AE#1", "2"),
                                  ("AE#REFERENCE#C", "CLIENT#1", None, "1"),
                                  ("SA#REFERENCE#D", "CLIENT#1", "AE#1", "1")],
                                 "PK string, SK string, catalog_id string, client_id string")
    clients = spark.createDataFrame([("1",)], "client_id string")
    remaining, deleted = delete_references(refs, ids(spark, "1"), clients, "AE")
    assert [x.PK for x in deleted.collect()] == ["AE#REFERENCE#A"]
    assert remaining.count() == 3


def test_tombstones_keep_media_and_other_countries(spark):
    s = search(spark, [{"PK": "1", "SK": "SEGMENT#catalog", "country": "ae", "data": "{}"},
                       {"PK": "1", "SK": "SEGMENT#media", "country": "ae", "data": "{}"},
                       {"PK": "1", "SK": "SEGMENT#catalog", "country": "sa", "data": "{}"},
                       {"PK": "2", "SK": "SEGMENT#catalog", "country": "ae", "data": "{}"}])
    tombs, remaining = tombstone_and_delete(s, ids(spark, "1", None, "7"), "ae")
    t = tombs.collect()
    assert [(x.PK, x.data, x.status, x.version) for x in t] == [("1", "{}", "listing.updated", 1735689600000000000)]
    assert sorted((x.PK, x.SK, x.country) for x in remaining.collect()) == [
        ("1", "SEGMENT#catalog", "sa"), ("1", "SEGMENT#media", "ae"), ("2", "SEGMENT#catalog", "ae")]
    with pytest.raises(ScopeRequired):
        tombstone_and_delete(s, None, "ae")


def test_purges(spark):
    s = search(spark, [{"PK": "1", "SK": "a", "country": "sa"}, {"PK": "2", "SK": "a", "country": None},
                       {"PK": "3", "SK": "a", "country": "SA"}])
    assert sorted(x.PK for x in purge_country(s, "sa").collect()) == ["2", "3"]
    with pytest.raises(ScopeRequired):
        purge_country(s, "")
    with pytest.raises(ScopeRequired):
        purge_all(s)
    empty = purge_all(s, confirm=True)
    assert empty.count() == 0 and empty.schema == s.schema


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = catalog(spark, [{"catalog_id": "AE#1", "segment": "S", "category": "old", "data": "{}"},
                             {"catalog_id": "AE#2", "segment": "S", "category": "keep"}])
    incoming = spark.createDataFrame([("AE#1", "S", "new")], "catalog_id string, segment string, data string")
    once = upsert_by_key(target, incoming, ["catalog_id", "segment"])
    twice = upsert_by_key(once, incoming, ["catalog_id", "segment"])
    rows = {x.catalog_id: (x.category, x.data) for x in once.collect()}
    assert rows == {"AE#1": (None, "new"), "AE#2": ("keep", None)}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_upsert_rejects_repeated_or_null_keys(spark):
    target = catalog(spark, [])
    rep = spark.createDataFrame([("AE#1", "S"), ("AE#1", "S")], "catalog_id string, segment string")
    with pytest.raises(ValueError):
        upsert_by_key(target, rep, ["catalog_id", "segment"])
    nul = spark.createDataFrame([(None, "S")], "catalog_id string, segment string")
    with pytest.raises(ValueError):
        upsert_by_key(target, nul, ["catalog_id", "segment"])


from hypothesis import HealthCheck, given, settings, strategies as st


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scope=st.lists(st.sampled_from(["1", "2", "3", "x", " 1"]), max_size=4),
       country=st.sampled_from(["AE", "SA"]))
def test_deleted_plus_remaining_is_the_input(spark, scope, country):
    cat = catalog(spark, [{"catalog_id": cid, "segment": seg} for cid in ("AE#1", "AE#2", "SA#1", "AE#x", "AE# 1")
                          for seg in ("SEGMENT#STATE", "SEGMENT#PRICE")])
    remaining, deleted = delete_catalog(cat, ids(spark, *scope), country)
    left = sorted(tuple(r) for r in remaining.select("catalog_id", "segment").collect())
    gone = sorted(tuple(r) for r in deleted.collect())
    assert sorted(left + gone) == sorted(tuple(r) for r in cat.select("catalog_id", "segment").collect())
    assert {c for c, _ in gone} == {f"{country}#{s}" for s in scope} & {c for c, _ in left + gone}
