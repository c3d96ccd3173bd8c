"""Lookups through an index equal searches of the whole tables, and read fewer files."""

import os
import re

import pytest

from realign import jobs
from realign.operators import mutate, scope
from realign.sources.index import BUCKET, LookupIndex, build_index
from realign.sources.tables import Tables

from tests.rows import catalog, listing_row, listings


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir, tmp_path_factory):
    folder = os.path.join(data_dir, request.param)
    t, path = Tables(spark, folder), str(tmp_path_factory.mktemp("index") / "built")
    build_index(t.listing_rows, t.reference_rows, path)
    return folder, t, LookupIndex(spark, path)


def same(found, want):
    return sorted(map(str, found.select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_lookups_equal_whole_searches(spark, case):
    folder, t, index = case
    assert same(index.items(t.scope_listings, ["STATE"]), jobs.lookup_segment(spark, folder))
    assert same(index.items(t.scope_listings), jobs.lookup_entities(spark, folder))
    assert same(index.listings_of(t.scope_clients), jobs.resolve_clients(spark, folder))
    assert same(index.references_of(t.scope_clients), scope.references_by_client(t.reference_rows, t.scope_clients).distinct())


def test_few_ids_open_few_folders(spark, case):
    _, _, index = case
    rows = spark.read.parquet(os.path.join(index.path, "items"))
    ids = rows.select("listing_id").distinct().orderBy("listing_id").limit(7)
    found = index.items(ids)
    assert found.select("listing_id").distinct().count() == ids.count() == 7
    scans = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line]
    folders = re.search(rf"PartitionFilters: \[{BUCKET}#\d+ IN \(([^)]*)\)", " ".join(scans)).group(1).split(",")
    assert len(folders) <= 7 < rows.select(BUCKET).distinct().count()


def test_former_owners_select_nothing(spark, scratch):
    rows = listings(spark, [listing_row("1", "SEGMENT#METADATA", "2024-01-01T00:00:00Z", client_id="old"),
                            listing_row("1", "SEGMENT#METADATA", "2024-02-01T00:00:00Z", client_id="new"),
                            listing_row("2", "SEGMENT#METADATA", "2024-02-01T00:00:00Z", client_id="old")])
    references = spark.createDataFrame([], "PK string, SK string, listing_id string, client_id string")
    build_index(rows, references, scratch + "/index")
    clients = spark.createDataFrame([("old",), (None,), ("old",)], "client_id string")
    assert [r.listing_id for r in LookupIndex(spark, scratch + "/index").listings_of(clients).collect()] == ["2"]
    targets = catalog(spark, [{"catalog_id": f"AE#{i}", "segment": "SEGMENT#PRICE"} for i in "12"])
    left, _ = mutate.delete_catalog(targets, scope.run_scope(rows, None, clients))
    assert [r.catalog_id for r in left.collect()] == ["AE#1"]
