"""Samples of what a run left missing or wrong (rows made up for the test)."""

from realign.plans.reconcile import listing_failures, sample_failures
from tests.rows import catalog, listing_row as r, listings, search


def test_every_kind_of_failure_is_sampled_by_smallest_id(spark):
    day, later = "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z"
    rows = listings(spark, [
        r("1", "SEGMENT#STATE", day, data='{"type": "draft"}'), r("1", "SEGMENT#STATE", later, data='{"type": "LIVE"}'), r("1", "SEGMENT#MEDIA", day),
        r("2", "SEGMENT#STATE", day, data='{"type": "live"}'), r("2", "SEGMENT#PRICE", day), r("2", "SEGMENT#MEDIA", day),
        r("3", "SEGMENT#STATE", day), r("10", "SEGMENT#PRICE", day), r("10", "SEGMENT#PRICE", day), r("4", "SEGMENT#MEDIA", day), r(None, "SEGMENT#PRICE", day)])
    state = "SEGMENT#STATE"
    target = catalog(spark, [
        {"catalog_id": "AE#1", "segment": state, "state_type": "online"}, {"catalog_id": "AE#2", "segment": state, "data": '{"type": "draft"}'},
        {"catalog_id": "AE#3", "segment": state}, {"catalog_id": "SA#2", "segment": "SEGMENT#PRICE"}, {"catalog_id": "AE#9", "segment": state}])
    documents = search(spark, [{"PK": "1", "SK": "SEGMENT#media", "country": "ae"}, {"PK": "2", "SK": "SEGMENT#media", "country": "sa"},
                               {"PK": "4", "SK": "SEGMENT#catalog", "country": "ae"}])
    states = spark.createDataFrame([("live", "online")], "from_state string, to_state string")
    failures = listing_failures(rows, target, documents, states)
    want = [("missing_media", "2"), ("missing_media", "4"), ("missing_pair", "AE#10|SEGMENT#PRICE"), ("missing_pair", "AE#2|SEGMENT#PRICE"),
            ("state_mismatch", "AE#2"), ("state_mismatch", "AE#3")]
    assert sorted(map(tuple, sample_failures(failures).collect())) == want
    few = sample_failures(failures, {"missing_media": 2, "missing_pair": 1, "state_mismatch": 1})
    assert sorted(map(tuple, few.collect())) == want[:3] + want[4:5]
