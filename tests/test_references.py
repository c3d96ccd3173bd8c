"""Reconciliation of the reference target, on small hand-built keys."""

from realign.plans.reconcile import reconcile_references


def test_findings_per_client(spark):
    source = spark.createDataFrame(
        [("REFERENCE#a", "CLIENT#1", "10", "1"), ("REFERENCE#b", "CLIENT#1", "11", "1"), ("WEBID#9", "WEBID#9", "10", None)],
        "PK string, SK string, listing_id string, client_id string")
    target = spark.createDataFrame(
        [("AE#REFERENCE#a", "CLIENT#1", "AE#10", "1"), ("AE#REFERENCE#B", "CLIENT#2", "AE#11", "2"), ("SA#REFERENCE#b", "CLIENT#1", "SA#11", "1")],
        "PK string, SK string, catalog_id string, client_id string")
    rows = {tuple(r) for r in reconcile_references(source, target).collect() if r.SK.startswith("CLIENT")}
    assert rows == {
        ("CLIENT#1", "expected", "TOTAL", 2), ("CLIENT#1", "present", "TOTAL", 1), ("CLIENT#1", "missing", "TOTAL", 1),
        ("CLIENT#1", "stray", "TOTAL", 0), ("CLIENT#2", "expected", "TOTAL", 0), ("CLIENT#2", "present", "TOTAL", 0),
        ("CLIENT#2", "missing", "TOTAL", 0), ("CLIENT#2", "stray", "TOTAL", 1),
        ("CLIENT#1", "missing", "AE#REFERENCE#b", 1), ("CLIENT#2", "stray", "AE#REFERENCE#B", 1)}
