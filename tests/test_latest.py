"""Choosing the current version of each item."""

from pyspark.sql import functions as F

from realign.operators.latest import entity_rows, latest_per_segment
from tests.rows import listing_row as r, listings

SEG = "SEGMENT#STATE"


def picked(spark, rows):
    out = latest_per_segment(listings(spark, rows), ("updated_at", "created_at", "change_seq"))
    return {(x.listing_id, x.segment): x.change_seq for x in out.collect()}


def test_newest_instant_wins_across_forms(spark):
    rows = [r("1", SEG, "2024-01-01T10:00:00Z", change_seq=1),
            r("1", SEG, "2024-01-01T11:00:00.000000+00:00", change_seq=2),
            r("1", SEG, "2024-01-01 10:30:00", change_seq=3)]
    assert picked(spark, rows) == {("1", SEG): 2}


def test_zone_less_text_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Dubai")
    try:
        rows = [r("1", SEG, "2024-01-01 10:30:00", change_seq=1),
                r("1", SEG, "2024-01-01T10:00:00+00:00", change_seq=2)]
        assert picked(spark, rows) == {("1", SEG): 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_created_at_is_the_fallback_and_nulls_are_last(spark):
    rows = [r("1", SEG, None, "2024-05-01T00:00:00Z", change_seq=5),
            r("1", SEG, "2024-04-01T00:00:00Z", None, change_seq=9),
            r("1", SEG, None, None, change_seq=99),
            r("1", SEG, "0000-00-00T00:00:00Z", None, change_seq=98)]
    assert picked(spark, rows) == {("1", SEG): 5}


def test_ties_go_to_the_greatest_change_seq_and_untimed_items_survive(spark):
    rows = [r("1", SEG, "2024-01-01T00:00:00Z", change_seq=3),
            r("1", SEG, "2024-01-01T00:00:00Z", change_seq=4),
            r("2", SEG, None, None, change_seq=7),
            r("2", SEG, None, None, change_seq=6),
            r(None, SEG, "2030-01-01T00:00:00Z", change_seq=8)]
    assert picked(spark, rows) == {("1", SEG): 4, ("2", SEG): 7}


def test_sk_stands_in_for_a_missing_segment(spark):
    rows = [r("1", None, "2024-01-01T00:00:00Z", SK=SEG, change_seq=1),
            r("1", SEG, "2023-01-01T00:00:00Z", change_seq=2),
            r("1", None, None, change_seq=3)]
    assert picked(spark, rows) == {("1", SEG): 1}


def test_entity_rows_in_one_aggregate(spark):
    rows = [r("1", "SEGMENT#METADATA", "2024-01-01T00:00:00Z", client_id="c1", change_seq=1),
            r("1", "SEGMENT#METADATA", "2024-02-01T00:00:00Z", client_id=None, reference="R", change_seq=2),
            r("1", "SEGMENT#PRICE", "2024-03-01T00:00:00Z", data="{}", client_id="c9", change_seq=3),
            r("1", "SEGMENT#MEDIA", "2024-04-01T00:00:00Z", change_seq=4)]
    out = entity_rows(listings(spark, rows), {"PRICE": ("data",), "STATE": ("data",)},
                      base_columns=("client_id", "reference")).collect()
    assert len(out) == 1
    row = out[0]
    assert row.updated_at == "2024-04-01T00:00:00Z"
    assert row.client_id == "c1" and row.reference == "R"
    assert row.price.data == "{}" and row.state is None


def test_instant_forms(spark):
    from realign.functions.times import instant
    df = spark.createDataFrame([("2024-01-01T10:00:00+0400",), ("2024-01-01T10:00:00z",),
                                ("2024-01-01T10:00:00.5Z",), (" 2024-01-01 06:00:00 ",), ("junk",)], "s string")
    got = [r.t for r in df.select(F.unix_micros(instant("s")).alias("t")).collect()]
    six = 1704088800 * 1_000_000
    assert got == [six, six + 4 * 3600 * 1_000_000, six + 4 * 3600 * 1_000_000 + 500_000, six, None]
