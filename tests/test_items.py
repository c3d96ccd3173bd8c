"""Item line codecs and the ingest job (lines made up for the test)."""

import json
import os

from pyspark.sql import functions as F

from realign.sources.ingest import ingest_listings
from realign.sources.items import decode_items, encode_items, quarantined_lines
from tests.rows import catalog, listing_row as r, listings


def test_decode_reads_every_tag_and_quarantines_broken_lines(spark):
    item = {"Item": {"listing_id": {"S": "1"}, "segment": {"S": "SEGMENT#METADATA"}, "version": {"N": "52"},
                     "client_id": {"NULL": True}, "web_ids": {"L": [{"S": "W1"}, {"S": "W2"}]},
                     "hashes": {"M": {"price": {"B": "AQI="}}}, "quality_score": {"N": "0.6248"},
                     "size": {"S": "12"},
                     "data": {"M": {"a": {"N": "3091.0"}, "b": {"L": [{"BOOL": True}]}}}}}
    lines = spark.createDataFrame([(json.dumps(item), "f1"), ('{"Item": {"listing_id": {"S"', "f2"),
                                   ("[1, 2]", "f3")], "line string, export_file string")
    out = decode_items(lines).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.listing_id, row.version, row.client_id, row.web_ids) == ("1", 52, None, ["W1", "W2"])
    assert dict(row.hashes) == {"price": "AQI="} and row.quality_score == "0.6248"
    assert row.size == '"12"' and json.loads(row.data) == {"a": 3091, "b": [True]}
    assert sorted(x.export_file for x in quarantined_lines(lines).collect()) == ["f2", "f3"]


def test_encode_then_decode_round_trip(spark):
    cat = catalog(spark, [{"catalog_id": "AE#1", "segment": "SEGMENT#METADATA", "client_id": "c",
                           "version": 7, "hashes": {"price": b"\x01\x02"}, "description": {"ar": None, "en": "x"}}])
    lines = cat.select(encode_items(cat).alias("line"), F.lit("f").alias("export_file"))
    item = json.loads(lines.first().line)["Item"]
    assert item["version"] == {"N": "7"} and item["hashes"] == {"M": {"price": {"B": "AQI="}}}
    assert item["description"] == {"M": {"en": {"S": "x"}}} and "data" not in item
    back = decode_items(lines).first()
    assert (back.client_id, back.version, dict(back.hashes)) == ("c", 7, {"price": "AQI="})


def test_null_list_elements_are_tagged(spark):
    rows = spark.createDataFrame([(["a", None], [None, {"x": None, "y": 1}], None)],
                                 "names array<string>, maps array<map<string,int>>, gone array<string>")
    assert json.loads(rows.select(encode_items(rows)).first()[0]) == {"Item": {
        "names": {"L": [{"S": "a"}, {"NULL": True}]},
        "maps": {"L": [{"NULL": True}, {"M": {"y": {"N": "1"}}}]}}}


def test_ingest_validates_deduplicates_and_normalises(spark):
    rows = [r("1", "SEGMENT#STATE", "2024-01-01 00:00:00", data='"{\\"type\\": \\"live\\"}"', change_seq=1),
            r("1", "SEGMENT#STATE", "2024-01-01 00:00:00", data='"{\\"type\\": \\"live\\"}"', change_seq=1),
            r(None, "SEGMENT#STATE", change_seq=2),
            r("3", "SEGMENT#OTHER", change_seq=3)]
    accepted, quarantine = ingest_listings(listings(spark, rows))
    acc = accepted.collect()
    assert len(acc) == 1 and json.loads(acc[0].data) == {"type": "live"}
    assert str(acc[0].updated_ts) == "2024-01-01 00:00:00"
    assert sorted(x.reason for x in quarantine.collect()) == ["null listing_id", "unknown segment"]


def test_ingest_run_writes_partitioned_by_segment(spark, sf0001, scratch):
    from realign.sources.ingest import run_ingest
    from realign.sources.tables import Tables
    out = os.path.join(scratch, "ingest")
    counts = run_ingest(Tables(spark, sf0001).listing_rows, out)
    parts = sorted(p for p in os.listdir(os.path.join(out, "listings")) if p.startswith("segment="))
    assert len(parts) == 7 and counts["accepted"] > 0 and counts["quarantined"] >= 0


def test_item_lines_written_as_text(spark, sf0001, scratch):
    from realign.sources.items import write_item_lines
    from realign.sources.tables import Tables
    out = os.path.join(scratch, "lines")
    cat = Tables(spark, sf0001).catalog_rows
    write_item_lines(cat, out)
    lines = spark.read.text(out)
    assert lines.count() == cat.count()
    assert json.loads(lines.first().value)["Item"]["catalog_id"]["S"].startswith(("AE#", "SA#"))


def test_decode_run_counts_rows_and_quarantine(spark, scratch):
    from realign.sources.items import run_decode_items
    # Made-up export lines for the test: one item, one truncated line.
    lines = spark.createDataFrame([('{"Item": {"listing_id": {"S": "1"}}}', "f1"), ('{"Item": {', "f2")],
                                  "line string, export_file string")
    assert run_decode_items(lines, os.path.join(scratch, "decoded")) == {"decoded": 1, "quarantined": 1}


def test_catalog_round_trip_through_item_lines(spark, sf001):
    import base64

    from realign.sources.tables import Tables
    cat = Tables(spark, sf001).catalog_rows.withColumn("listing_id", F.col("catalog_id"))
    lines = cat.select(encode_items(cat).alias("line"),
                       F.concat_ws("|", "catalog_id", "segment").alias("export_file"))
    back = {r.export_file: r for r in decode_items(lines).collect()}
    rows = cat.collect()
    assert len(back) == len(rows) and quarantined_lines(lines).count() == 0
    for r in rows:
        b = back[f"{r.catalog_id}|{r.segment}"]
        assert (b.listing_id, b.segment, b.client_id, b.created_at, b.updated_at, b.published_at, b.version) == (
            r.catalog_id, r.segment, r.client_id, r.created_at, r.updated_at, r.published_at, r.version)
        want = None if r.hashes is None else {k: base64.b64encode(v).decode() for k, v in r.hashes.items()}
        assert (None if b.hashes is None else dict(b.hashes)) == want
