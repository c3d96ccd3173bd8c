"""Catalog rules per segment, on small hand-built exports (values made up for the test)."""

import json

from pyspark.sql import functions as F

from realign.functions.states import raw_state_type, state_map_frame, state_stage
from realign.plans.migrate import migrate_references, migrate_segments
from tests.rows import listing_row as r, listings


def run(spark, rows):
    out = migrate_segments(listings(spark, rows), state_map_frame(spark), "AE").collect()
    return {(x.catalog_id, x.segment): x for x in out}


def test_state_rules(spark):
    rows = [r("1", "SEGMENT#STATE", "2024-01-01T00:00:00Z", data='{"type": "PENDING_APPROVAL", "reasons": []}'),
            r("2", "SEGMENT#STATE", "2024-01-01T00:00:00Z", data='{"M": {"type": {"S": "live"}}}'),
            r("3", "SEGMENT#STATE", "2024-01-01T00:00:00Z", data='{"type": "Other", "reasons": ["{\\"en\\": \\"e\\"}"]}'),
            r("4", "SEGMENT#STATE", "2024-01-01T00:00:00Z", data=None, state_type="APPROVED")]
    out = run(spark, rows)
    s1 = out[("AE#1", "SEGMENT#STATE")]
    assert s1.state_type == "draft_pending_approval"
    assert json.loads(s1.data) == {"type": "draft_pending_approval", "reasons": []}
    assert out[("AE#2", "SEGMENT#STATE")].state_type == "live"
    s3 = out[("AE#3", "SEGMENT#STATE")]
    assert s3.state_type == "other" and json.loads(s3.data)["reasons"] == [{"en": "e"}]
    assert out[("AE#4", "SEGMENT#STATE")].state_type == "draft"


def test_attributes_are_decoded_repaired_and_pruned(spark):
    payload = {"M": {"size": {"S": "12"}, "bedrooms": {"S": "3"}, "age": {"M": {"long": {"N": "4"}}},
                     "street": {"S": "{Width=, Direction=North}"}, "extra": {"M": {"x": {"NULL": True}}}}}
    rows = [r("1", "SEGMENT#ATTRIBUTES", "2024-01-01T00:00:00Z", data=json.dumps(payload), category="villa")]
    a = run(spark, rows)[("AE#1", "SEGMENT#ATTRIBUTES")]
    assert json.loads(a.data) == {"size": 12, "bedrooms": "3", "age": 4, "street": {"width": 0, "direction": "north"}}
    assert a.category == "villa" and a.state_type is None


def test_price_keeps_nulls_and_fractions(spark):
    payload = {"struct": json.dumps({"amounts": {"sell": 801012.22}, "downpayment": None, "payment_methods": []}),
               "array": None}
    rows = [r("1", "SEGMENT#PRICE", "2024-01-01T00:00:00Z", data=json.dumps(payload), price_type="sale")]
    p = run(spark, rows)[("AE#1", "SEGMENT#PRICE")]
    assert json.loads(p.data) == {"amounts": {"sell": 801012.22}, "downpayment": None, "payment_methods": []}
    assert p.price_type == "sale"


def test_metadata_hashes_and_published_fallback(spark):
    rows = [r("1", "SEGMENT#METADATA", "2024-01-01T00:00:00Z", hashes={"media": b"\x01", "price": b"\x02"},
              first_published_at="2024-01-02T00:00:00Z", quality_score=0.5),
            r("2", "SEGMENT#METADATA", "2024-01-01T00:00:00Z", hashes={"media": b"\x01"})]
    out = run(spark, rows)
    m1 = out[("AE#1", "SEGMENT#METADATA")]
    assert dict(m1.hashes) == {"price": bytearray(b"\x02")} and m1.published_at == "2024-01-02T00:00:00Z"
    assert out[("AE#2", "SEGMENT#METADATA")].hashes is None
    assert "quality_score" not in m1.asDict()


def test_amenities_empty_list_stays_and_media_is_not_migrated(spark):
    rows = [r("1", "SEGMENT#AMENITIES", "2024-01-01T00:00:00Z", data='"[]"'),
            r("2", "SEGMENT#AMENITIES", "2024-01-01T00:00:00Z", data='{"L": [{"S": "gym"}, {"S": "gym"}]}'),
            r("1", "SEGMENT#MEDIA", "2024-01-01T00:00:00Z", data='{"images": []}')]
    out = run(spark, rows)
    assert out[("AE#1", "SEGMENT#AMENITIES")].data == "[]"
    assert json.loads(out[("AE#2", "SEGMENT#AMENITIES")].data) == ["gym", "gym"]
    assert ("AE#1", "SEGMENT#MEDIA") not in out


def test_rerun_gives_the_same_rows(spark):
    rows = [r("1", "SEGMENT#STATE", "2024-01-01T00:00:00Z", data='{"type": "live"}'),
            r("1", "SEGMENT#PRICE", None, None, data='{"type": "rent"}')]
    assert run(spark, rows).keys() == run(spark, rows).keys()


def test_state_type_paths_prefer_the_most_specific(spark):
    df = spark.createDataFrame([('{"type": {"S": "LIVE"}}',), ('{"M": {"type": {"S": "Draft"}}}',),
                                ('{"type": "archived"}',), ('{"S": "x"}',), ("not json",), (None,)], "d string")
    got = [x.t for x in df.select(raw_state_type(F.col("d")).alias("t")).collect()]
    assert got == ["live", "draft", "archived", "x", None, None]


def test_stage_rules(spark):
    df = spark.createDataFrame([("approved",), ("live_delete_failed",), ("takendown",), ("archived",),
                                ("other",), (None,), ("Live",)], "s string")
    got = [x.g for x in df.select(state_stage(F.col("s")).alias("g")).collect()]
    assert got == ["draft", "live", "takendown", "archived", "other", None, "Live"]


def test_references_rekeyed(spark):
    refs = spark.createDataFrame([("REFERENCE#R1", "CLIENT#7", "10", "7"), ("WEBID#W1", "WEBID#W1", None, None),
                                  ("REFERENCE#R2", None, None, "7")], "PK string, SK string, listing_id string, client_id string")
    got = sorted(tuple(x) for x in migrate_references(refs, "AE").collect())
    assert got == [("AE#REFERENCE#R1", "CLIENT#7", "AE#10", "7"), ("AE#REFERENCE#R2", "SK#NONE", None, "7")]


def test_five_encodings_migrate_the_same(spark):
    from tests.test_payload import encodings
    # Made-up payloads, each written in the five encodings for five listings.
    attrs = {"age": 7, "size": "120", "street": {"Width": 5, "Direction": "North"}, "extra": {"x": None}}
    price = {"type": "rent", "amounts": {"yearly": 1500.5}, "downpayment": None, "payment_methods": []}
    state = {"type": "LIVE", "reasons": []}
    rows = []
    for i, (a, p, s) in enumerate(zip(encodings(attrs), encodings(price), encodings(state))):
        rows += [r(str(i), "SEGMENT#ATTRIBUTES", "2024-01-01T00:00:00Z", data=a),
                 r(str(i), "SEGMENT#PRICE", "2024-01-01T00:00:00Z", data=p),
                 r(str(i), "SEGMENT#STATE", "2024-01-01T00:00:00Z", data=s)]
    out = run(spark, rows)
    for segment in ("SEGMENT#ATTRIBUTES", "SEGMENT#PRICE", "SEGMENT#STATE"):
        datas = [json.loads(out[(f"AE#{i}", segment)].data) for i in range(5)]
        assert all(d == datas[0] for d in datas), segment
    assert json.loads(out[("AE#0", "SEGMENT#ATTRIBUTES")].data) == {
        "age": 7, "size": 120, "street": {"width": 5, "direction": "north"}}
    assert out[("AE#3", "SEGMENT#STATE")].state_type == "live"
