"""Per-value payload rules: encodings, pruning, repairs and coercion."""

import json

from hypothesis import strategies as st
from pyspark.sql import functions as F
from realign.functions.payload_udfs import RULES, payload_rule

PLAIN = {"type": "live", "reasons": [{"ar": "x", "en": "y"}], "size": 12}


def encodings(value):
    """The five encodings of one object payload, as JSON text."""
    def tag(v):
        if v is None:
            return {"NULL": True}
        if isinstance(v, bool):
            return {"BOOL": v}
        if isinstance(v, (int, float)):
            return {"N": str(v)}
        if isinstance(v, str):
            return {"S": v}
        if isinstance(v, list):
            return {"L": [tag(x) for x in v]}
        return {"M": {k: tag(x) for k, x in v.items()}}

    def wrap(v):
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, int):
            return {"long": v}
        if isinstance(v, float):
            return {"double": v}
        if isinstance(v, list):
            return [wrap(x) for x in v]
        return {k: wrap(x) for k, x in v.items()}

    return [
        json.dumps(value),
        json.dumps(json.dumps(value)),
        json.dumps({"struct": value, "array": None}),
        json.dumps(tag(value)),
        json.dumps(wrap(value)),
    ]


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-5, 5) | st.text(max_size=3),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(st.text(max_size=2), children, max_size=3),
    max_leaves=12)


def test_numbers_keep_their_text_and_no_payload_stops_a_job(spark):
    from pyspark.sql import functions as F

    from realign.functions.payload_udfs import payload_rule
    long = "7" * 5000
    cases = {  # made-up payloads: source text, kept text, document text
        '{"amounts":{"sale":1500.50}}': ('{"amounts":{"sale":1500.50}}', '{"amounts":{"sale":"1500.50"}}'),
        '{"amounts":{"sale":12345678901234567.89}}': ('{"amounts":{"sale":12345678901234567.89}}', '{"amounts":{"sale":"12345678901234567.89"}}'),
        '{"amounts":{"sale":{"N":"12000.0"}},"b":1.5E3}': ('{"amounts":{"sale":12000.0},"b":1.5E3}', '{"amounts":{"sale":"12000.0"},"b":1.5E3}'),
        '{"a":1e9999,"b":1}': ('{"a":1e9999,"b":1}', '{"a":null,"b":1}'),
        f'{{"a":{long}}}': (f'{{"a":{long}}}', '{"a":null}'),
        '{"a":"\\ud83d"}': ('{"a":"\\ud83d"}', '{"a":"\\ud83d"}'),
    }
    rows = spark.createDataFrame([(text,) for text in cases], "data string").select(
        "data", payload_rule("decode", "data", F.lit("SEGMENT#PRICE")).alias("kept"),
        payload_rule("document_price", "data", F.lit("SEGMENT#PRICE")).alias("document")).collect()
    assert {r.data: (r.kept, r.document) for r in rows} == cases


def test_payloads_that_no_rule_can_read_stop_nothing(spark):
    # made-up payloads: too deep, an exponent of twenty digits, and text between private-use characters
    rows = [("1", "[" * 5000 + "]" * 5000), ("2", '{"a":' * 1500 + "1" + "}" * 1500),
            ("3", '{"amounts":{"sale":1e99999999999999999999},"type":"sale"}'), ("4", '{"amounts":{"sale":2.50},"note":"\ue000x\ue000"}')]
    df = spark.createDataFrame(rows, "id string, data string")
    got = {r.id: r for r in df.select("id", *(payload_rule(rule, "data", F.lit("SEGMENT#PRICE")).alias(rule)
                                              for rule in ("decode", "document_price", "migrate", "prune_deep", "expand_embedded"))).collect()}
    assert [got[i][rule] for i in "12" for rule in ("decode", "document_price", "migrate", "prune_deep")] == [None] * 8
    assert got["3"].decode == rows[2][1] and got["4"].decode == rows[3][1]
    assert got["4"].document_price == '{"amounts":{"sale":"2.50"},"note":"\ue000x\ue000"}'


def test_a_worker_holds_few_of_many_long_payloads(spark, monkeypatch):
    def memory(_segment, _text):
        with open("/proc/self/statm") as f:
            return str(int(f.read().split()[1]) * 4096)

    monkeypatch.setitem(RULES, "memory", memory)
    n, size = 6000, 64 << 10
    rows = spark.range(0, n, 1, 1).select(F.concat(F.repeat(F.lit("x"), size), F.col("id").cast("string")).alias("data"))
    held = rows.select(payload_rule("memory", "data", by_row=True).cast("long").alias("b")).agg(F.max("b")).first()[0]
    assert held < n * size
