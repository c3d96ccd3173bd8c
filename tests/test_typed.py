"""Typed payload fields give every payload back, and hold one type each."""

import json
import os

from pyspark.sql import functions as F

from realign import jobs
from realign.plans import typed

# made-up payloads with a type conflict at every kind of field
PAYLOADS = {
    "a": {"size": 1, "street": {"width": 12, "way/~": "North"}, "x": {"y": 1}, "tags": [1, {"z": None}], "Size": "big", "e": {}},
    "b": {"size": 2.75, "street": {"width": "12"}, "x": "text", "on": True, "long": 12345678901234567890123456789012345678901},
    "c": {"size": 3, "e": {"f": 0}, "x": {"y": 2}, "on": False, "n": None},
}


def rebuilt(rows):
    """Payloads put together from their fields."""
    out = {}
    for key, path, _, value in rows:
        *above, last = [p.replace("~1", "/").replace("~0", "~") for p in path.split("/")[1:]]
        at = out.setdefault(key, {})
        for name in above:
            at = at.setdefault(name, {})
        at[last] = json.loads(value)
    return out


def test_fields_are_typed_over_all_payloads(spark, scratch):
    rows = [(k, json.dumps(v)) for k, v in PAYLOADS.items()] + [("d", None), ("f", "[1]"), ("g", "no json")]
    fields = typed.payload_fields(spark.createDataFrame(rows, "id string, data string"), "id")
    schema = typed.field_schema(fields)
    found = {r.path: (r.type, r.column_type) for r in schema.collect()}
    assert found == {"/size": ("number", "decimal(38,2)"), "/street/width": ("mixed", "string"), "/street/way~1~0": ("string", "string"),
                     "/x": ("mixed", "string"), "/tags": ("array", "string"), "/Size": ("string", "string"), "/on": ("boolean", "boolean"),
                     "/long": ("number", "string"), "/e": ("object", "string"), "/e/f": ("number", "bigint"), "/n": ("mixed", "string")}
    assert rebuilt(tuple(r) for r in typed.typed_fields(fields, schema).collect()) == PAYLOADS
    typed.write_typed(fields, schema, "id", scratch + "/out")
    table = spark.read.parquet(scratch + "/out/payloads")
    read = table.select("id", *(typed.read_field(spark, scratch + "/out", p).alias(n) for p, n in (("/size", "size"), ("/Size", "big"), ("/on", "on"))))
    assert {r.id: (float(r["size"]), r.big, r.on) for r in read.collect()} == {"a": (1, "big", None), "b": (2.75, None, True), "c": (3, None, False)}


def test_all_attribute_payloads_come_back(spark, data_dir):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        rows = jobs.typed_attributes(spark, folder).collect()
        want = {r.catalog_id: json.loads(r.data) for r in jobs.migrate_attributes(spark, folder).where(F.col("data").startswith("{")).collect()}
        assert rebuilt(map(tuple, rows)) == want
        assert len({(r.path, r.type) for r in rows}) == len({r.path for r in rows})
