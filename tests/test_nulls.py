"""Null handling over whole tables and optional field reads (rows made up for the test)."""

from pyspark.sql import functions as F

from realign.operators.nulls import (
    column_presence, columns_of_first_row, drop_null_columns, drop_null_struct_fields, empty_to_null,
    strip_map_keys,
)
from realign.plans.documents import optional_field


def frame(spark):
    return spark.createDataFrame(
        [("1", None, "x", ("a", None)), ("2", None, None, ("b", None)), ("0", None, None, None)],
        "PK string, gone string, kept string, s struct<ar:string,en:string>")


def test_drop_null_columns_keeps_required(spark):
    df = frame(spark)
    assert drop_null_columns(df).columns == ["PK", "kept", "s"]
    assert drop_null_columns(df, required=("gone",)).columns == ["PK", "gone", "kept", "s"]


def test_drop_null_struct_fields_and_whole_struct(spark):
    out = drop_null_struct_fields(frame(spark), "s")
    assert out.schema["s"].dataType.simpleString() == "struct<ar:string>"
    only_nulls = spark.createDataFrame([("1", (None, None))], "PK string, s struct<ar:string,en:string>")
    assert drop_null_struct_fields(only_nulls, "s").columns == ["PK"]


def test_columns_of_first_row_follow_key_order(spark):
    out = columns_of_first_row(frame(spark), order_by=("PK",), required=("PK",))
    assert out.columns == ["PK"]
    assert out.count() == 3


def test_column_presence_counts_values(spark):
    got = {r.column: (r.non_null, r.present) for r in column_presence(frame(spark)).collect()}
    assert got == {"PK": (3, True), "gone": (0, False), "kept": (1, True), "s": (2, True)}


def test_map_helpers(spark):
    df = spark.createDataFrame([({"media": b"1", "price": b"2"},), ({"media": b"1"},), ({},), (None,)],
                               "h map<string,binary>")
    got = [r.h for r in df.select(empty_to_null(strip_map_keys(F.col("h"), ["media"])).alias("h")).collect()]
    assert [None if g is None else dict(g) for g in got] == [{"price": bytearray(b"2")}, None, None, None]


def test_optional_field_prefers_the_column_and_types_missing_fields(spark):
    df = spark.createDataFrame([("col", '{"type": "payload", "n": "7"}'), (None, '{"type": "payload"}')],
                               "type string, data string")
    v = F.try_parse_json("data")
    out = df.select(optional_field(df, "type", v).alias("type"), optional_field(df, "n", v, "int").alias("n"),
                    optional_field(df, "absent", v, "bigint").alias("absent")).collect()
    assert [tuple(r) for r in out] == [("col", 7, None), ("payload", None, None)]
    assert df.select(optional_field(df, "absent", v, "bigint").alias("a")).schema["a"].dataType.simpleString() == "bigint"
