"""Payloads as typed columns, through one schema inferred over all of them.

Every payload is taken apart into its fields, named by JSON Pointers.  A field
whose values all have one JSON type has that type, else it is ``mixed``; only
fields that always hold objects are split into their members.  So no value is
dropped or forced into another type, whatever single payloads look like.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.functions.payload_udfs import payload_rule
from realign.operators.broadcast import bounded_broadcast
from realign.session import materialize
from realign.sources.sinks import write_table

_FIELDS = "array<struct<path:string,type:string,value:string>>"
_PLAIN = r"^-?([0-9]+)(?:\.([0-9]+))?$"


def payload_fields(payloads: DataFrame, key: str, data: str = "data") -> DataFrame:
    """``(key, path, type, value)`` of every field of every payload that is a JSON object, objects and their members alike."""
    fields = F.from_json(payload_rule("fields", data), _FIELDS)
    return materialize(payloads.select(key, F.explode(fields).alias("f")).select(key, "f.*"))


def field_schema(fields: DataFrame) -> DataFrame:
    """``(path, type, column_type)`` of every field that is a column of its own, from all payloads' fields.

    Numbers become whole numbers or decimals if all of them fit without loss,
    else text; arrays and mixed fields are kept as JSON text.
    """
    digits, places = (F.length(F.regexp_extract("value", _PLAIN, n)) for n in (1, 2))
    seen = materialize(fields.groupBy("path").agg(
        F.array_sort(F.collect_set(F.when(F.col("type") != "null", F.col("type")))).alias("types"),
        F.bool_and(F.col("value").rlike(_PLAIN)).alias("plain"), F.max(digits).alias("digits"), F.max(places).alias("places"),
        F.bool_or(F.col("value") == "{}").alias("empty")))
    kind = F.when(F.size("types") == 1, F.col("types")[0]).otherwise("mixed")
    typed = seen.withColumn("type", kind)
    # members of a field that isn't always an object belong to its value
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(2), F.greatest(F.size(parts) - 1, F.lit(2))), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    whole = typed.where("type <> 'object'").select(F.col("path").alias("above"))
    inner = typed.select("path", F.explode(above).alias("above")).where("above <> path").join(whole, "above", "left_semi")
    fits = F.col("plain") & (F.col("digits") + F.col("places") <= 38)
    column = (F.when(F.col("type") == "boolean", "boolean").when((F.col("type") != "number") | ~fits, "string")
              .when((F.col("places") == 0) & (F.col("digits") <= 18), "bigint")
              .otherwise(F.concat(F.lit("decimal(38,"), F.col("places"), F.lit(")"))))
    return typed.join(inner.select("path").distinct(), "path", "left_anti").where("type <> 'object' or empty").select(
        "path", "type", column.alias("column_type"))


def typed_fields(fields: DataFrame, schema: DataFrame) -> DataFrame:
    """The fields of every payload that have a column, with the type that the schema gives them.

    The rows of a payload together hold all of it: an object without members
    is a row of its own.
    """
    own = fields.drop("type").join(bounded_broadcast(schema.select("path", "type")), "path")
    return own.where("type <> 'object' or value = '{}'").select(*[c for c in fields.columns if c not in ("path", "type", "value")], "path", "type", "value")


def write_typed(fields: DataFrame, schema: DataFrame, key: str, out: str) -> None:
    """Write the payloads to ``out/payloads``, a typed column a field, and the schema with the columns' names to ``out/schema``.

    Columns are numbered, as fields may differ in case only.  A table's columns
    are planned on the driver, which therefore reads the schema, but no payload.
    """
    columns = [(r.path, r.type, r.column_type, f"field_{n}") for n, r in enumerate(schema.orderBy("path").collect())]
    spark = fields.sparkSession
    write_table(spark.createDataFrame(columns, "path string, type string, column_type string, column_name string"), os.path.join(out, "schema"))

    def value(path: str, kind: str, dtype: str) -> Column:
        text = F.col("_fields")[path]
        if kind == "string":
            text = F.try_variant_get(F.try_parse_json(text), "$", "string")
        return text.cast(dtype)

    each = typed_fields(fields, schema).groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("path", "value"))).alias("_fields"))
    write_table(each.select(key, *(value(path, kind, dtype).alias(name) for path, kind, dtype, name in columns)), os.path.join(out, "payloads"))


def read_field(spark: SparkSession, out: str, path: str) -> Column:
    """The column of a field in the table that :func:`write_typed` wrote, by its JSON Pointer."""
    found = spark.read.parquet(os.path.join(out, "schema")).where(F.col("path") == path).first()
    if found is None:
        raise KeyError(path)
    return F.col(found.column_name)
