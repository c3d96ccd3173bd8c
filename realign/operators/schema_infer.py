"""Schema inference over every payload row: field paths, their JSON types and conflicts.

Each payload yields its distinct ``(path, types)`` pairs through the payload
UDF; the union over all rows is an ordinary aggregate, so no row is sampled
and the aggregation state per path stays bounded (at most six JSON types).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realign.functions.payload_udfs import payload_rule


def infer_payload_schema(rows: DataFrame, data: str = "data", segment: str = "segment") -> DataFrame:
    """One row per field path: sorted JSON types seen there and the rows holding it."""
    pt = rows.select(F.from_json(payload_rule("path_types", data, segment),
                                 "array<struct<p:string,t:array<string>>>").alias("pt"))
    paths = pt.select(F.explode("pt").alias("e")).select(F.col("e.p").alias("path"), F.col("e.t").alias("t"))
    return paths.groupBy("path").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("t")))).alias("types"),
        F.count(F.lit(1)).alias("rows"))


def type_conflicts(rows: DataFrame, samples: int = 3, data: str = "data", segment: str = "segment",
                   key: str = "listing_id") -> DataFrame:
    """Top-level fields with two or more non-null JSON types: rows and sample ids per type.

    Sample ids are the smallest distinct ids per ``(field, type)``; the
    top-k window is planned with a partial group limit before the shuffle.
    The payloads are decoded once: the distinct ``(field, type, id)`` triples
    with their row counts are written to the checkpoint folder and every
    branch reads them from there.
    """
    from realign.session import materialize
    tt = rows.select(key, F.explode(F.from_json(payload_rule("top_types", data, segment),
                                                "array<struct<f:string,t:string>>")).alias("e"))
    typed = tt.select(key, F.col("e.f").alias("field"), F.col("e.t").alias("type")) \
        .where(F.col("type") != "null")
    triples = materialize(typed.groupBy("field", "type", key).agg(F.count(F.lit(1)).alias("n")))
    counts = triples.groupBy("field", "type").agg(F.sum("n").alias("rows"))
    conflicted = counts.groupBy("field").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    w = Window.partitionBy("field", "type").orderBy(key)
    firsts = triples.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= samples)
    ids = firsts.groupBy("field", "type").agg(F.array_sort(F.collect_list(key)).alias("sample_ids"))
    return counts.join(conflicted.select("field"), "field", "left_semi") \
        .join(ids, ["field", "type"], "left").select("field", "type", F.col("rows").cast("bigint"), "sample_ids")
