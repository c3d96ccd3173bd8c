"""Connected components of an edge table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realign.session import materialize


def _to_least_neighbour(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to the least node of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (both.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _to_least_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the least of them (``a > b`` in the input)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct())


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of an edge table ``(a, b)``: the least node it can reach.

    Alternates two rewirings until the edges are stars around the least node
    of each component, which takes about as many rounds as the logarithm of
    the longest path.  Each round is one aggregate with map-side combine and
    one join, whose hot keys adaptive execution can split, and its edges are
    written to the checkpoint folder.  Edges with a null end and loops are
    ignored; an empty table gives an empty result.
    """
    edges = materialize(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        edges = materialize(_to_least_smaller(_to_least_neighbour(edges)))
