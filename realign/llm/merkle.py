"""Merkle manifest of a table: one digest stands for all rows, and a short proof ties any row to it.

Rows are hashed into leaves.  Within each group, and then over the groups,
every run of consecutive nodes is hashed into its parent until one node is
left.  Each level is one pass of windows: lag and lead columns at fixed
offsets, masked by a node's slot and its run's length, hold the siblings, and
the row of a run's first child hashes the parent.

No task sees a whole group: places in the order come from a sort by ranges,
and windows and joins work on one run at a time.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realign.llm.frames import read_table
from realign.operators.broadcast import bounded_broadcast
from realign.session import materialize

# Most children of a node.
RUN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<left:string,right:string>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of some values, each with its length in bytes in front so that no two rows read alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """The leaves with their place in their group, from 0, and the group's size."""
    rows = materialize(leaves.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
                       .withColumn("_n", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_n", 33))
    group = Window.partitionBy("_group")
    parts = materialize(rows.groupBy("_group", "_part").agg(F.min("_n").alias("_first"), F.count("*").alias("_rows")).select(
        "_group", "_part", "_first", F.sum("_rows").over(group).alias("_size"),
        (F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows")).alias("_before")))
    return rows.join(bounded_broadcast(parts), ["_group", "_part"]).withColumn(
        "_at", F.col("_n") - F.col("_first") + F.col("_before")).drop("_n", "_part", "_first", "_before")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes of groups that have several, with the digests to the left and right of each in its run."""
    rows = nodes.filter("_size > 1").withColumn("_run", F.expr(f"_at div {RUN}"))
    run = Window.partitionBy("_group", "_run").orderBy("_at")
    slot, length = F.col("_at") % RUN, F.least(F.lit(RUN), F.col("_size") - F.col("_run") * RUN)
    left = [F.when(slot >= k, F.lag("_hash", k).over(run)).otherwise("") for k in range(RUN - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("_hash", k).over(run)).otherwise("") for k in range(1, RUN)]
    return rows.withColumn("_step", F.struct(F.concat(*left).alias("left"), F.concat(*right).alias("right")))


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: the first child of each run hashes the run."""
    return _with_siblings(nodes).filter(F.col("_at") % RUN == 0).select(
        "_group", F.col("_run").alias("_at"), F.ceil(F.col("_size") / RUN).alias("_size"),
        F.sha2(F.concat("_hash", "_step.right"), 256).alias("_hash"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the groups' trees, from the given nodes up to where every group has one node."""
    levels, most = [nodes], nodes.agg(F.max("_size")).first()[0] or 0
    while most > 1:
        levels.append(materialize(_parents(levels[-1])))
        most = -(-most // RUN)
    return levels


def _proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes of the first level with what ``tops`` says of their group, and their own steps before its ``_proof``."""
    said = [c for c in tops.columns if c not in ("_group", "_proof")]
    above = None
    for level in reversed(levels):
        own = [c for c in level.columns if c not in ("_group", "_at", "_size")]
        alone = level.filter("_size = 1").join(tops, "_group").select("_group", "_at", *own, *said, "_proof")
        if above is not None:
            up = above.select("_group", F.col("_at").alias("_run"), *said, F.col("_proof").alias("_rest"))
            joined = _with_siblings(level).join(up, ["_group", "_run"]).select(
                "_group", "_at", *own, *said, F.concat(F.array("_step"), "_rest").alias("_proof"))
            alone = joined.union(alone)
        above = alone
    return above


def manifest(rows: DataFrame, leaf_col: str, group_col: str, order_by: str) -> DataFrame:
    """The rows with the columns ``subroot``, ``root`` and ``proof`` added.

    Leaves are the hex digests in ``leaf_col``.  Those of a group are ordered
    by ``order_by``, groups by their name; nulls come first, form a group of
    their own, and ties are ordered by digest.  ``proof`` lists, from the leaf
    to the root, the digests to the left and to the right in each run, so that
    :func:`fold` gives the root.  Repeated rows are leaves of their own, and an
    empty table has no root and no rows.  Columns that begin with ``_`` are
    reserved.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = materialize(rows.withColumn("_group", group).withColumn("_hash", F.col(leaf_col)))
    levels = _levels(_placed(leaves, [order_by, "_hash"]))
    subroots = levels[-1].filter("_size = 1")
    for level in levels[:-1]:
        subroots = subroots.unionByName(level.filter("_size = 1").select(subroots.columns))
    groups = subroots.select(F.lit("").alias("_group"), F.col("_group").alias("_name"), "_hash")
    over = _levels(_placed(materialize(groups), ["_name"]))
    root = over[-1].select("_group", F.col("_hash").alias("root"), F.array().cast(f"array<{STEP}>").alias("_proof"))
    tops = materialize(_proven(over, root).select(F.col("_name").alias("_group"), F.col("_hash").alias("subroot"), "root", "_proof"))
    return _proven(levels, tops).select(*rows.columns, "subroot", "root", F.col("_proof").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of ``documents``, a group a language, and a trial of its proofs.

    For a third of the documents the proof is tried on a copy whose text has
    its capitals A to Z lower-cased; only texts without any then still lead to
    the root.
    """
    docs = read_table(spark, folder, "documents")
    values = {c: F.col(c) for c in FIELDS}
    changed = values | {"text": F.translate("text", string.ascii_uppercase, string.ascii_lowercase)}
    tried = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_hash(*changed.values()))
    leaves = docs.select("doc_id", "lang", leaf_hash(*values.values()).alias("leaf"), tried.alias("tried"))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return manifest(leaves, "leaf", "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.coalesce("tried", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
