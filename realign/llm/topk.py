"""Exact nearest vectors by inner product, skipping candidates that a table of pivots rules out.

For a query q, a row x and any pivot p, the triangle inequality gives
``|q - x| >= | |q - p| - |x - p| |``.  The largest of these bounds over all
pivots limits the inner product, ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``.  Rows
are evaluated in the order of that limit, until no remaining row can reach
the scores already found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realign.llm.frames import read_table
from realign.session import materialize

FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """The equally long lists of a column as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(column), -1)


def _far_apart(sample: np.ndarray, count: int) -> np.ndarray:
    """Pivots: each next one is the sample vector furthest from those already chosen."""
    chosen, away = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def search_block(queries: np.ndarray, query_ids: np.ndarray, near: np.ndarray, rows: np.ndarray,
                 row_ids: np.ndarray, row_near: np.ndarray, k: int, step: int = 512) -> Iterator[tuple[int, int, int]]:
    """``(query id, row id, score)`` of each query's ``k`` best rows of a block; ties go to smaller ids.

    ``near`` and ``row_near`` hold the distances to the pivots.
    """
    squares = (rows.astype(float) ** 2).sum(1)
    for q, own, d in zip(queries, query_ids, near):
        apart = np.zeros(len(rows))
        for p in range(row_near.shape[1]):
            np.maximum(apart, np.abs(row_near[:, p] - d[p]), out=apart)
        limit = ((q.astype(float) ** 2).sum() + squares - apart ** 2) / 2
        limit += 1e-9 * (squares + np.abs(limit)) + 1  # rounding never rules a row out
        limit[row_ids == own] = -np.inf
        order = np.argsort(-limit)
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(order), step):
            part = order[at:at + step]
            if limit[part[0]] == -np.inf or len(scores) == k and limit[part[0]] < scores[-1]:
                break
            part = part[limit[part] > -np.inf]
            ids = np.concatenate([ids, row_ids[part]])
            scores = np.concatenate([scores, rows[part] @ q])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        yield from zip([int(own)] * len(ids), ids.tolist(), scores.tolist())


def nearest(vectors: DataFrame, is_query: str, k: int = 5, pivots: int = 16, sample: int = 2000,
            query_block: int = 2048, row_block: int = 32768) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` rows of the largest inner product.

    ``vectors`` has ``vec_id`` and integer lists ``v``; ``is_query`` is a SQL
    condition on ``vec_id``.  Every row but the query itself is a candidate;
    only lists of one length are compared.  Rows without an id or list take
    no part, and rows that share an id count once, with the largest list.
    The pivots come from a bounded sample of ``sample`` rows and affect speed
    only.  Queries meet the table block by block, so no task holds more than
    two blocks, and each block of rows returns ``k`` rows a query.
    """
    known = (vectors.filter("vec_id is not null and v is not null")
             .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max("v").alias("v")).withColumn("size", F.size("v")))
    known = materialize(known)
    chosen: dict[int, np.ndarray] = {}
    for size, v in known.orderBy(F.xxhash64("vec_id")).limit(sample).select("size", "v").collect():
        chosen.setdefault(size, []).append(v)
    chosen = {size: _far_apart(np.array(v, float).reshape(len(v), -1), pivots) for size, v in chosen.items()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = b.column(2).to_numpy()
            for size in np.unique(sizes):
                part = b.filter(pa.array(sizes == size))
                v = _matrix(part.column(1), "float64") if size else np.zeros((part.num_rows, 0))
                near = [np.linalg.norm(v - p, axis=1) for p in chosen.get(int(size), ())]
                near = np.stack(near, 1) if near else np.zeros((len(v), 1))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(near), pa.list_(pa.float64()))],
                                                 [*part.schema.names, "near"])

    rows = materialize(known.mapInArrow(measure, "vec_id long, v array<long>, size int, near array<double>"))
    asked = rows.filter(is_query)
    n_rows, n_asked = rows.count(), asked.count()
    across, down = max(1, -(-n_asked // query_block)), max(1, -(-n_rows // row_block))

    def dealt(df: DataFrame, own: int, other: int, names: list[str]) -> DataFrame:
        """Each row in one of ``own`` blocks, copied to every block of the other side."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(names[0])
        return df.select("*", block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))).alias(names[1]))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and rows.num_rows:
            a, r = asked.combine_chunks().to_batches()[0], rows.combine_chunks().to_batches()[0]
            kinds = [(t.column("vec_id").to_numpy(), t.column("v"), t.column("near")) for t in (a, r)]
            (ids, v, near), (row_ids, row_v, row_near) = kinds
            found = list(search_block(_matrix(v, "int64"), ids, _matrix(near, "float64"), _matrix(row_v, "int64"),
                                      row_ids, _matrix(row_near, "float64"), k))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    blocks = ["size", "asked_block", "row_block"]
    found = (dealt(asked, across, down, blocks[1:]).groupBy(*blocks)
             .cogroup(dealt(rows, down, across, blocks[:0:-1]).groupBy(*blocks)).applyInArrow(search, FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest rows of every fiftieth vector of ``embeddings``, in steps of 1/256.

    A vector that is null or holds a null or a number that isn't finite takes no part.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != float("inf")))
    rows = read_table(spark, folder, "embeddings").filter(usable)
    return nearest(rows.select("vec_id", F.transform(x, lambda e: F.floor(256 * e)).alias("v")), "vec_id % 50 = 0")
