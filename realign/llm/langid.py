"""Language of texts by a string kernel with Nyström landmarks and ridge regression.

The blended-spectrum presence kernel of two texts counts the letter n-grams
(of one to four letters) that occur in both, divided by the geometric mean of
how many occur in each.  Landmark texts stand for the training set, and one
ridge regression a language separates it from the others.  A text's kernel
values times the regression's weights is a product of three matrices, so the
last two are multiplied once, and a batch of texts is scored by one product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realign.llm.frames import held_out, read_table

LONGEST = 4
# n-grams are told apart by a hash of so many bits
BITS = 16
UNKNOWN = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")
BLOCK = 1 << 20


def grams(text: str | None) -> np.ndarray:
    """Hashes of the distinct n-grams of a text's letters, words set apart by a blank; empty without letters."""
    letters = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):  # fractions and the like also count as parts of words
        return np.empty(0, np.int64)
    present = np.zeros(1 << BITS, bool)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), "<u4")
    for at in range(0, len(codes), BLOCK):
        part = codes[at:at + BLOCK + LONGEST - 1]
        mixed = np.zeros(len(part), np.uint32)
        for n in range(LONGEST):
            mixed = (mixed[:len(part) - n] + part[n:] + np.uint32(n + 1)) * np.uint32(2654435761)
            mixed ^= mixed >> np.uint32(15)
            present[mixed >> np.uint32(32 - BITS)] = True
    return np.flatnonzero(present)


def _presence(texts: list[np.ndarray]) -> np.ndarray:
    """A row a text, of unit length, with equal entries at its n-grams."""
    rows = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, g in zip(rows, texts):
        row[g] = 1 / np.sqrt(max(1, len(g)))
    return rows


def train(docs: DataFrame, each: int = 500, landmarks: int = 128, ridge: float = 1e-3,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` and the weights of each n-gram for each of them.

    Learns from at most ``each`` texts a language, those with the smallest
    hashed ids, which is what bounds the fit; rows without a language or
    letters are passed over.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        "lang is not null and id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= each).select("id").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [grams(t.as_py()).astype("<i4").tobytes() for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.binary())], ["lang", "grams"])

    # at most `each` ids a language, so the broadcast is bounded
    sample = (rows.join(F.broadcast(chosen), "id").select("lang", "text")
              .mapInArrow(run, "lang string, grams binary").filter(F.octet_length("grams") > 0).collect())
    sample.sort(key=lambda r: (r.lang, bytes(r.grams)))
    langs = sorted({r.lang for r in sample})
    if not langs:
        return [], np.zeros((1 << BITS, 0), np.float32)
    x = [np.frombuffer(r.grams, "<i4") for r in sample]
    marks = _presence([x[i] for i in np.unique(np.linspace(0, len(x) - 1, landmarks).astype(int))])
    known = np.array([[1.0 if r.lang == lang else -1.0 for lang in langs] for r in sample])
    to_marks = np.concatenate([_presence(x[at:at + 128]) @ marks.T for at in range(0, len(x), 128)]).astype(float)
    among = (marks @ marks.T).astype(float)
    system = to_marks.T @ to_marks + ridge * len(x) * (among + 1e-6 * np.eye(len(among)))
    return langs, (marks.T @ np.linalg.solve(system, to_marks.T @ known)).astype(np.float32)


def classify(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id",
             text_col: str = "text", sharpness: float = 4.0) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row: the likeliest language and its share of the total likelihood.

    A text that is null or has no letter gets ``und`` and score 0, as does
    every text if the model knows no language.  Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    langs, shared = model[0], spark.sparkContext.broadcast(model[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for b in batches:
            names, scores = [], []
            for at in range(0, b.num_rows, 128):
                found = [grams(t.as_py()) for t in b.column(1)[at:at + 128]]
                if not langs:
                    names += [UNKNOWN] * len(found)
                    scores += [0.0] * len(found)
                    continue
                value = np.exp(sharpness * (_presence(found) @ weights).astype(float))
                value /= value.sum(1, keepdims=True)
                for g, row in zip(found, value):
                    best = int(row.argmax())
                    names.append(langs[best] if len(g) else UNKNOWN)
                    scores.append(float(row[best]) if len(g) else 0.0)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of ``documents``, learnt from those not held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return classify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
