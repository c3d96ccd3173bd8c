"""Toxic passages by maximum-scoring segments over word log-odds.

Words get the log-odds of occurring in toxic against other texts, smoothed by
a Dirichlet prior in proportion to their overall frequency.  Words whose
log-odds aren't significant, and so nearly all words, cost a little, so that
a text's total falls from word to word.  A linear scan finds every segment
whose total can't be raised by growing or shrinking it.

Such maxima follow an extreme-value law (Karlin and Altschul): a text of n
words is expected to hold ``K n exp(-L s)`` segments of score s or more by
chance.  That number decides which passages are significant.  Its negative
logarithms, summed over a text's segments, are the evidence against the text,
and a logistic curve that is steeper up to the significance level than above
it turns them into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.llm.frames import held_out, read_table

WORD = re.compile(r"[^\W_]+")
SCORES = ("doc_id long, score double, predicted int, expected double, "
          "passages array<struct<start:int,end:int,score:double,expected:double>>")


@dataclass
class Model:
    """Word scores, the law of chance maxima, and the logistic curve over the evidence."""

    weights: dict[str, float]
    cost: float = 0.05
    decay: float = 1.0
    chance: float = 1.0
    most_expected: float = 0.05
    curve: tuple[float, float, float] = (-3.0, 1.0, 0.0)


def segments(scores: list[float], places: list[int], cost: float) -> list[tuple[int, int, float]]:
    """All maximal segments ``(first, last, total)``, where words at ``places`` add ``scores`` and others cost.

    Ruzzo and Tompa's scan.  Segments begin and end with a scored word, so
    only those are visited.
    """
    total, kept = 0.0, []  # first, last, sum before, sum after, index of the nearest kept one with a smaller sum before
    before = -1
    for place, score in zip(places, scores):
        total -= cost * (place - before - 1)
        new = (place, place, total, total + score)
        total, before = total + score, place
        if score <= 0:
            continue
        while True:
            near = len(kept) - 1
            while near >= 0 and kept[near][2] >= new[2]:
                near = kept[near][4]
            if near < 0 or kept[near][3] >= new[3]:
                kept.append((*new, near))
                break
            new = (kept[near][0], new[1], kept[near][2], new[3])
            del kept[near:]
    return [(first, last, after - start) for first, last, start, after, _ in kept]


def _found(text: str, model: Model) -> tuple[int, list[tuple[int, int, float]]]:
    """A text's number of words and its segments."""
    words = WORD.findall(text.lower())
    get = model.weights.get
    scored = [(i, s) for i, s in enumerate(map(get, words)) if s is not None]
    return len(words), segments([s for _, s in scored], [i for i, _ in scored], model.cost) if scored else []


def _expected(model: Model, words: int, score: float) -> float:
    """Segments of at least this score expected by chance in a text of so many words."""
    return model.chance * max(1, words) * float(np.exp(-model.decay * score))


def _evidence(model: Model, words: int, found: list[tuple[int, int, float]]) -> float:
    """How unlikely a text's segments are by chance, taken together."""
    return sum(max(0.0, -float(np.log(_expected(model, words, s)))) for *_, s in found)


def _bend(evidence: np.ndarray, most_expected: float) -> np.ndarray:
    """Columns for a curve with one slope below the significance level and another above it."""
    level = -np.log(most_expected)
    return np.stack([np.ones_like(evidence), np.minimum(evidence, level), np.maximum(evidence - level, 0)], 1)


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, vocabulary: int = 100_000,
          prior: float = 0.1, least_z: float = 4.0) -> Model:
    """Fit word scores and calibration on at most ``sample`` labelled documents, those with the smallest hashed ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values are passed
    over.  A word counts once for each text that has it.  At most
    ``vocabulary`` words keep a score, the most significant ones.  Without
    texts of both kinds, no word has a score.
    """
    chosen = (labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id").select("toxic", "text")  # bounded by `sample`

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for b in batches:
            for toxic, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                seen[toxic].update(set(WORD.findall(text.lower())))
        for toxic, words in enumerate(seen):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(words), pa.string()), pa.array([toxic] * len(words), pa.int32()),
                 pa.array(list(words.values()), pa.int64())], ["word", "toxic", "n"])

    words = texts.mapInArrow(count, "word string, toxic int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
    bad_all, good_all = words.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    if not bad_all or not good_all:
        return Model({})

    share = prior * (F.col("bad") + F.col("good"))
    mass = prior * (bad_all + good_all)
    bad, good = F.col("bad") + share, F.col("good") + share
    odds = F.log(bad / (bad_all + mass - bad)) - F.log(good / (good_all + mass - good))
    kept = (words.select("word", odds.alias("odds"), (odds / F.sqrt(1 / bad + 1 / good)).alias("z"), "good")
            .filter(F.abs("z") >= least_z).orderBy(F.desc(F.abs("z")), "word").limit(vocabulary).collect())
    model = Model({r.word: r.odds for r in kept})

    # the decay solves: mean over harmless words of exp(decay * score) = 1
    odds, often = np.array([r.odds for r in kept]), np.array([r.good + prior for r in kept], float)
    rest = max(1.0, good_all - often.sum())
    low, high = 1e-3, 50.0
    for _ in range(60):
        decay = (low + high) / 2
        with np.errstate(over="ignore"):
            above = (often * np.exp(decay * odds)).sum() + rest * np.exp(-decay * model.cost) > often.sum() + rest
        low, high = (low, decay) if above else (decay, high)
    model.decay = low

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [_found(t, model) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([[s for *_, s in f] for _, f in found],
                                                                                  pa.list_(pa.float64()))], ["toxic", "words", "found"])

    seen = texts.mapInArrow(best, "toxic int, words long, found array<double>").collect()
    harmless = [r for r in seen if not r.toxic]
    model.chance = len(harmless) / sum(max(1, r.words) * float(np.exp(-model.decay * max(r.found, default=0.0))) for r in harmless)
    columns = _bend(np.array([_evidence(model, r.words, [(0, 0, s) for s in r.found]) for r in seen]), model.most_expected)
    toxic, fit = np.array([r.toxic for r in seen], float), np.zeros(3)
    for _ in range(50):  # Newton steps; the small penalty keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(columns @ fit, -30, 30)))
        bend = (columns * (p * (1 - p))[:, None]).T @ columns + 1e-2 * np.eye(3)
        fit += np.linalg.solve(bend, columns.T @ (toxic - p) - 1e-2 * fit)
    model.curve = tuple(map(float, fit))
    return model


def score_texts(docs: DataFrame, model: Model,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``SCORES`` for every row of ``docs``.

    ``score`` runs from 0 to 1 and ``expected`` is how many segments as good
    as the text's best one chance would give it.  ``passages`` lists the
    segments of which chance gives at most ``model.most_expected``, with their
    places in code points.  Null and empty texts score like a text of one
    harmless word.  Repeated rows stay repeated.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32()), ("expected", pa.float64()),
                        ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                         ("score", pa.float64()), ("expected", pa.float64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                words, found = _found(text, model)
                chance = _expected(model, words, max((s for *_, s in found), default=0.0))
                curve = _bend(np.array([_evidence(model, words, found)]), model.most_expected) @ np.array(model.curve)
                score = float(1 / (1 + np.exp(-np.clip(curve[0], -30, 30))))
                real = [(a, z, s, e) for a, z, s in found if (e := _expected(model, words, s)) <= model.most_expected]
                if real:
                    places = [m.span() for m in WORD.finditer(text.lower())]
                    real = [{"start": places[a][0], "end": places[z][1], "score": s, "expected": e} for a, z, s, e in real]
                out.append((doc, score, int(score >= 0.5), chance, real))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, SCORES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every text of ``documents``, learnt from labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    scores = score_texts(docs, train(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "expected", "passages")
