"""Held-out accuracy and odd rows of the language and toxicity classifiers."""

import numpy as np
from pyspark.sql import functions as F

from realign.llm import langid, toxicity
from realign.llm.frames import read_table

ODD = [(1, None, "en", "x"), (2, "", "en", "x"), (3, "12 % ½ ² 😀", None, "x"), (None, "the", None, "x"), (4, "x " * 50000, "en", "x")]
SCHEMA = "doc_id long, text string, lang string, words string"


def test_languages_of_held_out_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = langid.document_languages(spark, sf001).filter("held_out").join(docs.filter("lang is not null"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    model = langid.train(spark.createDataFrame([(9, "the thing", "en", ""), (8, "das Ding", "de", "")], SCHEMA))
    rows = langid.classify(docs, model).collect()
    assert [r.lang_pred == "und" for r in rows] == [True, True, True, False, False]
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in langid.classify(docs, langid.train(docs.limit(0))).collect()} == {"und"}
    assert langid.classify(docs.limit(0), model).count() == 0


def test_toxicity_of_held_out_texts(spark, sf001):
    found = toxicity.document_toxicity(spark, sf001).filter("held_out").join(read_table(spark, sf001, "labels"), "doc_id").toPandas()
    bad, good = found[found.toxic == 1].score.to_numpy(), found[found.toxic == 0].score.to_numpy()
    assert (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2 > 0.8
    assert (found[found.toxic == 0].predicted == 0).mean() > 0.97


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    nothing = toxicity.train(docs, spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int"))
    assert [r.predicted for r in toxicity.score_texts(docs, nothing).collect()] == [0] * len(ODD)
    assert toxicity.score_texts(docs.limit(0), nothing).count() == 0


def test_segments_are_all_maximal():
    pick = np.random.default_rng(3)
    for _ in range(200):
        size = int(pick.integers(1, 14))
        scores = pick.choice([-2.0, -1.0, 1.0, 2.0, 3.0], size).tolist()

        def divide(a, z):
            """The maximal segments between two places: the best one, then those on either side of it."""
            options = [(sum(scores[i:j]), -(j - i), -i) for i in range(a, z) for j in range(i + 1, z + 1)]
            best = max(options, default=(0, 0, 0))
            if best[0] <= 0:
                return []
            start, end = -best[2], -best[2] - best[1]
            return divide(a, start) + [(start, end - 1, best[0])] + divide(end, z)

        got = toxicity.segments(scores, list(range(size)), 0.5)
        assert [s for *_, s in got] == [s for *_, s in divide(0, size)]
