import os
import random

import pytest

from realign.llm import pieces

TOKENS = ["a", "b", "e", "t", "in", "the", " ", "   ", "\n", "é", "漢", "😀", "aaaa", "====", "0", "▁", "ing"]


def some_text(pick, most):
    return "".join(pick.choice(TOKENS) for _ in range(pick.randint(0, most)))


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=pieces.default_model())


@pytest.mark.parametrize("chunk", [pieces.CHUNK, 40])
def test_ids_equal_the_library(spark, library, chunk):
    pick = random.Random(5)
    texts = [None, "", " ", "word " * 60, "漢" * 150, *(some_text(pick, 90) for _ in range(150))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0)], "doc_id long, text string, n int")
    rows = pieces.encode_texts(docs, pieces.default_model(), chunk).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert r.ids == library.encode(texts[r.doc_id] or ""), texts[r.doc_id]
        assert r.exact == (library.decode(r.ids) == (texts[r.doc_id] or ""))
    assert pieces.encode_texts(docs.limit(0), pieces.default_model(), chunk).count() == 0


def test_unigram_models_take_the_heaviest_path(library):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(pieces.default_model(), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1
    for n, p in enumerate(model.pieces):
        if p.type == 1:
            p.score = -5 - n ** 0.5 / 20
    from sentencepiece import SentencePieceProcessor
    own, lattice = SentencePieceProcessor(model_proto=model.SerializeToString()), pieces.Lattice(model.SerializeToString())
    texts = ["in the beginning", "eating there", "  the  thing"]
    assert [i.tolist() for i in lattice.encode([lattice.normalize(t) for t in texts])] == [own.encode(t) for t in texts]


def test_long_texts_that_normalise_to_nothing_keep_their_rows(spark, library, scratch):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(pieces.default_model(), "rb") as f:
        model.ParseFromString(f.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    with open(scratch + "/own.model", "wb") as f:
        f.write(model.SerializeToString())
    docs = spark.createDataFrame([(1, " " * 100), (2, "the thing " * 10)], "doc_id long, text string")
    rows = {r.doc_id: r for r in pieces.encode_texts(docs, scratch + "/own.model", 40).collect()}
    assert set(rows) == {1, 2} and rows[1].ids == [] and not rows[1].exact and rows[2].ids
