import os

import pytest

from realign.llm import token_counts

# made up: odd blanks, a special string inside a text, and text without spaces
TEXTS = ["Hello, world's  best\tday", "", None, "a" * 5000, "x <|endoftext|>y <|endoftext|>", "é    z\n\n1234",
         "Hello, world's best day", "漢字かな交じり文😀", "line\r\nline"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library_and_are_encoded_once(spark, scratch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer
        own = Tokenizer.from_file(path)
        count = lambda t: len(own.encode(t, add_special_tokens=False))
    else:
        from sentencepiece import SentencePieceProcessor
        count = lambda t: len(SentencePieceProcessor(model_file=path).encode(t))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS + TEXTS[:1])], "doc_id long, text string, n_tokens int")
    cache = os.path.join(scratch, "cache")
    for _ in range(2):
        rows = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, cache).collect()}
        assert rows == {i: (len((t or "").encode()), count(t or "")) for i, t in enumerate(TEXTS + TEXTS[:1])}
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("digest").distinct().count() < len(TEXTS)
    assert token_counts.count_tokens(docs.limit(0), path, cache).count() == 0
