"""Alignment of two tokenizers against a plain comparison of every pair of tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from realign.llm import alignment


def test_shared_cuts_are_the_common_ends():
    pick = np.random.default_rng(1)
    for _ in range(300):
        size = int(pick.integers(1, 60))
        one, two = (sorted({*pick.integers(1, size + 1, int(pick.integers(0, size + 1))).tolist(), size}) for _ in range(2))
        a, b = alignment.shared_cuts(np.array(one), np.array(two))
        assert [one[i - 1] for i in a] == [two[i - 1] for i in b] == sorted(set(one) & set(two))


def expected(texts):
    """Every column from whole encodings and all pairs of tokens whose bytes overlap."""
    folder = os.environ["TOKENIZER_DIR"]
    first, second = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    first.encode_special_tokens = True
    letters = alignment.byte_letters()
    spans = []
    for text in texts:
        plain, both = f" {text}".encode(), []
        for ids, spell in ((first.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in first.id_to_token(i))),
                           (second.encode(text or ""), lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                            else second.id_to_piece(i).replace("▁", " ").encode())):
            at, own = 0, []
            for i in ids:
                own.append((i, at, at + len(spell(i))))
                at = own[-1][2]
            both.append(own if text and b"".join(map(spell, ids)) == plain else None)
        spans.append(both if None not in both else ([], []))
    linked = [[(a, b) for a, s, e in one for b, t, f in two if s < f and t < e] for one, two in spans]
    counts = Counter(p for own in linked for p in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for (one, two), own in zip(spans, linked):
        groups, start = [], 0
        for end in sorted({e for *_, e in one} & {e for *_, e in two}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (one, two)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield (len(one), len(two), len(groups), len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own), digest)


def test_documents_equal_a_comparison_of_all_tokens(spark, scratch):
    pick = random.Random(8)
    parts = ["the", "theatre", "  ", "\n", "Straße", "naïve", "😀", "don't", "12345", "<|endoftext|>", "</s>", "▁", "under_score", "ation", "　", "é", "."]
    texts = [None, "", " ", "▁", "a", "<s>"] + [pick.choice(["", " "]).join(pick.choice(parts[:11] + parts[12:] if n % 9 else parts)
                                                                          for _ in range(pick.randrange(1, 40))) for n in range(150)]
    texts += texts[-3:]
    spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3).write.parquet(scratch + "/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in alignment.document_alignment(spark, scratch).collect()}
    assert found == dict(enumerate(expected(texts)))
    assert sum(n[0] > 0 for n in found.values()) > 100
    empty = spark.read.parquet(scratch + "/documents.parquet").limit(0)
    empty.write.parquet(scratch + "/none/documents.parquet")
    assert alignment.document_alignment(spark, scratch + "/none").count() == 0


def test_words_are_encoded_like_whole_texts():
    words = random.Random(9)
    text = " ".join(words.choice(["word", "und", "12", "x,", "Ärger", " more", "don't", "\n", "(a"]) for _ in range(4000))
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            own = alignment.Vocabulary(name, f.read())
        assert own.tokens(alignment.CUT.split(text))[0].tolist() == own.tokens([text])[0].tolist()
