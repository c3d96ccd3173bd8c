"""SentencePiece encoding and decoding by a parallel max-plus scan.

The best path over a text's lattice of pieces is found in the max-plus
semiring: path weights add up, and where paths meet the larger one stays.
Steps over a stretch of text are then a matrix from the pieces that may cross
its first border to those that may cross its last, and such matrices can be
multiplied in any grouping.  So a very long document is cut into chunks, every
chunk yields its matrix on its own, the few small matrices of a document are
multiplied to find the piece that crosses each border, and every chunk is
traced back on its own between known borders.

A unigram model weighs pieces by their log-probability.  A byte-pair model has
no such weights but an order of merges; there a step weighs nothing if the
merges, applied to the two neighbouring pieces alone, give these two pieces,
and is ruled out otherwise.  Exactly one path is left, and it is the one that
merging the whole text gives.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.llm.frames import Recent, kept_by_worker, read_table

BLANK = "▁"
# Characters of a chunk.
CHUNK = 1 << 16
# What each worker may remember: bytes of words with their pieces, and pairs of neighbouring pieces.
WORD_BYTES, PAIRS = 56 << 20, 1 << 17
NEVER = float("-inf")
SIGNS = string.punctuation + string.digits + "\t\n\r"
# A piece that crosses a border: where it starts and ends, counted from the border.
State = tuple[int, int]
# The best way to a place: its weight, and the start and text of its last piece.
Step = tuple[float, int, str]


class Lattice:
    """The pieces of a SentencePiece model and the steps between them."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        own = SentencePieceProcessor(model_proto=model)
        self.normalize: Callable[[str], str] = own.normalize
        every = range(own.get_piece_size())
        self.names = [own.id_to_piece(i) for i in every]
        self.unknown = own.unk_id()
        self.bytes = {int(self.names[i][3:5], 16): i for i in every if own.is_byte(i)}
        self.special = {i for i in every if own.is_control(i) or own.is_unknown(i)}
        plain = [i for i in every if i not in self.special and not own.is_byte(i) and not own.is_unused(i)]
        self.ids = {self.names[i]: i for i in plain}
        score = {self.names[i]: own.get_score(i) for i in plain}
        self.merges = all(s == int(s) for s in score.values())  # byte-pair models number their merges
        self.rank, lowest = score, min(score.values(), default=0.0)
        # pieces with their weights, and endings of pieces with none
        self.weights: dict[str, float | None] = {p[n:]: None for p in score for n in range(1, len(p))}
        self.weights |= dict.fromkeys(score, 0.0) if self.merges else score
        self.stranger = 0.0 if self.merges else lowest - 10
        self.longest = max(map(len, score), default=1)
        # whether a blank can only begin a piece, so that words don't depend on each other
        self.by_word = not any(BLANK in p.lstrip(BLANK) for p in score)
        self.word = self._word_pattern()
        self.fits = lru_cache(PAIRS)(self._fits) if self.merges else lambda before, piece: True
        self.known: Recent[bytes] = Recent(WORD_BYTES)

    def _word_pattern(self) -> re.Pattern[str]:
        """What is encoded on its own: blanks with the signs, or the other characters, that follow them.

        Signs are those of ``SIGNS`` and whatever pieces join to them.
        """
        signs, before = set(SIGNS), 0
        while len(signs) > before:
            before = len(signs)
            signs.update(*(set(p) - {BLANK} for p in self.rank if not signs.isdisjoint(p)))
        own = re.escape("".join(sorted(signs)))
        return re.compile(f"{BLANK}*(?:[^{BLANK}{own}]+|[{own}]+)|{BLANK}+")

    def merged(self, text: str) -> list[str]:
        """A short text after merging its best pair of neighbours again and again."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(ranks)
            if best == NEVER:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def paths(self, text: str, at: int, before: str, stop: int, best: list[Step | None] | None = None) -> list[Step | None]:
        """From ``at``, behind the piece ``before``, the best way to each place from there on, if there is one.

        Steps start before ``stop`` and may end behind it.  ``best`` holds the
        ways already known to the first places.
        """
        best = best or [(0.0, -1, before)]
        weigh, fits, longest, unique = self.weights.get, self.fits, self.longest, self.merges
        for j in range(at + len(best), min(len(text), stop + longest - 1) + 1):
            found = None
            for i in range(j - 1, max(at, j - longest) - 1, -1):
                piece = text[i:j]
                weight = weigh(piece, NEVER)
                if weight is None or weight == NEVER:
                    if i == j - 1:  # a character without a piece of its own
                        weight = self.stranger
                    elif weight is None:
                        continue
                    else:
                        break
                step = best[i - at] if i < stop else None
                if step and (found is None or step[0] + weight > found[0]) and fits(step[2], piece):
                    found = (step[0] + weight, i, piece)
                    if unique:
                        break
            best.append(found)
        return best

    def trace(self, best: list[Step | None], at: int, end: int) -> array:
        """The ids of the best way from ``at`` to ``end``; characters without a piece become bytes."""
        out: list[int] = []
        while end > at:
            _, end, piece = best[end - at]
            own = self.ids.get(piece)
            if own is not None:
                out.append(own)
            else:
                out += [self.bytes.get(b, self.unknown) for b in reversed(piece.encode())] if self.bytes else [self.unknown]
        return array("i", out[::-1])

    def words(self, text: str) -> list[str]:
        """Stretches of a text that are encoded on their own, as no piece crosses their borders."""
        return self.word.findall(text) if self.by_word else [text]

    def _ids(self, words: set[str]) -> dict[str, bytes]:
        """The ids of words.  Taken in order, they share the ways to their common beginnings."""
        last, best, out = "", None, {}
        for word in sorted(words):
            same, most = 0, min(len(word), len(last))
            while same < most and word[same] == last[same]:
                same += 1
            best = self.paths(word, 0, "", len(word), best and best[:same + 1])
            last, out[word] = word, self.trace(best, 0, len(word)).tobytes()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of normalized texts."""
        cut = [self.words(t) for t in texts]
        ids = self.known.look_up(set().union(*cut), self._ids)
        return [np.frombuffer(b"".join(map(ids.__getitem__, words)), np.int32) for words in cut]

    def between(self, text: str, at: int, before: str, end: int) -> np.ndarray:
        """The ids of the best way from ``at``, behind the piece ``before``, to ``end``."""
        first, *rest = self.words(text[at:end]) or [""]
        start = self.trace(self.paths(first, 0, before, len(first)), 0, len(first))
        return np.concatenate([start, *self.encode(["".join(rest)])])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids, without the blank that encoding puts in front."""
        text = b"".join(map(self._spelt().__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")

    def _spelt(self) -> list[bytes]:
        if not hasattr(self, "spelling"):
            single = {i: bytes([b]) for b, i in self.bytes.items()}
            self.spelling = [b"" if i in self.special and i != self.unknown else single.get(i) or
                             p.replace(BLANK, " ").encode() for i, p in enumerate(self.names)]
        return self.spelling

    def crossing(self, text: str, border: int) -> list[State]:
        """Every piece that starts before a border and ends at or behind it."""
        return [(a - border, b - border) for a in range(max(0, border - self.longest), border)
                for b in range(border, min(len(text), a + self.longest) + 1)
                if self.weights.get(text[a:b]) is not None or b == a + 1]

    def transfer(self, text: str, first: int, last: int) -> np.ndarray:
        """Max-plus matrix from the pieces that cross ``first`` (one row at the start of a text) to those that cross ``last``."""
        ends = self.crossing(text, last)
        starts = self.crossing(text, first) if first else [(0, 0)]
        out = np.full((len(starts), len(ends)), NEVER)
        for row, (a, b) in zip(out, starts):
            best = self.paths(text, first + b, text[first + a:first + b], last)
            for k, (c, d) in enumerate(ends):
                at = last + d - first - b
                step = best[at] if 0 < at < len(best) else None
                if step and step[1] == last + c:
                    row[k] = step[0]
                elif first and (first + a, at) == (last + c, 0):  # one piece crosses both borders
                    row[k] = 0.0
        return out


def multiply(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Max-plus product of two matrices."""
    return (one[:, :, None] + two[None]).max(1)


def crossed(matrices: list[np.ndarray]) -> list[int]:
    """Which piece crosses each border on the best path, from the matrices of a document's chunks in order.

    The last matrix leads to the end of the text and has one column.
    """
    ahead = [matrices[0]]
    for m in matrices[1:-1]:
        ahead.append(multiply(ahead[-1], m))
    chosen, behind = [], matrices[-1][:, 0]
    for so_far, m in zip(reversed(ahead), [*reversed(matrices[1:-1]), None]):
        chosen.append(int((so_far[0] + behind).argmax()))
        if m is not None:
            behind = m[:, chosen[-1]]
    return chosen[::-1]


def encode_texts(docs: DataFrame, model_file: str, chunk: int = CHUNK,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, exact)`` of every row: its piece ids, and whether decoding them gives back the text.

    ``ids`` equals what the ``sentencepiece`` library gives for the same model
    file, which is read on the driver and sent to the tasks.  Null and empty
    texts have no ids.  Texts longer than ``chunk`` characters are spread over
    tasks by the parallel scan, so each of those rows needs an id of its own;
    rows that repeat one exactly get one result each.
    """
    with open(model_file, "rb") as f:
        lattices = kept_by_worker(docs.sparkSession, Lattice, f.read())
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    schema = "doc_id long, ids array<int>, exact boolean"

    def table(ids: pa.Array, found: list[np.ndarray], exact: list[bool]) -> pa.RecordBatch:
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        flat = np.concatenate(found) if found else np.empty(0, np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()))
        return pa.RecordBatch.from_arrays([ids, lists, pa.array(exact, pa.bool_())], ["doc_id", "ids", "exact"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattices()
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                texts = part.column(1).to_pylist()
                found = lattice.encode([lattice.normalize(t) for t in texts])
                yield table(part.column(0), found, [lattice.decode(i) == t for i, t in zip(found, texts)])

    short = rows.filter(F.length("text") <= chunk).mapInArrow(whole, schema)

    # long texts: each chunk with as much on either side as a piece can reach
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattices()
        side = 2 * lattice.longest
        for b in batches:
            for doc, text, key in zip(*(c.to_pylist() for c in b.columns)):
                plain = lattice.normalize(text)
                for n, at in enumerate(range(0, len(plain), chunk)):
                    left, end = min(at, side), min(len(plain), at + chunk)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v]) for v in (key, doc, n, plain[at - left:end + side], left, left + end - at, end == len(plain))],
                        ["key", "doc_id", "n", "text", "first", "last", "ends"])

    named = rows.filter(F.length("text") > chunk).withColumn("key", F.sha2(F.concat_ws(":", "doc_id", "text"), 256))
    parts = named.dropDuplicates(["key"]).mapInArrow(
        cut, "key string, doc_id long, n long, text string, first long, last long, ends boolean").repartition("key", "n")

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattices()
        for b in batches:
            for r in b.to_pylist():
                m = lattice.transfer(r["text"], r["first"], r["last"])
                if r["ends"]:  # every piece that ends with the text will do
                    done = [k for k, (_, d) in enumerate(lattice.crossing(r["text"], r["last"])) if d == 0]
                    m = m[:, done].max(1, keepdims=True)
                yield pa.RecordBatch.from_arrays([pa.array([r["key"]]), pa.array([r["n"]]), pa.array([len(m)]), pa.array([m.ravel()])],
                                                 ["key", "n", "height", "cells"])

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("n")
        own = [np.array(c).reshape(h, -1) for h, c in zip(pdf["height"], pdf["cells"])]
        states = crossed(own) if len(own) > 1 else []
        return pd.DataFrame({"key": pdf["key"], "n": pdf["n"], "enters": [-1, *states], "leaves": [*states, -1]})

    borders = (parts.mapInArrow(matrices, "key string, n long, height long, cells array<double>")
               .groupBy("key").applyInPandas(scan, "key string, n long, enters long, leaves long"))

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattices()
        for b in batches:
            for r in b.to_pylist():
                text, first, last, before = r["text"], r["first"], r["last"], ""
                if r["leaves"] >= 0:
                    last += lattice.crossing(text, last)[r["leaves"]][1]
                if r["enters"] >= 0:
                    start, end = lattice.crossing(text, first)[r["enters"]]
                    before, first = text[first + start:first + end], first + end
                yield pa.RecordBatch.from_arrays([pa.array([r["key"]]), pa.array([r["n"]]), pa.array([lattice.between(text, first, before, last)])],
                                                 ["key", "n", "ids"])

    traced = parts.join(borders, ["key", "n"]).select("key", "n", "text", "first", "last", "enters", "leaves").mapInArrow(
        trace, "key string, n long, ids array<int>")
    joined = traced.groupBy("key").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("n", "ids"))), lambda s: s["ids"])).alias("ids"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattices()
        for b in batches:
            for doc, text, ids in zip(b.column(0), b.column(1), b.column(2)):
                found = np.array(ids.values, np.int32)
                yield table(pa.array([doc.as_py()], pa.int64()), [found], [lattice.decode(found) == text.as_py()])

    # a text that normalises to nothing has no chunks
    ids = F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    return short.union(named.join(joined, "key", "left").select("doc_id", "text", ids).mapInArrow(check, schema))


def default_model() -> str:
    """The 32,000-piece byte-pair model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every text of ``documents``."""
    return encode_texts(read_table(spark, folder, "documents"), default_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "exact")
