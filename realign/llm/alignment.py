"""Alignment of two tokenizers' tokens, and how often each pair of their ids meets in a corpus.

Both tokenizers spell out the same bytes.  Where a token of each ends at the
same byte, the text can be cut, and the stretches between such shared cuts are
the smallest groups of tokens that correspond.  They are found by divide and
conquer: a shared cut near the middle of an interval is located by bisection,
both halves are treated alike, and an interval without a cut is a group.  All
intervals of a level are halved together.  What stands between single blanks is
encoded and aligned once for each block of texts, however often it occurs.

The counts of id pairs come from a second pass.  Texts are kept in blocks, and
the pairs of a block are listed once, so that the frequent pairs are joined to
their counts once a block and not once a text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realign.llm.frames import kept_by_worker, read_table, work_folder

# Characters that are encoded at once, and those of a block of texts.
ENCODED, BLOCK = 1 << 18, 1 << 22
# A single blank in front of a letter: neither tokenizer joins what is before and behind it.
CUT = re.compile(r"(?<=[^\s▁]) (?=[^\W\d_])")


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, and that byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """A tokenizer with the bytes of each of its tokens.

    ``.json`` files hold byte-level tokenizers, ``.model`` files SentencePiece
    models.  The text of both begins with a blank, which a SentencePiece model
    adds by itself.
    """

    def __init__(self, name: str, data: bytes) -> None:
        self.encode: Callable[[list[str]], list[list[int]]]
        if name.endswith(".model"):
            from sentencepiece import SentencePieceProcessor
            model = SentencePieceProcessor(model_proto=data)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
            self.spelt = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer
            model = Tokenizer.from_str(data.decode())
            model.encode_special_tokens = True  # their strings in a text are ordinary text
            model.no_truncation()
            model.no_padding()
            self.encode = lambda texts: [e.ids for e in model.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
            letters = byte_letters()
            vocabulary = {i: t for t, i in model.get_vocab().items()}
            self.spelt = [bytes(letters[c] for c in vocabulary[i]) if i in vocabulary and all(c in letters for c in vocabulary[i]) else b""
                          for i in range(max(vocabulary, default=-1) + 1)]
        self.lengths = np.array([len(s) for s in self.spelt], np.int64)

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of some texts in a row, how many belong to each, and whether their bytes are the text with a blank in front."""
        ids, counts, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, bool)]
        size = np.cumsum([len(t) for t in texts])
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(size, size[start] + ENCODED)))
            part = texts[start:end]
            own = self.encode(part)
            ids.append(np.fromiter(chain.from_iterable(own), np.int64))
            counts.append(np.fromiter(map(len, own), np.int64, len(own)))
            plain = [f" {t}".encode("utf-8", "surrogatepass") for t in part]
            spelt = b"".join(map(self.spelt.__getitem__, ids[-1].tolist()))
            same = spelt == b"".join(plain) and (np.add.reduceat(np.r_[self.lengths[ids[-1]], 0], np.cumsum(counts[-1]) - counts[-1])
                                                 == [len(t) for t in plain]).all()
            right.append(np.ones(len(own), bool) if same else np.array(
                [b"".join(map(self.spelt.__getitem__, i)) == t for i, t in zip(own, plain)], bool))
            start = end
        return np.concatenate(ids), np.concatenate(counts), np.concatenate(right)


def shared_cuts(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each tokenizer lie before each shared cut, in order.

    ``one`` and ``two`` hold the byte at which each token ends; the last ends
    are equal.
    """
    # intervals of tokens that cover the same bytes
    a0, b0, a1, b1 = (np.array([n] if len(one) else [], np.int64) for n in (0, 0, len(one), len(two)))
    cuts = [np.empty((2, 0), np.int64)]
    while len(a0):
        middle = (a0 + a1) // 2 - 1
        found_a, found_b = a1.copy(), b1.copy()
        still = np.flatnonzero((a1 - a0 > 1) & (b1 - b0 > 1))
        away = 0
        while len(still):  # tokens further and further from the middle
            for side in (-away, away) if away else (0,):
                at = middle[still] + side
                inside = (at >= a0[still]) & (at < a1[still] - 1)
                end = one[np.where(inside, at, 0)]
                other = np.searchsorted(two, end)
                hit = inside & (two[other] == end)
                found_a[still[hit]], found_b[still[hit]] = at[hit] + 1, other[hit] + 1
                still = still[~hit]
            away += 1
            still = still[(middle[still] - away >= a0[still]) | (middle[still] + away < a1[still] - 1)]
        whole = found_a == a1
        cuts.append(np.stack([a1[whole], b1[whole]]))
        a0, b0, a1, b1 = (np.concatenate(p) for p in (
            (a0[~whole], found_a[~whole]), (b0[~whole], found_b[~whole]), (found_a[~whole], a1[~whole]), (found_b[~whole], b1[~whole])))
    every = np.sort(np.concatenate(cuts, axis=1))  # both rows ascend together
    return every[0], every[1]


def links(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all pairs whose bytes overlap: one pair for each stretch between neighbouring ends."""
    ends = np.sort(np.concatenate([one, two]))
    ends = ends[np.diff(ends, prepend=0) > 0]
    return np.searchsorted(one, ends), np.searchsorted(two, ends)


def listed(one: np.ndarray, two: np.ndarray, cut_one: np.ndarray, cut_two: np.ndarray, names: list[str], shift: int) -> list[str]:
    """The text ``a1,a2|b1;a3|b2,b3`` of some groups in parts, a part a token.

    ``names`` holds the ids followed by each of the signs: those of the first
    tokenizer with ``,`` and ``|``, then those of the second, from ``shift``
    on, with ``,`` and ``;``.
    """
    size_two = len(names) // 2 - shift
    count_one, count_two = np.diff(cut_one, prepend=0), np.diff(cut_two, prepend=0)
    last_one, last_two = np.zeros(len(one), np.int64), np.zeros(len(two), np.int64)
    last_one[cut_one - 1] = last_two[cut_two - 1] = 1
    out = np.empty(len(one) + len(two), np.int64)
    out[np.arange(len(one)) + np.repeat(cut_two - count_two, count_one)] = one + last_one * shift
    out[np.arange(len(two)) + np.repeat(cut_one, count_two)] = 2 * shift + two + last_two * size_two
    return list(map(names.__getitem__, out.tolist()))


def gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Stretches of an array, one behind the other."""
    before = np.cumsum(counts) - counts
    return values[np.repeat(starts - before, counts) + np.arange(counts.sum())]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(values))


class Aligner:
    """Two vocabularies, and the alignment of a block of texts with them."""

    FIELDS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<int>, times array<int>, "
              "block long, pairs array<long>")
    NAMES = [f.split()[0] for f in FIELDS.split(", ")]

    def __init__(self, one: tuple[str, bytes], two: tuple[str, bytes]) -> None:
        self.one, self.two = Vocabulary(*one), Vocabulary(*two)
        self.names = [f"{i}{sign}" for own, signs in ((self.one, ",|"), (self.two, ",;")) for sign in signs for i in range(len(own.spelt))]

    def align(self, ids: pa.Array, texts: list[str], block: int) -> pa.RecordBatch:
        """A row for each text, whose ``links`` point into the id pairs of the block, and one row for the block."""
        index: dict[str, int] = {}
        cut = [CUT.split(t) if t else [] for t in texts]
        words = np.array([index.setdefault(w, len(index)) for own in cut for w in own], np.int64)
        doc = np.repeat(np.arange(len(texts)), [len(own) for own in cut])
        (a, count_a, right_a), (b, count_b, right_b) = (v.tokens(list(index)) for v in (self.one, self.two))

        # words that a tokenizer spells otherwise have no tokens, and neither have their texts
        right = right_a & right_b
        a, b = a[np.repeat(right, count_a)], b[np.repeat(right, count_b)]
        count_a, count_b = count_a * right, count_b * right
        good = np.bincount(doc, ~right[words], len(texts)) == 0
        words, doc = words[good[doc]], doc[good[doc]]

        end_a, end_b = np.cumsum(count_a), np.cumsum(count_b)
        bytes_a, bytes_b = np.cumsum(self.one.lengths[a]), np.cumsum(self.two.lengths[b])
        cut_a, cut_b = shared_cuts(bytes_a, bytes_b)
        link_a, link_b = links(bytes_a, bytes_b)
        pairs, own = np.unique(a[link_a] << 32 | b[link_b], return_inverse=True)
        end_links = np.searchsorted(link_a, end_a)
        count_links = np.diff(end_links, prepend=0)
        count_groups = np.diff(np.searchsorted(cut_a, end_a, "right"), prepend=0)

        # each text's id pairs and how often it has them
        width = max(1, len(pairs))
        held = np.sort(np.repeat(doc * width, count_links[words]) + gathered(own, (end_links - count_links)[words], count_links[words]))
        first = np.flatnonzero(np.diff(held, prepend=-1))
        times, held = np.diff(first, append=len(held)), held[first]
        doc_ends = np.searchsorted(held, np.arange(1, len(texts) + 1) * width)
        totals = np.bincount(held % width, times, len(pairs))

        parts = listed(a, b, cut_a, cut_b, self.names, len(self.one.spelt))
        starts = np.r_[0, end_a + end_b].tolist()
        shown = ["".join(parts[s:e]) for s, e in zip(starts, starts[1:])]
        ends = np.searchsorted(doc, np.arange(len(texts) + 1)).tolist()
        every = words.tolist()
        groups = ["".join(map(shown.__getitem__, every[s:e]))[:-1] for s, e in zip(ends, ends[1:])]
        counts = [np.bincount(doc, own[words], len(texts)).astype(np.int64) for own in (count_a, count_b, count_groups, count_links)]
        rows = len(texts)
        columns = [pa.concat_arrays([ids, pa.nulls(1, ids.type)]), *(pa.array([*c.tolist(), None], pa.int64()) for c in counts),
                   pa.array([*groups, None], pa.string()),
                   _lists((held % width).astype(np.int32), np.r_[doc_ends, doc_ends[-1:]]),
                   _lists(np.r_[times, totals].astype(np.int32), np.r_[doc_ends, len(times) + len(pairs)]),
                   pa.array([block] * (rows + 1), pa.int64()), _lists(pairs, np.r_[np.zeros(rows, int), len(pairs)])]
        return pa.RecordBatch.from_arrays(columns, self.NAMES)


def align(docs: DataFrame, one_file: str, two_file: str, keep: Callable[[Column], Column] = lambda groups: groups,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum)`` of every row.

    ``groups`` lists the ids that correspond as ``a1,a2|b1;a3|b2,b3``.  A link
    is a pair of tokens whose bytes overlap, and an id pair counts as often as
    links hold it in all of ``docs``: ``count_sum`` adds up these counts over
    the text's links, and ``n_best`` says for how many no other pair with the
    same second id counts more.

    Texts that are null or empty, or that a tokenizer doesn't spell out byte by
    byte, have no tokens and an empty list.  Repeated rows count repeatedly.
    The list is longer than the text; ``keep`` is applied to it before results
    are written to the shared folder, so a digest can take its place.  The
    tokenizers' files are read on the driver and sent to the tasks.
    """
    spark, path = docs.sparkSession, work_folder(docs.sparkSession, "alignment")
    files = []
    for file in (one_file, two_file):
        with open(file, "rb") as f:
            files.append((os.path.basename(file), f.read()))
    aligner = kept_by_worker(spark, lambda own: Aligner(*own), files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block = aligner(), TaskContext.get().partitionId() << 32
        for b in batches:
            size = np.cumsum(pc.utf8_length(b.column(1)).to_numpy(zero_copy_only=False))
            start = 0
            while start < b.num_rows:
                before = size[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(size, before + BLOCK)))
                yield own.align(b.column(0)[start:end], b.column(1)[start:end].to_pylist(), block)
                start, block = end, block + 1

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows.mapInArrow(run, Aligner.FIELDS).withColumn("groups", keep(F.col("groups"))).write.option("compression", "zstd").parquet(path)
    texts, blocks = spark.read.parquet(path).filter("n_a is not null").drop("pairs"), spark.read.parquet(path).filter("n_a is null")

    same_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    counts = (blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
              .agg(F.sum("p.times").alias("total")).withColumn("best", F.col("total") == F.max("total").over(same_b)))
    known = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair").select("block", "at", "total", "best")

    def count(own: pa.Table, pairs: pa.Table) -> pa.Table:
        total, best = np.zeros(pairs.num_rows, np.int64), np.zeros(pairs.num_rows, np.int64)
        at = pairs["at"].to_numpy()
        total[at], best[at] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
        sums = []
        for links, times in zip(own["links"], own["times"]):
            held, often = links.values.to_numpy(), times.values.to_numpy()
            sums.append((int(best[held] @ often), int(total[held] @ often)))
        n_best, count_sum = zip(*sums) if sums else ((), ())
        return own.select(shown).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    shown = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        count, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece tokenizer over the whole ``documents`` table, its groups as a digest."""
    own = os.environ["TOKENIZER_DIR"]
    found = align(read_table(spark, folder, "documents"), os.path.join(own, "byte_bpe_50k.json"), os.path.join(own, "piece_bpe_32k.model"),
                  keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
