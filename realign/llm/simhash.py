"""Near-duplicate groups of documents by SimHash fingerprints and pigeonring filtering.

A document's fingerprint has a bit for each of 64 majority votes among the
hashes of its word shingles.  Two fingerprints are linked if they differ in
at most ``max_bits`` bits, and documents reachable over links form a group.

Candidates come from the pigeonring principle: lay the fingerprint's segments
in a ring.  If two fingerprints differ in at most ``d`` bits over ``m``
segments, then from some segment on, every chain of ``l`` consecutive segments
differs in at most ``l * d / m`` bits.  The first links of such a chain have a
budget below one bit, so they are equal and serve as the join key; the longer
chains prune the joined pairs before the full comparison.

Many near copies of one text share their keys, where pairs would grow with
the square of the group.  Keys with more than ``PAIRED`` fingerprints are
therefore not paired: their fingerprints meet at the patterns one bit away
from each, which connects exactly the same groups with 65 rows a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.llm.frames import read_table
from realign.llm.graph import components
from realign.session import materialize

# Fingerprints that may share a key and still be compared pair by pair.
PAIRED = 32
# Shingles whose votes are counted at once; bounds the memory of very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, words_each: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned number.

    ASCII letters are lower-cased, words are separated by ASCII white space,
    and repeated shingles count each time.  A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(words_each, len(words)) - 1:]
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), BLOCK):
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])],
                          dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_each: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint's 64 bits held in a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words_each) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _segments(count: int) -> list[int]:
    """Bit masks of ``count`` consecutive segments that cover 64 bits."""
    edges = [round(64 * i / count) for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links(prints: DataFrame, max_bits: int = 2, segments: int = 5) -> DataFrame:
    """Edges ``(a, b)`` between nodes of ``(node, fingerprint)`` that connect all fingerprints within ``max_bits``.

    Fingerprints must be distinct.  Not every close pair gets its own edge,
    but every close pair is connected, and no edge joins a pair that is
    further apart.  ``max_bits`` is 1 or 2.
    """
    if max_bits not in (1, 2) or segments <= max_bits:
        raise ValueError("max_bits must be 1 or 2, and there must be more segments than bits")
    masks = _segments(segments)

    def chain(start: int, length: int) -> int:
        return _signed(sum(masks[(start + k) % segments] for k in range(length)))

    equal = (segments - 1) // max_bits  # chains up to this length have a budget below one bit
    keyed = prints.select("node", "fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(chain(i, equal))).alias("bits"))
        for i in range(segments)))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = materialize(keyed.join(sizes, "key"))

    few = shared.filter(F.col("n") <= PAIRED)
    one, two = (few.select("key", F.col("node").alias(n), F.col("fingerprint").alias(f"{n}_bits")) for n in "ab")
    pairs = one.join(two, "key").filter("a < b").withColumn("x", F.col("a_bits").bitwiseXOR(F.col("b_bits")))
    within = F.bit_count("x") <= max_bits
    for length in range(segments - 1, equal, -1):  # the chain's budgets, ahead of the full check
        differ = F.element_at(F.array(*(F.bit_count(F.col("x").bitwiseAND(F.lit(chain(i, length))))
                                        for i in range(segments))), F.col("key.start") + 1)
        within = (differ <= length * max_bits // segments) & within
    close = pairs.filter(within).select("a", "b")

    many = shared.filter(F.col("n") > PAIRED).select("node", "fingerprint").distinct()
    patterns = [F.struct(F.lit(i == 64).alias("own"), F.col("fingerprint").bitwiseXOR(
        F.lit(_signed(1 << i) if i < 64 else 0)).alias("bits")) for i in range(65)]
    # at most 65 fingerprints lie within one bit of a pattern, so the collected lists are short
    met = (many.select("node", F.explode(F.array(*patterns)).alias("p")).groupBy("p.bits")
           .agg(F.collect_list("node").alias("nodes"), F.min("node").alias("least"),
                F.max(F.when(F.col("p.own"), F.col("node"))).alias("own")).filter(F.size("nodes") > 1))
    hub = F.col("least" if max_bits == 2 else "own")
    return close.union(met.select(hub.alias("a"), F.explode("nodes").alias("b")).filter("a <> b"))


def near_duplicates(docs: DataFrame, words_each: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    ``component_id`` is the smallest id in the row's group.  Texts that are
    null, empty or blank have fingerprint zero and are linked like any other.
    Repeated rows stay repeated; rows that share an id count as one document,
    so their groups are joined.  Rows without an id never stand for a group,
    and get a null group if nothing but such rows is in it.
    """
    own = materialize(fingerprints(docs, words_each, id_col, text_col))
    least = materialize(own.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = components(links(least.filter("node is not null"), max_bits))
    named = least.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return own.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: three-word shingles, two bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
