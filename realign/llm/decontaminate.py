"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed is a hash of five words picked by a fixed mask; the positions a mask
leaves out may differ.  The two masks are chosen so that any 13 words with at
most two substituted ones share a seed with the original.  Items too short for
them have masks of their own.  Documents and benchmark items are joined on
their seeds, and around each hit the words are compared one by one.

All of it is column expressions.  A bitmap of the benchmark's seeds, whose
size is bounded, discards nearly all of a document's seeds where they arise,
so only likely hits are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.llm.frames import read_table

# Word positions each mask looks at.
MASKS = ((0, 1, 2, 4, 5), (0, 4, 5, 6, 7))
# Items of fewer than SHORT words also have masks laid on their first eight words, one of which misses any two
# substituted words.  Items of fewer than LEAST words must be there as a whole.
SHORT, LEAST = 12, 8
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 4, 5), (0, 1, 6, 7), (2, 3, 4, 5), (2, 3, 6, 7), (4, 5, 6, 7))
ALL_MASKS = MASKS + SHORT_MASKS + tuple(tuple(range(n)) for n in range(1, LEAST))
# An overlap is this many words in a row with at most so many of them substituted.
OVERLAP, SUBSTITUTED = 13, 2
# Most bits of the seed bitmap; with more seeds it only discards less.
MOST_BITS = 1 << 23


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, without regard to case."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def _seed(words: Column, at: Column, mask: int) -> Column:
    return F.xxhash64(F.lit(mask), *(F.get(words, at + o) for o in ALL_MASKS[mask]))


def _starts(words: Column, mask: int) -> Column:
    """Every position at which a mask fits into a list of words."""
    last = F.size(words) - 1 - ALL_MASKS[mask][-1]
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _around(words: Column, at: Column) -> Column:
    """The words an overlap with a seed at ``at`` can reach, null outside the text."""
    reach = OVERLAP - 1
    return F.transform(F.sequence(F.lit(-reach), F.lit(reach + max(m[-1] for m in MASKS))),
                       lambda o: F.get(words, at + o))


def _bitmap(seeds: DataFrame) -> tuple[Column, int]:
    """A constant list of 64-bit words with a bit for each seed, and the number of its words."""
    count, size = seeds.count(), 1 << 14
    while size < min(16 * count, MOST_BITS):
        size *= 2
    slots = size // 64
    rows = seeds.groupBy(_slot(F.col("seed"), slots).alias("slot")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("seed")))).alias("bits")).collect()
    held = dict.fromkeys(range(slots), 0) | {r.slot: r.bits for r in rows}
    return F.split(F.lit(",".join(map(str, held.values()))), ",").cast("array<long>"), slots


def _slot(seed: Column, slots: int) -> Column:
    return F.shiftrightunsigned(seed, 6).bitwiseAND(F.lit(slots - 1)).cast("int")


def _bit(seed: Column) -> Column:
    return seed.bitwiseAND(F.lit(63)).cast("int")


def overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, first_word, words_equal)`` of each document and benchmark item that share a passage.

    A passage is ``OVERLAP`` words in a row, of which at most ``SUBSTITUTED``
    differ, or a whole item if it is shorter.  ``first_word`` is where the
    first hit lies in the document, counted in words, and ``words_equal`` how
    many words agree in the best window.  Items of fewer than ``LEAST`` words
    must agree in every word.  Null and empty texts and items without words
    match nothing, repeated rows give one result, and rows without an id are
    left out.
    """
    items = benchmark.select(F.col("item_id"), word_hashes(F.col("text")).alias("item")).filter(
        "item_id is not null").distinct()

    def seeds(mask: int) -> Column:
        item = F.col("item")
        at = _starts(item, mask)
        if mask >= len(MASKS):
            short = mask < len(MASKS + SHORT_MASKS)
            fits = F.size(item).between(LEAST, SHORT - 1) if short else F.size(item) == len(ALL_MASKS[mask])
            at = F.when(fits, F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.struct(_seed(item, i, mask).alias("seed"), i.alias("item_at"), F.lit(mask).alias("mask")))

    known = items.select("item_id", "item", F.explode(F.concat(*map(seeds, range(len(ALL_MASKS))))).alias("s"))
    masks = sorted(r.mask for r in known.select("s.mask").distinct().collect())  # those of short items are rarely needed
    known = known.select("item_id", F.size("item").alias("item_words"), "s.seed", _around(
        F.col("item"), F.col("s.item_at")).alias("item_around"))
    bitmap, slots = _bitmap(known.select("seed"))

    def likely(seed: Column) -> Column:
        return F.getbit(F.get(bitmap, _slot(seed, slots)), _bit(seed)) == 1

    words = docs.select(F.col(id_col).alias("doc_id"), word_hashes(F.col(text_col)).alias("words")).filter(
        F.col("doc_id").isNotNull())

    def hits(mask: int) -> Column:
        own = F.col("words")
        at = F.filter(_starts(own, mask), lambda i: likely(_seed(own, i, mask)))
        return F.transform(at, lambda i: F.struct(_seed(own, i, mask).alias("seed"), i.alias("at"), _around(own, i).alias("around")))

    met = words.select("doc_id", F.explode(F.concat(*map(hits, masks or [0]))).alias("hit")).select("doc_id", "hit.*").join(known, "seed")

    same = F.transform(F.arrays_zip("around", "item_around"),
                       lambda p: F.coalesce(p["around"] == p["item_around"], F.lit(False)).cast("int"))
    met = met.select("doc_id", "item_id", "at", "item_words", same.alias("same"))
    width = 2 * OVERLAP - 1 + max(m[-1] for m in MASKS)
    windows = [reduce(lambda a, b: a + b, [F.get("same", F.lit(s + k)) for k in range(OVERLAP)])
               for s in range(width - OVERLAP + 1)]
    return (met.withColumn("words_equal", F.greatest(*windows))
            .filter(F.col("words_equal") >= F.least(F.lit(OVERLAP), F.col("item_words"))
                    - F.when(F.col("item_words") < LEAST, 0).otherwise(SUBSTITUTED))
            .groupBy("doc_id", "item_id")
            .agg(F.min("at").alias("first_word"), F.max("words_equal").alias("words_equal")))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of ``benchmark`` in the whole ``documents`` table."""
    return overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
