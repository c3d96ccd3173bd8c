"""Token counts of documents, encoding each distinct text once and remembering its count.

Counts are stored under two digests: one of the tokenizer's file and one of
the text as the tokenizer sees it.  A run joins its texts to the stored
counts, encodes only the distinct texts that are missing, and appends them.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.llm.frames import Recent, kept_by_worker, read_table, work_folder
from realign.session import path_exists

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
# Bytes of words whose counts a worker remembers.
WORD_BYTES = 64 << 20


def _drops_blanks(spec: dict) -> bool:
    """Whether a tokenizer's file says that white space only separates words and is then dropped."""
    def steps(part: dict | None, inner: str) -> list[dict]:
        return [] if not part else part.get(inner) or [part]

    folds = any(s.get("type") == "Replace" and s.get("pattern") == {"Regex": r"\s+"} and s.get("content") == " "
                for s in steps(spec.get("normalizer"), "normalizers"))
    first = (steps(spec.get("pre_tokenizer"), "pretokenizers") or [{}])[0]
    keeps_words = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") is True
    words = re.sub(r"\[\^\\s[^]]*\]", "", str(first.get("pattern", {}).get("Regex", " ")))
    return folds and keeps_words and not re.search(r"\s|\\s|\.|\[\^", words)


def _counter(name: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts, without begin, end or added special tokens."""
    if name.endswith(".model"):
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers
    whole = tokenizers.Tokenizer.from_str(data.decode())
    whole.no_truncation()
    whole.no_padding()

    def count(texts: list[str]) -> list[int]:
        return [len(e) for e in whole.encode_batch_fast(texts, add_special_tokens=False)]

    if not _drops_blanks(json.loads(data)):
        return count
    known: Recent[int] = Recent(WORD_BYTES)

    def counted(words: set[str]) -> dict[str, int]:
        new = list(words)
        return dict(zip(new, count(new)))

    def by_word(texts: list[str]) -> list[int]:
        out = []
        for text in texts:
            words = re.split("[ \t\r\n]+", text) if "\r" in text or "\t" in text else text.replace("\n", " ").split(" ")
            out.append(sum(map(known.look_up(set(words), counted).__getitem__, words)))
        return out

    return by_word


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every row of ``docs``; a null text counts as empty.

    ``tokenizer_file`` is a file of the ``tokenizers`` library (``.json``) or
    of ``sentencepiece`` (``.model``), read on the driver and sent to the
    tasks.  ``cache`` is a folder in a store that all executors share; it is
    created by the first run, and later runs with any tokenizer add to it.
    A run that is stopped leaves no partial counts, and two runs at once may
    store a count twice, which does no harm.  Rows stay as they are, repeated
    ones included.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        data = f.read()
    version, name = hashlib.sha256(data).hexdigest(), os.path.basename(tokenizer_file)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    content = text
    if name.endswith(".json") and _drops_blanks(json.loads(data)):  # texts that differ in blanks share a count
        content = F.regexp_replace(text, "[ \t\r\n]+", " ")
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"), F.unhex(F.sha2(content, 256)).alias("digest"))

    def stored() -> DataFrame:
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    missing = rows.select("digest", "text")
    if path_exists(spark, cache):
        missing = missing.join(stored(), "digest", "left_anti")

    counter = kept_by_worker(spark, lambda own: _counter(name, own), data)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter()
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * b.num_rows), b.column(0), pa.array(count(b.column(1).to_pylist()), pa.int64())],
                ["tokenizer", "digest", "n_tokens"])

    (missing.groupBy("digest").agg(F.first("text").alias("text")).mapInArrow(encode, CACHE_SCHEMA)
     .write.mode("append").parquet(cache))
    return rows.select("doc_id", "n_bytes", "digest").join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens")


def document_lengths(spark: SparkSession, folder: str, limit: int = 2048, cache: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table, and which texts exceed a context of ``limit`` tokens.

    Without ``cache`` the run starts from an empty one, so every text is encoded.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, folder, "documents"), vocabulary, cache or work_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
