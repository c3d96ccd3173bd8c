"""Prepare a document table for training: keep known languages, one of each near-duplicate group and no
benchmark passages, take out personal data, and encode the texts.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``,
where ``docs`` is what the step before it kept and ``sf_dir`` the folder of
the tables.  All but the last return the columns they were given.

Rows are kept or dropped one by one: ids may be missing, repeated or shared by
different texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.llm import decontaminate, langid, pieces, pii, simhash
from realign.llm.frames import held_out, read_table, work_folder


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and the name of its column, which none of theirs has.

    They are written to the shared folder, so that every read finds the same numbers.
    """
    row, path = "_row", work_folder(spark, "rows")
    while row in docs.columns:
        row += "_"
    docs.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path), row


def _without(rows: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """The numbered documents whose number isn't in the first column of ``dropped``, without their numbers."""
    return rows.join(dropped.select(F.col(dropped.columns[0]).alias(row)).distinct(), row, "left_anti").drop(row)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language, such as empty ones and bare numbers, and name missing languages."""
    rows, row = _numbered(spark, docs)
    found = langid.classify(rows, langid.train(rows.filter(~held_out(F.col(row))), id_col=row), id_col=row)
    found = found.select(F.col("doc_id").alias(row), F.col("lang_pred").alias("_found"))
    changes = found.join(rows.select(row, F.col("lang").alias("_given")), row).filter(
        (F.col("_found") == langid.UNKNOWN) | F.col("_given").isNull()).select(row, "_found")
    named = rows.select(row, F.struct(*docs.columns).alias("_own")).join(changes, row, "left").filter(
        F.coalesce(F.col("_found") != langid.UNKNOWN, F.lit(True)))
    return named.select(*(F.coalesce(F.col("_own")[c], "_found").alias(c) if c == "lang" else F.col("_own")[c].alias(c)
                          for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id if there are ids."""
    rows, row = _numbered(spark, docs)
    groups = simhash.near_duplicates(rows, id_col=row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min_by(row, order).alias("kept"))
    return _without(rows, row, groups.join(kept.select(F.col("kept").alias(row)), row, "left_anti").select(row))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    rows, row = _numbered(spark, docs)
    return _without(rows, row, decontaminate.overlaps(rows, read_table(spark, sf_dir, "benchmark"), id_col=row))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every remaining text."""
    return pieces.encode_texts(docs, pieces.default_model())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder.

    Each stage's result is written to the shared folder and read again, so a
    lost executor costs no more than the stage in hand.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
