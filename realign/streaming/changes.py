"""Change streams with exactly-once micro-batches and order-independent state.

The change export is read as a file stream.  Every micro-batch writes its
results into a log under a folder named by its batch id (overwritten on
replay), so a restart after a stop neither loses nor repeats a batch, and
rows without a listing id go to a quarantine folder the same way.

* The catalog log holds each batch's migrated rows with their version
  order; the catalog is the newest version per ``(catalog_id, segment)``
  over the log (update instant, else creation instant, nulls last, then
  ``change_seq``), so a late, older version never replaces a newer one.
* The search stream runs the per-listing document aggregate as a streaming
  aggregation (state store) and builds only the documents of the listings
  a batch changed; the search table is the latest batch's envelope per
  ``(PK, SK)``.

Per-batch work is proportional to the batch (plus, for documents, the
logged versions of the touched listings), and the logs grow by one row per
item or document changed in a batch.
"""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.operators.latest import latest_per_segment
from realign.operators.latest import latest_of_segment
from realign.plans.documents import (
    ENVELOPE_COLUMNS, MEDIA_COLUMNS, MEDIA_DOCUMENT_LIMIT, decoded_media, document_entities, document_view,
    documents_of_view, search_documents, sized_media_of_view,
)
from realign.plans.migrate import migrate_segments
from realign.session import checkpoint_dir, path_exists
from realign.sources.tables import LISTING_ROWS


# Version of the checkpoint and log layout; a new layout starts from a fresh folder instead of
# resuming a checkpoint whose logs were written in another form.
STATE_LAYOUT = "v5"


def state_folder(spark: SparkSession, job: str, source: str, *settings: object) -> str:
    """Folder of a streaming job's checkpoint and logs, stable for one source, layout and result-changing settings."""
    key = hashlib.sha1("\n".join(map(str, (source, *settings))).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_dir(spark), "realign-streams", STATE_LAYOUT, job, key)


def change_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The change export files of a folder read as a stream with the declared schema."""
    reader = spark.readStream.schema(LISTING_ROWS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _writer(stream: DataFrame, state: str, write_batch, available_now: bool = True):
    w = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", os.path.join(state, "checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _quarantine(batch: DataFrame, state: str, batch_id: int) -> None:
    batch.where(F.col("listing_id").isNull()).write.mode("overwrite").parquet(
        os.path.join(state, "quarantine", f"batch={batch_id}"))


def _latest_envelopes(df: DataFrame) -> DataFrame:
    """Per ``(PK, SK)``, the envelope of the latest batch."""
    cols = [c for c in df.columns if c not in ("PK", "SK", "batch")]
    current = df.groupBy("PK", "SK").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
    return current.select("PK", "SK", *[F.col("_r")[c].alias(c) for c in cols])


def _newest_by_version(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the newest version (update instant, else creation, then change_seq)."""
    from realign.operators.latest import version_order
    cols = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), version_order()).alias("_r"))
    return picked.select(*keys, *[F.col("_r")[c].alias(c) for c in cols])


def stream_catalog_upsert(spark: SparkSession, folder: str, state_map: DataFrame, country: str = "AE",
                          file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                          state: str | None = None) -> DataFrame:
    """The country catalog kept current from the change stream, upserted per micro-batch.

    Each batch migrates only the newest item versions it holds and appends
    them, with their ``change_seq``, to the catalog log under its batch id
    (replayed batches overwrite their own folder).  The catalog is the
    newest version per ``(catalog_id, segment)`` over the log, so a late,
    older version never replaces a newer one.  ``state`` is the folder of the
    checkpoint and logs; by default a lasting one, from which later calls resume.
    """
    state = state or state_folder(spark, "catalog", os.path.join(folder, file_glob), country)
    log_dir = os.path.join(state, "catalog-log")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        migrate_segments(batch.where(F.col("listing_id").isNotNull()), state_map, country,
                         keep_change_seq=True) \
            .write.mode("overwrite").parquet(os.path.join(log_dir, f"batch={batch_id}"))
        _quarantine(batch, state, batch_id)

    _writer(change_stream(spark, folder, file_glob, max_files_per_trigger), state, write_batch).awaitTermination()
    if not path_exists(spark, log_dir):
        return migrate_segments(spark.createDataFrame([], LISTING_ROWS), state_map, country)
    return _newest_by_version(spark.read.parquet(log_dir).drop("batch"), ["catalog_id", "segment"]).drop("change_seq")


def stream_search_documents(spark: SparkSession, folder: str, state_map: DataFrame, country: str = "ae",
                            file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                            run_time: str | None = None, state: str | None = None) -> DataFrame:
    """Search envelopes kept current from the change stream, upserted per micro-batch.

    The per-listing aggregate of the batch job runs as a streaming
    aggregation in update mode: the state store keeps each listing's
    current segment versions, and each micro-batch emits only the listings
    it changed.  Their documents are built in the batch (payload decoding,
    state translation) and appended under the batch id, stamped with the
    processing time; the search table is the latest batch's envelope per
    ``(PK, SK)``.  Rows without a listing id are quarantined by a second
    query on the same stream.  ``state`` is as for the catalog.
    """
    state = state or state_folder(spark, "search", os.path.join(folder, file_glob), country)
    docs_dir = os.path.join(state, "documents")
    stream = change_stream(spark, folder, file_glob, max_files_per_trigger)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        stamp = run_time or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        documents_of_view(document_view(changed, state_map), country, stamp) \
            .write.mode("overwrite").parquet(os.path.join(docs_dir, f"batch={batch_id}"))

    entities = document_entities(stream.where(F.col("listing_id").isNotNull()))
    q = entities.writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", os.path.join(state, "checkpoint")).trigger(availableNow=True).start()
    quarantine = stream.where(F.col("listing_id").isNull()).writeStream.format("parquet") \
        .option("path", os.path.join(state, "quarantine")) \
        .option("checkpointLocation", os.path.join(state, "quarantine-checkpoint")) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    quarantine.awaitTermination()
    if not path_exists(spark, docs_dir):
        return search_documents(spark.createDataFrame([], LISTING_ROWS), state_map, country,
                                run_time or "1970-01-01T00:00:00Z")
    return _latest_envelopes(spark.read.parquet(docs_dir)).select(*ENVELOPE_COLUMNS)


def stream_media_documents(spark: SparkSession, folder: str, country: str = "ae", file_glob: str = "*.parquet",
                           max_files_per_trigger: int | None = None, run_time: str | None = None,
                           limit: int = MEDIA_DOCUMENT_LIMIT, state: str | None = None) -> DataFrame:
    """Media envelopes kept current from the change stream, upserted per micro-batch.

    The newest MEDIA item per listing is a streaming aggregation (state
    store); each micro-batch builds the media documents of the listings it
    changed and appends them under the batch id.  A document over the size limit
    is left out, and so is the older one it replaces.  The media table is the latest batch's envelope per ``(PK, SK)``.
    ``state`` is as for the catalog.
    """
    state = state or state_folder(spark, "media", os.path.join(folder, file_glob), country, limit)
    docs_dir = os.path.join(state, "documents")
    stream = change_stream(spark, folder, file_glob, max_files_per_trigger)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        stamp = run_time or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        sized = sized_media_of_view(decoded_media(changed), country, stamp)
        # an oversized document stays in the log without its text, so that it ends the older one
        sized.withColumn("data", F.when(F.col("chars") <= limit, F.col("data"))).select(*ENVELOPE_COLUMNS) \
            .write.mode("overwrite").parquet(os.path.join(docs_dir, f"batch={batch_id}"))

    latest = latest_of_segment(stream, "MEDIA", MEDIA_COLUMNS)
    q = latest.writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", os.path.join(state, "checkpoint")).trigger(availableNow=True).start()
    q.awaitTermination()
    if not path_exists(spark, docs_dir):
        empty = spark.createDataFrame([], LISTING_ROWS)
        return sized_media_of_view(decoded_media(latest_of_segment(empty, "MEDIA", MEDIA_COLUMNS)), country,
                                   run_time or "1970-01-01T00:00:00Z").select(*ENVELOPE_COLUMNS)
    return _latest_envelopes(spark.read.parquet(docs_dir)).where(F.col("data").isNotNull()).select(*ENVELOPE_COLUMNS)
