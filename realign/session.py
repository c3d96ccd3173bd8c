"""Spark session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: AQE re-plans shuffles and skewed joins at run
# time, the UI server stays off, and text times are formatted in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # streams keep every listing's current segments: on disk, not in executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Sizing for large clusters (hundreds of terabytes over about a thousand executors).  AQE can
# merge small shuffle partitions but cannot split large ones (except skewed join sides), so the
# initial partition count is set high and AQE coalesces towards the advisory size; input splits
# stay at a size whose decoded rows fit comfortably in executor memory.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 << 20),
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 << 30),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5000",
}


def build_session(master: str | None = None, app_name: str = "realign",
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """A session with the default settings; ``master`` is only for local runs.

    ``cluster`` adds :data:`CLUSTER_CONF`, the sizing for very large inputs.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    base = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}
    for k, v in {**base, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write lineage cuts, stream checkpoints and intermediate tables there.
    The setting must be present; jobs never fall back to a machine-local path.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name under the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write a frame to the shared checkpoint folder and continue from the written copy.

    Used where one expensive intermediate (for example the output of a
    Python UDF) feeds several branches: it is computed once, and the written
    copy, unlike a cache, survives the loss of the executors that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of its scheme (file, hdfs, s3a...)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def publish(spark: SparkSession, attempt: str, path: str) -> None:
    """Give a finished run's folder its final name, in one step where the store has one.

    The final name must be free: another run's result is never replaced.
    """
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (attempt, path))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target) or not files.rename(source, target):
        raise FileExistsError(f"{attempt} could not be published as {path}")
