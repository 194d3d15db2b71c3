"""Session helpers: settings the jobs rely on and shared space for intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library expects. Event times are epoch
# milliseconds, so the session must be pinned to UTC for minute truncation
# of wall-clock timestamps to mean UTC minutes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Paths of the intermediate tables written by this process.
_scratch: list[str] = []


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs assume; runtime-settable ones only."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of an existing session stay as they are
            pass
    return spark


# Topic logs compress to about a dozen bytes a record, so Spark's usual 128 MB of
# file or 64 MB of shuffle would give one task up to ten million records.
TASK_BYTES = 16 << 20
TASK_SIZES = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
# Spark merges small shuffled partitions but can't split one that an aggregate or a sort needs whole,
# so a shuffle starts with one for every few megabytes of the largest table read.
TABLE_BYTES_PER_PARTITION = 4 << 20
SHUFFLE_START = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def bound_tasks(spark: SparkSession, path: str) -> None:
    """Let a task of this session take no more than ``TASK_BYTES``, however large the table at ``path``; smaller limits stay."""
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in TASK_SIZES:
        if as_bytes(spark.conf.get(key)) > TASK_BYTES:
            spark.conf.set(key, TASK_BYTES)
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    size = table.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(table).getLength()
    partitions = -(-size // TABLE_BYTES_PER_PARTITION)
    if partitions > int(spark.conf.get(SHUFFLE_START, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLE_START, partitions)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder for one run of a job; Spark's writers create it."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _scratch.append(path)
    return path


def release_scratch(spark: SparkSession) -> None:
    """Delete the intermediate tables this process wrote, once the results that read them are stored."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    while _scratch:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_scratch.pop())
        path.getFileSystem(hadoop).delete(path, True)


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` has ended well."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


ROWS_PER_STATE_PARTITION = 100_000


def stream_session(spark: SparkSession, rows: int, count_state: bool = False) -> SparkSession:
    """A session like ``spark`` for one stream that keeps state for about ``rows`` rows.

    A stream keeps the number of state partitions it started with, and each of
    them is loaded and committed in every micro-batch. A small stream therefore
    gets few, and a large one as many as its rows need. Progress reports tell
    how many rows the state holds only with ``count_state``, since RocksDB then
    looks up each row before it writes it.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", -(-max(rows, 1) // ROWS_PER_STATE_PARTITION))
    session.conf.unset(SHUFFLE_START)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", count_state)
    return session


def ship_by_value(module) -> None:
    """Pickle ``module``'s functions by value, so Python workers need not import this package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and return a frame that reads it back.

    Used where one job reads the same derived rows several times; it also
    cuts the lineage, so a lost executor does not recompute from raw input.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
