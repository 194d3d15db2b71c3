"""Readers for the soak-test tables: run settings, the landed topic log and dump lines.

Every reader takes the folder that holds the tables and declares the columns
it needs, so Parquet scans read only those columns. Reading a table bounds the
session's tasks, whose rows are small and many (``soakwin.session.bound_tasks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soakwin.session import bound_tasks

SOAK_RUNS = "soak_runs"
TOPIC_MESSAGES = "topic_messages"
DUMP_LINES = "dump_lines"
LIVE_SUBMISSIONS = "live_submissions"
LIVE_MESSAGES = "live_messages"

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    bound_tasks(spark, path)
    return spark.read.parquet(path)


def soak_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run: run_id, topic, submitted_at, properties."""
    return read_table(spark, data_dir, SOAK_RUNS).select("run_id", "topic", "submitted_at", "properties")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic log, in the Kafka source's record layout."""
    return read_table(spark, data_dir, TOPIC_MESSAGES).select(*TOPIC_COLUMNS)


def live_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per submission of a long-running event source."""
    return read_table(spark, data_dir, LIVE_SUBMISSIONS).select(
        "submission_id", "topic", "submitted_at", "source_version", "properties")


def live_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed log of the long-running topics, in the Kafka source's record layout."""
    return read_table(spark, data_dir, LIVE_MESSAGES).select(*TOPIC_COLUMNS)


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-lines dump files, one row per line."""
    return read_table(spark, data_dir, DUMP_LINES).select("file_path", "line_no", "line", "file_mtime")
