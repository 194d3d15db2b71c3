"""Kafka topics: read a run's topic as a stream, and publish event payloads to topics.

Both use Spark's Kafka connector (``spark-sql-kafka``), which must be on the
classpath. Records carry the connector's layout: ``key``, ``value`` (bytes),
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """A run's topic as a stream, from the earliest offset by default.

    Spark assigns the stream its own consumer group, and the checkpoint keeps
    the source positions, so a restarted query continues where it stopped.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def publish_records(payloads: DataFrame, topic_col: str = "topic", payload_col: str = "payload",
                    key_col: str | None = None) -> DataFrame:
    """The records to publish: ``topic``, ``value`` as UTF-8 bytes and an optional ``key``."""
    cols = [F.col(topic_col).alias("topic"), F.col(payload_col).cast("binary").alias("value")]
    if key_col is not None:
        cols.append(F.col(key_col).cast("string").cast("binary").alias("key"))
    return payloads.select(*cols)


def publish(records: DataFrame, bootstrap_servers: str) -> None:
    """Write records to their topics (batch); the producer is at-least-once."""
    records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def publish_stream(records: DataFrame, bootstrap_servers: str, checkpoint: str):
    """Start a streaming query that publishes records to their topics under ``checkpoint``."""
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )
