"""Publish generated events to their runs' topics, one slice per micro-batch.

The events are made inside the stream, so the same frame can go to a broker
(``soakwin.sources.kafka.publish_stream``) or to a topic folder: a Parquet
table in the Kafka source's record layout. Spark's file sink lists a
micro-batch's files only once the whole batch is written, so a folder holds
each slice exactly once, also after a stop or a failed attempt.

Every generator of every run is a producer with a topic partition of its own.
A record's offset follows from its slice and its place in it, and its key is
the run's id, which tells runs that share a topic apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soakwin.functions.json_events import event_payload, with_strict_decode, payload_text
from soakwin.operators.generate import generate
from soakwin.sources.slices import slice_stream
from soakwin.streaming.topic_replay import TOPIC_SCHEMA


def with_partitions(plan: DataFrame) -> DataFrame:
    """Generation plans with ``first_partition``: where the run's producers start within their topic."""
    producers = F.greatest(F.coalesce("generators", F.lit(0)), F.lit(0))
    earlier = Window.partitionBy("topic").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    return plan.withColumn("first_partition", F.coalesce(F.sum(producers).over(earlier), F.lit(0)))


def generated_events(spark: SparkSession, plan: DataFrame, slices: int | None = None, start_ms: int = 0, seed: int = 0) -> DataFrame:
    """The runs' events as a stream (see ``generate``): slice after slice, endless unless ``slices`` is given."""
    # A micro-batch has one due slice, so this pairs each run with it.
    due = plan.crossJoin(F.broadcast(slice_stream(spark, slices)))
    return generate(due, 1, start_ms, seed, first_slice=F.col("due_slice")).drop("due_slice")


def event_records(events: DataFrame, start_ms: int = 0) -> DataFrame:
    """Generated events (with ``first_partition``) as topic records, sent when their slice is over."""
    per_slice = F.col("num_keys") * F.col("events_per_key")
    sent = F.timestamp_millis(F.lit(start_ms) + (F.col("slice") + 1) * F.col("slice_ms"))
    columns = {
        "key": F.col("run_id").cast("string").cast("binary"),
        "value": event_payload(F.col("user_id"), F.col("time_ms")).cast("binary"),
        "topic": F.col("topic"),
        "partition": (F.col("first_partition") + F.col("generator")).cast("int"),
        "offset": F.col("slice") * per_slice + F.pmod(F.col("id"), per_slice),
        "timestamp": sent,
        "timestampType": F.lit(0),
    }
    return events.select(*[c.alias(name) for name, c in columns.items()])


def publish_to_folder(spark: SparkSession, plan: DataFrame, topic_dir: str, checkpoint: str, slices: int,
                      start_ms: int = 0, seed: int = 0) -> None:
    """Publish the slices before ``slices`` that ``checkpoint`` doesn't know yet, and stop."""
    records = event_records(generated_events(spark, with_partitions(plan), slices, start_ms, seed), start_ms)
    query = (
        records.writeStream.format("parquet").partitionBy("topic")
        .option("path", topic_dir).option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def topic_folder(spark: SparkSession, topic_dir: str) -> DataFrame:
    """All records published to ``topic_dir``, from the earliest offset."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(topic_dir).select(*TOPIC_SCHEMA.names)


def published_events(records: DataFrame) -> DataFrame:
    """Records with the run that sent them, their ``payload`` as text, and the event it strictly decodes to.

    ``reason`` tells why a payload is no event; it is null for all others.
    """
    run = F.col("key").cast("string").cast("bigint")
    named = records.select(run.alias("run_id"), "topic", "partition", "offset", payload_text(F.col("value")).alias("payload"))
    return with_strict_decode(named, F.col("payload"))
