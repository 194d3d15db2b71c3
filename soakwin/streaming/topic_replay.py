"""Run the streaming soak counter over a landed topic, one minute of records per micro-batch.

A landed topic table is replayed the way its consumer read it: each record
once, minute by minute of record timestamp. One pass over the table lands each
minute in a folder of its own. The stream is given one folder after another and
triggered with ``availableNow`` from its checkpoint, so every minute becomes one
micro-batch and every trigger is a restart from the checkpoint. Against a live broker the same job reads the
topic with ``soakwin.sources.kafka.topic_stream`` instead.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from soakwin.functions.event_time import batch_minute
from soakwin.functions.json_events import payload_text, with_strict_decode
from soakwin.functions.properties import DEFAULT_WINDOW_MS, settings_by_topic
from soakwin.operators.records import RECORD_KEY
from soakwin.session import is_written, scratch_path, stream_session
from soakwin.streaming.event_clock import shares_for
from soakwin.streaming.soak_stream import (SoakSink, key_window_stream, leave_closed_windows_to_next_batch,
                                           use_current_watermark_for_late_rows)

# The Kafka source's record layout, declared for file-based replays.
TOPIC_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

WINDOW_TOTALS_SCHEMA = "window_start_ms BIGINT, num_keys BIGINT, bad_key_windows BIGINT, keys_ok BOOLEAN, " \
                       "ok BOOLEAN, topic STRING"
KEY_WINDOW_SCHEMA = "user_id BIGINT, window_start_ms BIGINT, cnt BIGINT, first_time_ms BIGINT, " \
                    "last_time_ms BIGINT, expected_count BIGINT, ok BOOLEAN, topic STRING"


def decoded_events(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a (streaming or batch) record frame into strict events and quarantined records."""
    text = payload_text(F.col("value"))
    base = records.select(*RECORD_KEY, "timestamp", "value", text.alias("value_text"))
    dec = with_strict_decode(base, F.col("value_text"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("value_text").isNull(), F.lit("not_utf8"))
        .otherwise(F.col("reason"))
    )
    dec = dec.withColumn("reason", reason)
    events = dec.where(F.col("reason").isNull()).select(*RECORD_KEY, "timestamp", "user_id", "time_ms")
    bad = dec.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "value_text", "reason")
    return events, bad


TOPICS_AT_ONCE = 8
LANDED_OFFSETS = 500_000


@dataclass
class TopicRun:
    """One topic's stream: its session, settings and folders."""

    topic: str
    delay_ms: int
    expected_count: int | None
    num_keys_expected: int | None
    stream_id: int
    land_dir: str
    checkpoint: str
    session: SparkSession
    minutes: list = field(default_factory=list)
    records: int = 0


class TopicReplay:
    """Stages a landed topic table and feeds it to the soak stream minute by minute."""

    def __init__(self, spark: SparkSession, messages: DataFrame, runs: DataFrame, out_dir: str,
                 fmt: str = "parquet", work_dir: str | None = None, strict: bool = False):
        self.spark = spark
        self.fmt = fmt
        self.strict = strict
        self.out_dir = out_dir.rstrip("/")
        self.work_dir = (work_dir or scratch_path(spark, "topic-replay")).rstrip("/")
        self.messages = messages
        self._landing = Lock()
        settings = {r["topic"]: r for r in settings_by_topic(runs).collect()}
        # The replay's schedule: one row per topic and minute of record
        # timestamp, a small table however large the log is.
        minutes = (
            messages.select("topic", F.unix_millis(batch_minute(F.col("timestamp"))).alias("batch_ms"))
            .groupBy("topic", "batch_ms").count().orderBy("topic", "batch_ms").collect()
        )
        records: dict[str, int] = {}
        for row in minutes:
            records[row["topic"]] = records.get(row["topic"], 0) + row["count"]
        self.topics: dict[str, TopicRun] = {}
        for row in minutes:
            topic = row["topic"]
            if topic not in self.topics:
                s = settings.get(topic)
                self.topics[topic] = TopicRun(
                    topic=topic,
                    delay_ms=int(s["delay_ms"]) if s is not None else DEFAULT_WINDOW_MS,
                    expected_count=s["expected_count"] if s is not None else None,
                    num_keys_expected=s["num_keys_expected"] if s is not None else None,
                    stream_id=len(self.topics),
                    land_dir=f"{self.work_dir}/landing/stream={len(self.topics)}",
                    checkpoint=f"{self.work_dir}/checkpoints/{len(self.topics)}",
                    session=stream_session(spark, records[topic]),
                    records=records[topic],
                )
            self.topics[topic].minutes.append(row["batch_ms"])

    def land(self, run: TopicRun, minute_ms: int) -> DataFrame:
        """One minute of the topic's records, each record once, as a stream that ends with them.

        The first call lands the minutes of all topics. A landing that was cut
        short is written anew, so a repeated attempt adds no record.
        """
        folder = f"{self.work_dir}/landing"
        with self._landing:
            if not is_written(self.spark, folder):
                self._land_all(folder)
        # A pattern, since a restarted stream may also look at files of the minute before, outside a plain path.
        return run.session.readStream.schema(TOPIC_SCHEMA).parquet(f"{run.land_dir}/batch_ms={{{minute_ms}}}")

    def _land_all(self, folder: str) -> None:
        """Write every record once, below its topic's stream and its minute.

        Copies meet in tasks that hold a stretch of one partition's offsets in
        one minute, so a minute has few files and no task gets a whole topic.
        """
        streams = self.spark.createDataFrame([(r.topic, r.stream_id) for r in self.topics.values()], "topic STRING, stream INT")
        stretch = ["stream", "batch_ms", "partition", "stretch"]
        (
            self.messages.join(F.broadcast(streams), "topic")
            .withColumn("batch_ms", F.unix_millis(batch_minute(F.col("timestamp"))))
            .withColumn("stretch", F.floor(F.col("offset") / LANDED_OFFSETS))
            .repartition(*stretch).dropDuplicates([*stretch, "offset"])
            .select(*[f.name for f in TOPIC_SCHEMA.fields], "stream", "batch_ms")
            .write.mode("overwrite").partitionBy("stream", "batch_ms").parquet(folder)
        )

    def trigger(self, run: TopicRun, records: DataFrame) -> list:
        """Start the topic's soak stream from its checkpoint, process what is new in ``records`` and return the progress reports."""
        use_current_watermark_for_late_rows(run.session)
        events, bad = decoded_events(records)
        quarantine = (
            bad.writeStream.outputMode("append").format("parquet")
            .option("path", f"{self.out_dir}/quarantine/stream={run.stream_id}")
            .option("checkpointLocation", f"{run.checkpoint}-quarantine")
            .trigger(availableNow=True)
            .start()
        )
        # Per-batch counts published in the query's progress reports.
        events = events.observe(
            "ingest", F.count(F.lit(1)).alias("events"), F.max("time_ms").alias("max_time_ms"))
        sink = SoakSink(self.out_dir, self.fmt, run.expected_count, run.num_keys_expected,
                        strict=self.strict, extra={"topic": run.topic}, stream_id=run.stream_id)
        query = (
            key_window_stream(events, run.delay_ms)
            .writeStream.outputMode("append")
            .foreachBatch(sink)
            .option("checkpointLocation", run.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        quarantine.awaitTermination()
        return query.recentProgress

    def feed(self, run: TopicRun, minute_ms: int, more_to_come: bool = False) -> list:
        """Let the stream process one minute as one micro-batch; returns its progress reports.

        With ``more_to_come``, the next minute's batch emits the windows that this one closes.
        """
        leave_closed_windows_to_next_batch(run.session, more_to_come)
        return self.trigger(run, self.land(run, minute_ms))

    def feed_all(self, run: TopicRun, minutes: list) -> list:
        """Feed ``minutes`` one after another; returns the progress reports of each."""
        return [self.feed(run, minute, i < len(minutes)) for i, minute in enumerate(minutes, 1)]

    def run(self, before_minute_ms: int | None = None, from_minute_ms: int | None = None) -> None:
        """Feed every topic's minutes in ``[from_minute_ms, before_minute_ms)`` one trigger each."""
        def feed_range(run: TopicRun) -> None:
            self.feed_all(run, [m for m in run.minutes if (before_minute_ms is None or m < before_minute_ms)
                                and (from_minute_ms is None or m >= from_minute_ms)])

        self.each_topic(feed_range)

    def each_topic(self, work: Callable[[TopicRun], Any]) -> list:
        """Do ``work`` for every topic, several topics at the same time; returns what it returned."""
        with ThreadPoolExecutor(TOPICS_AT_ONCE) as pool:
            return list(pool.map(work, self.topics.values()))

    def _read(self, table: str, schema: str) -> DataFrame:
        reader = self.spark.read.format(self.fmt).schema(schema + ", stream INT, epoch BIGINT")
        if self.fmt == "csv":
            reader = reader.option("header", "true")
        return reader.load(f"{self.out_dir}/{table}").drop("stream", "epoch")

    def key_windows(self) -> DataFrame:
        """The written key-window table, read back."""
        return self._read("key_windows", KEY_WINDOW_SCHEMA)

    def window_totals(self) -> DataFrame:
        """The written window-totals table, read back."""
        return self._read("window_totals", WINDOW_TOTALS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Records the stream rejected, read back."""
        schema = "topic STRING, partition INT, offset BIGINT, value_text STRING, reason STRING, stream INT"
        return self.spark.read.schema(schema).parquet(f"{self.out_dir}/quarantine").drop("stream")


def bucket_counter_run(replay: "TopicReplay", out_dir: str) -> dict:
    """Run the per-key bucket counter stream over every topic of ``replay``, one minute per trigger.

    Returns ``{topic: output folder}``; each folder holds the emissions
    (user_id, bucket, cnt) written by a file sink under its own checkpoint.
    """
    from soakwin.streaming.custom_window import bucket_counter_stream

    outputs = {run.topic: f"{out_dir.rstrip('/')}/{run.stream_id}" for run in replay.topics.values()}

    def feed_all(run: TopicRun) -> None:
        checkpoint = f"{replay.work_dir}/bucket-checkpoints/{run.stream_id}"
        for minute in run.minutes:
            leave_closed_windows_to_next_batch(run.session, minute != run.minutes[-1])
            events, _ = decoded_events(replay.land(run, minute))
            query = (
                bucket_counter_stream(events, run.delay_ms, shares=shares_for(run.records))
                .writeStream.outputMode("append").format("parquet")
                .option("path", outputs[run.topic]).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start()
            )
            query.awaitTermination()

    replay.each_topic(feed_all)
    return outputs


def overflow_alert_run(replay: "TopicReplay", out_dir: str, max_count: int = 4) -> dict:
    """Run the early overflow alert stream over every topic of ``replay``, one minute per trigger.

    Returns ``{topic: output folder}`` of alerts (user_id, window_start_ms,
    alert_minute_ms, cnt_at_alert) written by a file sink under its own checkpoint.
    """
    from soakwin.streaming.overflow_alerts import overflow_alert_stream

    outputs = {run.topic: f"{out_dir.rstrip('/')}/{run.stream_id}" for run in replay.topics.values()}

    def feed_all(run: TopicRun) -> None:
        checkpoint = f"{replay.work_dir}/alert-checkpoints/{run.stream_id}"
        leave_closed_windows_to_next_batch(run.session, True)  # closed windows raise no alerts
        for minute in run.minutes:
            events, _ = decoded_events(replay.land(run, minute))
            query = (
                overflow_alert_stream(events, run.delay_ms, max_count, shares=shares_for(run.records))
                .writeStream.outputMode("append").format("parquet")
                .option("path", outputs[run.topic]).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start()
            )
            query.awaitTermination()

    replay.each_topic(feed_all)
    return outputs
