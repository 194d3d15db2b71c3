"""Jobs on the landed log's delivery: offsets, producer pauses, rates, disorder and clock faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.functions.event_time import window_start
from soakwin.functions.properties import parse_settings, settings_by_topic
from soakwin.operators import approx, ordered
from soakwin.operators.records import RECORD_KEY, strict_events, unique_records
from soakwin.operators.settings import require_valid, validate_settings
from soakwin.session import materialize
from soakwin.sources import tables


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.topic_messages(spark, data_dir)


def _ordered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events for the offset-ordered walks, written once to the checkpoint folder.

    A walk reads its input twice (per-block summaries and the in-block pass);
    reading back narrow rows is far cheaper than decoding the payloads again.
    """
    return materialize(strict_events(_messages(spark, data_dir)).select(*RECORD_KEY, "user_id", "time_ms"))


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeating the previous offset's payload: producer retries."""
    return ordered.producer_retry_duplicates(_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing inside each topic partition."""
    return ordered.offset_gaps(unique_records(_messages(spark, data_dir)))


def producer_gaps(spark: SparkSession, data_dir: str, min_gap_ms: int = 60_000) -> DataFrame:
    """Producer pauses longer than ``min_gap_ms`` between consecutive records."""
    return ordered.producer_gaps(unique_records(_messages(spark, data_dir), "timestamp"), min_gap_ms)


def ingest_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes landed per topic partition and minute."""
    sized = _messages(spark, data_dir).withColumn("bytes", F.coalesce(F.octet_length("value"), F.lit(0)))
    return ordered.ingest_rate_per_minute(unique_records(sized, "timestamp", "bytes"))


def event_disorder_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far event times trail each partition's running maximum."""
    return ordered.event_disorder_per_partition(_ordered_events(spark, data_dir))


def clock_fault_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative times and jumps far ahead of a partition's earlier events."""
    delays = settings_by_topic(tables.soak_runs(spark, data_dir))
    return ordered.clock_fault_events(_ordered_events(spark, data_dir), delays)


def throughput_meter(spark: SparkSession, data_dir: str, every: int = 200_000, size: int = 32) -> DataFrame:
    """Records/s and MB/s between every ``every``-th record of each partition."""
    return ordered.throughput_meter(unique_records(_messages(spark, data_dir), "timestamp"), every, size)


def approx_keys_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct keys per topic and one-minute window."""
    ev = strict_events(_messages(spark, data_dir)).withColumn("window_start_ms", window_start(F.col("time_ms")))
    return approx.approx_keys_per_window(ev)


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of event lag behind the partition maximum, per topic."""
    lagged = ordered.with_lag_behind_max(_ordered_events(spark, data_dir).select(*RECORD_KEY, "time_ms"))
    return approx.approx_lag_quantiles(lagged)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with at least 1% of a topic's events, from mergeable summaries."""
    return approx.approx_heavy_keys(strict_events(_messages(spark, data_dir)))


def validate_run_settings(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Runs whose settings are missing or contradict each other."""
    runs = tables.soak_runs(spark, data_dir)
    parsed = parse_settings(runs).withColumn("run_topic", F.col("topic"))
    checked = validate_settings(parsed)
    return require_valid(checked) if strict else checked
