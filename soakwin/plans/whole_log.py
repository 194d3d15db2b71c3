"""Jobs over the whole landed topic log, with no watermark.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.functions.event_time import event_ts as to_event_ts
from soakwin.functions.event_time import minute_bucket
from soakwin.functions.properties import parse_settings, settings_by_topic
from soakwin.operators import records, windows
from soakwin.operators.checks import enforce
from soakwin.sources import sinks, tables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.strict_events(tables.topic_messages(spark, data_dir))


def _settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return settings_by_topic(tables.soak_runs(spark, data_dir))


def parse_run_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed settings per run, with the expected count per key window."""
    return parse_settings(tables.soak_runs(spark, data_dir)).drop("topic", "present")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed record once, payload as UTF-8 text."""
    return records.topic_records(tables.topic_messages(spark, data_dir))


def dedupe_replayed_records(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Each record once with all its columns and the number of landed copies.

    With ``out_path`` the records are also merged into the record table
    there; a later landing adds its new records and no duplicates.
    """
    out = records.records_with_copies(tables.topic_messages(spark, data_dir))
    if out_path is not None:
        sinks.merge_records(out, out_path)
    return out


def decode_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose payload is one JSON object with integer time and userId."""
    return _events(spark, data_dir).drop("timestamp")


def quarantine_bad_messages(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Records the strict rule rejects, with the first reason; written to ``out_path`` when given."""
    out = records.quarantined_records(tables.topic_messages(spark, data_dir))
    if out_path is not None:
        sinks.write_table(out, out_path)
    return out


def lenient_strict_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records only the lenient recount rule accepts."""
    return records.lenient_strict_diff(tables.topic_messages(spark, data_dir))


def event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its event time as a timestamp."""
    return _events(spark, data_dir).select(
        "topic", "partition", "offset", "time_ms", to_event_ts(F.col("time_ms")).alias("event_ts"))


def minute_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its minute bucket, truncated toward zero."""
    return _events(spark, data_dir).select(
        "topic", "partition", "offset", "time_ms", minute_bucket(F.col("time_ms")).alias("bucket"))


def key_by_json_field(spark: SparkSession, data_dir: str, field: str = "userId") -> DataFrame:
    """Records per topic and raw JSON value of one top-level member."""
    return records.key_by_json_field(tables.topic_messages(spark, data_dir), field)


def key_window_stats(spark: SparkSession, data_dir: str, window_ms: int = 60_000) -> DataFrame:
    """Per topic, key and window: count, first and last event time."""
    return windows.key_window_stats(_events(spark, data_dir), window_ms)


def keys_per_window(spark: SparkSession, data_dir: str, window_ms: int = 60_000) -> DataFrame:
    """Distinct keys per topic and window."""
    return windows.keys_per_window(key_window_stats(spark, data_dir, window_ms))


def key_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per topic, key and minute bucket."""
    return windows.key_bucket_counts(_events(spark, data_dir))


def windows_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct minute buckets per topic and key."""
    return windows.windows_per_key(key_bucket_counts(spark, data_dir))


def check_key_counts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every key window with its expected count and verdict."""
    out = windows.check_key_counts(key_window_stats(spark, data_dir), _settings(spark, data_dir))
    return enforce(out, "ok", "key window count differs from the expected count") if strict else out


def check_overflow(spark: SparkSession, data_dir: str, max_count: int = 4, strict: bool = False) -> DataFrame:
    """Key windows above the per-window guard."""
    out = windows.check_overflow(key_window_stats(spark, data_dir), max_count)
    return enforce(out, F.lit(False), "key window exceeds the event guard") if strict else out


def check_window_keys(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Each window's key count against numKeys."""
    out = windows.check_window_keys(keys_per_window(spark, data_dir), _settings(spark, data_dir))
    return enforce(out, "ok", "window key count differs from numKeys") if strict else out


def missing_keys_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected keys absent from each window that has events."""
    return windows.missing_keys_per_window(key_window_stats(spark, data_dir), _settings(spark, data_dir))


def missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty minutes between a topic's first and last window."""
    return windows.missing_windows(key_window_stats(spark, data_dir))


def key_window_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key windows per count value, per topic."""
    return windows.key_window_count_histogram(key_window_stats(spark, data_dir), _settings(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top keys by events per topic, with their share."""
    return windows.hot_keys(_events(spark, data_dir), k)


def unexpected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys outside the run's configured range."""
    return windows.unexpected_keys(_events(spark, data_dir), _settings(spark, data_dir))
