"""Start a new soak stream from the key windows that another one left open.

The exported rows become the new stream's first micro-batch. Each stands for
all events of its key window so far, and a row without events carries the old
watermark, so the new stream judges what follows as the old one would have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soakwin.functions.event_time import MAX_TIMESTAMP_MS, WINDOW_MS, window_start

SUMMARY = "user_id BIGINT, time_ms BIGINT, cnt BIGINT, first_time_ms BIGINT, last_time_ms BIGINT"


def summaries(events: DataFrame) -> DataFrame:
    """Single events in the form in which open key windows are handed over."""
    return events.select("user_id", "time_ms", F.lit(1).cast("bigint").alias("cnt"),
                         F.col("time_ms").alias("first_time_ms"), F.col("time_ms").alias("last_time_ms"))


def first_batch(open_windows: DataFrame, watermark_ms: int, delay_ms: int) -> DataFrame:
    """The first micro-batch of a new stream: the open key windows of one topic, and its watermark."""
    windows = open_windows.select("user_id", F.col("last_time_ms").alias("time_ms"), "cnt", "first_time_ms", "last_time_ms")
    reached = watermark_ms + delay_ms
    return windows.unionByName(open_windows.sparkSession.createDataFrame([(None, reached, 0, reached, reached)], SUMMARY))


def merged_window_stream(rows: DataFrame, delay_ms: int, window_ms: int = WINDOW_MS) -> DataFrame:
    """Closed key windows, as ``key_window_stream`` gives them, from a stream of summaries."""
    most = MAX_TIMESTAMP_MS // 2
    clock = F.greatest(F.least(F.col("time_ms"), F.lit(most)), F.lit(-most)) + F.lit(delay_ms)
    stamped = rows.withColumn("_event_ts", F.timestamp_millis(clock)).withColumn("_start", window_start(F.col("time_ms"), window_ms))
    window = F.window("_event_ts", f"{window_ms} milliseconds", startTime=f"{delay_ms % window_ms} milliseconds")
    return (
        stamped.withWatermark("_event_ts", f"{delay_ms} milliseconds")
        .groupBy(window.alias("w"), F.col("_start").alias("window_start_ms"), "user_id")
        .agg(F.sum("cnt").alias("cnt"), F.min("first_time_ms").alias("first_time_ms"), F.max("last_time_ms").alias("last_time_ms"))
        .where("cnt > 0")
        .select("user_id", "window_start_ms", "cnt", "first_time_ms", "last_time_ms")
    )
