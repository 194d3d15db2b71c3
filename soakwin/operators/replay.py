"""Micro-batch replay: what the streaming soak job emits, computed over a landed log.

The streaming job reads each stream (a run's topic) in micro-batches. A
batch's watermark is ``max(0, largest event time of earlier batches) - delay``;
an event whose one-minute window ends at or before its batch's watermark is
late and dropped; a key window is emitted once the watermark passes its end.
Those rules depend on each event only through its batch, so the whole run can
be replayed exactly from a small table of per-batch maxima:

1. one aggregate gives each (stream, batch) its largest event time;
2. a running maximum over that table (one row per batch, not per event)
   gives every batch its watermark;
3. the events join that table and are judged and aggregated in parallel.

The per-batch table grows with the number of micro-batches, not with the
events, and its join is left to adaptive execution, which broadcasts it once
it has measured it. ``stream`` names the columns identifying one stream, and
``batch`` an orderable column naming the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soakwin.functions.event_time import WINDOW_MS, window_start


def batch_watermarks(batches: DataFrame, stream: list[str], batch: str = "batch") -> DataFrame:
    """Watermarks per micro-batch.

    ``batches``: stream columns, ``batch``, ``batch_max`` (largest event time
    in the batch, null when it held no event) and ``delay_ms``. Adds
    ``batch_index`` (0, 1, ... per stream), ``wm_before`` (the batch's own
    watermark, from earlier batches) and ``wm_after`` (after the batch).
    """
    order = Window.partitionBy(*stream).orderBy(batch)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    through = order.rowsBetween(Window.unboundedPreceding, 0)
    top_before = F.greatest(F.coalesce(F.max("batch_max").over(before), F.lit(0)), F.lit(0))
    top_through = F.greatest(F.coalesce(F.max("batch_max").over(through), F.lit(0)), F.lit(0))
    return batches.select(
        *stream, batch, "batch_max", "delay_ms",
        (F.row_number().over(order) - 1).alias("batch_index"),
        (top_before - F.col("delay_ms")).alias("wm_before"),
        (top_through - F.col("delay_ms")).alias("wm_after"),
    )


def final_watermarks(watermarks: DataFrame, stream: list[str]) -> DataFrame:
    """The watermark after each stream's last batch: ``max(0, largest time) - delay``."""
    return watermarks.groupBy(*stream).agg(F.max("wm_after").alias("final_wm"))


def judge_events(events: DataFrame, watermarks: DataFrame, stream: list[str], batch: str = "batch",
                 window_ms: int = WINDOW_MS) -> DataFrame:
    """Each event with its window, its batch's watermark (``watermark_ms``) and ``late``."""
    wm = watermarks.select(*stream, batch, "batch_index", F.col("wm_before").alias("watermark_ms"),
                           "wm_after")
    start = window_start(F.col("time_ms"), window_ms)
    return (
        events.join(wm, stream + [batch])
        .withColumn("window_start_ms", start)
        .withColumn("late", F.col("window_start_ms") <= F.col("watermark_ms") - window_ms)
    )


def _kept_key_windows(judged: DataFrame, finals: DataFrame, stream: list[str]) -> DataFrame:
    """Key windows of kept events beside the stream's final watermark."""
    kept = judged.where(~F.col("late"))
    stats = kept.groupBy(*stream, "user_id", "window_start_ms").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min("time_ms").alias("first_time_ms"),
        F.max("time_ms").alias("last_time_ms"),
    )
    return stats.join(finals, stream)


def closed_key_windows(judged: DataFrame, finals: DataFrame, stream: list[str],
                       window_ms: int = WINDOW_MS) -> DataFrame:
    """Key windows of kept events whose window ends at or before the stream's final watermark."""
    kept = _kept_key_windows(judged, finals, stream)
    return kept.where(F.col("window_start_ms") <= F.col("final_wm") - window_ms).drop("final_wm")


def open_key_windows(judged: DataFrame, finals: DataFrame, stream: list[str],
                     window_ms: int = WINDOW_MS) -> DataFrame:
    """Key windows of kept events that the final watermark, ``watermark_ms``, has not passed yet."""
    kept = _kept_key_windows(judged, finals, stream)
    return kept.where(F.col("window_start_ms") > F.col("final_wm") - window_ms).withColumnRenamed("final_wm", "watermark_ms")


def window_totals(key_windows: DataFrame, stream: list[str], expected: DataFrame | None = None) -> DataFrame:
    """Per stream and window: num_keys and bad_key_windows, and the key-count verdicts.

    ``expected`` gives, per stream, ``expected_count`` and
    ``num_keys_expected``; a null expectation fails its check.
    """
    kw = key_windows
    if expected is not None:
        kw = kw.join(expected, stream, "left")
    else:
        kw = kw.withColumn("expected_count", F.lit(None).cast("bigint")) \
               .withColumn("num_keys_expected", F.lit(None).cast("bigint"))
    bad = F.coalesce(F.col("cnt") != F.col("expected_count"), F.lit(True))
    totals = kw.groupBy(*stream, "window_start_ms").agg(
        F.count(F.lit(1)).alias("num_keys"),
        F.count(F.when(bad, 1)).alias("bad_key_windows"),
        F.first("num_keys_expected").alias("_k"),
    )
    keys_ok = F.coalesce(F.col("num_keys") == F.col("_k"), F.lit(False))
    return totals.select(
        *stream, "window_start_ms", "num_keys", "bad_key_windows",
        keys_ok.alias("keys_ok"),
        (keys_ok & (F.col("bad_key_windows") == 0)).alias("ok"),
    )


def first_reaching(keys: DataFrame, watermarks: DataFrame, stream: list[str], value: str,
                   threshold: str, out: str) -> DataFrame:
    """For each distinct ``value`` of ``keys``, the first batch whose ``threshold`` reaches it.

    ``threshold`` never falls from one batch to the next, so the answer is
    the first batch at or after the value in one combined sort per stream.
    The sort holds the stream's distinct values plus its batches, not its
    events. Returns stream columns, ``value`` and ``out`` (batch_index, null
    when no batch reaches the value).
    """
    k = keys.select(*stream, F.col(value).alias("_v")).distinct() \
        .withColumn("_kind", F.lit(0)).withColumn("_b", F.lit(None).cast("bigint"))
    b = watermarks.select(*stream, F.col(threshold).alias("_v"), F.lit(1).alias("_kind"),
                          F.col("batch_index").cast("bigint").alias("_b"))
    w = Window.partitionBy(*stream).orderBy("_v", "_kind", "_b") \
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    both = k.unionByName(b)
    return (
        both.select(*stream, "_v", "_kind", F.first("_b", ignorenulls=True).over(w).alias(out))
        .where(F.col("_kind") == 0)
        .select(*stream, F.col("_v").alias(value), out)
    )
