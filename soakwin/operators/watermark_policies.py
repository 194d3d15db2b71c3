"""What a stream drops and holds when its watermark follows the fastest or the slowest partition.

One fast partition moves a shared watermark on and makes the others' events
late. Waiting for the slowest partition drops fewer events, but keeps key
windows in state for longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soakwin.functions.event_time import WINDOW_MS, window_start
from soakwin.operators import replay

POLICY = ["topic", "policy"]


def slowest_watermarks(decoded: DataFrame, watermarks: DataFrame) -> DataFrame:
    """``watermarks`` as they are when each batch waits for the partition that is furthest behind.

    A partition counts from the first batch on if the topic has any record
    in it, valid or not; until its first event it stands at time 0. The grid
    of partitions and batches holds no events.
    """
    tops = decoded.groupBy("topic", "partition", "batch").agg(F.max("time_ms").alias("top"))
    grid = (
        tops.select("topic", "partition").distinct()
        .join(watermarks.select("topic", "batch", "batch_index", "delay_ms"), "topic")
        .join(tops, ["topic", "partition", "batch"], "left")
    )
    order = Window.partitionBy("topic", "partition").orderBy("batch_index")
    reached = lambda last: F.greatest(F.max("top").over(order.rowsBetween(Window.unboundedPreceding, last)), F.lit(0))
    return (
        grid.select("topic", "batch", "batch_index", "delay_ms", reached(-1).alias("before"), reached(0).alias("after"))
        .groupBy("topic", "batch", "batch_index")
        .agg((F.min("before") - F.first("delay_ms")).alias("wm_before"), (F.min("after") - F.first("delay_ms")).alias("wm_after"))
    )


def policy_costs(events: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Per topic and policy: late_events, closed_key_windows and peak_open_key_windows.

    ``watermarks`` has a row for each topic, ``policy`` and batch. Events of
    one key window and batch share their fate, so they are counted together
    before any policy judges them.
    """
    cells = events.groupBy("topic", "user_id", window_start(F.col("time_ms")).alias("window_start_ms"), "batch").agg(
        F.count(F.lit(1)).alias("n"))
    late = F.col("window_start_ms") <= F.col("wm_before") - WINDOW_MS
    judged = cells.join(watermarks, ["topic", "batch"])
    windows = judged.groupBy(*POLICY, "user_id", "window_start_ms").agg(
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late"), F.min(F.when(~late, F.col("batch_index"))).alias("opened"))
    closing = watermarks.withColumn("last_closed", F.col("wm_after") - WINDOW_MS)
    closes = replay.first_reaching(windows, closing, POLICY, "window_start_ms", "last_closed", "closed")
    # Key windows that open and close at the same batches, counted: a few rows for each pair of batches.
    spans = windows.join(closes, [*POLICY, "window_start_ms"]).groupBy(*POLICY, "opened", "closed").agg(
        F.sum("late").alias("late"), F.count(F.lit(1)).alias("windows"))
    kept = spans.where("opened IS NOT NULL")
    steps = kept.select(*POLICY, F.col("opened").alias("batch_index"), F.col("windows").alias("step")).unionByName(
        kept.where("closed IS NOT NULL").select(*POLICY, F.col("closed").alias("batch_index"), (-F.col("windows")).alias("step")))
    order = Window.partitionBy(*POLICY).orderBy("batch_index")
    peaks = (
        steps.groupBy(*POLICY, "batch_index").agg(F.sum("step").alias("step"))
        .select(*POLICY, F.sum("step").over(order).alias("open"))
        .groupBy(*POLICY).agg(F.max("open").alias("peak"))
    )
    totals = spans.groupBy(*POLICY).agg(
        F.sum("late").alias("late"), F.sum(F.expr("if(opened IS NOT NULL AND closed IS NOT NULL, windows, 0)")).alias("closed"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return watermarks.select(*POLICY).distinct().join(totals, POLICY, "left").join(peaks, POLICY, "left").select(
        *POLICY, count("late").alias("late_events"), count("closed").alias("closed_key_windows"), count("peak").alias("peak_open_key_windows"))
