"""Key windows published again when late events arrive, so that no event is lost to the watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soakwin.functions.event_time import WINDOW_MS
from soakwin.operators import replay


def key_window_revisions(judged: DataFrame, watermarks: DataFrame, stream: list[str]) -> DataFrame:
    """Every publication of every key window, with ``revision`` 0, 1, ... and the batch that published it.

    The batch whose watermark passes a window's end publishes its events so
    far. Each later batch with events of that key window publishes it again,
    counting all of them. A key window whose events all come late is first
    published by the first of their batches. Windows still open at the end
    have no rows. Events are merged by key window and batch before any row is
    numbered, so a hot key costs one row a batch.
    """
    key = [*stream, "user_id", "window_start_ms"]
    per_batch = judged.groupBy(*key, "batch_index").agg(
        F.count(F.lit(1)).alias("n"), F.min("time_ms").alias("low"), F.max("time_ms").alias("high"))
    closing = watermarks.withColumn("last_closed", F.col("wm_after") - WINDOW_MS)
    closes = replay.first_reaching(per_batch, closing, stream, "window_start_ms", "last_closed", "closed").where("closed IS NOT NULL")
    published = (
        per_batch.join(closes, [*stream, "window_start_ms"])
        .groupBy(*key, F.greatest("batch_index", "closed").alias("batch_index"))
        .agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    )
    order = Window.partitionBy(*key).orderBy("batch_index")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = published.select(
        *key, "batch_index", (F.row_number().over(order) - 1).cast("bigint").alias("revision"),
        F.sum("n").over(so_far).alias("cnt"), F.min("low").over(so_far).alias("first_time_ms"),
        F.max("high").over(so_far).alias("last_time_ms"),
        F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("previous_cnt"))
    return numbered.join(watermarks.select(*stream, "batch_index", F.col("batch").alias("published_minute")), [*stream, "batch_index"]).select(
        *key, "revision", "published_minute", "cnt", "first_time_ms", "last_time_ms", "previous_cnt")
