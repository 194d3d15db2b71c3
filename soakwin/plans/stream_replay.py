"""Jobs that report what the streaming soak job does, replayed exactly over the landed log.

Each topic is one stream read in micro-batches of one UTC minute of record
timestamp; records count once; events are strictly decoded; the watermark
delay is the run's timeSliceSize, else 60,000 ms. See
``soakwin.operators.replay`` for the rules and why the replay is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soakwin.functions.event_time import WINDOW_MS, batch_minute, minute_bucket, truncated_div
from soakwin.functions.properties import DEFAULT_WINDOW_MS, parse_settings, settings_by_topic
from soakwin.operators import causes, replay
from soakwin.operators.ordered import producer_retry_duplicates
from soakwin.operators.records import RECORD_KEY, decoded_records, lenient_strict_diff
from soakwin.operators.settings import validate_settings
from soakwin.session import materialize
from soakwin.sources import sinks, tables

STREAM = ["topic"]
LATE_DELAYS_MS = [0, 10_000, 30_000, 60_000, 120_000, 300_000, 600_000]


@dataclass
class Replay:
    """The pieces every replayed report is built from."""

    decoded: DataFrame      # each record once: key, timestamp, batch, reason, user_id, time_ms
    events: DataFrame       # valid events with their batch
    watermarks: DataFrame   # per topic and batch: batch_index, wm_before, wm_after
    finals: DataFrame       # per topic: final_wm
    judged: DataFrame       # events with window_start_ms, watermark_ms and late
    settings: DataFrame | None = None  # run settings per topic


def build_replay(spark: SparkSession, data_dir: str, delay_ms: int | None = None) -> Replay:
    """Decode, batch and judge the landed log; ``delay_ms`` overrides the runs' delay."""
    settings = settings_by_topic(tables.soak_runs(spark, data_dir))
    r = replay_log(tables.topic_messages(spark, data_dir), delay_ms, settings.select("topic", "delay_ms"))
    r.settings = settings
    return r


def replay_log(messages: DataFrame, delay_ms: int | None, delays: DataFrame | None = None) -> Replay:
    """Decode, batch and judge ``messages`` under ``delay_ms``, or else each topic's own delay from ``delays``."""
    # Decoded once and written to the checkpoint folder: every report below
    # reads these narrow rows several times (batch maxima, judged events,
    # final watermarks), and re-reading them is far cheaper than re-parsing
    # every payload. The write also cuts the lineage back to the raw log.
    decoded = (
        decoded_records(messages)
        .withColumn("batch", batch_minute(F.col("timestamp")))
    )
    decoded = materialize(decoded)
    batches = decoded.groupBy("topic", "batch").agg(F.max("time_ms").alias("batch_max"))
    if delay_ms is None:
        batches = batches.join(delays, "topic", "left")
    delay = F.lit(delay_ms) if delay_ms is not None else F.coalesce("delay_ms", F.lit(DEFAULT_WINDOW_MS))
    batches = batches.withColumn("delay_ms", delay.cast("bigint"))
    watermarks = replay.batch_watermarks(batches, STREAM)
    finals = replay.final_watermarks(watermarks, STREAM)
    events = decoded.where(F.col("reason").isNull()).select(*RECORD_KEY, "timestamp", "batch", "user_id", "time_ms")
    judged = replay.judge_events(events, watermarks, STREAM)
    return Replay(decoded, events, watermarks, finals, judged)


def _closed(r: Replay) -> DataFrame:
    return replay.closed_key_windows(r.judged, r.finals, STREAM)


def _expected(r: Replay) -> DataFrame:
    return r.settings.select("topic", "expected_count", "num_keys_expected")


def stream_key_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed key windows of the stream: count, first and last time of kept events."""
    return _closed(build_replay(spark, data_dir))


def stream_keys_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys per closed window, chained on the closed key windows."""
    kw = _closed(build_replay(spark, data_dir))
    return kw.groupBy("topic", "window_start_ms").agg(F.count(F.lit(1)).alias("num_keys"))


def soak_event_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The soak job's window verdicts: keys per closed window and bad key windows."""
    r = build_replay(spark, data_dir)
    return replay.window_totals(_closed(r), STREAM, _expected(r))


def failed_key_window_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key windows that fail their count check, their shortfall split among retries, late, misencoded and lost events."""
    r = build_replay(spark, data_dir)
    messages = tables.topic_messages(spark, data_dir)
    failed = causes.failed_key_windows(materialize(_closed(r)), _expected(r))
    return causes.explain_failures(failed, r.judged, producer_retry_duplicates(messages), lenient_strict_diff(messages))


def window_state_handover(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Key windows still open after each topic's last micro-batch, with its watermark; written to ``out_path`` if given.

    ``soakwin.streaming.handover`` starts a new stream from these rows.
    """
    r = build_replay(spark, data_dir)
    out = replay.open_key_windows(r.judged, r.finals, STREAM)
    if out_path is not None:
        sinks.write_table(out, out_path)
    return out


def watermark_late_events(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every event the stream drops as late, with the watermark it missed; written to ``out_path`` if given."""
    r = build_replay(spark, data_dir)
    out = r.judged.where("late").select(
        *RECORD_KEY, "user_id", "time_ms", "window_start_ms", "watermark_ms")
    if out_path is not None:
        sinks.write_table(out, out_path)
    return out


def stream_overflow_alerts(spark: SparkSession, data_dir: str, max_count: int = 4) -> DataFrame:
    """First batch after which a key window's running count of kept events exceeds ``max_count``.

    Counts are summed per (key window, batch) first, so the running sum runs
    over at most one row per batch of each key window.
    """
    r = build_replay(spark, data_dir)
    per_batch = (
        r.judged.where(~F.col("late"))
        .groupBy("topic", "user_id", "window_start_ms", "batch")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("topic", "user_id", "window_start_ms").orderBy("batch")
    running = per_batch.withColumn("cnt_at_alert", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        running.where(F.col("cnt_at_alert") > max_count)
        .groupBy("topic", "user_id", "window_start_ms")
        .agg(F.min_by(F.struct("batch", "cnt_at_alert"), F.col("batch")).alias("a"))
        .select("topic", "user_id", "window_start_ms",
                F.col("a.batch").alias("alert_minute"), F.col("a.cnt_at_alert").alias("cnt_at_alert"))
    )


def late_event_rate_by_delay(spark: SparkSession, data_dir: str,
                             delays_ms: list[int] | None = None) -> DataFrame:
    """Events each topic would drop as late under each candidate watermark delay.

    An event is late under delay d when ``max(0, M) - window_end >= d``, with
    M the largest time of earlier batches. One aggregate judges every event
    against every delay.
    """
    delays = delays_ms or LATE_DELAYS_MS
    r = build_replay(spark, data_dir, delay_ms=0)
    # With delay 0, watermark_ms is max(0, M).
    start, top = F.col("window_start_ms"), F.col("watermark_ms")
    counted = r.judged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count(F.when(start <= top - (WINDOW_MS + d), 1)).alias(f"late_{i}") for i, d in enumerate(delays)],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(d).cast("bigint").alias("delay_ms"), F.col(f"late_{i}").alias("late_events"))
        for i, d in enumerate(delays)
    ]))
    return (
        counted.select("topic", "events", stacked.alias("d"))
        .select("topic", "d.delay_ms", "events", "d.late_events",
                (F.col("d.late_events") / F.col("events")).alias("late_share"))
    )


def state_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key windows held in state after each micro-batch.

    A key window enters state with its first kept event's batch and leaves
    after the first batch whose watermark reaches its end. Each contributes
    +1 and -1 at those batches; a running sum over batches gives the count.
    """
    r = build_replay(spark, data_dir)
    kw = (
        r.judged.where(~F.col("late"))
        .groupBy("topic", "user_id", "window_start_ms")
        .agg(F.min("batch_index").alias("opened"))
    )
    closing = r.watermarks.withColumn("last_closed", F.col("wm_after") - WINDOW_MS)
    closes = replay.first_reaching(kw, closing, STREAM, "window_start_ms", "last_closed", "closed")
    kw = kw.join(closes, ["topic", "window_start_ms"], "left")
    deltas = (
        kw.select("topic", F.col("opened").alias("batch_index"), F.lit(1).alias("d"))
        .unionByName(kw.where(F.col("closed").isNotNull())
                     .select("topic", F.col("closed").alias("batch_index"), F.lit(-1).alias("d")))
        .groupBy("topic", "batch_index").agg(F.sum("d").alias("d"))
    )
    events_in = r.events.groupBy("topic", "batch").agg(F.count(F.lit(1)).alias("events_in_batch"))
    w = Window.partitionBy("topic").orderBy("batch_index").rowsBetween(Window.unboundedPreceding, 0)
    return (
        r.watermarks.join(deltas, ["topic", "batch_index"], "left")
        .join(events_in, ["topic", "batch"], "left")
        .select(
            "topic", F.col("batch").alias("batch_minute"),
            F.coalesce("events_in_batch", F.lit(0)).alias("events_in_batch"),
            F.col("wm_after").alias("watermark_ms"),
            F.coalesce(F.sum(F.coalesce("d", F.lit(0))).over(w), F.lit(0)).cast("bigint").alias("open_key_windows"),
        )
    )


def partition_watermark_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and batch: how far the slowest partition's event time trails the fastest.

    Per (partition, batch) maxima give each partition's running maximum at
    the batches where it changes; each value is carried forward over the
    batches until the partition's next change. The expansion is bounded by
    partitions times batches, a small table of metadata.
    """
    r = build_replay(spark, data_dir)
    per = r.events.groupBy("topic", "partition", "batch").agg(F.max("time_ms").alias("m"))
    per = per.join(r.watermarks.select("topic", "batch", "batch_index"), ["topic", "batch"])
    pw = Window.partitionBy("topic", "partition").orderBy("batch_index")
    per = per.select(
        "topic", "partition", "batch_index",
        F.max("m").over(pw.rowsBetween(Window.unboundedPreceding, 0)).alias("run_max"),
        F.lead("batch_index").over(pw).alias("next_change"),
    )
    last = r.watermarks.groupBy("topic").agg(F.max("batch_index").alias("last_index"))
    spans = per.join(last, "topic").select(
        "topic", "partition", "run_max",
        F.explode(F.sequence(F.col("batch_index"),
                             F.coalesce(F.col("next_change") - 1, F.col("last_index")))).alias("batch_index"))
    agg = spans.groupBy("topic", "batch_index").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.max("run_max").alias("fastest_ms"),
        F.min("run_max").alias("slowest_ms"),
    )
    return (
        agg.join(r.watermarks.select("topic", "batch", "batch_index"), ["topic", "batch_index"])
        .select("topic", F.col("batch").alias("batch_minute"), "partitions", "fastest_ms", "slowest_ms",
                (F.col("fastest_ms") - F.col("slowest_ms")).alias("skew_ms"))
    )


def batch_stream_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed key windows where the stream's count differs from the whole-log count."""
    r = build_replay(spark, data_dir)
    stream = _closed(r).select("topic", "user_id", "window_start_ms", F.col("cnt").alias("stream_cnt"))
    batch = (
        r.judged.groupBy("topic", "user_id", "window_start_ms").agg(F.count(F.lit(1)).alias("batch_cnt"))
        .join(r.finals, STREAM)
        .where(F.col("window_start_ms") <= F.col("final_wm") - WINDOW_MS)
        .drop("final_wm")
    )
    return (
        batch.join(stream, ["topic", "user_id", "window_start_ms"], "full_outer")
        .select("topic", "user_id", "window_start_ms",
                F.coalesce("batch_cnt", F.lit(0)).alias("batch_cnt"),
                F.coalesce("stream_cnt", F.lit(0)).alias("stream_cnt"))
        .where(F.col("batch_cnt") != F.col("stream_cnt"))
    )


def first_failure_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's earliest failing closed window, and its first bad key window."""
    r = build_replay(spark, data_dir)
    closed = _closed(r)
    totals = replay.window_totals(closed, STREAM, _expected(r))
    first = (
        totals.where(~F.col("ok"))
        .groupBy("topic")
        .agg(F.min_by(F.struct("window_start_ms", "bad_key_windows", "keys_ok"), F.col("window_start_ms")).alias("f"))
        .select("topic", "f.window_start_ms", "f.bad_key_windows", "f.keys_ok")
    )
    bad = (
        closed.join(_expected(r), "topic", "left")
        .where(F.coalesce(F.col("cnt") != F.col("expected_count"), F.lit(True)))
        .groupBy("topic", "window_start_ms")
        .agg(F.min_by(F.struct("user_id", "cnt"), F.col("user_id")).alias("b"))
    )
    return (
        first.join(bad, ["topic", "window_start_ms"], "left")
        .select("topic", "window_start_ms", "bad_key_windows", "keys_ok",
                F.col("b.user_id").alias("first_bad_user"), F.col("b.cnt").alias("first_bad_cnt"))
    )


def custom_window_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emissions of the hand-built per-key bucket counter.

    Buckets are ``time / 60,000`` truncated toward zero. After each batch,
    every held bucket below ``trunc(w / 60,000)`` is emitted and evicted, with
    ``w`` the watermark after the batch. Because that bound never falls, a
    bucket first closes at one batch c; events from batches up to c are
    emitted together at c, and each later batch's events re-create and emit
    the bucket in that same batch. Buckets that never close are not emitted.
    """
    r = build_replay(spark, data_dir)
    ev = r.judged.select("topic", "user_id", "batch_index", minute_bucket(F.col("time_ms")).alias("bucket"))
    bounds = r.watermarks.withColumn("_bound", truncated_div(F.col("wm_after"), WINDOW_MS))
    keys = ev.select("topic", (F.col("bucket") + 1).alias("_need")).distinct()
    closes = replay.first_reaching(keys, bounds, STREAM, "_need", "_bound", "close_index")
    ev = ev.withColumn("_need", F.col("bucket") + 1).join(closes, ["topic", "_need"])
    emitted = (
        ev.where(F.col("close_index").isNotNull())
        .withColumn("emit_index", F.greatest("batch_index", "close_index"))
        .groupBy("topic", "user_id", "bucket", "emit_index").agg(F.count(F.lit(1)).alias("cnt"))
    )
    return (
        emitted.join(_expected(r), "topic", "left")
        .select("topic", "user_id", "bucket", "cnt",
                F.coalesce(F.col("cnt") == F.col("expected_count"), F.lit(False)).alias("ok"))
    )


def soak_run_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One verdict line per run: records, rejects, late events and failed windows.

    With ``out_path`` the report is merged into the report table there,
    partitioned by run_id, so a re-run replaces its run's earlier row.
    """
    r = build_replay(spark, data_dir)
    runs = tables.soak_runs(spark, data_dir)
    messages = tables.topic_messages(spark, data_dir)
    landed = messages.groupBy("topic").agg(F.count(F.lit(1)).alias("landed_rows"))
    rec = r.decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("events"),
    )
    late = r.judged.groupBy("topic").agg(F.count(F.when(F.col("late"), 1)).alias("late_events"))
    closed = _closed(r).join(_expected(r), "topic", "left")
    kw = closed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("key_windows"),
        F.count(F.when(F.coalesce(F.col("cnt") != F.col("expected_count"), F.lit(True)), 1)).alias("bad_key_windows"),
    )
    totals = replay.window_totals(_closed(r), STREAM, _expected(r)).groupBy("topic").agg(
        F.count(F.lit(1)).alias("windows"), F.count(F.when(~F.col("ok"), 1)).alias("bad_windows"))
    checks = validate_settings(parse_settings(runs).withColumn("run_topic", F.col("topic")))
    zero = F.lit(0).cast("bigint")
    out = (
        runs.select("run_id", "topic")
        .join(landed, "topic", "left").join(rec, "topic", "left").join(late, "topic", "left")
        .join(kw, "topic", "left").join(totals, "topic", "left")
        .join(checks.select("run_id", F.col("ok").alias("settings_ok")), "run_id", "left")
    )
    counts = ["landed_rows", "records", "rejected", "events", "late_events", "key_windows",
              "bad_key_windows", "windows", "bad_windows"]
    out = out.select("run_id", "topic", *[F.coalesce(c, zero).alias(c) for c in counts], "settings_ok")
    passed = (F.col("settings_ok") & (F.col("rejected") == 0) & (F.col("late_events") == 0)
              & (F.col("bad_key_windows") == 0) & (F.col("bad_windows") == 0))
    report = out.withColumn("passed", F.coalesce(passed, F.lit(False)))
    if out_path is not None:
        sinks.merge_report(report, out_path)
    return report
