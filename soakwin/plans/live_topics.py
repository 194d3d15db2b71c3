"""Jobs on long-running topics, whose event source is submitted again and again.

A restart or a deploy is a new submission of the topic's source. These reports
set what arrived beside the submission that sent it, so that a change in rate,
bad payloads or window totals can be traced to a deploy or to its settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soakwin.functions.event_time import WINDOW_MS, batch_minute
from soakwin.functions.properties import DEFAULT_WINDOW_MS, parse_settings
from soakwin.operators import ordered, replay
from soakwin.operators.incidents import incidents
from soakwin.operators.records import RECORD_KEY, decoded_records
from soakwin.operators.revisions import key_window_revisions
from soakwin.operators.watermark_policies import policy_costs, slowest_watermarks
from soakwin.plans.stream_replay import STREAM, replay_log
from soakwin.session import scratch_path
from soakwin.sources import sinks, tables


def _in_force(submissions: DataFrame) -> DataFrame:
    """Submissions with the span in which each was its topic's latest: from ``submitted_at`` up to ``until``.

    Of submissions at the same instant only the one with the largest id has a span that is not empty.
    """
    order = Window.partitionBy("topic").orderBy("submitted_at", "submission_id")
    return submissions.withColumn("until", F.lead("submitted_at").over(order)) \
                      .withColumn("nth", F.row_number().over(order))


def _with_submission(rows: DataFrame, spans: DataFrame, instant: str, how: str, reach_back: bool = False) -> DataFrame:
    """Join each row to the submission of its topic in force at ``instant``.

    With ``reach_back`` the first submission also holds everything before it.
    """
    r, s = rows.alias("r"), spans.alias("s")
    at = F.col(f"r.{instant}")
    begun = F.col("s.submitted_at") <= at
    if reach_back:
        begun = begun | (F.col("s.nth") == 1)
    on = (F.col("r.topic") == F.col("s.topic")) & begun & (F.col("s.until").isNull() | (at < F.col("s.until")))
    return r.join(s, on, how).select("r.*", *[f"s.{c}" for c in spans.columns if c != "topic"])


def quarantine_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per topic, reason and minute, beside the submission in force at the minute's end."""
    per_reason = (
        decoded_records(tables.live_messages(spark, data_dir))
        .groupBy("topic", batch_minute(F.col("timestamp")).alias("minute"), "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
        .withColumn("records", F.sum("rejected").over(Window.partitionBy("topic", "minute")))
        .where(F.col("reason").isNotNull())
        .withColumn("last_instant", F.expr("minute + INTERVAL '59.999999' SECOND"))
    )
    spans = _in_force(tables.live_submissions(spark, data_dir).drop("properties"))
    since = F.expr("(unix_millis(minute) - unix_millis(date_trunc('minute', submitted_at))) div 60000")
    return _with_submission(per_reason, spans, "last_instant", "left").select(
        "topic", "minute", "reason", "rejected", "records", "submission_id", "source_version",
        since.alias("minutes_since_submission"))


def submission_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submission's record rate and shares of rejected and repeated records, beside those of the one before.

    Records sent before a topic's first submission belong to none and are left out.
    """
    messages = tables.live_messages(spark, data_dir)
    submissions = tables.live_submissions(spark, data_dir).select("submission_id", "topic", "submitted_at")
    repeats = ordered.producer_retry_duplicates(messages).withColumn("repeated", F.lit(1))
    records = decoded_records(messages).select(*RECORD_KEY, "timestamp", F.col("reason").isNotNull().cast("int").alias("rejected"))
    per_minute = (
        _with_submission(records.join(repeats, RECORD_KEY, "left"), _in_force(submissions), "timestamp", "inner")
        .groupBy("submission_id", batch_minute(F.col("timestamp")).alias("minute"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("rejected").alias("rejected"), F.count("repeated").alias("repeated"))
    )
    measured = per_minute.groupBy("submission_id").agg(
        F.sum("records").alias("records"),
        (F.sum("records") / F.count(F.lit(1))).alias("records_per_minute"),
        (F.sum("rejected") / F.sum("records")).alias("rejected_share"),
        (F.sum("repeated") / F.sum("records")).alias("repeated_share"),
    )
    order = Window.partitionBy("topic").orderBy("submitted_at", "submission_id")
    rates = ["records_per_minute", "rejected_share", "repeated_share"]
    return submissions.join(measured, "submission_id", "left").select(
        "submission_id", F.lag("submission_id").over(order).alias("previous_id"),
        F.coalesce("records", F.lit(0)).alias("records"), *rates,
        *[F.lag(c).over(order).alias(f"previous_{c}") for c in rates])


def key_window_emit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each closed key window, the micro-batch that emitted it and how long after the window's end that was.

    Event time 0 is the topic's first submission. The latency is negative for
    a window closed early by a jump in event time.
    """
    r = replay_log(tables.live_messages(spark, data_dir), DEFAULT_WINDOW_MS)
    closed = replay.closed_key_windows(r.judged, r.finals, STREAM).select("topic", "user_id", "window_start_ms")
    ends = closed.select("topic", (F.col("window_start_ms") + WINDOW_MS).alias("end_ms"))
    emitted = replay.first_reaching(ends, r.watermarks, STREAM, "end_ms", "wm_after", "batch_index").join(
        r.watermarks.select("topic", "batch_index", F.col("batch").alias("emit_minute")), ["topic", "batch_index"])
    zero = tables.live_submissions(spark, data_dir).groupBy("topic").agg(F.min("submitted_at").alias("zero"))
    # In decimals, since a broken clock's window may end further back than 64 bits of microseconds reach.
    latency = F.expr("double(unix_micros(emit_minute) + 60000000 - unix_micros(zero) - end_ms * 1000BD) / 1000")
    windows = emitted.join(zero, "topic", "left").select(
        "topic", (F.col("end_ms") - WINDOW_MS).alias("window_start_ms"), "emit_minute", latency.alias("latency_ms"))
    return closed.join(windows, ["topic", "window_start_ms"]).select(
        "topic", "user_id", "window_start_ms", "emit_minute", "latency_ms")


def window_totals_with_settings_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals checked against the settings of the submission that sent most of the window's events.

    ``fault`` is ``settings`` where another submission's settings would pass
    the window, ``data`` where none would, and ``none`` for a good window.
    """
    r = replay_log(tables.live_messages(spark, data_dir), DEFAULT_WINDOW_MS)
    submissions = tables.live_submissions(spark, data_dir)
    settings = parse_settings(submissions.withColumnRenamed("submission_id", "run_id")).select(
        F.col("run_id").alias("submission_id"), "num_keys_expected", "expected_count")
    spans = _in_force(submissions.select("submission_id", "topic", "submitted_at"))

    window = ["topic", "window_start_ms"]
    kept = r.judged.where(~F.col("late")).select(*window, "timestamp")
    sender = (
        _with_submission(kept, spans, "timestamp", "inner", reach_back=True)
        .groupBy(*window, "submission_id", "nth").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*window).agg(F.max_by("submission_id", F.struct("n", "nth")).alias("submission_id"))
        .join(settings, "submission_id")
    )
    # Key windows by their count: a few rows a window, however many keys it has.
    counts = replay.closed_key_windows(r.judged, r.finals, STREAM).groupBy(*window, "cnt").agg(F.count(F.lit(1)).alias("keys"))
    good = F.coalesce(F.col("cnt") == F.col("expected_count"), F.lit(False))
    totals = (
        counts.join(sender, window, "left")
        .groupBy(*window, "submission_id", "num_keys_expected", "expected_count")
        .agg(F.sum("keys").alias("num_keys"), F.sum(F.when(good, 0).otherwise(F.col("keys"))).alias("bad_key_windows"),
             F.min("cnt").alias("least"), F.max("cnt").alias("most"))
        .withColumn("keys_ok", F.coalesce(F.col("num_keys") == F.col("num_keys_expected"), F.lit(False)))
        .withColumn("ok", F.col("keys_ok") & (F.col("bad_key_windows") == 0))
    )
    passing = submissions.select("submission_id", "topic").join(settings, "submission_id").select(
        "topic", F.col("num_keys_expected").alias("num_keys"), F.col("expected_count").alias("least"),
        F.col("expected_count").alias("most"), F.lit(True).alias("passes")).distinct()
    fault = F.when(F.col("ok"), "none").when(F.col("passes"), "settings").otherwise("data")
    return totals.join(passing, ["topic", "num_keys", "least", "most"], "left").select(
        *window, "submission_id", "num_keys", "num_keys_expected", "expected_count", "bad_key_windows",
        "keys_ok", "ok", fault.alias("fault"))


def late_window_corrections(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Publish closed key windows, and again with their new counts when late events arrive.

    The table at ``table_path``, a new one by default, keeps the latest
    revision of each key window. Returns the publications that it didn't hold.
    """
    r = replay_log(tables.live_messages(spark, data_dir), DEFAULT_WINDOW_MS)
    revisions = key_window_revisions(r.judged, r.watermarks, STREAM)
    return sinks.publish_revisions(revisions, table_path or scratch_path(spark, "current-key-windows"))


def watermark_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events dropped and key windows held when the watermark follows the fastest partition, and when it waits for the slowest."""
    r = replay_log(tables.live_messages(spark, data_dir), DEFAULT_WINDOW_MS)
    slowest = slowest_watermarks(r.decoded, r.watermarks)
    both = r.watermarks.select(*slowest.columns, F.lit("fastest").alias("policy")).unionByName(
        slowest.withColumn("policy", F.lit("slowest")))
    return policy_costs(r.events, both)


def soak_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of troubled minutes of each topic: what went wrong, and the submission in force when it began."""
    messages = tables.live_messages(spark, data_dir)
    r = replay_log(messages, DEFAULT_WINDOW_MS)
    repeats = ordered.producer_retry_duplicates(messages).withColumn("repeated", F.lit(1))
    late = r.judged.where("late").groupBy("topic", "batch").agg(F.count(F.lit(1)).alias("late_events"))
    minutes = (
        r.decoded.join(repeats, RECORD_KEY, "left")
        .groupBy("topic", "batch").agg(F.count("reason").alias("rejected"), F.count("repeated").alias("repeated"))
        .join(late, ["topic", "batch"], "left").na.fill(0, ["late_events"]).withColumnRenamed("batch", "minute")
    )
    found = incidents(minutes, ["rejected", "repeated", "late_events"]).withColumn(
        "last_instant", F.expr("start_minute + INTERVAL '59.999999' SECOND"))
    spans = _in_force(tables.live_submissions(spark, data_dir).drop("properties"))
    since = F.expr("(unix_millis(start_minute) - unix_millis(date_trunc('minute', submitted_at))) div 60000")
    return _with_submission(found, spans, "last_instant", "left").select(
        "topic", "start_minute", "end_minute", "silent_minutes", "rejected", "repeated", "late_events",
        "submission_id", "source_version", since.alias("minutes_since_submission"))
