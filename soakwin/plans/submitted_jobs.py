"""Run every submitted soak job from its own properties file.

A job whose file lacks a setting is refused before anything is read for it.
The others make their own events or read a topic, as their file says, and
their windows are counted and checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.functions.event_time import batch_minute
from soakwin.functions.properties import DEFAULT_WINDOW_MS, REQUIRED_SETTINGS, parse_settings
from soakwin.operators import replay
from soakwin.operators.records import strict_events
from soakwin.plans.generator import in_place_totals
from soakwin.session import materialize, scratch_path
from soakwin.sources import tables

JOB = ["job_topic", "delay_ms"]


def job_plans(submissions: DataFrame) -> DataFrame:
    """Settings of each submission, with its event ``source``, ``missing`` settings and whether it may start."""
    parsed = parse_settings(submissions.withColumnRenamed("submission_id", "run_id"))
    in_place = F.array_contains("present", "generateInPlace")
    needed = F.filter(F.array(*map(F.lit, REQUIRED_SETTINGS)), lambda name: ~in_place | (name != "topic"))
    return (
        parsed.withColumn("source", F.when(in_place, "in_place").otherwise("topic"))
        .withColumn("missing", F.array_sort(F.array_except(needed, "present")))
        .withColumn("started", F.size("missing") == 0)
    )


def topic_totals(jobs: DataFrame, messages: DataFrame) -> DataFrame:
    """Window verdicts of jobs that read a topic, each on all records of the topic its settings name.

    Jobs with one topic and delay share their key windows; only the expected
    values differ.
    """
    jobs = jobs.select("run_id", F.col("topic_setting").alias("job_topic"), F.coalesce("slice_ms", F.lit(DEFAULT_WINDOW_MS)).alias("delay_ms"),
                       "expected_count", "num_keys_expected")
    # One name for each topic; as a list it reaches the scan, which skips all other topics.
    topics = [r.job_topic for r in jobs.select("job_topic").distinct().collect()]
    events = materialize(
        strict_events(messages.where(F.col("topic").isin(topics)))
        .select(F.col("topic").alias("job_topic"), batch_minute(F.col("timestamp")).alias("batch"), "user_id", "time_ms"))
    delays = jobs.select(*JOB).distinct()
    batches = events.groupBy("job_topic", "batch").agg(F.max("time_ms").alias("batch_max")).join(delays, "job_topic")
    watermarks = replay.batch_watermarks(batches, JOB)
    judged = replay.judge_events(events.join(delays, "job_topic"), watermarks, JOB)
    closed = replay.closed_key_windows(judged, replay.final_watermarks(watermarks, JOB), JOB)
    own = closed.join(jobs.select("run_id", *JOB), JOB)
    return replay.window_totals(own, ["run_id"], jobs.select("run_id", "expected_count", "num_keys_expected"))


def submitted_soak_jobs(spark: SparkSession, data_dir: str, slices: int = 5, seed: int = 0, out_path: str | None = None) -> DataFrame:
    """Per submission: its source, missing settings, whether it started, and how many of its windows failed.

    The window totals of all jobs are written to ``out_path``, by default a
    new folder below the checkpoint folder.
    """
    plans = materialize(job_plans(tables.live_submissions(spark, data_dir)))
    started = plans.where("started")
    totals = in_place_totals(started.where("source = 'in_place'"), slices, seed)
    readers = started.where("source = 'topic'")
    if not readers.isEmpty():
        totals = totals.unionByName(topic_totals(readers, tables.live_messages(spark, data_dir)))
    path = out_path or scratch_path(spark, "submitted-jobs")
    totals.withColumnRenamed("run_id", "submission_id").write.parquet(path)
    counted = spark.read.parquet(path).groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("windows"), F.count(F.when(~F.col("ok"), 1)).alias("failed_windows"))
    of_started = lambda c: F.when(F.col("started"), F.coalesce(c, F.lit(0))).alias(c)
    return (
        plans.withColumnRenamed("run_id", "submission_id").join(counted, "submission_id", "left")
        .select("submission_id", "source", "missing", "started", of_started("windows"), of_started("failed_windows"))
        .withColumn("passed", F.col("failed_windows") == 0)
    )
