"""Troubled minutes of long-running topics, condensed into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def incidents(minutes: DataFrame, faults: list[str]) -> DataFrame:
    """Longest unbroken runs of troubled minutes per topic, with ``silent_minutes`` and the sum of each fault.

    ``minutes`` has a row for each topic and ``minute`` with records, and a
    count for each of ``faults``. A minute is troubled if one of them is above
    0, or if it has no row between the topic's first and last one. A silence is
    one row however long it lasts.
    """
    order = Window.partitionBy("topic").orderBy("start_minute")
    # Minutes as whole numbers since the epoch.
    busy = minutes.select("topic", F.expr("unix_seconds(minute) div 60").alias("start_minute"), *faults)
    before = F.lag("start_minute").over(order)
    silences = busy.select("topic", (before + 1).alias("first"), (F.col("start_minute") - 1).alias("end_minute")).where("first <= end_minute").select(
        "topic", F.col("first").alias("start_minute"), "end_minute", (F.col("end_minute") - F.col("first") + 1).alias("silent_minutes"),
        *[F.lit(0).cast("bigint").alias(c) for c in faults])
    faulty = busy.where(" OR ".join(f"{c} > 0" for c in faults)).select(
        "topic", "start_minute", F.col("start_minute").alias("end_minute"), F.lit(0).cast("bigint").alias("silent_minutes"), *faults)
    begins = F.coalesce(F.lag("end_minute").over(order) + 1 != F.col("start_minute"), F.lit(True)).cast("int")
    runs = faulty.unionByName(silences).withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    instant = lambda minute: F.timestamp_seconds(minute * 60)
    return runs.groupBy("topic", "run").agg(
        instant(F.min("start_minute")).alias("start_minute"), instant(F.max("end_minute")).alias("end_minute"),
        *[F.sum(c).alias(c) for c in ["silent_minutes", *faults]]).drop("run")
