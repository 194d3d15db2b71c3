"""What one task takes stays the same however large the tables are."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from soakwin.session import TASK_BYTES, TASK_SIZES
from soakwin.sources import tables


def test_reading_a_topic_log_bounds_the_tasks(spark, tmp_path):
    # Made up for the test: payloads of random digits, which compress badly.
    (
        spark.range(300_000, numPartitions=1)
        .select(F.lit(None).cast("binary").alias("key"), F.sha2(F.col("id").cast("string"), 512).cast("binary").alias("value"),
                F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                F.lit(datetime(2026, 1, 1)).alias("timestamp"), F.lit(0).alias("timestampType"))
        .write.option("parquet.block.size", 4 << 20).parquet(tables.table_path(str(tmp_path), tables.TOPIC_MESSAGES))
    )
    session = spark.newSession()
    for key in TASK_SIZES:
        session.conf.set(key, "1g")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    assert tables.topic_messages(session, str(tmp_path)).rdd.getNumPartitions() > 1
    assert [int(session.conf.get(key)) for key in TASK_SIZES] == [TASK_BYTES] * 2


def test_smaller_limits_stay(spark, sf_small):
    session = spark.newSession()
    session.conf.set(TASK_SIZES[0], "8m")
    tables.topic_messages(session, sf_small)
    assert session.conf.get(TASK_SIZES[0]) == "8m"
