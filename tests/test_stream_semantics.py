"""Late data across micro-batches: the streaming job, the batch replay and a brute force agree."""

from __future__ import annotations

import datetime
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from soakwin.plans import stream_replay

TOPIC = "soak-test-topic"
# Made-up run settings for the test: 60 s slices, so the watermark delay is 60,000 ms.
PROPERTIES = "# test run\neventsKerPey: 1\neventsPerKeyPerGenerator: 2\nnumKeys: 3\ntimeSliceSize: 60000\n" \
             "topic: soak-test-topic\n"

# (minute of arrival, user_id, time_ms): five micro-batches with late and far-future events.
ARRIVALS = [
    (0, 1, 10_000), (0, 1, 50_000), (0, 2, 20_000),
    (1, 1, 130_000),
    (2, 1, 30_000),
    (3, 1, 40_000), (3, 2, 65_000), (3, 0, -70_000),
    (4, 9, 600_000),
]


# Made-up broken clocks: epoch microseconds and nanoseconds, and the ends of the 64-bit range.
BROKEN_CLOCKS = [
    (0, 1, 10_000), (0, 1, -(2**63)), (0, 2, -(2**63) + 70_000),
    (1, 1, 1_767_225_600_000_000), (1, 2, 20_000),
    (2, 1, 30_000), (2, 2, 1_767_225_600_000_000_000),
    (3, 1, 2**63 - 1), (3, 1, 1_767_225_600_000_001),
    (4, 2, 40_000), (4, 2, 2**63 - 1),
]


def _write_tables(spark, folder: str, arrivals=ARRIVALS) -> None:
    base = datetime.datetime(2026, 1, 1, 0, 0, 0)
    rows = []
    for offset, (minute, user, t) in enumerate(arrivals):
        ts = base + datetime.timedelta(minutes=minute, seconds=1)
        value = json.dumps({"time": t, "userId": user}).encode()
        rows.append((None, value, TOPIC, 0, offset, ts, 0))
    # A replayed copy of one record and an undecodable record, both made up for the test.
    rows.append(rows[0])
    rows.append((None, b"{bad", TOPIC, 0, len(arrivals), base + datetime.timedelta(minutes=4), 0))
    schema = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
              "timestampType INT")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/topic_messages.parquet")
    spark.createDataFrame([(1, TOPIC, base, PROPERTIES)],
                          "run_id BIGINT, topic STRING, submitted_at TIMESTAMP, properties STRING") \
        .write.parquet(f"{folder}/soak_runs.parquet")


def _brute_force():
    """Walk the batches in order, applying the watermark rule directly."""
    delay = 60_000
    top = None
    kept = {}
    late = []
    for minute in sorted({a[0] for a in ARRIVALS}):
        wm = max(0, top if top is not None else 0) - delay
        batch = [a for a in ARRIVALS if a[0] == minute]
        for _, user, t in batch:
            start = t - t % 60_000
            if start + 60_000 <= wm:
                late.append((user, t))
            else:
                kept.setdefault((user, start), []).append(t)
        batch_top = max(t for _, _, t in batch)
        top = batch_top if top is None else max(top, batch_top)
    final = max(0, top) - delay
    closed = {(TOPIC, u, s, len(ts), min(ts), max(ts)) for (u, s), ts in kept.items() if s + 60_000 <= final}
    return closed, late


@pytest.fixture(scope="module")
def late_tables(spark):
    folder = tempfile.mkdtemp(prefix="soak-late-")
    _write_tables(spark, folder)
    return folder


def test_replay_matches_brute_force(spark, late_tables):
    closed, late = _brute_force()
    got = {tuple(r) for r in stream_replay.stream_key_window_stats(spark, late_tables).collect()}
    assert got == closed
    dropped = {(r["user_id"], r["time_ms"]) for r in stream_replay.watermark_late_events(spark, late_tables).collect()}
    assert dropped == set(late)
    assert (1, 30_000) in dropped and (1, 40_000) in dropped


def test_state_and_alerts(spark, late_tables):
    profile = stream_replay.state_size_profile(spark, late_tables).orderBy("batch_minute").collect()
    assert [r["events_in_batch"] for r in profile] == [3, 1, 1, 3, 1]
    # After the last batch the watermark is 540,000; only user 9's window stays open.
    assert profile[-1]["watermark_ms"] == 540_000 and profile[-1]["open_key_windows"] == 1
    custom = stream_replay.custom_window_counter(spark, late_tables)
    assert custom.where(F.col("user_id") == 9).count() == 0


@pytest.fixture(scope="module")
def broken_clock_tables(spark):
    folder = tempfile.mkdtemp(prefix="soakwin-clocks-")
    _write_tables(spark, folder, BROKEN_CLOCKS)
    return folder


@pytest.mark.parametrize("report", [
    stream_replay.soak_event_counter, stream_replay.state_size_profile, stream_replay.late_event_rate_by_delay,
    stream_replay.batch_stream_agreement, stream_replay.watermark_late_events])
def test_reports_take_broken_clocks(spark, broken_clock_tables, report):
    assert report(spark, broken_clock_tables).collect() is not None


def test_replay_reports_match_reference_sql_on_late_data(spark, late_tables):
    from compare import assert_same_rows

    from soakwin.plans import reference_sql

    cases = {
        "stream_key_window_stats": (stream_replay.stream_key_window_stats, reference_sql.STREAM_KEY_WINDOW_STATS),
        "stream_keys_per_window": (stream_replay.stream_keys_per_window, reference_sql.STREAM_KEYS_PER_WINDOW),
        "watermark_late_events": (stream_replay.watermark_late_events, reference_sql.WATERMARK_LATE_EVENTS),
        "soak_event_counter": (stream_replay.soak_event_counter, reference_sql.SOAK_EVENT_COUNTER),
        "late_event_rate_by_delay": (stream_replay.late_event_rate_by_delay,
                                     reference_sql.LATE_EVENT_RATE_BY_DELAY),
        "batch_stream_agreement": (stream_replay.batch_stream_agreement, reference_sql.BATCH_STREAM_AGREEMENT),
        "first_failure_per_run": (stream_replay.first_failure_per_run, reference_sql.FIRST_FAILURE_PER_RUN),
        "state_size_profile": (stream_replay.state_size_profile, reference_sql.STATE_SIZE_PROFILE),
        "partition_watermark_skew": (stream_replay.partition_watermark_skew,
                                     reference_sql.PARTITION_WATERMARK_SKEW),
        "stream_overflow_alerts": (stream_replay.stream_overflow_alerts, reference_sql.STREAM_OVERFLOW_ALERTS),
        "soak_run_report": (stream_replay.soak_run_report, reference_sql.SOAK_RUN_REPORT),
        "custom_window_counter": (stream_replay.custom_window_counter, reference_sql.CUSTOM_WINDOW_COUNTER),
    }
    from soakwin.plans import partitions

    cases["clock_fault_events"] = (partitions.clock_fault_events, reference_sql.CLOCK_FAULT_EVENTS)
    for name, (job, sql) in cases.items():
        assert_same_rows(job(spark, late_tables), late_tables, sql)
