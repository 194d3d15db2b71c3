"""Reports on re-submitted sources, against results worked out by hand."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from soakwin.plans import live_topics


def at(clock: str) -> datetime:
    return datetime.fromisoformat(f"2026-01-01 12:{clock}")


def settings(events: int) -> str:
    return f"eventsKerPey: 1\neventsPerKeyPerGenerator: {events}\nnumKeys: 1\ntimeSliceSize: 60000\ntopic: live\n"


@pytest.fixture(scope="module")
def folder(spark):
    """Made up for the test: a source deployed anew at 12:02:10, and a topic that nobody submitted."""
    path = tempfile.mkdtemp(prefix="soakwin-live-")
    spark.createDataFrame(
        [(1, "live", at("00:00"), "v1", settings(1)), (2, "live", at("02:10"), "v2", settings(2))],
        "submission_id BIGINT, topic STRING, submitted_at TIMESTAMP, source_version STRING, properties STRING",
    ).write.parquet(f"{path}/live_submissions.parquet")
    event = lambda ms: b'{"time": %d, "userId": 0}' % ms
    live = [("00:10", event(10_000)), ("01:05", event(65_000)), ("01:06", event(65_000)), ("02:05", b"{bad"),
            ("02:20", event(130_000)), ("03:00", None), ("05:30", event(330_000))]
    rows = [(None, v, "live", 0, i, at(t), 0) for i, (t, v) in enumerate(live)]
    rows += [rows[0], (None, event(0), "stray", 0, 5, at("00:01"), 0), (None, event(200_000), "stray", 0, 6, at("03:00"), 0)]
    spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
                                "timestampType INT").write.parquet(f"{path}/live_messages.parquet")
    return path


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rejected_records_beside_the_latest_submission(spark, folder):
    assert rows_of(live_topics.quarantine_rate_per_minute(spark, folder)) == [
        ("live", at("02:00"), "not_json", 1, 2, 2, "v2", 0),
        ("live", at("03:00"), "null_value", 1, 1, 2, "v2", 1)]


def test_submissions_compared_with_the_one_before(spark, folder):
    assert rows_of(live_topics.submission_comparison(spark, folder)) == [
        (1, None, 4, 4 / 3, 0.25, 0.25, None, None, None),
        (2, 1, 3, 1.0, 1 / 3, 0.0, 4 / 3, 0.25, 0.25)]


def test_latency_of_closed_key_windows(spark, folder):
    assert rows_of(live_topics.key_window_emit_latency(spark, folder)) == [
        ("live", 0, 0, at("02:00"), 120_000.0),
        ("live", 0, 120_000, at("05:00"), 180_000.0),
        ("live", 0, 60_000, at("05:00"), 240_000.0),
        ("stray", 0, 0, at("03:00"), None)]


def test_faults_of_data_and_of_settings(spark, folder):
    assert rows_of(live_topics.window_totals_with_settings_drift(spark, folder)) == [
        ("live", 0, 1, 1, 1, 1, 0, True, True, "none"),
        ("live", 120_000, 2, 1, 1, 2, 1, True, False, "settings"),
        ("live", 60_000, 1, 1, 1, 1, 1, True, False, "settings"),
        ("stray", 0, None, 1, None, None, 1, False, False, "data")]
