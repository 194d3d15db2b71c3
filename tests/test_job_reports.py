"""Submitted jobs, causes of failed key windows and the handover of open ones, against rows worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from soakwin.plans import stream_replay, submitted_jobs

MESSAGES = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


def at(minute: int, second: int = 0) -> datetime:
    return datetime(2026, 1, 1, 12, minute, second)


def event(time_ms: int, user: int = 0) -> bytes:
    return b'{"time": %d, "userId": %d}' % (time_ms, user)


def settings(**changed: str | None) -> str:
    lines = {"eventsKerPey": "1", "eventsPerKeyPerGenerator": "2", "numKeys": "2", "timeSliceSize": "60000", "topic": "live"} | changed
    return "\n".join(f"{k}: {v}" for k, v in lines.items() if v is not None)


@pytest.fixture
def submissions(spark, tmp_path):
    """Made up for the test: jobs that read a topic, that make their own events, and that lack settings."""
    def write(*files: str) -> str:
        spark.createDataFrame([(i, "live", at(0), "v1", f) for i, f in enumerate(files)],
                              "submission_id BIGINT, topic STRING, submitted_at TIMESTAMP, source_version STRING, properties STRING",
                              ).write.parquet(f"{tmp_path}/live_submissions.parquet")
        return str(tmp_path)

    return write


def test_refused_jobs_read_nothing(spark, submissions):
    folder = submissions(settings(numKeys=None, topic=None), settings(eventsKerPey=None, generateInPlace="soTrue", topic=None),
                         settings(generateInPlace="soTrue", topic=None))
    # There is no table of messages, so reading it would fail.
    assert sorted(map(tuple, submitted_jobs.submitted_soak_jobs(spark, folder).collect())) == [
        (0, "topic", ["numKeys", "topic"], False, None, None, None),
        (1, "in_place", ["eventsKerPey"], False, None, None, None),
        (2, "in_place", [], True, 3, 0, True)]


def test_jobs_judge_one_topic_by_their_own_settings(spark, submissions):
    folder = submissions(settings(), settings(numKeys="3"), settings(timeSliceSize="600000"), settings(topic="other"))
    # Window 0 holds two events of both users, window 60000 lacks one; the last event closes both.
    times = [(1_000, 0), (2_000, 0), (3_000, 1), (4_000, 1), (61_000, 0), (62_000, 0), (63_000, 1), (200_000, 0)]
    spark.createDataFrame([(None, event(t, u), "live", 0, i, at(t // 60_000), 0) for i, (t, u) in enumerate(times)], MESSAGES,
                          ).write.parquet(f"{folder}/live_messages.parquet")
    assert sorted(map(tuple, submitted_jobs.submitted_soak_jobs(spark, folder).collect())) == [
        (0, "topic", [], True, 2, 1, False), (1, "topic", [], True, 2, 2, False),
        (2, "topic", [], True, 0, 0, True), (3, "topic", [], True, 0, 0, True)]


def test_causes_of_failed_key_windows(spark, tmp_path):
    spark.createDataFrame([(1, "live", at(0), settings(numKeys="5"))], "run_id BIGINT, topic STRING, submitted_at TIMESTAMP, properties STRING",
                          ).write.parquet(f"{tmp_path}/soak_runs.parquet")
    # Two events are expected of each user in window 0. The payloads with a string for a number are made up for the test.
    sent = [
        (0, event(1_000, 0)), (0, event(1_000, 0)), (0, event(2_000, 0)),             # user 0: one sent again
        (0, event(3_000, 1)), (0, b'{"time": "4000", "userId": 1}'),                  # user 1: one misencoded
        (0, event(5_000, 2)),                                                         # user 2: the other one comes late
        (0, event(6_000, 3)), (0, event(7_000, 3)),                                   # user 3: as expected; user 4: nothing
        (4, event(290_000, 0)), (5, event(8_000, 2)), (5, event(8_000, 2)), (5, event(9_000, 9)),
    ]
    spark.createDataFrame([(None, v, "live", 0, i, at(m), 0) for i, (m, v) in enumerate(sent)], MESSAGES,
                          ).write.parquet(f"{tmp_path}/topic_messages.parquet")
    got = stream_replay.failed_key_window_causes(spark, str(tmp_path)).collect()
    assert sorted(tuple(r)[1:] for r in got) == [
        (0, 0, 2, 3, 1, 0, 0, 0), (1, 0, 2, 1, 0, 0, 1, 0), (2, 0, 2, 1, 0, 1, 0, 0), (4, 0, 2, 0, 0, 0, 0, 2)]
    assert all(r.unexplained == r.expected_count - r.cnt + r.repeated - r.late - r.misencoded for r in got)
