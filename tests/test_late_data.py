"""Corrections, watermark policies and incidents of long-running topics, against a plain walk over the batches."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from soakwin.operators.records import decoded_records
from soakwin.plans import live_topics
from soakwin.sources import tables

MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def batches(spark, folder):
    """Per topic its partitions, and per minute of it the records: (key, reason, partition, user, time)."""
    topics = defaultdict(lambda: (set(), defaultdict(list)))
    for r in decoded_records(tables.live_messages(spark, folder)).collect():
        partitions, minutes = topics[r.topic]
        partitions.add(r.partition)
        minutes[r.timestamp.replace(second=0, microsecond=0)].append(((r.topic, r.partition, r.offset), r.reason, r.partition, r.user_id, r.time_ms))
    return topics


def walk(partitions, minutes, pick):
    """Late events by minute, publications, closed key windows and the most held open, with the watermark ``pick`` takes."""
    tops, held, counted = dict.fromkeys(partitions, 0), set(), defaultdict(list)
    late, published, closed, peak = Counter(), [], 0, 0
    for minute in sorted(minutes):
        watermark, again = pick(tops.values()) - 60_000, set()
        for _, reason, partition, user, time in minutes[minute]:
            if reason is None:
                window = (user, time // 60_000 * 60_000)
                counted[window].append(time)
                if window[1] + 60_000 <= watermark:
                    late[minute] += 1
                    again.add(window)
                else:
                    held.add(window)
        for _, reason, partition, _, time in minutes[minute]:
            if reason is None:
                tops[partition] = max(tops[partition], time)
        done = {w for w in held if w[1] + 60_000 <= pick(tops.values()) - 60_000}
        held, closed = held - done, closed + len(done)
        peak = max(peak, len(held))
        published += [(*w, minute, len(counted[w]), min(counted[w]), max(counted[w])) for w in done | again]
    return late, published, closed, peak


def test_each_policy_costs_what_a_walk_over_the_batches_finds(spark, folder, batches):
    expected = set()
    for topic, (partitions, minutes) in batches.items():
        for policy, pick in (("fastest", max), ("slowest", min)):
            late, _, closed, peak = walk(partitions, minutes, pick)
            expected.add((topic, policy, late.total(), closed, peak))
    rows = live_topics.watermark_policy_comparison(spark, folder).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_late_events_publish_their_key_windows_again(spark, folder, batches):
    expected = set()
    for topic, (partitions, minutes) in batches.items():
        last = {}
        for user, start, minute, n, low, high in walk(partitions, minutes, max)[1]:
            revision, before = last.get((user, start), (-1, None))
            last[user, start] = revision + 1, n
            expected.add((topic, user, start, revision + 1, minute, n, low, high, before))
    rows = live_topics.late_window_corrections(spark, folder).collect()
    assert any(r.revision for r in rows)
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
