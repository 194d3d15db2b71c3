"""Reports without reference SQL, checked against brute force in Python or exact counts."""

from __future__ import annotations

import collections
import json

from pyspark.sql import functions as F

from soakwin.operators import approx
from soakwin.plans import partitions, stream_replay, whole_log


def _records(spark, folder):
    rows = spark.read.parquet(f"{folder}/topic_messages.parquet").dropDuplicates(
        ["topic", "partition", "offset"]).collect()
    return rows


def _strict(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"), parse_constant=lambda c: 1 / 0)
    except Exception:
        return None
    if not isinstance(obj, dict):
        return None
    t, u = obj.get("time"), obj.get("userId")
    if type(t) is not int or type(u) is not int:
        return None
    return u, t


def test_approx_heavy_keys_bounds(spark, odd_dir):
    counts = collections.Counter()
    totals = collections.Counter()
    for r in _records(spark, odd_dir):
        ev = _strict(r["value"])
        if ev is not None:
            counts[(r["topic"], ev[0])] += 1
            totals[r["topic"]] += 1
    got = {(r["topic"], r["user_id"]): r["events_approx"]
           for r in partitions.approx_heavy_keys(spark, odd_dir).collect()}
    for (topic, user), n in counts.items():
        share = n / totals[topic]
        if share >= 0.01:
            assert (topic, user) in got
        if share < 0.005:
            assert (topic, user) not in got
        if (topic, user) in got:
            assert abs(got[(topic, user)] - n) <= 0.005 * totals[topic]


def test_heavy_keys_among_many_others_are_counted_in_full(spark):
    events = spark.range(0, 8000, 1, 4).selectExpr("'t' AS topic", "IF(id % 4 = 0, -1, id) AS user_id")
    assert [tuple(r) for r in approx.approx_heavy_keys(events).collect()] == [("t", -1, 2000)]


def test_approx_keys_per_window_within_five_percent(spark, odd_dir):
    exact = {(r["topic"], r["window_start_ms"]): r["num_keys"]
             for r in whole_log.keys_per_window(spark, odd_dir).collect()}
    approx = {(r["topic"], r["window_start_ms"]): r["num_keys_approx"]
              for r in partitions.approx_keys_per_window(spark, odd_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_key_by_json_field_brute_force(spark, odd_dir):
    want = collections.Counter()
    for r in _records(spark, odd_dir):
        if r["value"] is None:
            continue
        try:
            text = bytes(r["value"]).decode("utf-8")
            obj = json.loads(text, parse_constant=lambda c: 1 / 0)
        except Exception:
            continue
        if not isinstance(obj, dict):
            continue
        if "userId" not in obj:
            key = None
        elif isinstance(obj["userId"], str):
            key = json.dumps(obj["userId"], ensure_ascii=False)
        else:
            key = json.dumps(obj["userId"])
        want[(r["topic"], key)] += 1
    got = {(r["topic"], r["key_json"]): r["cnt"] for r in whole_log.key_by_json_field(spark, odd_dir).collect()}
    assert got == dict(want)


def test_topic_records_and_timestamps(spark, odd_dir):
    recs = {(r["topic"], r["partition"], r["offset"]): r for r in _records(spark, odd_dir)}
    got = whole_log.topic_records(spark, odd_dir).collect()
    assert len(got) == len(recs)
    for r in got:
        v = recs[(r["topic"], r["partition"], r["offset"])]["value"]
        try:
            text = bytes(v).decode("utf-8") if v is not None else None
        except UnicodeDecodeError:
            text = None
        assert r["value_text"] == text
    ts = whole_log.event_timestamps(spark, odd_dir)
    assert ts.where(F.unix_millis("event_ts") != F.col("time_ms")).count() == 0


def test_lenient_strict_diff_brute_force(spark, odd_dir):
    want = set()
    for r in _records(spark, odd_dir):
        if r["value"] is None:
            continue
        try:
            text = bytes(r["value"]).decode("utf-8")
        except UnicodeDecodeError:
            continue
        if _strict(r["value"]) is not None:
            continue
        try:
            obj = json.loads(text.strip(" \t\r"), parse_constant=lambda c: 1 / 0)
        except Exception:
            continue
        if not isinstance(obj, dict) or text.strip(" \t\r")[:1] != "{":
            continue
        vals = []
        for name in ("userId", "time"):
            v = obj.get(name)
            if type(v) is int:
                vals.append(v)
            elif isinstance(v, str) and v.lstrip("+-").isdigit() and v.lstrip("+-").isascii() \
                    and v[:1] in "+-0123456789" and v.count("+") + v.count("-") <= 1:
                vals.append(int(v))
            else:
                vals.append(None)
        if None not in vals and all(-2**63 <= x < 2**63 for x in vals):
            want.add((r["topic"], r["partition"], r["offset"], vals[0], vals[1]))
    got = {tuple(r) for r in whole_log.lenient_strict_diff(spark, odd_dir).collect()}
    assert got == want


def test_window_alerts_and_agreement_on_late_data(spark, tmp_path):
    import test_stream_semantics as sem

    folder = str(tmp_path / "late")
    sem._write_tables(spark, folder)
    alerts = stream_replay.stream_overflow_alerts(spark, folder, max_count=1).collect()
    # User 1's window 0 reaches two kept events in the first batch (10,000 and 50,000).
    keyed = {(r["user_id"], r["window_start_ms"]): r["cnt_at_alert"] for r in alerts}
    assert keyed == {(1, 0): 2}
    diff = {(r["user_id"], r["window_start_ms"]): (r["batch_cnt"], r["stream_cnt"])
            for r in stream_replay.batch_stream_agreement(spark, folder).collect()}
    # Two late events of user 1 in window 0, and the clock-fault event at -70,000 ms.
    assert diff == {(1, 0): (4, 2), (0, -120000): (1, 0)}
    skew = stream_replay.partition_watermark_skew(spark, folder).collect()
    assert all(r["partitions"] == 1 and r["skew_ms"] == 0 for r in skew)
    first = stream_replay.first_failure_per_run(spark, folder).collect()
    assert len(first) == 1 and first[0]["window_start_ms"] == 0
