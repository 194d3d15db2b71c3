"""Payloads that only an exact reader of JSON tells apart, and times no timestamp can hold."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from soakwin.functions.event_time import event_ts
from soakwin.functions.json_events import with_lenient_decode, with_strict_decode
from soakwin.operators.records import key_by_json_field, member_text

# Made-up payloads, most of them broken on purpose.
STRICT = {
    '{"time":1,"userId":2}': None,
    '{"time":1,"userId":2}] {}': "not_json",
    '{"time":1,"userId":2}]': "not_json",
    '{"time":1,"userId":2,"x":[1,{"y":"]"}]}': None,
    '{"time":1,"t\\u0069me":1,"userId":2}': "bad_time",
    '{"time":1,"userId":2,"user\\u0049d":3}': "bad_user_id",
    '[1]': "not_object",
    '{"time":1,"userId":2},{"time":1,"userId":2}': "not_json",
}


def test_strict_payloads(spark):
    frame = spark.createDataFrame([(t,) for t in STRICT], "text string")
    got = {r["text"]: r.reason for r in with_strict_decode(frame, F.col("text")).collect()}
    assert got == STRICT


def test_lenient_lines(spark):
    lines = {'{"time":"12","userId":"+3"}': True, '{"time":"12\\n","userId":3}': False, '{"time":1,"userId":2}] {}': False}
    frame = spark.createDataFrame([(t,) for t in lines], "line string")
    assert {r.line: r.valid for r in with_lenient_decode(frame, F.col("line")).collect()} == lines


@pytest.mark.parametrize("text, want", [
    ('{"x":{"userId":5},"userId":7}', (True, "7")),
    ('{"userId":1},{"userId":2}', (False, None)),
    ('{"a":1,"a":2,"userId": "3" }', (True, '"3"')),
    ('{"userId": {"b": [1,  2]} }', (True, '{"b": [1,  2]}')),
    ('{"userId":1.50e1,"userId":02}', (False, None)),
    ('{"userId":NaN}', (False, None)),
    (' {} ', (True, None)), ("", (False, None)), ("[1]", (False, None)), ('{"userId":1} x', (False, None)), ('{"userId":1,}', (False, None)),
])
def test_member_as_written(text, want):
    assert member_text(text, "userId") == want


def test_keys_are_counted_once_per_record(spark):
    rows = [("t", 0, 0, b'{"userId":[ 1]}'), ("t", 0, 0, b'{"userId":[ 1]}'), ("t", 0, 1, b'{"userId":[ 1]}'), ("t", 0, 2, b"{}"), ("t", 0, 3, None), ("t", 0, 4, b"\xff")]
    frame = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    assert {tuple(r) for r in key_by_json_field(frame).collect()} == {("t", "[ 1]", 2), ("t", None, 1)}


def test_times_beyond_timestamps(spark):
    frame = spark.createDataFrame([(0,), ((1 << 63) - 1,), (-(1 << 63),)], "time_ms long")
    got = [r[0] for r in frame.select(event_ts(F.col("time_ms")).cast("string")).collect()]
    assert got[0].startswith(str(datetime.date(1970, 1, 1))) and got[1:] == [None, None]
