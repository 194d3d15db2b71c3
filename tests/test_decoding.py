"""Strict and lenient payload decoding on hand-built payloads, including malformed ones."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from soakwin.functions.json_events import payload_text, with_lenient_decode, with_strict_decode

# Payloads made up for the test, each with the reason strict decoding must give.
STRICT_CASES = [
    (b'{"time":1,"userId":2}', None, 2, 1),
    (b' {"time": 57360 , "userId":0}\r\n', None, 0, 57360),
    (b'{"userId":3,"time":-5,"gen":0,"note":"x\\"y"}', None, 3, -5),
    (b'{"time":9223372036854775807,"userId":1}', None, 1, 9223372036854775807),
    (b'{"time":1,"userId":2,"nested":{"time":"x"}}', None, 2, 1),
    (None, "null_value", None, None),
    (b"\xff\xfe{\"time\":1}", "not_utf8", None, None),
    (b"{bad", "not_json", None, None),
    (b"", "not_json", None, None),
    (b'{"time":1,"userId":2} x', "not_json", None, None),
    (b'{"time":1,"userId":2}{"a":1}', "not_json", None, None),
    (b'{"time":007,"userId":2}', "not_json", None, None),
    (b"null", "not_object", None, None),
    (b"[1,2]", "not_object", None, None),
    (b'"text"', "not_object", None, None),
    (b'{"userId":2}', "missing_time", None, None),
    (b'{"Time":1,"userId":2}', "missing_time", None, None),
    (b'{"time":"1","userId":2}', "bad_time", None, None),
    (b'{"time":1.5,"userId":2}', "bad_time", None, None),
    (b'{"time":57360.0,"userId":2}', "bad_time", None, None),
    (b'{"time":1e3,"userId":2}', "bad_time", None, None),
    (b'{"time":null,"userId":2}', "bad_time", None, None),
    (b'{"time":9223372036854775808,"userId":2}', "bad_time", None, None),
    (b'{"time":1,"time":2,"userId":2}', "bad_time", None, None),
    (b'{"time":1}', "missing_user_id", None, None),
    (b'{"time":1,"userId":"2"}', "bad_user_id", None, None),
    (b'{"time":1,"userId":2,"userId":3}', "bad_user_id", None, None),
]


def _strict(spark, cases):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i INT, value BINARY")
    text = payload_text(F.col("value"))
    dec = with_strict_decode(df.select("i", "value", text.alias("t")), F.col("t"))
    reason = (F.when(F.col("value").isNull(), "null_value").when(F.col("t").isNull(), "not_utf8")
              .otherwise(F.col("reason")))
    return {r["i"]: r for r in dec.select("i", reason.alias("reason"), "user_id", "time_ms").collect()}


def test_strict_reasons(spark):
    got = _strict(spark, STRICT_CASES)
    for i, (payload, reason, user, time) in enumerate(STRICT_CASES):
        row = got[i]
        assert row["reason"] == reason, (payload, row)
        assert row["user_id"] == user and row["time_ms"] == time, (payload, row)


LENIENT_CASES = [
    ('{"time":1,"userId":2}', True, 2, 1),
    ('  {"time":"007","userId":"+3"}\r', True, 3, 7),
    ('{"userId":"-4","time":-60000,"x":[1,2]}', True, -4, -60000),
    ("\ufeff{\"time\":1,\"userId\":2}", False, None, None),
    ("", False, None, None),
    ("   ", False, None, None),
    ('{"time":1.0,"userId":2}', False, None, None),
    ('{"time":"1e3","userId":2}', False, None, None),
    ('{"time":"99999999999999999999","userId":2}', False, None, None),
    ('{"time":12,"use', False, None, None),
    ('{"time":1}', False, None, None),
]


def test_lenient_rule(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(LENIENT_CASES)], "i INT, line STRING")
    got = {r["i"]: r for r in with_lenient_decode(df, F.col("line")).collect()}
    for i, (line, valid, user, time) in enumerate(LENIENT_CASES):
        row = got[i]
        assert (row["valid"], row["user_id"], row["time_ms"]) == (valid, user, time), (line, row)


def test_strict_agrees_with_python_json_on_landed_payloads(spark, sf_small):
    """Brute-force check: Python's json module, with the same rule, on every landed payload."""
    msgs = spark.read.parquet(f"{sf_small}/topic_messages.parquet").select("value").distinct()
    rows = msgs.collect()

    def expected(v):
        if v is None:
            return "null_value"
        try:
            text = bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            return "not_utf8"
        seen = []

        def hook(pairs):
            seen.append([k for k, _ in pairs])
            return dict(pairs)

        try:
            obj = json.loads(text, object_pairs_hook=hook, parse_constant=lambda c: 1 / 0)
        except Exception:
            return "not_json"
        if not isinstance(obj, dict):
            return "not_object"
        top = seen[-1]
        for name, miss, bad in (("time", "missing_time", "bad_time"), ("userId", "missing_user_id", "bad_user_id")):
            if name not in obj:
                return miss
            val = obj[name]
            if top.count(name) > 1 or type(val) is not int or not -2**63 <= val < 2**63:
                return bad
        return None

    df = spark.createDataFrame([(i, r["value"]) for i, r in enumerate(rows)], "i INT, value BINARY")
    text = payload_text(F.col("value"))
    dec = with_strict_decode(df.select("i", "value", text.alias("t")), F.col("t"))
    reason = (F.when(F.col("value").isNull(), "null_value").when(F.col("t").isNull(), "not_utf8")
              .otherwise(F.col("reason")))
    got = {r["i"]: r["reason"] for r in dec.select("i", reason.alias("reason")).collect()}
    for i, r in enumerate(rows):
        assert got[i] == expected(r["value"]), bytes(r["value"] or b"")[:80]
