"""How often payloads are parsed, and decoding by several threads at once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from soakwin.functions.json_events import _TMP, _parse_stage, with_strict_decode
from soakwin.operators import records
from soakwin.sources import tables
from soakwin.streaming.topic_replay import decoded_events


def parse_calls(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(")


@pytest.mark.parametrize("decode, times", [
    (records.strict_events, 1), (records.quarantined_records, 1), (records.lenient_strict_diff, 2),
    (lambda m: decoded_events(m)[0], 1), (lambda m: decoded_events(m)[1], 1)])
def test_filters_on_the_verdict_do_not_parse_again(spark, sf_small, decode, times):
    # One decoding holds two calls: the second one is for texts with a closing bracket.
    assert parse_calls(decode(tables.topic_messages(spark, sf_small))) == 2 * times


def test_threads_do_not_change_each_others_verdicts(spark):
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key)
    # Made up for the test: a valid event with a repeated member that plays no part.
    payloads = spark.createDataFrame([('{"time": 1, "userId": 2, "gen": 0, "gen": 1}',)], "text string")
    with ThreadPoolExecutor(8) as pool:
        found = list(pool.map(lambda _: with_strict_decode(payloads, F.col("text")).first().asDict(), range(48)))
    assert {(r["reason"], r["user_id"], r["time_ms"]) for r in found} == {(None, 2, 1)}
    assert spark.conf.get(key) == before


def test_plain_events_are_read_without_the_parser(spark):
    # Made up for the test; the last three need the parser.
    texts = ['{"time": 1, "userId": 2}', '{"userId":2,"gen":0,"host":"h]}é","time":1}', '{"time":1,"userId":2,"gen":0.5}',
             '{"time":1,"userId":2,"host":"\\u0068"}', '{"time":1,"time":1,"userId":2}']
    frame = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    assert [r["n"] for r in _parse_stage(frame, F.col("text")).where(f"{_TMP}text IS NULL").orderBy("n").collect()] == [0, 1]
    found = [(r["reason"], r["user_id"], r["time_ms"]) for r in with_strict_decode(frame, F.col("text")).orderBy("n").collect()]
    assert found == [(None, 2, 1)] * 4 + [("bad_time", None, None)]
