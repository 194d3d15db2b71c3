"""Publishing generated events: each slice lands once, whatever stops in between."""

from __future__ import annotations

import pytest
from soakwin.streaming.publishing import publish_to_folder, topic_folder

# Made-up runs: the first two share a topic; the last lacks a setting and sends nothing.
PLAN = [(1, "a", 2, 1, 5, 60_000), (2, "a", 3, 2, 4, 30_000), (3, "b", 1, 1, 7, 60_000), (4, "b", None, 1, 7, 60_000)]
SCHEMA = "run_id BIGINT, topic STRING, generators INT, events_per_key INT, num_keys BIGINT, slice_ms BIGINT"


@pytest.fixture()
def plan(spark):
    return spark.createDataFrame(PLAN, SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.select("run_id", "topic", "user_id", "time_ms").collect())


def test_partitions_hold_gapless_offsets(spark, plan, tmp_path):
    publish_to_folder(spark, plan, str(tmp_path / "topics"), str(tmp_path / "checkpoint"), 3)
    found = {}
    for r in topic_folder(spark, str(tmp_path / "topics")).collect():
        found.setdefault((r["topic"], r["partition"], bytes(r["key"])), []).append(r["offset"])
    sizes = {("a", 0, b"1"): 15, ("a", 1, b"1"): 15, ("a", 2, b"2"): 24, ("a", 3, b"2"): 24, ("a", 4, b"2"): 24, ("b", 0, b"3"): 21}
    assert {k: sorted(v) for k, v in found.items()} == {k: list(range(n)) for k, n in sizes.items()}


def test_each_slice_is_one_micro_batch(spark, plan, tmp_path):
    checkpoint = tmp_path / "checkpoint"
    publish_to_folder(spark, plan, str(tmp_path / "topics"), str(checkpoint), 4)
    assert sorted(p.name for p in (checkpoint / "commits").iterdir() if p.name.isdigit()) == ["0", "1", "2", "3"]
