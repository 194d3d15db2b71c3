"""The hand-built keyed window as a stateful stream: per-key bucket counts in state.

Keys are dealt to shares by their hash. A share's state holds its keys' open
buckets (``time / 60,000`` truncated toward zero) and their counts. With ``w`` the soak watermark, a bucket is emitted
and evicted once ``bucket < trunc(w / 60,000)``. Nothing is dropped: a late
event re-creates its bucket, which is emitted with the events that arrived
since. Shares that receive no more events are closed by an event-time timeout
set just before their oldest bucket closes.

Spark hands the function the watermark of the batches before the current
one. The function therefore first emits buckets closed by that watermark,
then adds the new events and emits again; every bucket is emitted with the
same events as in the job's rule, one micro-batch later.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from soakwin.functions.event_time import WINDOW_MS, minute_bucket
from soakwin.session import ship_by_value
from soakwin.streaming import event_clock
from soakwin.streaming.event_clock import SHARES, closed_at, counted, held_rows, keep_rows, share_of, tick_closing

OUTPUT_SCHEMA = "user_id BIGINT, bucket BIGINT, cnt BIGINT"
STATE_SCHEMA = "users ARRAY<BIGINT>, buckets ARRAY<BIGINT>, counts ARRAY<BIGINT>"


def bucket_counter(delay_ms: int, bucket_ms: int = WINDOW_MS):
    """The state function of a share of the keys for ``applyInPandasWithState``."""
    first = -(delay_ms // bucket_ms)  # trunc(w / bucket_ms) before any event
    columns = ["user_id", "bucket", "n"]

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentWatermarkMs()
        bound = first + closed_at(now)
        held = held_rows(state, columns)
        closed = [held[held["bucket"] < bound]]
        held = held[held["bucket"] >= bound]
        if not state.hasTimedOut:
            held = pd.concat([held, *(pdf[columns] for pdf in batches)]).groupby(columns[:2], as_index=False)["n"].sum()
            closed.append(held[held["bucket"] < bound])
            held = held[held["bucket"] >= bound]
        keep_rows(state, held, 0 if held.empty else tick_closing(int(held["bucket"].min()) + 1 - first), now)
        for rows in closed:
            if len(rows):
                yield rows.rename(columns={"n": "cnt"})

    return run


def bucket_counter_stream(events: DataFrame, delay_ms: int, bucket_ms: int = WINDOW_MS,
                          shares: int = SHARES) -> DataFrame:
    """Emissions (user_id, bucket, cnt) of the per-key bucket counter over a streaming frame."""
    ship_by_value(event_clock)
    ship_by_value(sys.modules[__name__])
    closed = minute_bucket(F.greatest("time_ms", F.lit(0)) - delay_ms, bucket_ms) + delay_ms // bucket_ms
    buckets = events.select("user_id", minute_bucket(F.col("time_ms"), bucket_ms).alias("bucket"),
                            event_clock.clock(closed).alias("tick"))
    counts = counted(buckets, "user_id", "bucket")
    return counts.withColumn("share", share_of("user_id", shares)).groupBy("share").applyInPandasWithState(
        bucket_counter(delay_ms, bucket_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout,
    )
