"""A clock for stateful streams that ticks once for each window the run's watermark closes.

The stateful functions apply the run's own watermark, and no row may be
dropped on the way to them. Spark's watermark therefore follows a clock made
of window numbers, which holds any 64-bit event time: a source that sends
microseconds or nanoseconds moves it far ahead but doesn't stop the stream.
The clock is exact for the first two trillion windows (nearly four million
years of minutes); beyond them it ticks every 64 windows, so those close up to
63 windows late.

Rows are stamped ``HORIZON_MS`` ahead, which is also the delay Spark is given
and more than the clock can reach, so Spark finds no row late.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soakwin.functions.event_time import truncated_div

EXACT_WINDOWS = 2 * 10**12
COARSE_TICK = 64
HORIZON_MS = 45 * 10**11
RECORDS_PER_SHARE = 25_000
SHARES = 4_096


def clock(closed: Column) -> Column:
    """The clock once ``closed`` windows (0 or more) are closed; it starts at 1."""
    beyond = F.greatest(closed - EXACT_WINDOWS, F.lit(0))
    return F.least(closed, F.lit(EXACT_WINDOWS)) + truncated_div(beyond, COARSE_TICK) + 1


def tick_closing(closed: int) -> int:
    """The clock's value once ``closed`` windows are closed."""
    return min(closed, EXACT_WINDOWS) + max(closed - EXACT_WINDOWS, 0) // COARSE_TICK + 1


def closed_at(tick: int) -> int:
    """How many windows are closed at ``tick``; none before the first batch, when Spark's watermark is 0."""
    ticks = max(tick - 1, 0)
    return min(ticks, EXACT_WINDOWS) + max(ticks - EXACT_WINDOWS, 0) * COARSE_TICK


def held_rows(state, columns: list[str]) -> pd.DataFrame:
    """The rows kept in a group's state, an array of BIGINT for each column."""
    values = state.get if state.exists else [[] for _ in columns]
    return pd.DataFrame({name: pd.Series(value, dtype="int64") for name, value in zip(columns, values)})


def keep_rows(state, rows: pd.DataFrame, next_close: int, now: int) -> None:
    """Keep ``rows`` as the group's state until the clock reaches ``next_close``; without rows, drop the state."""
    if rows.empty:
        state.remove()
        return
    state.update(tuple(rows[name].tolist() for name in rows.columns))
    # A timeout fires once the watermark passes it.
    state.setTimeoutTimestamp(max(next_close - 1, now))


def shares_for(records: int) -> int:
    """How many shares to deal the keys of about ``records`` records to."""
    return max(records // RECORDS_PER_SHARE, 1)


def share_of(key: str, shares: int) -> Column:
    """The share of a key. A stateful function is called once for each share, not for each key."""
    return F.pmod(F.xxhash64(key), F.lit(shares))


def counted(events: DataFrame, *keys: str) -> DataFrame:
    """Rows of a stream with equal BIGINT ``keys`` merged within each Arrow batch, under the clock's watermark.

    ``events`` holds the keys and ``tick``. Returns the keys, ``n`` (rows merged)
    and the clock column, so a hot key reaches its state as a few counts.
    """
    names = list(keys)

    def merge(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(names).aggregate([("tick", "max"), ("tick", "count")])
            yield from groups.select([*names, "tick_max", "tick_count"]).rename_columns([*names, "tick", "n"]).to_batches()

    schema = ", ".join(f"{name} BIGINT" for name in [*names, "tick", "n"])
    merged = events.select(*names, "tick").mapInArrow(merge, schema)
    stamped = merged.withColumn("_event_ts", F.timestamp_millis(F.col("tick") + HORIZON_MS))
    return stamped.withWatermark("_event_ts", f"{HORIZON_MS} milliseconds").drop("tick")
