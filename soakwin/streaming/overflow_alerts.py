"""Early overflow alerts on the soak stream, while key windows are still open.

Keys are dealt to shares by their hash. A share's state holds, for each key and
open window, the running count of kept events. An event is kept when its window ends after the batch's
watermark (``max(0, largest earlier event time) - delay``); the first batch
after which the count exceeds ``max_count`` emits one alert with that count.
An event-time timeout drops closed windows from the state.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from soakwin.functions.event_time import WINDOW_MS, batch_minute, truncated_div, window_start
from soakwin.session import ship_by_value
from soakwin.streaming import event_clock
from soakwin.streaming.event_clock import SHARES, closed_at, counted, held_rows, keep_rows, share_of, tick_closing

OUTPUT_SCHEMA = "user_id BIGINT, window_start_ms BIGINT, alert_minute_ms BIGINT, cnt_at_alert BIGINT"
STATE_SCHEMA = "users ARRAY<BIGINT>, windows ARRAY<BIGINT>, counts ARRAY<BIGINT>"


def alert_once(delay_ms: int, max_count: int, window_ms: int = WINDOW_MS):
    """The state function of a share of the keys for ``applyInPandasWithState``."""
    first = -delay_ms // window_ms  # the window that holds the watermark before any event
    columns = ["user_id", "window_start_ms", "n"]

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentWatermarkMs()
        first_open = first + closed_at(now)

        def still_open(rows: pd.DataFrame) -> pd.DataFrame:
            return rows[rows["window_start_ms"] // window_ms >= first_open]

        held, alerts = still_open(held_rows(state, columns)), None
        if not state.hasTimedOut:
            new = still_open(pd.concat(list(batches))).groupby(columns[:2], as_index=False).agg({"n": "sum", "batch_ms": "max"})
            before = new[columns[:2]].merge(held, "left", columns[:2])["n"].fillna(0).astype("int64")
            cnt = before + new["n"]
            crossed = (before <= max_count) & (cnt > max_count)
            alerts = new.assign(cnt_at_alert=cnt)[crossed].rename(columns={"batch_ms": "alert_minute_ms"})
            held = pd.concat([held, new[columns]]).groupby(columns[:2], as_index=False)["n"].sum()
        oldest = 0 if held.empty else int(held["window_start_ms"].min()) // window_ms
        keep_rows(state, held, tick_closing(max(oldest + 1 - first, 1)), now)
        if alerts is not None and len(alerts):
            yield alerts[["user_id", "window_start_ms", "alert_minute_ms", "cnt_at_alert"]]

    return run


def overflow_alert_stream(records: DataFrame, delay_ms: int, max_count: int = 4,
                          window_ms: int = WINDOW_MS, shares: int = SHARES) -> DataFrame:
    """Alerts from a streaming frame of events with ``time_ms``, ``user_id`` and record ``timestamp``."""
    ship_by_value(event_clock)
    ship_by_value(sys.modules[__name__])
    watermark = F.greatest("time_ms", F.lit(0)) - delay_ms
    closed = truncated_div(window_start(watermark, window_ms), window_ms) - (-delay_ms // window_ms)
    windows = records.select(
        "user_id", window_start(F.col("time_ms"), window_ms).alias("window_start_ms"),
        F.unix_millis(batch_minute(F.col("timestamp"))).alias("batch_ms"), event_clock.clock(closed).alias("tick"))
    counts = counted(windows, "user_id", "window_start_ms", "batch_ms")
    return counts.withColumn("share", share_of("user_id", shares)).groupBy("share").applyInPandasWithState(
        alert_once(delay_ms, max_count, window_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout,
    )
