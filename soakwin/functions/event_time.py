"""Event-time column expressions: timestamps, windows and minute buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_MS = 60_000
MAX_TIMESTAMP_MS = (1 << 63) // 1000 - 1  # timestamps count microseconds in 64 bits


def event_ts(time_ms: Column) -> Column:
    """The instant ``time_ms`` milliseconds after the epoch; null if no timestamp can hold it."""
    return F.when(time_ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(time_ms))


def window_start(time_ms: Column, window_ms: int = WINDOW_MS) -> Column:
    """Start of the tumbling window holding ``time_ms``: rounded down, so -1 falls in [-w, 0).

    The very first window begins at the smallest 64-bit time.
    """
    return F.coalesce(F.try_subtract(time_ms, F.pmod(time_ms, F.lit(window_ms).cast("bigint"))), F.lit(-(1 << 63)))


def truncated_div(value: Column, divisor: int) -> Column:
    """Integer division truncated toward zero, exact over the whole BIGINT range.

    ``value - value % divisor`` is an exact multiple of ``divisor`` (Spark's
    ``%`` keeps the dividend's sign); dividing it as a decimal keeps full
    64-bit precision where a double would not.
    """
    multiple = value - value % F.lit(divisor).cast("bigint")
    return (multiple.cast("decimal(20,0)") / F.lit(divisor)).cast("bigint")


def minute_bucket(time_ms: Column, bucket_ms: int = WINDOW_MS) -> Column:
    """Bucket index ``time_ms / bucket_ms`` truncated toward zero, so -1 and 59,999 share bucket 0."""
    return truncated_div(time_ms, bucket_ms)


def batch_minute(timestamp: Column) -> Column:
    """The UTC minute of a record timestamp, which names its micro-batch."""
    return F.date_trunc("minute", timestamp)
