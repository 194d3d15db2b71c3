"""Approximate summaries with stated error bounds, for very many keys.

* Distinct keys per window: HyperLogLog++ (``approx_count_distinct``).
* Lag quantiles: Greenwald-Khanna style ``percentile_approx``; its rank
  error is at most ``n / accuracy``.
* Heavy hitters: exact counts per key, which Spark adds up in each task first
  and spills to disk if they don't fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_keys_per_window(events: DataFrame, window_col: str = "window_start_ms", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per topic and window; rows are exact, counts within ~rsd."""
    return events.groupBy("topic", window_col).agg(
        F.approx_count_distinct("user_id", rsd).alias("num_keys_approx"))


def approx_lag_quantiles(lagged: DataFrame, quantiles: list[float] | None = None,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``lag_ms`` per topic, with the exact maximum."""
    qs = quantiles or QUANTILES
    agg = lagged.groupBy("topic").agg(
        F.percentile_approx("lag_ms", qs, accuracy).alias("lags"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("lags").alias("lag_ms"))
    return (
        agg.select("topic", "max_lag_ms", F.explode(pairs).alias("p"))
        .select("topic", F.col("p.q").alias("q"), F.col("p.lag_ms").cast("bigint").alias("lag_ms"), "max_lag_ms")
    )


def approx_heavy_keys(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's events, with their number of events."""
    counts = events.groupBy("topic", "user_id").agg(F.count("*").alias("events_approx"))
    totals = counts.groupBy("topic").agg(F.sum("events_approx").alias("total"))
    return (counts.join(totals, "topic").where(F.col("events_approx") / F.col("total") >= share)
            .select("topic", "user_id", "events_approx"))
