"""Checks on a run's settings before its topic is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soakwin.functions.properties import DEFAULT_WINDOW_MS, REQUIRED_SETTINGS
from soakwin.operators.checks import enforce


def validate_settings(parsed: DataFrame, max_count: int = 4) -> DataFrame:
    """Flag runs whose settings are missing or contradict each other.

    ``parsed`` is ``parse_settings`` output plus ``run_topic``, the run's own
    topic column. Returns run_id, missing (sorted absent required names),
    topic_mismatch, gen_par_mismatch, guard_conflict, slice_mismatch and ok.
    """
    missing = F.array_sort(F.filter(
        F.array(*[F.lit(n) for n in REQUIRED_SETTINGS]),
        lambda n: ~F.array_contains(F.col("present"), n),
    ))
    topic_mismatch = F.coalesce(F.col("topic_setting") != F.col("run_topic"), F.lit(False))
    gen_par_mismatch = F.coalesce(
        F.col("gen_par").isNotNull() & ~F.col("gen_par").eqNullSafe(F.col("generators")), F.lit(False))
    guard_conflict = F.coalesce(F.col("expected_count") > max_count, F.lit(False))
    slice_mismatch = F.coalesce(F.col("slice_ms") != DEFAULT_WINDOW_MS, F.lit(False))
    out = parsed.select(
        "run_id", missing.alias("missing"), topic_mismatch.alias("topic_mismatch"),
        gen_par_mismatch.alias("gen_par_mismatch"), guard_conflict.alias("guard_conflict"),
        slice_mismatch.alias("slice_mismatch"),
    )
    ok = (F.size("missing") == 0) & ~F.col("topic_mismatch") & ~F.col("gen_par_mismatch") \
        & ~F.col("guard_conflict") & ~F.col("slice_mismatch")
    return out.withColumn("ok", ok)


def require_valid(checked: DataFrame) -> DataFrame:
    """Strict mode: fail before any topic is read when a run's settings are not ok."""
    return enforce(checked, "ok", "run settings are missing or contradict each other")
