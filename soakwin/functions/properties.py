"""Parse a run's raw properties file into typed settings, as column expressions.

The file follows properties-file syntax: lines end at ``\\n`` or ``\\r\\n``;
a line whose first non-blank character is ``#`` or ``!`` is a comment; blank
lines are skipped; a name ends at the first ``:``, ``=`` or white space, and
white space around the separator is dropped; a repeated name takes the value
of its last line. Everything runs per row with higher-order functions, so the
settings table needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Setting names the soak jobs read, mapped to our column names.
NUMERIC_SETTINGS = {
    "eventsKerPey": "generators",
    "eventsPerKeyPerGenerator": "events_per_key",
    "numKeys": "num_keys_expected",
    "timeSliceSize": "slice_ms",
    "genPar": "gen_par",
    "parallelism": "parallelism",
}
TEXT_SETTINGS = {"rocksdb": "rocksdb_uri", "topic": "topic_setting"}

# Names a run cannot do without.
REQUIRED_SETTINGS = ["eventsKerPey", "eventsPerKeyPerGenerator", "numKeys", "timeSliceSize", "topic"]

DEFAULT_WINDOW_MS = 60_000

# A properties line: optional leading blanks, the name up to the first ':',
# '=' or white space, an optional separator with blanks around it, the value.
_ENTRY = r"^[ \t\f]*([^:=\s]+)[ \t\f]*[:=]?[ \t\f]*(.*)$"
_COMMENT_OR_BLANK = r"^[ \t\f]*([#!].*)?$"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def entries_sql(properties: str) -> str:
    """SQL for the array of (name, value) structs of a properties column, in file order."""
    lines = f"transform(split({properties}, '\\n'), ln -> regexp_replace(ln, '\\r$', ''))"
    kept = f"filter({lines}, ln -> NOT ln RLIKE {_sql_str(_COMMENT_OR_BLANK)})"
    return (
        f"transform({kept}, ln -> named_struct("
        f"'name', regexp_extract(ln, {_sql_str(_ENTRY)}, 1), "
        f"'value', regexp_extract(ln, {_sql_str(_ENTRY)}, 2)))"
    )


def value_sql(entries: str, name: str) -> str:
    """SQL for the value of the last entry named ``name``; null when absent."""
    matches = f"filter({entries}, e -> e.name = {_sql_str(name)})"
    return f"CASE WHEN size({matches}) > 0 THEN element_at({matches}, -1).value END"


def parse_settings(runs: DataFrame) -> DataFrame:
    """Typed settings per run: one row per ``soak_runs`` row.

    Columns: run_id, topic, generators, events_per_key, num_keys_expected,
    slice_ms, gen_par, parallelism, rocksdb_uri, topic_setting,
    expected_count (generators times events_per_key), present (names set).
    The whole parse is one projection of SQL expressions per row.
    """
    with_entries = runs.selectExpr("run_id", "topic", f"{entries_sql('properties')} AS _entries")
    cols = ["run_id", "topic"]
    for prop, name in NUMERIC_SETTINGS.items():
        cols.append(f"try_cast(trim({value_sql('_entries', prop)}) AS BIGINT) AS {name}")
    for prop, name in TEXT_SETTINGS.items():
        cols.append(f"{value_sql('_entries', prop)} AS {name}")
    cols.append("array_distinct(transform(_entries, e -> e.name)) AS present")
    parsed = with_entries.selectExpr(*cols)
    return parsed.selectExpr("*", "generators * events_per_key AS expected_count")


def settings_by_topic(runs: DataFrame) -> DataFrame:
    """Settings keyed by the run's topic, with the watermark delay resolved.

    A topic belongs to one run; should a topic be reused, the most recently
    submitted run's settings apply. ``delay_ms`` is timeSliceSize, else 60,000.
    """
    latest = (
        runs.groupBy("topic")
        .agg(F.max_by("run_id", F.struct("submitted_at", "run_id")).alias("run_id"))
    )
    parsed = parse_settings(runs.join(latest, ["topic", "run_id"], "left_semi"))
    return parsed.withColumn("delay_ms", F.coalesce("slice_ms", F.lit(DEFAULT_WINDOW_MS)))
