"""Record-level operators on the landed topic log.

A record is identified by (topic, partition, offset); rows equal in those
columns are copies landed twice by a consumer replay. Each operator here
projects the narrow columns it needs first and only then removes copies, so
the de-duplicating shuffle moves a few numbers per record instead of payloads.
De-duplication is an aggregate, so copies within one input split are merged
before the shuffle.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soakwin.functions.json_events import REJECT_REASONS, payload_text, with_lenient_decode, with_strict_decode
from soakwin.session import ship_by_value

RECORD_KEY = ["topic", "partition", "offset"]


def unique_records(messages: DataFrame, *columns: str) -> DataFrame:
    """One row per record, keeping the key and ``columns``."""
    cols = RECORD_KEY + [c for c in columns if c not in RECORD_KEY]
    return messages.select(*cols).dropDuplicates(RECORD_KEY)


def records_with_copies(messages: DataFrame) -> DataFrame:
    """Every record once, with all seven columns and ``copies``, the rows landed for it."""
    others = [c for c in messages.columns if c not in RECORD_KEY]
    return (
        messages.groupBy(*RECORD_KEY)
        .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
        .select(*messages.columns, "copies")
    )


def topic_records(messages: DataFrame) -> DataFrame:
    """Records as a topic reader yields them: each once, payload decoded as UTF-8 text."""
    return (
        unique_records(messages, "timestamp", "value")
        .select(*RECORD_KEY, "timestamp", payload_text(F.col("value")).alias("value_text"))
    )


def _judged(messages: DataFrame) -> DataFrame:
    """Every landed row with its text, decoded fields and ``reason``, judged by the strict rule."""
    text = payload_text(F.col("value"))
    decoded = with_strict_decode(messages.select(*RECORD_KEY, "timestamp", "value", text.alias("value_text")), F.col("value_text"))
    return decoded.withColumn("reason", F.when(F.col("value").isNull(), F.lit("null_value"))
                              .when(F.col("value_text").isNull(), F.lit("not_utf8")).otherwise(F.col("reason")))


def decoded_records(messages: DataFrame) -> DataFrame:
    """Each record once, judged by the strict rule.

    Columns: topic, partition, offset, timestamp, reason (null when valid),
    user_id and time_ms. The reason travels through the de-duplicating shuffle as a small integer
    code, so every carried column is fixed-width and Spark can use its
    hash-based aggregate.
    """
    code = F.array_position(F.array(*[F.lit(r) for r in REJECT_REASONS]), F.col("reason")).cast("tinyint")
    unique = (
        _judged(messages).select(*RECORD_KEY, "timestamp", code.alias("reason_code"), "user_id", "time_ms")
        .dropDuplicates(RECORD_KEY)
    )
    name = F.when(F.col("reason_code") > 0,
                  F.element_at(F.array(*[F.lit(r) for r in REJECT_REASONS]), F.col("reason_code").cast("int")))
    return unique.select(*RECORD_KEY, "timestamp", name.alias("reason"), "user_id", "time_ms")


def strict_events(messages: DataFrame) -> DataFrame:
    """Valid events: topic, partition, offset, timestamp, user_id, time_ms."""
    return (
        decoded_records(messages)
        .where(F.col("reason").isNull())
        .select(*RECORD_KEY, "timestamp", "user_id", "time_ms")
    )


def quarantined_records(messages: DataFrame) -> DataFrame:
    """Records strict decoding rejects: topic, partition, offset, value_text, reason."""
    return (
        _judged(messages).where(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "value_text", "reason").dropDuplicates(RECORD_KEY)
    )


def lenient_strict_diff(messages: DataFrame) -> DataFrame:
    """Records the lenient line rule accepts but the strict rule rejects.

    Records with a null or non-UTF-8 value take no part. Returns topic,
    partition, offset, and user_id and time_ms as the lenient rule reads them.
    """
    text = payload_text(F.col("value"))
    base = messages.select(*RECORD_KEY, text.alias("value_text")).where(F.col("value_text").isNotNull())
    strict = with_strict_decode(base, F.col("value_text")).select(*RECORD_KEY, "value_text", "reason")
    both = with_lenient_decode(strict, F.col("value_text"))
    return (
        both.where(F.col("valid") & F.col("reason").isNotNull())
        .select(*RECORD_KEY, "user_id", "time_ms")
        .dropDuplicates(RECORD_KEY)
    )


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_SPACE = re.compile(r"[ \t\r\n]*")


def member_text(text: str, field: str) -> tuple[bool, str | None]:
    """Whether ``text`` is one JSON object, and its top-level member ``field`` as written, the last one if repeated."""
    decode = json.JSONDecoder(parse_constant=_no_constant).raw_decode
    skip = lambda at: _SPACE.match(text, at).end()
    found, at = None, skip(0)
    try:
        if text[at] != "{":
            return False, None
        at = skip(at + 1)
        more = text[at] != "}"
        while more:
            name, at = decode(text, at)
            at = skip(at)
            if not isinstance(name, str) or text[at] != ":":
                return False, None
            start = skip(at + 1)
            _, at = decode(text, start)
            if name == field:
                found = text[start:at]
            at = skip(at)
            more = text[at] == ","
            if more:
                at = skip(at + 1)
        whole = text[at] == "}" and skip(at + 1) == len(text)
        return whole, found if whole else None
    except (ValueError, IndexError, RecursionError):
        return False, None


def key_by_json_field(messages: DataFrame, field: str = "userId") -> DataFrame:
    """Count records per topic and the raw JSON text of a top-level member.

    Only records whose payload is one JSON object take part. The key is the
    member's text as written (so 3 and "3" differ); null when absent. It is
    taken from each payload before records are shuffled.
    """
    ship_by_value(sys.modules[__name__])

    def keys(batches):
        for batch in batches:
            found = [member_text(text, field) for text in batch.column("value_text").to_pylist()]
            kept = pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in RECORD_KEY), pa.array([raw for _, raw in found], pa.string())], [*RECORD_KEY, "key_json"])
            yield kept.filter(pa.array([whole for whole, _ in found], pa.bool_()))

    texts = messages.select(*RECORD_KEY, payload_text(F.col("value")).alias("value_text")).where("value_text IS NOT NULL")
    return (
        texts.mapInArrow(keys, "topic string, partition int, offset long, key_json string")
        .dropDuplicates(RECORD_KEY).groupBy("topic", "key_json").agg(F.count(F.lit(1)).alias("cnt"))
    )
