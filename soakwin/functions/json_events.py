"""Decoding of event payloads, as staged column projections.

Two rules exist. The streaming job's rule is strict: the payload must be one
JSON object whose ``time`` and ``userId`` members are integer JSON numbers.
The offline recount's rule is lenient: either member may also be a JSON string
of an optional sign and ASCII digits.

Both run inside the JVM. ``try_parse_json`` parses into a VARIANT with a
strict parser (no single quotes, comments or leading zeros),
and the variant's own type tells an integer literal (``BIGINT``) from a
decimal (``DECIMAL``), an exponent form (``DOUBLE``) or a string. The text is
parsed once, wrapped in brackets: the parser stops after the first value, so
anything left after it makes the wrapped array invalid or longer than one.
Only a text with a bracket of its own could close the array early; such a
text must also parse as the member of an object.

Most payloads are plain: an object of whole numbers and of strings without
escapes. A regular expression reads both members of such a text at a fraction
of the cost of parsing it, so only the other texts are parsed.

The work is split into successive projections. Catalyst keeps a parsed
variant as its own column instead of inlining (and re-parsing) it in every
branch of the verdict expression. The last stage unpacks a one-element array:
Catalyst moves no filter on the verdict below it, where it would have to parse
again.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FIELD = "time"
USER_FIELD = "userId"

# Reasons a payload fails strict decoding, in the order they are tested.
REJECT_REASONS = [
    "null_value",
    "not_utf8",
    "not_json",
    "not_object",
    "missing_time",
    "bad_time",
    "missing_user_id",
    "bad_user_id",
]

# JSON white space, as a regex class inside SQL string literals.
_WS = "[ \\t\\r\\n]"
_TMP = "__dec_"

# A plain event; groups 1 and 2 are its ``time`` and ``userId``.
_GAP = r"[ \t\r\n]*+"
_INT = "(?:-?[1-9][0-9]{0,17}|0)"
_CHARS = r'[^"\\\x00-\x1F]*+'
_MEMBER = (f'"(?:{TIME_FIELD}"{_GAP}:{_GAP}({_INT})|{USER_FIELD}"{_GAP}:{_GAP}({_INT})'
           f'|(?!{TIME_FIELD}"|{USER_FIELD}"){_CHARS}"{_GAP}:{_GAP}(?:{_INT}|"{_CHARS}"))')
PLAIN_EVENT = rf'\A\{{{_GAP}(?:{_MEMBER}{_GAP}(?:,{_GAP}(?=")|(?=\}}))){{2,16}}+\}}\z'

# Topics are decoded by several threads of one session, whose settings they share.
_session_settings = Lock()


def payload_text(value: Column) -> Column:
    """The payload bytes as UTF-8 text; null when null or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _parse_stage(df: DataFrame, text: Column) -> DataFrame:
    """Read the members of plain texts, parse any other text once and pull out its members as variants.

    Repeated member names are accepted while parsing (the last value wins);
    only a repeated ``time`` or ``userId`` matters, and that is checked
    separately. The setting is read when the expression is analysed, so it is
    switched on just while the parse expression is built. Expressions are
    given as SQL text so that each stage is one call into the JVM rather than
    one call per column object.
    """
    t = _TMP
    plain = df.select("*", text.alias(f"{t}all")).select(
        "*", *[F.regexp_extract(f"{t}all", PLAIN_EVENT, i).alias(f"{t}{name}") for i, name in enumerate(("pt", "pu"), 1)]
    ).selectExpr(
        "*", f"({t}pt <> '' AND {t}pu <> '' AND NOT {_twice(t + 'all', TIME_FIELD)} AND NOT {_twice(t + 'all', USER_FIELD)}) AS {t}plain")
    spark = df.sparkSession
    key = "spark.sql.variant.allowDuplicateKeys"
    with _session_settings:
        previous = spark.conf.get(key)
        spark.conf.set(key, "true")
        try:
            parsed = plain.selectExpr("*", f"CASE WHEN NOT {t}plain THEN {t}all END AS {t}text").selectExpr(
                "*", f"try_parse_json(concat('[', {_TMP}text, ']')) AS {_TMP}w",
                f"(instr({_TMP}text, ']') = 0 OR try_parse_json(concat('{{\"v\":', {_TMP}text, '}}')) IS NOT NULL) AS {_TMP}single")
        finally:
            spark.conf.set(key, previous)
    return parsed.selectExpr(
        "*",
        f"({_TMP}w IS NOT NULL AND {_TMP}single AND try_variant_get({_TMP}w, '$[1]', 'variant') IS NULL"
        f" AND {_TMP}text RLIKE '[^ \\t\\r\\n]') AS {_TMP}json",
        f"try_variant_get({_TMP}w, '$[0].{TIME_FIELD}', 'variant') AS {_TMP}tv",
        f"try_variant_get({_TMP}w, '$[0].{USER_FIELD}', 'variant') AS {_TMP}uv",
    ).drop(f"{_TMP}w")


def _with_verdict(df: DataFrame, columns: list[str], **verdict: str) -> DataFrame:
    """``columns`` of ``df`` and the verdict's, given as SQL, which is worked out here once."""
    fields = ", ".join(f"'{name}', {sql}" for name, sql in verdict.items())
    return df.selectExpr(*(f"`{c}`" for c in columns), f"inline(array(named_struct({fields})))")


def _twice(text: str, name: str) -> str:
    """SQL: the quoted name occurs at least twice in the text (a cheap pre-check)."""
    quoted = f"'\"{name}\"'"
    return f"locate({quoted}, {text}, instr({text}, {quoted}) + 1) > 0"


def with_strict_decode(df: DataFrame, text: Column) -> DataFrame:
    """Add reason, user_id and time_ms decoded from ``text`` under the strict rule.

    ``reason`` is null for a valid event and otherwise the first reason of
    ``REJECT_REASONS`` that applies after the text stage (null_value and
    not_utf8 are decided on the bytes by the caller; a null ``text`` gives a
    null reason here). A repeated ``time`` or ``userId`` member makes that
    member bad; other repeated members play no part. Top-level names are only
    listed for payloads where one of the two names occurs twice in the text, or
    where a backslash may hide one.
    """
    t = _TMP
    staged = _parse_stage(df, text).selectExpr(
        "*",
        f"schema_of_variant({t}tv) AS {t}tt",
        f"schema_of_variant({t}uv) AS {t}ut",
        f"({t}text RLIKE '^{_WS}*[{{]' AND {t}text RLIKE '[}}]{_WS}*$') AS {t}brace",
        f"CASE WHEN {t}json AND ({_twice(t + 'text', TIME_FIELD)} OR {_twice(t + 'text', USER_FIELD)}"
        f" OR instr({t}text, char(92)) > 0)"
        f" THEN json_object_keys({t}text) END AS {t}keys",
    ).selectExpr(
        "*",
        f"coalesce(size(filter({t}keys, k -> k = '{TIME_FIELD}')), 0) AS {t}nt",
        f"coalesce(size(filter({t}keys, k -> k = '{USER_FIELD}')), 0) AS {t}nu",
    )
    reason = f"""CASE
        WHEN {t}text IS NULL THEN NULL
        WHEN NOT {t}json THEN 'not_json'
        WHEN NOT {t}brace THEN 'not_object'
        WHEN {t}tv IS NULL THEN 'missing_time'
        WHEN {t}nt > 1 OR {t}tt <> 'BIGINT' THEN 'bad_time'
        WHEN {t}uv IS NULL THEN 'missing_user_id'
        WHEN {t}nu > 1 OR {t}ut <> 'BIGINT' THEN 'bad_user_id'
    END AS {t}reason"""
    valid = f"{t}text IS NOT NULL AND {t}reason IS NULL"
    return _with_verdict(
        staged.selectExpr("*", reason), df.columns, reason=f"{t}reason",
        user_id=f"CASE WHEN {t}plain THEN try_cast({t}pu AS BIGINT) WHEN {valid} THEN variant_get({t}uv, '$', 'bigint') END",
        time_ms=f"CASE WHEN {t}plain THEN try_cast({t}pt AS BIGINT) WHEN {valid} THEN variant_get({t}tv, '$', 'bigint') END")


def _lenient_member_sql(member: str, kind: str) -> str:
    as_text = f"try_variant_get({member}, '$', 'string')"
    return (
        f"CASE WHEN {kind} = 'BIGINT' THEN variant_get({member}, '$', 'bigint') "
        f"WHEN {kind} = 'STRING' AND {as_text} RLIKE '^[+-]?[0-9]+\\\\z' THEN try_cast({as_text} AS BIGINT) END"
    )


def with_lenient_decode(df: DataFrame, line: Column) -> DataFrame:
    """Add valid, user_id and time_ms decoded from ``line`` under the lenient rule.

    Leading and trailing spaces, tabs and carriage returns are removed first;
    a byte-order mark, blank line, decimal, exponent or cut line is invalid.
    Members may be integer numbers or strings of an optional sign and digits
    within the 64-bit range. ``user_id`` and ``time_ms`` are null unless valid.
    """
    t = _TMP
    trimmed = F.trim(line, F.lit(" \t\r"))
    staged = _parse_stage(df, trimmed).selectExpr(
        "*",
        f"schema_of_variant({t}tv) AS {t}tt",
        f"schema_of_variant({t}uv) AS {t}ut",
        f"(startswith({t}text, '{{') AND endswith({t}text, '}}')) AS {t}brace",
    ).selectExpr(
        "*",
        f"CASE WHEN {t}plain THEN try_cast({t}pt AS BIGINT) ELSE {_lenient_member_sql(t + 'tv', t + 'tt')} END AS {t}time",
        f"CASE WHEN {t}plain THEN try_cast({t}pu AS BIGINT) ELSE {_lenient_member_sql(t + 'uv', t + 'ut')} END AS {t}user",
    ).selectExpr(
        "*",
        f"coalesce({t}plain OR {t}json AND {t}brace AND {t}time IS NOT NULL AND {t}user IS NOT NULL, false) AS {t}valid",
    )
    return _with_verdict(staged, df.columns, valid=f"{t}valid", user_id=f"CASE WHEN {t}valid THEN {t}user END",
                         time_ms=f"CASE WHEN {t}valid THEN {t}time END")


def event_payload(user_id: Column, time_ms: Column) -> Column:
    """JSON text of an event: an object with exactly the members time and userId."""
    return F.to_json(F.struct(time_ms.alias(TIME_FIELD), user_id.alias(USER_FIELD)))
