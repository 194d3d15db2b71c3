"""Property test: strict decoding agrees with Python's json module on generated payloads."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from soakwin.functions.json_events import payload_text, with_strict_decode

SPACE = st.sampled_from(["", " ", "  ", "\t", "\n", "\r\n"])
SCALAR = st.one_of(
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.integers(min_value=2**63, max_value=2**70),
    st.integers(min_value=-(2**70), max_value=-(2**63) - 1),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(alphabet="0123456789+-e. ab", max_size=6),
    st.booleans(),
    st.none(),
)
VALUE = st.recursive(SCALAR, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(
    st.sampled_from(["time", "userId", "x", "note"]), inner, max_size=2), max_leaves=4)


@st.composite
def payload(draw):
    members = []
    for name in ("time", "userId"):
        if draw(st.integers(0, 9)) > 0:
            members.append((name, draw(SCALAR)))
    for _ in range(draw(st.integers(0, 2))):
        members.append((draw(st.sampled_from(["gen", "seq", "host", "Time"])), draw(VALUE)))
    if members and draw(st.integers(0, 9)) == 0:
        # A repeated time or userId member.
        name = draw(st.sampled_from(["time", "userId"]))
        members.append((name, draw(SCALAR)))
    order = draw(st.permutations(range(len(members))))
    sp = draw(SPACE)
    body = ("," + sp).join(f"{json.dumps(members[i][0])}:{sp}{json.dumps(members[i][1])}" for i in order)
    text = draw(SPACE) + "{" + sp + body + sp + "}" + draw(SPACE)
    junk = draw(st.sampled_from(["", "", "", " x", "{}", "[", ",", "null"]))
    return text + junk


def reference_reason(text: str):
    pairs_seen = []

    def hook(pairs):
        pairs_seen.append([k for k, _ in pairs])
        return dict(pairs)

    try:
        obj = json.loads(text, object_pairs_hook=hook, parse_constant=lambda c: 1 / 0)
    except Exception:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    top = pairs_seen[-1]
    for name, missing, bad in (("time", "missing_time", "bad_time"), ("userId", "missing_user_id", "bad_user_id")):
        if name not in obj:
            return missing
        v = obj[name]
        if top.count(name) > 1 or type(v) is not int or not -(2**63) <= v < 2**63:
            return bad
    return None


@settings(max_examples=16, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                  HealthCheck.too_slow])
@given(st.lists(payload(), min_size=75, max_size=75))
def test_strict_decoding_matches_reference(spark, texts):
    df = spark.createDataFrame([(i, t.encode("utf-8")) for i, t in enumerate(texts)], "i INT, value BINARY")
    dec = with_strict_decode(df.select("i", payload_text(F.col("value")).alias("t")), F.col("t"))
    got = {r["i"]: (r["reason"], r["user_id"], r["time_ms"]) for r in dec.collect()}
    for i, t in enumerate(texts):
        want = reference_reason(t)
        assert got[i][0] == want, (t, got[i])
        if want is None:
            obj = json.loads(t)
            assert got[i][1:] == (obj["userId"], obj["time"]), t
