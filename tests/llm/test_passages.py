"""Passages held by earlier documents against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from soakwin.llm import repeated_passages
from soakwin.llm.repeated_passages import SPAN


def brute_force(rows: list[tuple]) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    for doc in sorted(texts):
        for p in range(len(texts[doc]) - SPAN + 1):
            first.setdefault(texts[doc][p:p + SPAN], doc)
    out = {}
    for doc, text in texts.items():
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - SPAN + 1):
            if first[text[p:p + SPAN]] < doc:
                gone[p:p + SPAN] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
        out[doc] = len(text), int(gone.sum()), len(edges) // 2, hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest()
    return out


def sharing_rows() -> list[tuple]:
    """Made-up texts that share passages of about the least length, overlapping ones, periods and common beginnings."""
    rnd = random.Random(5)
    passages = ["".join(rnd.choice("abcdeé ") for _ in range(n)) for n in (48, 49, 50, 51, 60, 120, 300, 700)]
    rows = []
    for doc in rnd.sample(range(1000), 160):
        parts = [rnd.choice([p, p[rnd.randrange(20):], p[:-rnd.randrange(1, 20)], "".join(rnd.choice("xyz ") for _ in range(30))])
                 for p in rnd.choices(passages, k=rnd.randrange(1, 6))]
        rows.append((doc, "".join(parts)))
    return [*rows, (1001, "ab" * 90), (1002, "ba" * 90), (1003, "a" * 400), (1004, "a" * 50), (1005, "a" * 49), (1006, None), (1007, "")]


def as_results(frame) -> dict[int, tuple]:
    return {r.doc_id: tuple(r)[1:] for r in frame.collect()}


def test_documents_without_repeated_passages(spark, saved, rows):
    assert as_results(repeated_passages.documents_without_repeated_passages(spark, saved)) == brute_force(rows)


def test_shared_passages_in_small_slices_and_with_common_anchors(spark, monkeypatch):
    rows = sharing_rows()
    want = brute_force(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for common in (repeated_passages.COMMON, 3):
        got = repeated_passages.without_repeated_passages(frame, common=common).collect()
        assert {r.doc_id: (r.n_bytes, r.n_bytes - len(r.kept), len(r.removed), hashlib.sha256(r.kept).hexdigest()) for r in got} == want
        texts = {r[0]: (r[1] or "").encode() for r in rows}
        for r in got:
            gone = [texts[r.doc_id][a:b] for a, b in r.removed]
            assert sum(map(len, gone)) == r.n_bytes - len(r.kept)


def test_missing_and_repeated_ids(spark, no_docs):
    passage = "This sentence is made up and longer than fifty bytes, surely."
    frame = spark.createDataFrame([(None, passage, 1), (None, passage, 1), (7, passage, 2), (7, passage, 2)], "doc_id long, text string, KEPT int")
    got = sorted((r.doc_id or -1, bytes(r.kept).decode()) for r in repeated_passages.without_repeated_passages(frame).collect())
    assert got == [(-1, ""), (-1, ""), (7, passage), (7, passage)]
    assert repeated_passages.without_repeated_passages(no_docs).count() == 0


def test_suffixes_are_sorted():
    rnd = random.Random(3)
    text = "".join(rnd.choice(["aaaaaaaaaa", "abababab", "the same words again ", rnd.choice("abc")]) for _ in range(900)).encode()
    body, places = np.frombuffer(text, np.uint8), np.arange(len(text) - SPAN + 1)
    order, new = repeated_passages.sorted_suffixes(body, places)
    found = [text[p:p + SPAN] for p in order.tolist()]
    assert sorted(order.tolist()) == places.tolist() and found == sorted(found)
    assert new.tolist() == [i == 0 or found[i] != found[i - 1] for i in range(len(found))]
