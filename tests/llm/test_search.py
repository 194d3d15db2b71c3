"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from soakwin.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def score_all(docs: dict[int, str | None], items: dict[int, str | None], k: int = 10) -> set[tuple]:
    held = {d: Counter(terms(t)) for d, t in docs.items() if terms(t)}
    n_docs, n_terms = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for doc, counts in held.items():
            m = 10 + (90 * sum(counts.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * counts[t]) // (1000 * counts[t] + 8 * m))
                        for t in set(terms(text)) if t in counts)
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("bucket, at_once", [(4096, 4096), (5, 7)])
def test_search_documents(spark, docs, rows, monkeypatch, bucket, at_once):
    rnd = random.Random(2)
    texts = [r[1] for r in rows if r[1]]
    items = {i: " ".join(rnd.choice(texts).split()[:rnd.randrange(1, 25)]) for i in range(20)} | {20: None, 21: "", 22: "!!", 23: "unheard0f", 24: "the THE The"}
    frame = spark.createDataFrame(list(items.items()), "item_id long, text string")
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    got = lexical_search.search_documents(docs, frame.union(frame), at_once=at_once)
    assert {tuple(r) for r in got.collect()} == score_all({r[0]: r[1] for r in rows}, items)


def test_large_table_with_many_equal_texts(spark):
    rnd = random.Random(8)
    words = [f"w{int(rnd.paretovariate(0.5)) % 4000}" for _ in range(50_000)]
    docs = {i: " ".join(words[a:a + rnd.randrange(1, 60)]) for i in range(3000) for a in [rnd.randrange(45_000)]}
    docs |= {i: docs[17] for i in range(3000, 3400)}
    items = {i: docs[i * 17] for i in range(30)}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(20)
    got = lexical_search.search_documents(frame, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == score_all(docs, items)
    assert len({tuple(r) for r in got.collect()}) == got.count()


def test_missing_ids_and_empty_tables(spark, no_docs):
    items = spark.createDataFrame([("x", "red car")], "item_id string, text string")
    assert lexical_search.search_documents(no_docs, items).count() == 0
    docs = spark.createDataFrame([(None, "red car", 1), (5, "red car", 1), (5, "red car", 2), (6, "blue sky", 1)], "doc_id long, text string, SCORE int")
    got = [(r.item_id, r.rank, r.doc_id) for r in lexical_search.search_documents(docs, items).orderBy("rank").collect()]
    assert got == [("x", 1, 5), ("x", 2, 5), ("x", 3, None)]
    assert lexical_search.search_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
