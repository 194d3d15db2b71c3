"""Exact and near duplicates and repeated lines against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import xxhash
from pyspark.sql import functions as F

from soakwin.llm import exact_dedup, line_dedup, simhash
from soakwin.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACES = " \t\n\x0b\x0c\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates(spark, saved, rows):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[text or ""].append(doc)
    want = {(d, max(ids), len(ids), d == max(ids), sha(text)) for text, ids in groups.items() for d in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(spark, saved).collect()} == want


def test_exact_duplicates_do_not_depend_on_the_filter(docs):
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    large, tiny = (sorted(exact_dedup.mark_duplicates(docs, filter_bits=bits).select(columns).collect()) for bits in (1 << 20, 64))
    assert large == tiny


def test_exact_duplicates_with_odd_columns(spark, no_docs):
    frame = spark.createDataFrame([(None, "a", 1), (2, "a", 1), (2, "a", 1), (None, "b", 1)], "doc_id long, text string, KEPT int")
    got = exact_dedup.mark_duplicates(frame)
    assert got.columns == ["doc_id", "text", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(str, got.select("text", "keep_id", "group_size", "kept").collect())) == sorted(map(str, spark.createDataFrame(
        [("a", 2, 3, False), ("a", 2, 3, True), ("a", 2, 3, True), ("b", None, 1, True)],
        "text string, keep_id long, group_size long, kept boolean").collect()))
    assert exact_dedup.mark_duplicates(no_docs).count() == 0


def fingerprint(text: str | None, n: int = 3) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    votes = Counter(bit for run in runs for h in [xxhash.xxh64_intdigest(run.encode(), seed=42)] for bit in range(64) if h >> bit & 1)
    return sum(1 << bit for bit, n in votes.items() if 2 * n > len(runs))


def smallest_reachable(points: dict[int, int], radius: int) -> dict[int, int]:
    root = {d: d for d in points}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in points:
        for b in points:
            if a < b and (points[a] ^ points[b]).bit_count() <= radius:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: find(d) for d in points}


def test_near_duplicates(spark, saved, rows):
    prints = {r[0]: fingerprint(r[1]) for r in rows}
    roots = smallest_reachable(prints, 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_components(spark, saved).collect()}
    assert got == {d: (f"{prints[d]:016x}", roots[d]) for d in prints}


def test_close_pairs_match_all_pairs():
    rnd = np.random.default_rng(3)
    a = rnd.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = np.concatenate([rnd.integers(0, 1 << 63, 1500, dtype=np.uint64), a[:900] ^ np.uint64(0b1011), a[:50] ^ np.uint64(0b1111)])
    for side in (a, b):
        side.sort()
    got = {(int(a[i]), int(b[j])) for x, y in simhash.close_pairs(a, b, 3) for i, j in zip(x, y)}
    assert got == {(int(x), int(y)) for x in a for y in b[np.bitwise_count(b ^ x) <= 3]}
    assert len(got) >= 900


def test_near_duplicates_keep_columns_and_odd_rows(spark, no_docs):
    frame = spark.createDataFrame([(5, "one two three four", "x"), (5, "one two three four", "x"), (None, "one two three four", None), (3, None, None)],
                                  "doc_id long, text string, root string")
    got = simhash.near_duplicates(frame)
    assert got.columns == ["doc_id", "text", "root", "fingerprint", "component_id"]
    assert sorted((r.doc_id or -1, r.component_id) for r in got.collect()) == [(-1, 5), (3, 3), (5, 5), (5, 5)]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(39, 40), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(1, 41)}}


def kept_lines(rows: list[tuple]) -> dict[int, tuple]:
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACES).translate(LOWER)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(left), sha("\n".join(left)))
    return out


def test_repeated_lines(spark, saved, rows):
    got = line_dedup.documents_without_repeated_lines(spark, saved).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == kept_lines(rows)


def test_line_store_takes_documents_in_and_out(docs, rows):
    cleaned = lambda store, some: {r.doc_id: (r.n_lines, r.n_dropped, sha(r.text)) for r in line_dedup.without_repeated_lines(some, store).collect()}
    part = lambda k: docs.where(F.col("doc_id") % 3 == k)
    store = line_dedup.LineStore(4).insert(part(0)).insert(part(1)).insert(part(2))
    assert cleaned(store, docs) == kept_lines(rows)
    smaller = store.delete(part(0).select("doc_id"))
    left = [r for r in rows if r[0] % 3]
    assert cleaned(smaller, docs.where("doc_id % 3 > 0")) == kept_lines(left)
    known = smaller.maybe_known(line_dedup._counted(line_dedup.held_lines(docs)))
    held = smaller.counts.select("k1", "k2")
    assert held.join(known, ["k1", "k2"], "left_anti").count() == 0
    assert known.join(held, ["k1", "k2"], "left_anti").count() < 5
    assert cleaned(smaller.insert(part(0)), docs) == kept_lines(rows)


def test_forgetting_a_line_spares_another_with_the_same_mark(spark):
    seen: dict[int, str] = {}
    for i in count():  # two lines that a filter of one bucket can't tell apart
        line = f"made-up line {i}"
        other = seen.setdefault(xxhash.xxh64_intdigest(line.encode(), seed=42) >> 49, line)
        if other != line:
            break
    docs = lambda *some: spark.createDataFrame(some, "doc_id long, text string")
    more = "\n".join(f"one of many lines {i}" for i in range(3000))  # in a large filter the two have places of their own
    store = line_dedup.LineStore(1).insert(docs((1, other))).insert(docs((2, line), (4, more)))
    store = store.delete(docs((2, line)).select("doc_id")).insert(docs((3, other)))
    assert [(r.n_docs, r.first_doc) for r in store.counts.where("first_doc < 4").collect()] == [(2, 1)]
    assert [r.doc_id for r in store.repeated_places().collect()] == [3]


def test_a_first_load_asks_the_filters(docs):
    store = line_dedup.store_of(docs)
    assert store.segments > 1 and {r.segment for r in store.counts.select("segment").distinct().collect()} == set(range(store.segments))


def test_cuckoo_filter_forgets_what_is_removed():
    keys = np.random.default_rng(5).integers(-(1 << 63), 1 << 63, 20_000, dtype=np.int64)
    made = line_dedup.CuckooFilter.of(keys)
    assert made.holds(keys).all()
    made.remove(keys[:10_000])
    assert made.holds(keys[10_000:]).all()
    assert made.holds(keys[:10_000]).mean() < 0.01


def test_repeated_lines_of_odd_tables(spark, no_docs):
    frame = spark.createDataFrame([(None, "a line of some length"), (2, "a line of some length"), (2, "a line of some length"), (3, "a line of some length")],
                                  "doc_id long, text string")
    got = line_dedup.without_repeated_lines(frame, line_dedup.store_of(frame))
    assert sorted((r.doc_id or -1, r.n_dropped, r.text) for r in got.collect()) == [
        (-1, 0, "a line of some length"), (2, 0, "a line of some length"), (2, 0, "a line of some length"), (3, 1, "")]
    assert line_dedup.without_repeated_lines(no_docs, line_dedup.store_of(no_docs)).count() == 0
