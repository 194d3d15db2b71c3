"""Quality rules, language identification, mixing, sharding and chats against brute force."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from soakwin.llm import chat_format, language_id, mixing, quality_rules, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed)


def test_measures(spark, saved, rows):
    got = quality_rules.document_quality(spark, saved).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {r[0]: measured(r[1]) for r in rows}
    assert all(r.kept != r.base_failed for r in got)


def test_lines_and_words_removed(spark, saved, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    lines = lambda text: [x for x in (text or "").split("\n") if WORD.search(x)]
    texts = {(r[3], r[1]) for r in rows if lines(r[1])}
    of_host = Counter(host for host, _ in texts)
    holding = Counter((host, k) for host, text in texts for k in {key(x) for x in lines(text)})
    expected = {}
    for doc_id, text, _, host, _ in rows:
        gone = [x for x in lines(text) if holding[host, key(x)] > max(3, 0.05 * of_host[host])]
        words = len(WORD.findall(text or ""))
        left = words - sum(len(WORD.findall(x)) for x in gone)
        expected[doc_id] = (len(gone), left, not measured(text)[-1] and left >= 0.2 * words)
    got = quality_rules.document_quality(spark, saved).collect()
    assert {r.doc_id: (r.n_lines_removed, r.n_words_left, r.kept) for r in got} == expected
    assert sum(gone > 0 for gone, _, _ in expected.values()) > 5


def test_lines_a_host_repeats(spark):
    prose = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    menu = " ".join(f"menu{j}" for j in range(25))
    made = [(i, f"{menu}\n{prose(i)}", "a") for i in range(6)] + [(10, menu, "a"), (11, menu, "b"), (12, menu + "\nshort end", "a"), (None, menu, "a")]
    made += [(20 + i, prose(99), "a") for i in range(9)] + [(30, None, None), (31, "", None)]
    frame = spark.createDataFrame(made, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality_rules.apply_rules(frame, max_docs=5, min_left=0.2).collect()}
    assert all(got[i].kept and got[i].clean_text == prose(i) and got[i].n_words_left == 30 for i in range(6))
    assert not got[10].kept and not got[12].kept and not got[None].kept and got[12].clean_text == "short end"
    assert got[11].kept and got[11].clean_text == menu
    assert all(got[20 + i].kept for i in range(9))  # copies of one document are one document
    assert not got[30].kept and got[30].clean_text == ""


def test_lines_most_pages_of_a_small_host_share(spark):
    prose = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    footer = " ".join(f"footer{j}" for j in range(25))
    small = [(i, f"{prose(i)}\n{footer}", "small") for i in range(9)] + [(9, footer, "small")]
    large = [(100 + i, prose(100 + i) + ("\nseldom said here" if i < 5 else f"\n{footer}" if i < 15 else ""), "large") for i in range(150)]
    frame = spark.createDataFrame(small + large, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality_rules.apply_rules(frame).collect()}
    assert all(got[i].kept and got[i].clean_text == prose(i) for i in range(9)) and not got[9].kept
    assert all(got[i].clean_text == text.removesuffix(f"\n{footer}") for i, text, _ in large)


def test_quality_of_no_rows(no_docs):
    assert quality_rules.apply_rules(no_docs).count() == 0


def test_languages_of_held_out_texts(spark, saved, rows):
    known = {r[0]: r[2] for r in rows}
    text = {r[0]: r[1] or "" for r in rows}
    got = language_id.document_languages(spark, saved).collect()
    assert {r.doc_id for r in got} == known.keys()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in text[r.doc_id])) for r in got)
    judged = [r.lang_pred == known[r.doc_id] for r in got if r.held_out and r.doc_id < 120]
    assert sum(judged) >= 0.9 * len(judged)


def test_language_model_without_labels(docs, no_docs):
    model = language_id.train(no_docs.select("lang", "text"))
    assert {(r.lang_pred, r.score) for r in language_id.identify(docs, model).collect()} == {("und", 0.0)}
    one = language_id.train(docs.where("lang = 'fr'").select("lang", "text"))
    assert {r.lang_pred for r in language_id.identify(docs, one).collect()} == {"fr", "und"}


def test_copies_of_a_text_count_once_in_training(spark):
    made = [(lang, " ".join(f"{word}{chr(97 + i)}" for word in words)) for i in range(5)
            for lang, words in (("en", ("the", "house", "river")), ("fr", ("les", "maison", "fleuve")))]
    once = spark.createDataFrame(made, "lang string, text string")
    model, same = (language_id.train(frame, per_language=5) for frame in (once, once.crossJoin(spark.range(400)).drop("id")))
    assert model.languages == same.languages == ("en", "fr") and np.array_equal(model.weights, same.weights)


def targets_by_hand(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        share = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and share[s] >= most * sizes[s]}
        if not above:
            return share
        full |= above


def test_mix(spark, saved, rows):
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    source = {r[0]: r[3] for r in rows}
    by_source = Counter()
    for doc, size in sizes.items():
        by_source[source[doc]] += size
    want = targets_by_hand(by_source)
    got = mixing.mixed_documents(spark, saved).collect()
    assert sorted(r.doc_id for r in got) == sorted(sizes)
    taken, longest = Counter(), defaultdict(int)
    for r in got:
        assert (r.size, r.source_size) == (sizes[r.doc_id], by_source[source[r.doc_id]])
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        taken[source[r.doc_id]] += r.taken
        longest[source[r.doc_id]] = max(longest[source[r.doc_id]], r.size)
    assert all(abs(taken[s] - want[s]) <= longest[s] for s in want)
    assert sorted(got) == sorted(mixing.mixed_documents(spark, saved).collect())


def test_mix_of_odd_tables(spark, no_docs):
    assert mixing.mix(no_docs).count() == 0
    frame = spark.createDataFrame([(None, "a b", None), (None, "a b", None), (1, "", "x"), (2, None, "x"), (3, "c d e", "y")],
                                  "doc_id long, text string, source string")
    assert mixing.mix(frame).count() == 5


@pytest.mark.parametrize("n_shards", [1, 2, 7, 24])
def test_shards(docs, rows, n_shards):
    got = sharding.into_shards(sharding.keyed(docs), n_shards).collect()
    size = {r[0]: len((r[1] or "").encode()) + 8 for r in rows}
    assert {r.doc_id: r["size"] for r in got} == size
    assert {r.doc_id: r.text_crc32 for r in got} == {r[0]: zlib.crc32((r[1] or "").encode()) for r in rows}
    shards = defaultdict(list)
    for r in sorted(got, key=lambda r: r.slot):
        shards[r.shard].append(r)
    assert all([r.slot for r in part] == list(range(len(part))) for part in shards.values())
    in_order = [r.doc_id for s in sorted(shards) for r in shards[s]]
    assert in_order == sorted(size)
    total, below = sum(size.values()), 0
    for s in range(n_shards - 1):
        below += sum(r["size"] for r in shards[s])
        assert abs(below - total * (s + 1) / n_shards) <= max(size.values()) / 2 + 0.001 * total / n_shards


def test_shards_of_extreme_missing_and_repeated_ids(spark):
    ids = [None, None, -(1 << 63), (1 << 63) - 1, (1 << 63) - 1, 5, 5, 5]
    frame = spark.createDataFrame([(i, f"text {n}") for n, i in enumerate(ids)], "doc_id long, text string")
    for n_shards in (1, 3, 8):
        got = sharding.into_shards(sharding.keyed(frame), n_shards).collect()
        assert len(got) == len(ids)
        for shard in {r.shard for r in got}:
            assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
        ordered = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
        assert ordered == sorted(ordered)


def test_shards_cut_a_key_that_holds_most_rows(spark, no_docs):
    made = [(7 if i % 3 else i, i * 7919 % 1000 - 500, 10) for i in range(900)] + [(-(1 << 63), 1, 10), ((1 << 63) - 2, 1, 10)]
    frame = spark.createDataFrame(made, "key long, tie long, size long")
    sizes = [r["count"] for r in sharding.into_shards(frame, 6).groupBy("shard").count().collect()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 4
    assert sharding.into_shards(sharding.keyed(no_docs), 4).count() == 0


def test_chats(spark):
    # Made-up chat turns.
    logs = {1: ["hi", "hello"], 2: ["hi", "hello", "bye"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", "ok"], 5: ["hello"], 6: ["hi"], 7: [None, "x"]}
    turns = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, said in logs.items() for i, t in enumerate(said)]
    turns += [turns[2], (None, 0, "user", "lost"), (8, None, None, "no turn"), (8, None, None, "no turn")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("length", F.lit(1))
    got = {r.conv_id: r for r in chat_format.format_chats(frame).collect()}
    assert {c: (r.n_turns, r.n_copies) for c, r in got.items()} == {2: (3, 2), 4: (3, 1), 5: (1, 1), 7: (2, 1), 8: (1, 1)}
    assert got[4].rendered == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nok<|im_end|>\n")
    assert got[8].rendered == "<|im_start|>unknown\nno turn<|im_end|>\n"
    assert got[7].rendered.startswith("<|im_start|>user\n<|im_end|>\n")
    assert chat_format.format_chats(frame.limit(0)).count() == 0


def test_repeats_count_words_once():
    words = np.array([*range(8), 99, *range(8), 5, 6], dtype=np.int64)
    assert quality_rules.words_in_repeats(words) == 16
    assert quality_rules.words_in_repeats(np.zeros(9, np.int64)) == 9
    assert quality_rules.words_in_repeats(np.zeros(8, np.int64)) == 0
