"""Token files, packing and the whole pipeline: round trips and brute force."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from soakwin.llm import packing, token_files
from soakwin.llm.tokenizing import Encoder


def by_hand(path: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name, spaced", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_cached_encoding_equals_whole_texts(tokenizer_dir, rows, name, spaced):
    path = os.path.join(tokenizer_dir, name)
    texts = [r[1] for r in rows] + ["a  b", "a   b", " a", "a ", "a  ", " ", "  ", "a\n b", "a \n b", "a  \n", "\n \n", "a  b", "a  b", "a  ", "x\x1cy \x85 z", "a\t \tb",
                                     "a <|endoftext|> b", "x<|endoftext|>. y", "A <|ENDOFTEXT|> <|startoftext|>b  <|endoftext|>"]
    flat, lengths = Encoder(path, spaced).encode(pa.array(texts))
    got = [x.tolist() for x in np.split(flat, np.cumsum(lengths)[:-1])]
    for text, ids in zip(texts, got):
        assert ids == by_hand(path, text), repr(text)


def test_packed_ranks_round_trip():
    for ranks in ([], [0], [255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1], list(range(0, 70000, 7))):
        ranks = np.array(ranks, np.uint32)
        assert token_files.unpack(*token_files.pack(ranks), len(ranks)).tolist() == ranks.tolist()


def test_token_files(spark, saved, rows, tokenizer_dir):
    path = os.path.join(tokenizer_dir, token_files.TOKENIZER)
    start, want = 0, {}
    for doc, text, *_ in sorted(rows):
        ids = by_hand(path, text)
        want[doc] = (start, len(ids), crc(ids))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in token_files.tokenized_documents(spark, saved, tokenizer_dir).collect()} == want


def test_token_files_of_odd_tables(spark, no_docs, tmp_path):
    tokens = spark.createDataFrame([(None, b"\x01\0\0\0"), (3, b"\x02\0\0\0"), (3, b"\x02\0\0\0")], "doc_id long, ids binary")
    token_files.write_token_files(tokens, str(tmp_path / "odd"))
    assert sorted((r.start, r.doc_id) for r in token_files.read_token_files(spark, str(tmp_path / "odd")).collect()) == [(0, None), (1, 3), (2, 3)]
    token_files.write_token_files(tokens.limit(0), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def assert_packed(got: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packed_documents(spark, saved, rows, tokenizer_dir):
    path = os.path.join(tokenizer_dir, packing.TOKENIZER)
    want = set()
    for doc, text, *_ in rows:
        ids = by_hand(path, text)
        cuts = list(range(len(ids), 0, -1024))[::-1]
        want |= {(doc, i, lo, hi - lo, crc(ids[lo:hi])) for i, (lo, hi) in enumerate(zip([0, *cuts], cuts))}
    got = packing.pack_documents(spark.read.parquet(f"{saved}/documents.parquet"), tokenizer_dir).collect()
    assert {tuple(r)[:5] for r in got} == want
    assert assert_packed(got, 1024) <= -(-sum(w[3] for w in want) // 1024) + 1


def test_packing_merges_what_partitions_leave(spark):
    rnd = np.random.default_rng(2)
    made = [(int(n), "x") for n in rnd.integers(1, 400, 5000)]
    items = spark.createDataFrame(made, "length long, bin string").repartition(100)
    got = packing.pack_items(items).collect()
    assert len(got) == 5000 and assert_packed(got, 1024) <= 1.015 * sum(n for n, _ in made) / 1024
    assert packing.pack_items(items.limit(0)).count() == 0


def test_packing_brings_few_short_sequences_together(spark):
    items = spark.range(0, 64 * 101, 1, 64).select(F.when(F.col("id") % 101 == 0, 30).otherwise(1000).cast("long").alias("length"))
    assert assert_packed(packing.pack_items(items).collect(), 1024) == 64 * 100 + 2


def test_near_duplicates_leave_one_row_of_each_group(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    made = [(None, a, "en"), (None, a, "de"), (None, b, "en"), (5, b, "en"), (5, b, "de"), (7, b, "de"), (8, c, "en"), (8, c, "en")]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string")
    got = corpus_pipeline.without_near_duplicates(spark, frame, "").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [(None, a, "de"), (5, b, "de"), (8, c, "en")]


def test_pipeline(spark, saved, rows, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    docs = spark.read.parquet(f"{saved}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, saved)
        assert after.schema.simpleString() == docs.schema.simpleString()
        path = f"{saved}/after-{name.replace(' ', '-')}"
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = docs.count()
    assert left["language ID"] < len(rows) and left["SimHash near-dedup"] <= left["line dedup"] <= left["language ID"]
    packed = corpus_pipeline.run(spark, saved)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_pipeline_of_no_documents(spark, no_docs, tmp_path, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
