"""Rows that the tests of the corpus operators share."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_documents(n: int = 120, seed: int = 1) -> list[tuple]:
    """Made-up texts: prose of random words, exact and near copies, shared lines, and odd ones."""
    rnd = random.Random(seed)
    words = {"en": "the of and to in that water house over from which river".split(),
             "de": "der die und das nicht wasser haus über für fluß schön ist".split(),
             "fr": "le la les et des que maison été sous rivière où déjà".split(),
             "es": "el los las y del que casa año río según también está".split()}
    shared = ["Subscribe to our newsletter today", "All rights reserved by the owner"]
    rows: list[tuple] = []
    for i in range(n):
        lang = rnd.choice(list(words))
        lines = [" ".join(rnd.choice(words[lang]) + str(rnd.choice(["", "", rnd.randrange(999)])) for _ in range(rnd.randrange(3, 30)))
                 for _ in range(rnd.randrange(1, 9))]
        if i % 4 == 0:
            lines.insert(rnd.randrange(len(lines) + 1), rnd.choice(shared))
        text = "\n".join(lines)
        if i % 7 == 3:
            _, text, lang, _ = rnd.choice(rows)
        if i % 11 == 5 and rows[-1][1]:
            text, lang = rows[-1][1] + " end", rows[-1][2]
        rows.append((i, text, lang, f"s{i % 5}" if i % 3 else "s0"))
    odd = [None, "", "   ", "\n\n", "word", "two  words", "\ttab\x0bvt\x0cff\r\ncr", "ÀÉ ß İ ﬁ    x", "!!! 123 ???",
           "emoji 😀 😀 text", "a" * 5000, "the same run of eight words here again " * 40, "  Subscribe to our NEWSLETTER today  ",
           "trailing \n", "x  \n y", "don't we'll I'm", "é", "é combined é", "<|endoftext|> in text", "中文 文字 一行"]
    rows += [(n + i, text, None if i % 2 else "en", None if i % 4 == 0 else "s9") for i, text in enumerate(odd)]
    rnd.shuffle(rows)
    return [(*r, None if r[1] is None else len(r[1])) for r in rows]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return invented_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def saved(spark, docs, tmp_path_factory) -> str:
    """A folder with the made-up rows as its documents table."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
