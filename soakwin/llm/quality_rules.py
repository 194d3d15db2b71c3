"""Quality rules for web text: simple measures of each document, then lines its host repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.llm.common import SPACE_RUN, WORD, documents, sealed, text_of, unsealed, written
from soakwin.llm.line_dedup import line_key

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 30  # per cent of a document's words
SYMBOLS = "#*$%&|<>"
MAX_SHARE_OF_HOST = 0.05  # of its different documents
MAX_DOCS_PER_HOST = 3  # repeats that say nothing about a host, however small
MIN_LEFT = 0.2


def words_in_repeats(words: np.ndarray, window: int = WINDOW) -> int:
    """How many of the hashed words lie in a run of ``window`` words that occurs twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = (runs ^ words[i:i + n].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    repeated = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    cover = np.zeros(len(words) + 1, np.int32)
    np.add.at(cover, repeated, 1)
    np.subtract.at(cover, repeated + window, 1)
    return int((np.cumsum(cover) > 0).sum())


def repeated_words(batches):
    """Replace the column ``hashes``, one for each word, by ``n_repeat_words``."""
    for batch in batches:
        hashes = batch.column("hashes")
        values = hashes.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(hashes.value_lengths().to_numpy(zero_copy_only=False))
        counts = [words_in_repeats(values[lo:hi]) for lo, hi in zip([0, *ends[:-1]], ends)]
        at = batch.schema.get_field_index("hashes")
        yield batch.set_column(at, "n_repeat_words", pa.array(counts, pa.int64()))


def measures(text: Column) -> dict[str, Column]:
    """Counts over one text, words, their characters, symbols and repeated lines, and a hash of each word."""
    words = F.filter(F.split(text, SPACE_RUN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda l: l.rlike(WORD))
    repeated = F.get(F.transform(F.array(lines), lambda l: F.size(l) - F.size(F.array_distinct(l))), 0)
    return {
        "n_words": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "word_chars": F.char_length(F.regexp_replace(text, SPACE_RUN, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": repeated.cast("long"),
        "hashes": F.transform(words, lambda w: F.xxhash64(w)),
    }


def host_lines(docs: DataFrame, host: str, text: str, row_id: str) -> DataFrame:
    """(row_id, body, place, words, host, line): a row for each line with a word.

    ``host`` is a hash of the host, ``line`` one of the host and the line's key.
    """
    line = F.col("line")
    return (
        docs.select(F.col(row_id).alias("row_id"), F.col(host).alias("host"), F.xxhash64(text).alias("body"),
                    F.posexplode(F.split(text_of(text), "\n")).alias("place", "line"))
        .withColumn("words", F.regexp_count(line, F.lit(WORD))).where("words > 0")
        .select("row_id", "body", "place", "words", F.xxhash64("host", F.col("host").isNull()).alias("host"),
                F.xxhash64("host", F.col("host").isNull(), line_key(line)).alias("line"))
    )


def template_lines(lines: DataFrame, max_docs: int, max_share: float) -> DataFrame:
    """(line): what more than ``max_docs`` and more than ``max_share`` of a host's different documents hold.

    Documents with the same text are one document here: copies are for
    deduplication to remove, not a sign of a page template. Documents without
    a word don't count.
    """
    sizes = written(lines.select("host", "body").distinct().groupBy("host").agg(F.count("*").alias("host_docs")), "host-sizes")
    often = (lines.select("host", "line", "body").distinct().groupBy("host", "line").agg(F.count("*").alias("docs"))
             .where(F.col("docs") > max_docs))
    return often.join(sizes, "host").where(F.col("docs") > max_share * F.col("host_docs")).select("line")


def judge(docs: DataFrame, text: str = "text", host: str = "source", row_id: str = "doc_id",
          max_docs: int = MAX_DOCS_PER_HOST, min_left: float = MIN_LEFT, max_share: float = MAX_SHARE_OF_HOST) -> DataFrame:
    """(row_id, body, measures, base_failed, places, n_words_left, kept) for every row, without its text.

    ``body`` is a hash of the text, ``places`` the lines to remove from it.
    """
    lines = written(host_lines(docs, host, text, row_id), "host-lines")
    templates = written(template_lines(lines, max_docs, max_share), "template-lines")
    # As tables of their own these are known to be small, and the measures are taken once.
    removed = written(
        lines.join(templates, "line").select("row_id", "body", "place", "words").distinct()
        .groupBy("row_id", "body").agg(F.collect_list("place").alias("places"), F.sum("words").alias("words")),
        "removed-lines")
    counted = docs.select(F.col(row_id).alias("row_id"), F.xxhash64(text).alias("body"),
                          *(c.alias(name) for name, c in measures(text_of(text)).items()))
    schema = counted.withColumnRenamed("hashes", "n_repeat_words").withColumn("n_repeat_words", F.lit(0).cast("long")).schema
    m, r = counted.mapInArrow(repeated_words, schema).alias("m"), removed.alias("r")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        m.join(r, F.expr("m.row_id <=> r.row_id AND m.body = r.body"), "left")
        .select("m.*", "places", base.alias("base_failed"), (F.col("n_words") - F.coalesce("words", F.lit(0))).alias("n_words_left"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words_left") >= min_left * F.col("n_words")))
    )


RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_words_left", "kept")


def apply_rules(docs: DataFrame, text: str = "text", host: str = "source", row_id: str = "doc_id",
                max_docs: int = MAX_DOCS_PER_HOST, min_left: float = MIN_LEFT, max_share: float = MAX_SHARE_OF_HOST) -> DataFrame:
    """Add the measures, ``base_failed``, ``n_words_left``, ``kept`` and ``clean_text``.

    A document fails the base rules if it has fewer than 20 words or if more
    than 30% of them lie in repeated runs of eight. ``clean_text`` is the text
    without the lines that more than ``max_share`` of its host's different
    documents hold, and more than ``max_docs`` of them; a document left with
    less than ``min_left`` of its words is rejected too. A missing text has no words; a missing host is a host of its
    own. Repeated rows are judged alike. Result columns replace input columns
    of the same name.
    """
    rows, names = sealed(docs)
    body, key = names[text], names[row_id]
    verdict = judge(rows, body, names[host], key, max_docs, min_left, max_share).dropDuplicates(["row_id", "body"])
    whole = F.split(text_of(body), "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(whole) - 1), F.col("places"))
    clean = F.when(F.col("places").isNull(), text_of(body)).otherwise(
        F.get(F.transform(F.array(whole), lambda l: F.array_join(F.transform(rest, lambda i: F.get(l, i)), "\n")), 0))
    return rows.join(verdict, F.col(key).eqNullSafe(verdict["row_id"]) & (F.xxhash64(body) == verdict["body"])).select(
        *unsealed(names, *RESULTS, "clean_text"), *RESULTS, clean.alias("clean_text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict for every document, and what its host's repeated lines take from it."""
    return judge(documents(spark, data_dir)).select(
        F.col("row_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_lines_removed"), "n_words_left")
