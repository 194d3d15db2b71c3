"""Exact duplicate texts, found with a Bloom filter so that only possible repeats are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.llm.common import documents, sealed, unsealed, written

# Bits of the filter. Packed into words of 64 it has at most two million
# rows, which bounds its broadcast (about 32 MB) for any input.
FILTER_BITS = 1 << 27


def repeat_filter(cells: DataFrame) -> DataFrame:
    """The cells hit by more than one row, as (word, bits) with 64 cells to a word."""
    return (
        cells.groupBy("cell").agg(F.count("*").alias("hits")).where("hits > 1")
        .select(F.expr("shiftright(cell, 6)").alias("word"), F.expr("shiftleft(1L, CAST(cell & 63 AS INT))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits"))
    )


def mark_duplicates(docs: DataFrame, text: str = "text", row_id: str = "doc_id",
                    filter_bits: int = FILTER_BITS) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    The first pass hashes every text into a cell of a Bloom filter and notes
    the cells hit twice. The second pass tests every row: a row whose cell was
    hit once is unique and passes straight through; only the rest is grouped by
    the SHA-256 of the text. Groups are summed before they are shuffled, so a
    text that fills a third of the table costs a row per task. With far more
    rows than ``filter_bits`` the filter fills up: more rows are then grouped,
    and the result stays the same.

    Of equal texts the row with the largest ``row_id`` is kept. A missing text
    counts as empty. Rows without an id are marked as the others; in a group
    where no row has one, ``keep_id`` is null and every row is kept. Rows that
    share both text and id are all kept together. Columns of the result
    replace input columns of the same name.
    """
    rows, names = sealed(docs)
    body = F.coalesce(F.col(names[text]), F.lit(""))
    rows = rows.withColumn("cell", F.pmod(F.xxhash64(body), F.lit(filter_bits)))
    repeats = repeat_filter(rows.select("cell"))
    tested = (
        rows.withColumn("word", F.expr("shiftright(cell, 6)"))
        .join(F.broadcast(repeats), "word", "left")
        .withColumn("repeated", F.expr("coalesce(shiftright(bits, CAST(cell & 63 AS INT)) & 1, 0) = 1"))
        .withColumn("text_sha256", F.sha2(body.cast("binary"), 256))
    )
    mine = F.col(names[row_id])
    results = ("keep_id", "group_size", "kept", "text_sha256")
    unique = tested.where("NOT repeated").select(
        *unsealed(names, *results), mine.alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    possible = tested.where("repeated")
    # As a table of its own, so that the join can split a text with very many copies over tasks.
    groups = written(possible.groupBy("text_sha256").agg(
        F.max(mine).alias("keep_id"), F.count("*").alias("group_size")), "repeated-texts")
    grouped = possible.join(groups, "text_sha256").select(
        *unsealed(names, *results), "keep_id", "group_size", mine.eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the copy that stays, the size of its group and its text's SHA-256."""
    return mark_duplicates(documents(spark, data_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
