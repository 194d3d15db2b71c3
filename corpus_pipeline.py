"""From raw documents to packed training sequences, one written table per stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.llm import language_id, line_dedup, mixing, packing, simhash
from soakwin.llm.common import documents, written


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: missing texts and texts without a letter."""
    model = language_id.train(docs.where(~language_id.held_out()).select("lang", "text"))
    return language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that a document with a smaller id holds too, then documents left without a word."""
    cleaned = line_dedup.without_repeated_lines(docs, line_dedup.store_of(docs))
    return cleaned.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: the one with the smallest id.

    A group in which no row has an id keeps one of its rows too, and of several
    rows with the smallest id only one stays. The text's hash, then the other
    columns decide between them.
    """
    return simhash.one_of_each_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents up to its target, repeating them where the target asks for more."""
    return (mixing.mix(docs).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", in_known_language),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written before the next stage reads it."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(os.path.join(sys.argv[2], "sequences"))
