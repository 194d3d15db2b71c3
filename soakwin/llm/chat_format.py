"""Chat logs rendered for training, after snapshots that a longer log continues are dropped.

A chat service often logs a conversation again after every turn. Each such
snapshot is a prefix of the next one; only the longest carries new text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN_OPEN, TURN_CLOSE = "<|im_start|>", "<|im_end|>\n"


def hashed_turns(turns: DataFrame) -> DataFrame:
    """Each distinct turn of a conversation with a 128-bit hash of role and text."""
    said = [F.col("role"), F.col("role").isNull(), F.col("text"), F.col("text").isNull()]
    return turns.withColumn("h1", F.xxhash64(*said)).withColumn("h2", F.xxhash64(F.lit(1), *said))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, length, d1, d2, whole): a hash of the first ``length`` turns, for every length.

    The hash is the exclusive-or of each turn's hash mixed with its position,
    so it rolls on from one turn to the next.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "h1", "h2")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        turns.select("conv_id", "turn", "h1", "h2").distinct()
        .withColumn("length", F.row_number().over(in_order))
        .withColumn("m1", F.xxhash64("length", "h1", "h2")).withColumn("m2", F.xxhash64("h2", "h1", "length"))
        .select("conv_id", "length", F.bit_xor("m1").over(so_far).alias("d1"), F.bit_xor("m2").over(so_far).alias("d2"),
                F.lead("length").over(in_order).isNull().alias("whole"))
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies): conversations that no longer one begins with.

    Of equal conversations the smallest ``conv_id`` stays for all of them.
    """
    prefixes = prefix_hashes(turns)
    key = ["length", "d1", "d2"]
    return (
        prefixes.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(prefixes.where("NOT whole").select(*key).distinct(), key, "left_anti")
        .select("conv_id", F.col("length").alias("n_turns"), "n_copies")
    )


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_copies and its rendered text.

    Turns are ordered by ``turn`` (missing ones first), ties by a hash of what
    was said. A row that repeats another of its conversation counts once. A
    missing role is rendered as ``unknown``, a missing text as empty; rows
    without ``conv_id`` belong to no conversation and are left out. Other
    columns are ignored. A rendered conversation is one string, so it has to
    fit in one row.
    """
    turns = hashed_turns(conversations.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL"))
    kept = maximal_conversations(turns)
    ordered = turns.join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "h1", "h2", "role", "text"))).alias("turns"))
    rendered = ordered.select("conv_id", F.expr(f"""
        array_join(transform(
            filter(turns, (t, i) -> i = 0 OR NOT (t <=> get(turns, i - 1))),
            t -> concat('{TURN_OPEN}', coalesce(t.role, 'unknown'), '\\n', coalesce(t.text, ''), '{TURN_CLOSE}')), '')
    """).alias("rendered"))
    return kept.join(rendered, "conv_id")


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation of the log, rendered for training."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
