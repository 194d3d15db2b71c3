"""A training mix that takes each source's words up to a target, in random but repeatable order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soakwin.llm.common import documents, sealed, unsealed, word_count, written

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
BUCKET_BITS = 10  # of the 63-bit keys that order a source


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    Sources in code-point order, the missing one last, weigh ``weights`` in
    turn and share the total size. No target exceeds ``max_epochs`` times its
    source; what that leaves over goes to the others by weight. Sources are
    taken in order of size to weight: one is full if its share of what the
    earlier full ones left is too much for it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    full = F.col("most") * (F.col("all_weight") - F.col("weight_before")) <= F.col("weight") * (F.col("total") - F.col("most_before"))
    left = (F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)).cast("double")
    left_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return (
        sizes.withColumn("weight", weight.cast("long")).withColumn("most", F.col("source_size") * max_epochs)
        .withColumn("total", F.sum("source_size").over(everything)).withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("most_before", F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("weight_before", F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("full", full)
        .withColumn("target", F.when(F.col("full"), F.col("most").cast("double")).otherwise(left * F.col("weight") / left_weight))
        .select("source", "source_size", "target")
    )


def cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source its whole passes (``epochs``) and the last (key, row_id) of the pass cut short.

    Keys are random, so their leading bits deal a source of any size into even
    buckets. Running sums over buckets find the one that holds the budget's
    end; only its rows are sorted.
    """
    bucket = F.expr(f"shiftrightunsigned(key, {63 - BUCKET_BITS})").alias("bucket")
    budget = targets.where("source_size > 0").withColumn("epochs", F.floor(F.col("target") / F.col("source_size"))).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    held = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.groupBy("source", bucket).agg(F.sum("size").alias("held")).withColumn("upto", F.sum("held").over(held))
    b, s = budget.alias("b"), sums.alias("s")
    last = (
        b.join(s, F.expr("b.source <=> s.source AND s.upto - s.held < b.rest AND s.upto >= b.rest"), "left")
        .select("b.source", "b.target", "b.source_size", "epochs", "rest", "bucket", (F.col("upto") - F.col("held")).alias("before"))
    )
    in_order = Window.partitionBy("r.source").orderBy("key", "row_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r, c = rows.withColumn("bucket", bucket).alias("r"), last.alias("c")
    ends = (
        r.join(c, F.expr("r.source <=> c.source AND r.bucket = c.bucket"))
        .withColumn("upto", F.col("before") + F.sum("size").over(in_order))
        # A document is taken if more than half of it lies within the budget.
        .where("2 * upto - size <= 2 * rest")
        .groupBy("r.source").agg(F.max(F.struct("key", "row_id")).alias("cut"))
    )
    t, e = last.alias("t"), ends.alias("e")
    return t.join(e, F.expr("t.source <=> e.source"), "left").select(
        "t.source", "epochs", "bucket", F.col("e.cut.key").alias("cut_key"), F.col("e.cut.row_id").alias("cut_id"))


def mix(docs: DataFrame, source: str = "source", row_id: str = "doc_id", text: str = "text",
        weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    Sizes are words. Every document gets a random key from its id and text; a
    source is taken in key order, in whole passes first, then up to the
    document where its target is reached. Only (source, key, id, size) rows
    are shuffled; the documents themselves join one row per source. Rows equal
    in id and text share one fate. A missing source is a source of its own; a
    missing text has no words. Documents of a source without any words are
    taken once, which adds no words. Result columns replace input columns of
    the same name.
    """
    rows, names = sealed(docs)
    rows = rows.withColumn("size", word_count(names[text]))
    rows = rows.withColumn("key", F.expr(f"shiftrightunsigned(xxhash64({names[row_id]}, {names[text]}), 1)"))
    narrow = written(rows.select(F.col(names[source]).alias("source"), "key", F.col(names[row_id]).alias("row_id"), "size"), "mix-keys")
    targets = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    plan = written(targets.alias("t").join(cuts(narrow, targets).alias("c"), F.expr("t.source <=> c.source"), "left").select(
        F.col("t.source").alias("source"), "source_size", "target", "epochs", "bucket", "cut_key", "cut_id"), "mix-plan")
    in_cut = F.expr(f"""
        bucket IS NOT NULL AND (shiftrightunsigned(key, {63 - BUCKET_BITS}) < bucket OR coalesce(
            key < cut_key OR key = cut_key AND ({names[row_id]} <= cut_id OR {names[row_id]} IS NULL), false))""")
    return rows.join(plan, F.col(names[source]).eqNullSafe(plan["source"])).select(
        *unsealed(names, "size", "source_size", "target", "copies"), "size", "source_size", "target",
        F.when(F.col("source_size") == 0, 1).otherwise(F.col("epochs") + in_cut.cast("long")).cast("long").alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, in words, beside its source's target."""
    return mix(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
