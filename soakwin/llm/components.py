"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soakwin.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the smallest node it is connected to.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are tied to the smallest node it knows. Paths halve
    each time, so the number of rounds grows with the logarithm of the longest
    one. Smallest neighbours are found before rows are shuffled, so a node with
    very many edges costs a row per task.
    """
    larger_first = lambda e: e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, mark = written(larger_first(edges), "components"), None
    while True:
        count, digest = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if (count, digest) == mark or not count:
            return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        mark = count, digest
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = larger_first(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = written(large, "components")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
        now = written(larger_first(small), "components")
