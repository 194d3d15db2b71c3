"""Shards of near-equal size in key order, with boundaries found by counting instead of sorting.

A histogram sort looks for the keys at which the running size of the sorted
table would reach 1/n, 2/n, ... of the total. Each round counts the exact
bytes between candidate keys over all partitions and narrows the candidates
around every boundary. Only then do rows move, once, to their shard.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soakwin.llm.common import documents, text_of, written

N_SHARDS = 24
TOLERANCE = 0.001  # of a shard's size, for each boundary
CELLS = 256  # candidate keys per boundary and round
FIRST = -(1 << 63)  # the smallest long


def number(n: int) -> Column:
    """A literal that may lie one beyond the largest long."""
    return F.lit(str(n)).cast("decimal(20,0)")


def interval(bounds: list[Column], first: int = 0) -> Column:
    """How many of the bounds a row reaches, by binary search; each says whether a row comes before it."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(bounds[mid], interval(bounds[:mid], first)).otherwise(interval(bounds[mid + 1:], first + mid + 1))


def boundaries(rows: DataFrame, column: str, goals: list[float], slack: float) -> list[tuple[int, int, int]]:
    """For each goal a value of ``column`` and the exact bytes in rows below it and below its successor.

    The first sum is the nearest to the goal that whole values allow, or within
    ``slack`` of it. A round counts bytes in even cells around the goals that
    are still open and collects at most ``CELLS`` sums for each of them.
    """
    low, high, total = rows.agg(F.min(column), F.max(column), F.sum("size")).first()
    known = {low: 0, high + 1: total}
    while True:
        places = sorted(known)
        sums = [known[p] for p in places]
        found, spans = [], set()
        for goal in goals:
            i = min(max(bisect_right(sums, goal), 1), len(sums) - 1)
            if min(goal - sums[i - 1], sums[i] - goal) > slack and places[i] - places[i - 1] > 1:
                spans.add((places[i - 1], places[i]))
            near = i if sums[i] - goal < goal - sums[i - 1] else i - 1
            found.append((places[near], sums[near], sums[min(near + 1, len(sums) - 1)]))
        if not spans:
            return found
        open_spans = sorted(spans)
        steps = [-(-(hi - lo) // CELLS) for lo, hi in open_spans]
        value = F.col(column)
        pick = lambda numbers: F.get(F.array(*map(number, numbers)), F.col("span"))
        cell = F.floor((value.cast("decimal(20,0)") - pick([lo for lo, _ in open_spans])) / pick(steps)).cast("int")
        inside = rows.withColumn("span", interval([value < lo for lo, _ in open_spans]) - 1).where(
            (F.col("span") >= 0) & (value.cast("decimal(20,0)") < pick([hi for _, hi in open_spans])))
        cells = {(r.span, r.cell): r.bytes for r in inside.groupBy("span", cell.alias("cell")).agg(F.sum("size").alias("bytes")).collect()}
        for n, ((lo, hi), step) in enumerate(zip(open_spans, steps)):
            below = known[lo]
            for k in range(-(-(hi - lo) // step)):
                known[lo + k * step] = below
                below += cells.get((n, k), 0)


def splitters(rows: DataFrame, n_shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """The (key, tie) at which each shard but the first begins, so that shards have near-equal size."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    goals, slack = [total * i / n_shards for i in range(1, n_shards)], tolerance * total / n_shards
    cuts, within = [], {}
    for goal, (key, below, _) in zip(goals, boundaries(rows, "key", goals, slack)):
        if abs(below - goal) <= slack:
            cuts.append((key, FIRST))
        else:
            # One key holds the goal: the last one below the boundary, or the boundary's own.
            within.setdefault(key - (below > goal), []).append(goal)
    for key, inner in within.items():
        before = rows.where(F.col("key") < number(key)).agg(F.sum("size")).first()[0] or 0
        found = boundaries(rows.where(F.col("key") == key), "tie", [g - before for g in inner], slack)
        cuts += [(key + (tie >= -FIRST), FIRST if tie >= -FIRST else tie) for tie, _, _ in found]
    return sorted(cuts)


def before(cut: tuple[int, int]) -> Column:
    """Whether a row's (key, tie) comes before the cut."""
    key, tie = cut
    less = F.col("key") < number(key)
    return less if tie == FIRST else less | ((F.col("key") == number(key)) & (F.col("tie") < tie))


def into_shards(rows: DataFrame, n_shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows that have ``key``, ``tie`` (long) and ``size`` columns.

    Shards follow the order of (key, tie); slots count on from 0 within one. A
    key shared by many rows is cut within its ties. Rows equal in both stay in
    one shard. An empty table gives no rows.
    """
    cuts = splitters(rows, n_shards, tolerance)
    return rows.withColumn("shard", interval([before(c) for c in cuts])).withColumn(
        "slot", F.row_number().over(Window.partitionBy("shard").orderBy("key", "tie")).cast("long") - 1)


def keyed(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(row_id, size, text_crc32, key, tie): the narrow rows by which documents are sharded.

    The size is the text's UTF-8 bytes plus 8 for the id. A missing text has
    no bytes; a missing id sorts first.
    """
    return docs.select(
        F.col(row_id), (F.octet_length(text_of(text)).cast("long") + 8).alias("size"),
        F.crc32(text_of(text).cast("binary")).alias("text_crc32"),
        F.coalesce(F.col(row_id).cast("long"), F.lit(FIRST)).alias("key"), F.xxhash64(text).alias("tie"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it, 24 shards of near-equal bytes in id order."""
    rows = written(keyed(documents(spark, data_dir)), "shard-keys")
    return into_shards(rows, N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
