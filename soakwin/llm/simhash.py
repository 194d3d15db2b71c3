"""Near-duplicate texts by SimHash, compared exactly in tiles of fingerprints.

A fingerprint holds the majority vote, bit by bit, of the hashes of a text's
word shingles. Two texts are linked if few of the 64 bits differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.llm.common import SPACE_RUN, documents, sealed, text_of, unsealed, written
from soakwin.llm.components import components

SHINGLE_WORDS = 3
RADIUS = 3
BLOCKS = 64  # blocks of fingerprints; a task compares two of them
TILE = 512  # fingerprints compared at once with up to 4,096 others


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """XXH64 (seed 42) of every run of ``words`` words, lower-cased in A-Z; a shorter text is one run."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = F.filter(F.split(lower, SPACE_RUN), lambda w: w != "")

    def hashes(w: Column) -> Column:
        run = lambda i: F.xxhash64(F.concat_ws(" ", *(F.get(w, i + j) for j in range(words))))
        return (F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
                .when(F.size(w) < words, F.array(F.xxhash64(F.array_join(w, " "))))
                .otherwise(F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))), run)))

    # The one-element array binds the split words to a name, so they are split once.
    return F.get(F.transform(F.array(split), hashes), 0)


def majority(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes."""
    votes = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        part = hashes[lo:lo + (1 << 16)].astype(">i8").view(np.uint8)
        votes += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprints(batches):
    """Replace the column ``hashes`` by their majority vote, ``fingerprint``."""
    for batch in batches:
        hashes = batch.column("hashes")
        values = hashes.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(hashes.value_lengths().to_numpy(zero_copy_only=False))
        votes = [majority(values[lo:hi]) for lo, hi in zip([0, *ends[:-1]], ends)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("same"), pa.array(votes, pa.int64())], ["id", "same", "fingerprint"])


def population_counts(prints: np.ndarray) -> np.ndarray:
    """Set bits in each quarter of each fingerprint, shape (n, 4)."""
    return np.bitwise_count(prints.view(np.uint16)).reshape(-1, 4).astype(np.int8)


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int):
    """Yield index arrays (i, j) of all pairs at most ``radius`` bits apart.

    Both sides are cut into tiles. Two fingerprints differ in at least as many
    bits as their population counts do, quarter by quarter, so two tiles whose
    ranges of counts are further apart than the radius are skipped.
    """
    def ranges(prints):
        counts, at = population_counts(prints), np.arange(0, len(prints), TILE)
        return np.minimum.reduceat(counts, at).astype(int), np.maximum.reduceat(counts, at).astype(int)

    (a_low, a_high), (b_low, b_high) = ranges(a), ranges(b)
    for t in range(len(a_low)):
        gap = np.maximum(0, np.maximum(b_low - a_high[t], a_low[t] - b_high)).sum(axis=1)
        near = np.flatnonzero(gap <= radius)
        for some in np.array_split(near, -(-len(near) // 8)) if len(near) else ():
            j = (some[:, None] * TILE + np.arange(TILE)).ravel()
            j = j[j < len(b)]
            tile = a[t * TILE:(t + 1) * TILE]
            i, k = np.nonzero(np.bitwise_count(tile[:, None] ^ b[j][None, :]) <= radius)
            yield i + t * TILE, j[k]


def forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index each of ``n`` points is connected to by the edges (i, j)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def links_within(radius: int):
    """For pairs of blocks: edges that connect what the pair's links connect, one per fingerprint at most."""

    def compare(batches):
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both, at, label = np.concatenate([a, b]), len(a), np.arange(len(a) + len(b))
                held: list[np.ndarray] = []
                for i, j in close_pairs(a, b, radius):
                    held.append(np.stack([i, j + at]))
                    if sum(x.shape[1] for x in held) > 1 << 20:
                        label = forest(len(both), *np.concatenate([*held, np.stack([np.arange(len(both)), label])], axis=1))
                        held = []
                label = forest(len(both), *np.concatenate([*held, np.stack([np.arange(len(both)), label])], axis=1))
                linked = both != both[label]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[linked].view(np.int64)) for x in (both, both[label])], ["a", "b"])

    return compare


def block_rows(batches):
    """One row for a partition: its fingerprints, ordered by their population counts."""
    held = [b.column("fingerprint").to_numpy(zero_copy_only=False) for b in batches]
    prints = np.concatenate([np.empty(0, np.int64), *held]).view(np.uint64)
    if len(prints):
        counts = population_counts(prints)
        total = counts.sum(axis=1, dtype=int)
        prints = prints[np.lexsort((*counts.T[:3], total))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(total.min())]), pa.array([int(total.max())]), pa.array([prints.tobytes()], pa.binary())],
            ["low", "high", "prints"])


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``radius`` bits, directly or in steps.

    Every fingerprint is compared with every other whose population count
    allows a link, so the work grows with the square of the number of distinct
    fingerprints, less what the counts rule out.
    """
    spark = prints.sparkSession
    block = written(
        prints.repartitionByRange(blocks, F.bit_count("fingerprint"), F.col("fingerprint"))
        .mapInArrow(block_rows, "low long, high long, prints binary")
        .withColumn("block", F.monotonically_increasing_id()), "simhash-blocks")
    # One row per block, whatever the size of the table.
    spans = block.select("block", "low", "high").collect()
    pairs = [(x.block, y.block) for x in spans for y in spans
             if x.block <= y.block and max(x.low - y.high, y.low - x.high) <= radius]
    to_compare = spark.createDataFrame(pairs, "i long, j long")
    side = lambda key, name: block.select(F.col("block").alias(key), F.col("prints").alias(name))
    return (to_compare.join(side("i", "left"), "i").join(side("j", "right"), "j").select("left", "right")
            .repartition(blocks).mapInArrow(links_within(radius), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, text: str = "text", row_id: str = "doc_id", words: int = SHINGLE_WORDS,
                          radius: int = RADIUS) -> DataFrame:
    """(id, same, fingerprint, component_id, root) for every row, without its text; ``same`` is a hash of it.

    ``root`` is a fingerprint that names the component, also where no row has an id.
    """
    key = docs.schema[row_id].dataType.simpleString()
    marked = written(docs.select(
        F.col(row_id).alias("id"), F.xxhash64(text).alias("same"), shingle_hashes(text_of(text), words).alias("hashes"),
    ).mapInArrow(fingerprints, f"id {key}, same long, fingerprint long"), "simhash")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    roots = components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = written(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "simhash-roots")
    first = written(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash-groups")
    member = written(rooted.join(first, "root").select("fingerprint", "component_id", "root"), "simhash-members")
    return marked.join(member, "fingerprint").select("id", "same", "fingerprint", "component_id", "root")


def near_duplicates(docs: DataFrame, text: str = "text", row_id: str = "doc_id", words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """Add ``fingerprint`` (long) and ``component_id``: the smallest id that links lead to.

    Texts without a word, and missing ones, have fingerprint zero and are
    linked like any other. Rows without an id take part; ``component_id`` is
    null only where no row of the component has one. Repeated rows share a
    fingerprint and so a component. Result columns replace input columns of
    the same name.
    """
    rows, names = sealed(docs)
    found = near_duplicate_groups(rows, names[text], names[row_id], words, radius).dropDuplicates(["id", "same"])
    return rows.join(found, F.col(names[row_id]).eqNullSafe(found["id"]) & (F.xxhash64(names[text]) == found["same"])).select(
        *unsealed(names, "fingerprint", "component_id"), "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """One row of every component: the smallest id, rows without one last, then the smallest hash of the text.

    If several rows share both, the smallest by all columns stays.
    """
    rows, names = sealed(docs)
    found = near_duplicate_groups(rows, names[text], names[row_id])
    chosen = written(
        found.groupBy("root", "id", "same").agg(F.count("*").alias("n"))
        .groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "same", "n")).alias("first"))
        .select("root", "first.id", "first.same", "first.n"), "simhash-chosen")
    here = F.col(names[row_id]).eqNullSafe(chosen["id"]) & (F.xxhash64(names[text]) == chosen["same"])
    single = rows.join(chosen.where("n = 1"), here, "left_semi")
    # Few groups repeat their first row, so only those rows are compared whole.
    repeated = rows.join(chosen.where("n > 1"), here).groupBy("root").agg(F.min(F.struct(*rows.columns)).alias("row")).select("row.*")
    return single.unionByName(repeated).toDF(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and the smallest id among its near-duplicates."""
    return near_duplicate_groups(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
