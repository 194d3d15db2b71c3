"""The documents that fit each item of a query set best, by exact integer scores of their common words.

A document is a vector of impacts, one for each query term it holds; a score is
its inner product with the item's weights. Vectors are ordered by length and cut
into buckets. An item skips a bucket whose longest vector, times the length of
its own, stays below the score it has to beat (Cauchy-Schwarz). Within a bucket
it looks only at vectors that hold some of its heaviest terms, as the others
can't reach that score, and bounds what their remaining terms could add. Those
left are scored exactly.

The longest vectors are searched first. The scores found there are the bars for
the next, eight times larger part of the table, so little is found in vain.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soakwin.llm.common import documents, in_slices, written

BUCKET = 4096  # vectors
ITEMS_AT_ONCE = 4096
GROWTH = 8  # each part of the search holds so many times the vectors of the one before
NO_ID = np.iinfo(np.int64).max

# ASCII letters and digits and all bytes of other characters make terms; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | bytes) -> list[bytes]:
    return (text.encode() if isinstance(text, str) else text).translate(TERM_BYTES).split()


def query_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, times): how many terms each document has and how often it holds those of the vocabulary."""

    def count(batches):
        for part in in_slices(batches, "text"):
            rows = []
            for text in part.column("text").to_pylist():
                words = terms(text)
                found = Counter([vocabulary[w] for w in words if w in vocabulary])
                rows.append((len(words), np.fromiter(found, np.uint32, len(found)).tobytes(), np.fromiter(found.values(), np.uint32, len(found)).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary())))],
                ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(count, "doc_id long, n long, terms binary, times binary").where("n > 0")


def term_weights(counted: DataFrame, n_documents: int, size: int) -> np.ndarray:
    """floor(1000 ln((2N + 2) / (2 df + 1))) for every term of the vocabulary."""

    def holders(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint32), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "df"])

    # One row for each term of the items at hand.
    found = counted.select("terms").mapInArrow(holders, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(size, np.int64)
    df[found.column("term").to_numpy()] = found.column("df").to_numpy()
    return np.floor(1000 * np.log((2 * n_documents + 2) / (2 * df + 1))).astype(np.int64)


def impact_vectors(counted: DataFrame, weights: np.ndarray, n_documents: int, n_terms: int) -> DataFrame:
    """(doc_id, length, terms, impacts), without documents that hold no term of the vocabulary.

    Lengths are those of the impacts times the roots of the weights; items
    hold the other roots.
    """

    def vectors(batches):
        for batch in batches:
            n = batch.column("n").to_numpy()
            sizes = np.array([len(x) // 4 for x in batch.column("terms").to_pylist()])
            times, term = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).astype(np.int64) for c in ("times", "terms"))
            # Python's numbers, as 90 * n * N can need more than 64 bits.
            norm = np.array([10 + 90 * x * n_documents // n_terms for x in n.tolist()], np.int64)
            impact = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(norm, sizes))
            ends = np.cumsum(sizes)
            length = np.sqrt(np.add.reduceat(weights[term] * impact.astype(float) ** 2, ends - sizes)) if len(sizes) else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length), batch.column("terms"),
                 pa.array([impact[e - s:e].astype(np.uint32).tobytes() for s, e in zip(sizes.tolist(), ends.tolist())], pa.binary())],
                ["doc_id", "length", "terms", "impacts"])

    return counted.where("octet_length(terms) > 0").mapInArrow(vectors, "doc_id long, length double, terms binary, impacts binary")


class Bucket:
    """Some vectors of similar length, and for each term those that hold it."""

    def __init__(self, batch: pa.RecordBatch):
        rows = batch.column("terms").to_pylist()
        self.ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        self.length = batch.column("length").to_numpy() * (1 + 1e-6) + 1  # sums of doubles may fall short
        self.sizes = np.array([len(x) // 4 for x in rows])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = np.frombuffer(b"".join(rows), np.uint32).astype(np.int64)
        self.impacts = np.frombuffer(b"".join(batch.column("impacts").to_pylist()), np.uint32).astype(np.int64)
        by_term = np.argsort(self.terms, kind="stable")
        self.holders, self.held = np.repeat(np.arange(len(rows)), self.sizes)[by_term], self.impacts[by_term]
        self.sorted_terms = self.terms[by_term]

    def search(self, query: np.ndarray, weights: np.ndarray, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score at least ``bar`` and above 0, and their scores; ``query`` has its heaviest terms first."""
        root = np.sqrt(weights[query])
        rest = np.sqrt(np.cumsum(root[::-1] ** 2)[::-1])  # the length of the query from each term on
        longest = self.length.max()
        focus = int(np.count_nonzero(rest * longest >= bar))
        if not focus:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        part, square = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        lo, hi = (np.searchsorted(self.sorted_terms, query[:focus], side) for side in ("left", "right"))
        for term, a, b in zip(query[:focus], lo, hi):
            some, impact = self.holders[a:b], self.held[a:b].astype(float)
            part[some] += weights[term] * impact
            square[some] += weights[term] * impact ** 2
        most = part
        if focus < len(query):
            most = part + rest[focus] * np.sqrt(np.maximum(0, self.length ** 2 - square * (1 - 1e-6)))
        left = np.flatnonzero((part > 0) & (most * (1 + 1e-6) + 1 >= bar))
        if not len(left):
            return left, left
        sizes = self.sizes[left]
        at = np.repeat(self.starts[left] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        own = np.zeros(len(weights), np.int64)
        own[query] = weights[query]
        score = np.add.reduceat(own[self.terms[at]] * self.impacts[at], np.cumsum(sizes) - sizes)
        good = (score >= bar) & (score > 0)
        return left[good], score[good]


def search_vectors(vectors: DataFrame, queries: list[np.ndarray], weights: np.ndarray, bars: np.ndarray, k: int) -> DataFrame:
    """(item, doc_id, score): for each query at most ``k`` vectors of each task that reach its bar."""

    def search(batches):
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        bar = bars.copy()
        for batch in batches:
            for lo in range(0, batch.num_rows, BUCKET):
                bucket = Bucket(batch.slice(lo, BUCKET))
                for item, query in enumerate(queries):
                    rows, scores = bucket.search(query, weights, int(bar[item])) if len(query) else ((), ())
                    if len(rows):
                        ids, scores = (np.concatenate(x) for x in zip(best[item], (bucket.ids[rows], scores)))
                        first = np.lexsort((ids, -scores))[:k]
                        best[item] = ids[first], scores[first]
                        if len(first) == k:
                            bar[item] = max(bar[item], scores[first[-1]])
        found = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*best))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item long, doc_id long, score long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def in_portions(items: DataFrame, size: int) -> Iterator[list]:
    """The items' rows, ``size`` at a time."""
    held = []
    for row in items.toLocalIterator():
        held.append(row)
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, row_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text", at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``k`` best documents with a score above 0, equal ones by id.

    Items are searched ``at_once`` at a time, each time in all documents.
    Equal rows of ``items`` are one item. Missing texts have no terms, so
    such items get no rows. Documents without an id come last among equals,
    and repeated rows take a rank each. Other columns aren't read.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(text).isNotNull()).select(F.col(row_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    results = [spark.createDataFrame([], items.select("item_id").schema.add("rank", "integer").add("doc_id", "long").add("score", "long"))]
    for portion in in_portions(items, at_once):
        words = [sorted(set(terms(r.text or ""))) for r in portion]
        vocabulary = {w: i for i, w in enumerate(sorted({w for some in words for w in some}))}
        counted = written(query_terms(docs, vocabulary), "query-terms")
        n_documents, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
        if not n_documents or not vocabulary:
            continue
        weights = term_weights(counted, n_documents, len(vocabulary))
        queries = [np.array(sorted((vocabulary[w] for w in some), key=lambda t: -weights[t]), np.int64) for some in words]
        # Ids part vectors of one length, such as those of many copies.
        vectors = written(impact_vectors(counted, weights, n_documents, n_terms).repartitionByRange(
            F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length")).withColumn("part", F.spark_partition_id()), "impact-vectors")
        parts = vectors.agg(F.max("part")).first()[0]
        found, bars, lo, size = [], np.zeros(len(portion), np.int64), 0, 1
        while parts is not None and lo <= parts:
            some = vectors.where(F.col("part").between(lo, lo + size - 1)).drop("part")
            found.append(written(search_vectors(some, queries, weights, bars, k), "found-documents"))
            lo, size = lo + size, size * GROWTH
            best = written(ranked(reduce(DataFrame.union, found), k), "best-documents")
            for row in best.where(F.col("rank") == k).collect():  # one row an item
                bars[row.item] = row.score
            found = [best.select("item", "doc_id", "score")]
        if found:
            named = spark.createDataFrame([(r.item_id, i) for i, r in enumerate(portion)], items.select("item_id").schema.add("item", "long"))
            results.append(best.join(named, "item").select("item_id", F.col("rank").cast("int"), "doc_id", "score"))
    return reduce(DataFrame.union, results)


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
