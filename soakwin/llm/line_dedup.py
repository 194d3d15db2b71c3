"""Line deduplication that can take documents in and out again.

The store keeps, for every line seen, which documents hold it and how many
they are (the exact tables), and cuckoo filters over the same lines. A batch
of new documents asks the filters first: only lines they may know are looked
up in the exact tables. Cuckoo filters can forget a line, so documents can be
deleted and their lines become free again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.llm.common import SPACES, documents, sealed, text_of, unsealed, written

MIN_CHARS = 10
LINES_PER_SHARD = 1_000_000
BATCHES = 2  # each writes the counts of all lines so far
SLOTS = 4
KEY = ["k1", "k2"]


class CuckooFilter:
    """A set of 64-bit keys as 16-bit marks, four to a bucket; answers may be yes by mistake, never no."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of distinct keys, doubled in size until all of them find a place."""
        size = 1 << max(0, int(len(keys) / SLOTS / 0.85)).bit_length()
        while True:
            made = cls(np.zeros((size, SLOTS), np.uint16))
            if made._add(keys):
                return made
            size *= 2

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        return (keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1), (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mark.astype(np.int64) * 0x5BD1E995 & len(self.slots) - 1)

    def _add(self, keys: np.ndarray) -> bool:
        mark, bucket = self._places(keys)
        for turn in range(500):
            for slot in range(SLOTS):  # one waiting mark for each bucket with a free slot
                free = np.flatnonzero(self.slots[bucket, slot] == 0)
                at = free[np.unique(bucket[free], return_index=True)[1]]
                self.slots[bucket[at], slot] = mark[at]
                mark, bucket = np.delete(mark, at), np.delete(bucket, at)
            if not len(mark):
                return True
            if turn % 2:  # both buckets are full: change places with a mark there
                at, slot = np.unique(bucket, return_index=True)[1], turn // 2 % SLOTS
                out = self.slots[bucket[at], slot].copy()
                self.slots[bucket[at], slot] = mark[at]
                mark[at] = out
            bucket = self._other(mark, bucket)
        return False

    def holds(self, keys: np.ndarray) -> np.ndarray:
        mark, bucket = self._places(keys)
        found = (self.slots[bucket] == mark[:, None]) | (self.slots[self._other(mark, bucket)] == mark[:, None])
        return found.any(axis=1)

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were added, each once."""
        for mark, bucket in zip(*self._places(keys)):
            for b in (bucket, int(self._other(mark, bucket))):
                at = np.flatnonzero(self.slots[b] == mark)
                if len(at):
                    self.slots[b, at[0]] = 0
                    break


FILTER_ROW = "shard long, segment long, slots binary"


def _stored(shard: int, segment: int, found: CuckooFilter) -> pa.Table:
    return pa.table({"shard": [shard], "segment": [segment], "slots": pa.array([found.slots.tobytes()], pa.binary())})


def _loaded(slots: pa.Scalar) -> CuckooFilter:
    return CuckooFilter(np.frombuffer(slots.as_buffer(), np.uint16).reshape(-1, SLOTS).copy())


def _new_filter(segment: int):
    def build(key: tuple, lines: pa.Table) -> pa.Table:
        return _stored(key[0].as_py(), segment, CuckooFilter.of(lines.column("k1").unique().to_numpy()))

    return build


def _maybe_known(lines: pa.Table, filters: pa.Table) -> pa.Table:
    keys = lines.column("k1").to_numpy()
    known = np.zeros(len(keys), bool)
    for slots in filters.column("slots"):
        known |= _loaded(slots).holds(keys)
    return lines.select(KEY).filter(pa.array(known))


def _forget(lines: pa.Table, filters: pa.Table) -> pa.Table:
    out = []
    for row in range(len(filters)):  # one, as lines and filters meet by shard and segment
        found = _loaded(filters.column("slots")[row])
        found.remove(lines.column("k1").unique().to_numpy())
        out.append(_stored(filters.column("shard")[row].as_py(), filters.column("segment")[row].as_py(), found))
    return pa.concat_tables(out) if out else filters


def line_key(line: Column) -> Column:
    """What makes two lines the same: white space at both ends and the case of A-Z don't count."""
    return F.translate(F.btrim(line, F.lit(SPACES)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_lines(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, body, k1, k2, places): each line of at least ten characters a document holds, and where.

    ``k1`` and ``k2`` are a 128-bit hash of the line's key, ``body`` a hash of the whole text.
    """
    lines = docs.where(F.col(row_id).isNotNull()).select(
        F.col(row_id).alias("doc_id"), F.xxhash64(text).alias("body"), F.posexplode(F.split(text_of(text), "\n")).alias("place", "line"))
    key = line_key(F.col("line"))
    return (lines.withColumn("key", key).where(F.char_length("key") >= MIN_CHARS)
            .select("doc_id", "body", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"), "place")
            .groupBy("doc_id", "body", *KEY).agg(F.collect_set("place").alias("places")))


def _counted(holdings: DataFrame) -> DataFrame:
    one = holdings.select("doc_id", *KEY).distinct() if "places" not in holdings.columns else holdings
    return one.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))


@dataclass(frozen=True)
class LineStore:
    """The state after some insertions and deletions; each of them returns a new store.

    ``holdings`` has a row for each line and document, ``counts`` the number of
    documents of each line, the smallest of them and the segment whose filter
    has the line's mark, ``filters`` the cuckoo filters by shard and segment.
    Only that filter forgets the line: another may seem to hold it by mistake,
    and the mark found there belongs to another line. A store only refers to finished tables, so a job that
    fails leaves it as it was.
    """

    n_shards: int
    holdings: DataFrame | None = None
    counts: DataFrame | None = None
    filters: DataFrame | None = None
    segments: int = 0

    def _sharded(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("shard", F.pmod("k2", F.lit(self.n_shards)))

    def insert(self, docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> LineStore:
        """Take in documents whose ids are new to the store; rows without an id hold no lines."""
        held = written(held_lines(docs, row_id, text), "lines-held")
        batch = written(_counted(held).withColumn("segment", F.lit(self.segments)), "lines-counted")
        fresh = self._sharded(batch).groupBy("shard").applyInArrow(_new_filter(self.segments), FILTER_ROW)
        if self.holdings is None:
            return LineStore(self.n_shards, held, batch, written(fresh, "lines-filters"), 1)
        known = self.maybe_known(batch)
        before = self.counts.join(known, KEY, "left_semi")
        merged = before.unionByName(batch.join(known, KEY, "left_semi")).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"), F.min("segment").alias("segment"))
        counts = self.counts.join(known, KEY, "left_anti").unionByName(batch.join(known, KEY, "left_anti")).unionByName(merged)
        unseen = self._sharded(batch.join(before, KEY, "left_anti")).groupBy("shard").applyInArrow(
            _new_filter(self.segments), FILTER_ROW)
        return LineStore(self.n_shards, self.holdings.unionByName(held), written(counts, "lines-counted"),
                         self.filters.unionByName(written(unseen, "lines-filters")), self.segments + 1)

    def maybe_known(self, lines: DataFrame) -> DataFrame:
        """Those of the distinct ``lines`` that the filters may hold."""
        return written(self._sharded(lines).groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(
            _maybe_known, "k1 long, k2 long"), "lines-known")

    def delete(self, ids: DataFrame) -> LineStore:
        """Take out the documents in ``ids`` (doc_id); lines nobody else holds are forgotten."""
        gone = written(self.holdings.join(ids, "doc_id", "left_semi").select(*KEY).distinct(), "lines-gone")
        held = written(self.holdings.join(ids, "doc_id", "left_anti"), "lines-held")
        segments = self.counts.join(gone, KEY, "left_semi").select(*KEY, "segment")
        still = _counted(held.join(gone, KEY, "left_semi")).join(segments, KEY)
        counts = written(self.counts.join(gone, KEY, "left_anti").unionByName(still), "lines-counted")
        forgotten = self._sharded(segments.join(counts, KEY, "left_anti")).withColumn("segment", F.col("segment").cast("long"))
        filters = forgotten.groupBy("shard", "segment").cogroup(self.filters.groupBy("shard", "segment")).applyInArrow(_forget, FILTER_ROW)
        return LineStore(self.n_shards, held, counts, written(filters, "lines-filters"), self.segments)

    def repeated_places(self) -> DataFrame:
        """(doc_id, body, dropped): where a document repeats lines of one with a smaller id."""
        shared = self.counts.where("n_docs > 1").drop("n_docs", "segment")
        return (self.holdings.join(shared, KEY).where("doc_id > first_doc")
                .groupBy("doc_id", "body").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("dropped")))


def without_repeated_lines(docs: DataFrame, store: LineStore, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of ``store`` with ``text`` cleaned, ``n_lines`` before cleaning and ``n_dropped``.

    A line stays in the document with the smallest id that holds it and goes
    from all others; lines under ten characters always stay. A missing text is
    one empty line. Documents without an id keep all lines. Result columns
    replace input columns of the same name.
    """
    rows, names = sealed(docs)
    places = store.repeated_places()
    lines = F.split(text_of(names[text]), "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    kept = F.when(F.col("dropped").isNull(), text_of(names[text])).otherwise(
        F.get(F.transform(F.array(lines), lambda l: F.array_join(F.transform(rest, lambda i: F.get(l, i)), "\n")), 0))
    joined = rows.join(places, (F.col(names[row_id]) == places["doc_id"]) & (F.xxhash64(names[text]) == places["body"]), "left")
    columns = unsealed({c: n for c, n in names.items() if c != text}, "n_lines", "n_dropped")
    return joined.select(*columns, kept.alias(text), F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def store_of(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> LineStore:
    """A store that holds ``docs``, with a shard for each million documents or part of it.

    They come in batches, so that the filters of one choose which lines of the
    next are looked up. All rows of an id are in one batch.
    """
    store = LineStore(max(16, docs.count() // LINES_PER_SHARD + 1))
    for i in range(BATCHES):
        store = store.insert(docs.where(F.pmod(F.xxhash64(row_id), F.lit(BATCHES)) == i), row_id, text)
    return store


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document its lines, how many repeated another document, and the SHA-256 of the rest."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return without_repeated_lines(docs, store_of(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
