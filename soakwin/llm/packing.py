"""Documents packed into as few training sequences of fixed length as possible.

Every partition packs its own pieces by best fit, longest first. Sequences
that are nearly full are done; the others become items themselves and meet
those of other partitions in the next round, which has fewer partitions.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.llm.common import documents, in_slices, written
from soakwin.llm.tokenizing import SLICE_BYTES, encoder

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 1024
NEARLY_FULL = 0.999
FAN_IN = 8
ITEMS_AT_ONCE = 1 << 20


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item its bin, numbered from 0, and its place there; longest first, into the fullest bin with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r of rooms: some bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size << size
        if fitting:
            room = (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[item], offsets[item] = chosen, capacity - room
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << room - size
    return bins, offsets


def _packed(items: DataFrame, capacity: int) -> DataFrame:
    """``items`` with ``bin`` and ``offset``, packed within each partition, a million items at a time."""

    def pack(batches):
        held, n, base = [], 0, TaskContext.get().partitionId() << 40

        def done():
            nonlocal base
            table = pa.Table.from_batches(held)
            bins, offsets = best_fit(table.column("length").to_numpy(), capacity)
            out = table.append_column("bin", pa.array(base + bins)).append_column("offset", pa.array(offsets))
            base += int(bins.max()) + 1
            return out.to_batches()

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if n >= ITEMS_AT_ONCE:
                yield from done()
                held, n = [], 0
        if held:
            yield from done()

    schema = items.withColumn("bin", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return items.mapInArrow(pack, schema)


def pack_items(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to rows whose long ``length`` is between 1 and ``capacity``.

    ``items`` is read several times, so it should be a written table. Rounds go
    on until one partition, or as few as may hold them, has packed all that was
    left, or until no two sequences fit together. Equal and repeated rows are
    items of their own. Columns named ``bin``, ``offset`` and
    ``sequence_id`` are replaced.
    """
    items = items.drop("bin", "offset", "sequence_id")
    packed = written(_packed(items, capacity), "packed")

    def underfull(bins: DataFrame) -> DataFrame:
        """The sequences that have room for the shortest one; the others can't merge any more."""
        under = written(bins.groupBy("bin").agg(F.sum("length").alias("length")).where(
            F.col("length") < NEARLY_FULL * capacity), "packed-under")
        shortest = under.agg(F.min("length")).first()[0] or 0
        return under.where(F.col("length") <= capacity - shortest)

    parts = packed.select(F.expr("shiftright(bin, 40)")).distinct().count()
    under, moved, turn = underfull(packed), None, 0
    left = under.count()
    while left > 1 and (fewer := max(-(-parts // FAN_IN), -(-left // ITEMS_AT_ONCE))) < parts:
        turn, parts = turn + 1, fewer
        merged = written(_packed(under.withColumnRenamed("bin", "item").repartition(parts), capacity), "packed-merged")
        merged = merged.withColumn("bin", F.col("bin") + F.lit(turn << 57))  # numbers of this round only
        step = merged.select("item", F.col("bin").alias("to"), F.col("offset").alias("by"))
        if moved is None:
            moved = step.toDF("bin", "sequence_id", "shift")
        else:
            moved = moved.join(step, moved["sequence_id"] == step["item"], "left").select(
                "bin", F.coalesce("to", "sequence_id").alias("sequence_id"), (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift"))
        moved = written(moved, "packed-moved")
        under = underfull(merged)
        left = under.count()
    if moved is None:
        return packed.withColumnRenamed("bin", "sequence_id")
    return packed.join(moved, "bin", "left").select(
        *items.columns, F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, row_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each text's tokens, end id included, cut where they exceed a sequence.

    All pieces but the first are full.
    """

    def cut(batches):
        encode_texts = encoder(tokenizer, spaced=True).encode
        for part in in_slices(batches, "text", SLICE_BYTES):
            flat, lengths = encode_texts(part.column("text"))
            pieces = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = (lengths - (pieces - 1) * capacity)[doc]
            start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
            length = np.where(piece == 0, first, capacity)
            at = ((np.cumsum(lengths) - lengths)[doc] + start) * 4
            body = memoryview(flat.astype("<u4").tobytes())
            crc = [zlib.crc32(body[a:a + 4 * n]) for a, n in zip(at.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(row_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Each piece of each document with its sequence and its place there. Missing texts are empty: one end id."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_items(written(token_pieces(docs, tokenizer), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(documents(spark, data_dir)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
