"""Files of token ids: frequent ids take one byte, and numpy decodes them by table lookup.

Ids are replaced by their rank in the corpus, the most frequent one being 0,
and each rank is written in as few whole bytes as it needs. Separate control
bytes hold the lengths of four ranks each. A file is a Parquet table with one
row for each block of documents, in ascending id order; beside it lies the
table of ranks.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soakwin.llm.common import documents, in_slices, written
from soakwin.llm.tokenizing import SLICE_BYTES, encoder, id_type
from soakwin.session import scratch_path

TOKENIZER = "word_bpe_49k.json"
BLOCK_TOKENS = 1 << 20
BLOCK = "shard int, block int, doc_ids array<bigint>, lengths binary, control binary, data binary"

# For every control byte the bytes taken by its four ranks.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data of some ranks."""
    ranks = ranks.astype("<u4")
    width = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.concatenate([width - 1, np.zeros(-len(width) % 4, width.dtype)]).reshape(-1, 4)
    control = (codes << np.array([0, 2, 4, 6])).sum(axis=1).astype(np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < width[:, None]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks written by ``pack``."""
    width = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < width[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def token_ids(docs: DataFrame, tokenizer: str, spaced: bool, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids): each text's ids, end id included, as numbers of the tokenizer's ``id_type``."""
    kind = id_type(tokenizer)
    width = int(kind[-1])

    def encode(batches):
        encode_texts = encoder(tokenizer, spaced).encode
        for part in in_slices(batches, "text", SLICE_BYTES):
            flat, lengths = encode_texts(part.column("text"))
            ends = np.concatenate([[0], np.cumsum(lengths)]) * width
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(flat.astype(kind))])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids.cast(pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col(row_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        encode, "doc_id long, ids binary")


def ranked(tokens: DataFrame, kind: str) -> DataFrame:
    """(id, rank) for every id in use, the most frequent first; at most one row per vocabulary entry."""

    def count(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            n = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(total))
            n[:len(total)] += total
            total = n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "uses"])

    uses = tokens.select("ids").mapInArrow(count, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    return uses.select("id", (F.row_number().over(Window.orderBy(F.desc("uses"), "id")) - 1).alias("rank"))


def write_token_files(tokens: DataFrame, path: str, kind: str = "<u4") -> None:
    """Write (doc_id, ids) to ``path`` in ascending ``doc_id`` order, missing ids first.

    ``ids`` holds the ids as numbers of the numpy type ``kind``.

    Rows are dealt out by ranges of ``doc_id`` and written shard by shard, so
    the order holds over the whole table. The two folders made are ``ranks``
    and ``blocks``.
    """
    spark = tokens.sparkSession
    width = int(kind[-1])
    ranked(tokens, kind).coalesce(1).write.parquet(f"{path}/ranks")
    # One row per vocabulary entry: bounded by the tokenizer, not by the corpus.
    rows = spark.read.parquet(f"{path}/ranks").collect()
    table = np.zeros(max((r.id for r in rows), default=0) + 1, np.uint32)
    table[[r.id for r in rows]] = [r.rank for r in rows]

    def blocks(batches):
        shard, block, held, size = TaskContext.get().partitionId(), 0, [], 0

        def made():
            flat = np.frombuffer(b"".join(ids for _, ids in held), kind)
            control, data = pack(table[flat])
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([[d for d, _ in held]], pa.list_(pa.int64()))]
                + [pa.array([x], pa.binary()) for x in (
                    np.array([len(ids) // width for _, ids in held], "<u4").tobytes(), control, data)],
                ["shard", "block", "doc_ids", "lengths", "control", "data"])

        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                if size + len(ids) // width > BLOCK_TOKENS and held:
                    yield made()
                    block, held, size = block + 1, [], 0
                held.append((doc, ids))
                size += len(ids) // width
        if held:
            yield made()

    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCK)
     .write.option("compression", "zstd").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): every document's ids, as little-endian unsigned 32-bit integers, and how many come before."""
    rows = spark.read.parquet(f"{path}/ranks").collect()
    ids = np.zeros(len(rows), "<u4")
    ids[[r.rank for r in rows]] = [r.id for r in rows]

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                ends = np.cumsum(lengths)
                flat = ids[unpack(row["control"], row["data"], int(ends[-1]))].tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - lengths),
                    pa.array([flat[4 * (e - n):4 * e] for e, n in zip(ends, lengths)], pa.binary())], ["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    # Sums first by shard, a row each, then by block within its shard.
    sized = blocks.select("shard", "block", "lengths").mapInArrow(_block_sizes, "shard int, block int, tokens long")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sized.groupBy("shard").agg(F.sum("tokens").alias("tokens")).select(
        "shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # As a table of its own it is known to be small, and the blocks need no shuffle to meet it.
    starts = written(sized.withColumn("block_start", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(shards, "shard").select(
        "shard", "block", (F.col("shard_start") + F.col("block_start")).alias("before")), "block-starts")
    return blocks.join(starts, ["shard", "block"]).mapInArrow(decode, "doc_id long, start long, ids binary")


def _block_sizes(batches):
    for batch in batches:
        tokens = [int(np.frombuffer(x, "<u4").sum(dtype=np.int64)) for x in batch.column("lengths").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("block"), pa.array(tokens, pa.int64())],
                                         ["shard", "block", "tokens"])


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token files and read them back: place, length and checksum of each document."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokens = written(token_ids(documents(spark, data_dir), tokenizer, spaced=False), "token-ids")
    path = scratch_path(spark, "token-files")
    write_token_files(tokens, path, id_type(tokenizer))
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) DIV 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
