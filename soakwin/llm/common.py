"""Helpers the corpus operators share: column handling, text measures, written intermediate tables."""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.session import scratch_path

# The six ASCII whitespace characters; every other character belongs to a word.
SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_of(column: str = "text") -> Column:
    """The text, a missing one counting as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return a frame that reads it.

    Several passes then share one computation, and a lost executor costs
    only the tasks that were reading, not what led to the table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> list[str]:
    """The columns of ``df`` that a result column of one of these names does not replace."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def sealed(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns renamed to ``in0, in1, ...`` and the new name of each old one.

    Operators add working columns of their own; after this no column of the
    caller can clash with them.
    """
    renamed = {c: f"in{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*renamed.values()), renamed


def unsealed(renamed: dict[str, str], *replaced: str) -> list[Column]:
    """The caller's columns under their own names, without those that results replace."""
    taken = {n.lower() for n in replaced}
    return [F.col(new).alias(old) for old, new in renamed.items() if old.lower() not in taken]


def worker_cache() -> dict:
    """A dictionary that lives as long as the Python worker, across its tasks."""
    return sys.modules.setdefault("soakwin_worker_cache", types.ModuleType("soakwin_worker_cache")).__dict__


def in_slices(batches: Iterator, column: str, max_bytes: int = 2 << 20) -> Iterator:
    """Cut Arrow batches so that one slice holds about ``max_bytes`` of text, one row at least."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            yield batch.slice(lo, hi - lo)
        pa.default_memory_pool().release_unused()
