"""A stream of slice numbers: the clock of the event generator.

Each micro-batch holds one row, the number of the slice that is due. The
position is the stream's offset, so it lives in the query's checkpoint: a
restarted query goes on with the next slice, and a micro-batch that failed is
given the same slice again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from soakwin.session import ship_by_value


class SliceReader(SimpleDataSourceStreamReader):
    """Hands out slices 0, 1, ... and ends before slice ``end``; without an end it never stops."""

    def __init__(self, end: int | None):
        self.end = end

    def initialOffset(self) -> dict:
        return {"slice": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        due = start["slice"]
        if self.end is not None and due >= self.end:
            return iter([]), start
        return iter([(due,)]), {"slice": due + 1}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return ((s,) for s in range(start["slice"], end["slice"]))


class SliceSource(DataSource):
    """``format("generator-slices")``, with the option ``end``."""

    @classmethod
    def name(cls) -> str:
        return "generator-slices"

    def schema(self) -> str:
        return "due_slice BIGINT"

    def simpleStreamReader(self, schema) -> SliceReader:
        end = self.options.get("end")
        return SliceReader(None if end is None else int(end))


def slice_stream(spark: SparkSession, end: int | None = None) -> DataFrame:
    """The slices to generate as a stream with the column ``due_slice``, one slice per micro-batch."""
    ship_by_value(sys.modules[__name__])
    spark.dataSource.register(SliceSource)
    reader = spark.readStream.format(SliceSource.name())
    return (reader if end is None else reader.option("end", end)).load()
