"""Streams of files and of generated slices.

``DumpFileStream`` counts JSON-lines dump files as they arrive: each dump
directory is one stream, its files arrive in modification order and each
trigger reads the one file landed since the last, as a line table with a
declared schema; the file source's checkpoint records which files were
read, so a restart never reads one twice.

``GeneratorStream`` is the event generator as an endless stream: Spark's
``rate-micro-batch`` source hands out one slice number per micro-batch and
checkpoints the position; each batch generates that slice for every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.functions.json_events import with_lenient_decode
from soakwin.operators.generate import generate
from soakwin.session import stream_session
from soakwin.streaming.soak_stream import (key_window_stream, leave_closed_windows_to_next_batch,
                                           use_current_watermark_for_late_rows)

DUMP_DELAY_MS = 60_000
LANDED_LINES = 500_000
LINE_SCHEMA = "file_path STRING, line_no BIGINT, line STRING"


def dump_dir_of(file_path):
    """The directory part of a dump file path (up to its last ``/``)."""
    return F.regexp_extract(file_path, "^(.*)/[^/]*$", 1)


def land_files(lines: DataFrame, files: DataFrame, folder: str) -> None:
    """Land each dump file as a line table (file_path, line_no, line), in one pass over ``lines``.

    ``files`` numbers each file_path (``file``) within its directory's ``stream``.
    Copies of a line meet in tasks that hold a stretch of one file.

    Lines are kept byte for byte. Spark's text source would read the
    file's own bytes, but its line reader drops a byte-order mark at the
    start of a file, and such a first line must count as invalid.
    """
    stretch = ["stream", "file", "stretch"]
    (
        lines.join(F.broadcast(files), "file_path").withColumn("stretch", F.floor(F.col("line_no") / LANDED_LINES))
        .repartition(*stretch).dropDuplicates([*stretch, "line_no"])
        .select("file_path", "line_no", "line", "stream", "file")
        .write.mode("overwrite").partitionBy("stream", "file").parquet(folder)
    )


class DumpFileStream:
    """Counts one dump directory's files as a file stream, one file per trigger."""

    def __init__(self, spark: SparkSession, land_dir: str, checkpoint: str, out_dir: str, lines: int):
        self.spark = stream_session(spark, lines)
        self.land_dir = land_dir.rstrip("/")
        self.checkpoint = checkpoint
        self.out_dir = out_dir.rstrip("/")

    def read(self, number: int, more_to_come: bool = False) -> None:
        """Count the dump file that landed under ``number``, unless it has been read.

        With ``more_to_come``, the next file's batch emits the windows that this one closes.
        """
        use_current_watermark_for_late_rows(self.spark)
        leave_closed_windows_to_next_batch(self.spark, more_to_come)
        # A pattern, since a restarted stream may also look at the file before, outside a plain path.
        lines = self.spark.readStream.schema(LINE_SCHEMA).parquet(f"{self.land_dir}/file={{{number}}}")
        events = with_lenient_decode(lines, F.col("line")).where("valid").select("user_id", "time_ms")
        query = (
            key_window_stream(events, DUMP_DELAY_MS)
            .writeStream.outputMode("append").format("parquet")
            .option("path", self.out_dir)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def generator_batch_writer(plan: DataFrame, out_dir: str, seed: int = 0, start_ms: int = 0):
    """``foreachBatch`` body: generate the batch's slice for every run into its own folder."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        slices = [r["value"] for r in batch.select("value").collect()]
        for s in slices:
            events = generate(plan, slices=1, start_ms=start_ms, seed=seed, first_slice=int(s))
            (
                events.select("run_id", "id", "slice", "generator", "user_id", "time_ms")
                .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={int(s)}")
            )

    return write


def run_generator_stream(spark: SparkSession, plan: DataFrame, out_dir: str, checkpoint: str,
                         batches: int, seed: int = 0, start_ms: int = 0) -> None:
    """Run the generator stream for ``batches`` more micro-batches, resuming from ``checkpoint``."""
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1).option("numPartitions", 1)
        .load()
    )
    writer = generator_batch_writer(plan, out_dir, seed, start_ms)
    for _ in range(batches):
        query = (
            ticks.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(once=True)
            .start()
        )
        query.awaitTermination()
