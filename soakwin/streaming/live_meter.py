"""The throughput meter on a running stream: rates at every n-th record of each topic partition.

Each micro-batch counts on from where the one before stopped. That position,
one row for each topic partition, is written beside the marks in a folder of
the micro-batch's own. A micro-batch that is run again starts from the same
position and replaces what it wrote, so no record counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakwin.operators.ordered import PART, rates_between_marks, with_running_count
from soakwin.operators.records import RECORD_KEY

MARKS = ("topic STRING, partition INT, total BIGINT, elapsed_ms DOUBLE, rows_per_sec DOUBLE, mb_per_sec DOUBLE, gb_total BIGINT, "
         "stream INT, epoch BIGINT")
POSITIONS = "topic STRING, partition INT, records BIGINT, total BIGINT, mark_us BIGINT"


class LiveMeter:
    """``foreachBatch`` writer of a record stream, whose partitions arrive in offset order.

    ``marks`` are those of ``throughput_meter``. ``positions`` tell for each
    micro-batch and partition its records, all records so far and the arrival
    of the last mark, null before the first.
    """

    def __init__(self, out_dir: str, every: int = 200_000, size: int = 32, stream_id: int = 0):
        self.out_dir = out_dir.rstrip("/")
        self.every = every
        self.size = size
        self.stream_id = stream_id

    def _folder(self, table: str, epoch_id: int) -> str:
        return f"{self.out_dir}/{table}/stream={self.stream_id}/epoch={epoch_id}"

    def _position(self, spark: SparkSession, epoch_id: int) -> DataFrame:
        if epoch_id < 0:
            return spark.createDataFrame([], POSITIONS)
        return spark.read.schema(POSITIONS).parquet(self._folder("positions", epoch_id))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        records = batch.select(*RECORD_KEY, F.unix_micros("timestamp").alias("us")).persist()
        try:
            before = self._position(batch.sparkSession, epoch_id - 1).select(*PART, F.col("total").alias("read"), "mark_us")
            total = F.col("n") + F.coalesce("read", F.lit(0))
            new = (with_running_count(records, "n").join(before, PART, "left").select(*PART, total.alias("total"), "us")
                   .where(F.col("total") % self.every == 0))
            last = before.where("mark_us IS NOT NULL").select(*PART, (F.col("read") - F.col("read") % self.every).alias("total"),
                                                              F.col("mark_us").alias("us"))
            marks = new.unionByName(last).persist()
            try:
                rates_between_marks(marks, self.every, self.size).write.mode("overwrite").parquet(self._folder("marks", epoch_id))
                counts = records.groupBy(*PART).agg(F.count(F.lit(1)).alias("records"))
                newest = marks.groupBy(*PART).agg(F.max_by("us", "total").alias("mark_us"))
                read = F.coalesce("records", F.lit(0))
                (
                    before.drop("mark_us").join(counts, PART, "full").join(newest, PART, "left")
                    .select(*PART, read.alias("records"), (F.coalesce("read", F.lit(0)) + read).alias("total"), "mark_us")
                    .coalesce(1).write.mode("overwrite").parquet(self._folder("positions", epoch_id))
                )
            finally:
                marks.unpersist()
        finally:
            records.unpersist()


def meter_records(records: DataFrame, meter: LiveMeter, checkpoint: str) -> None:
    """Meter what has arrived on a record stream since ``checkpoint``."""
    (
        records.writeStream.foreachBatch(meter).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start().awaitTermination()
    )


def written_marks(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(MARKS).parquet(f"{out_dir}/marks").drop("stream", "epoch")


def written_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Positions after each micro-batch, with the columns ``stream`` and ``epoch``."""
    return spark.read.schema(POSITIONS + ", stream INT, epoch BIGINT").parquet(f"{out_dir}/positions")
