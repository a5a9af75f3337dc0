"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadswing.sources.files import exists, read_json, short_lived_scratch, write_json

BUCKETS_SETTING = "spark.loadswing.streamBuckets"
_MIN_BUCKETS = 8


def unit_bucket(spark: SparkSession, output: str) -> Column:
    """Return the hash `bucket` of each row's unit for the job that writes to `output`.

    The bucket count defaults to one per cluster core (at least `_MIN_BUCKETS`) unless set in the
    session config. It is persisted when the job first starts and stays fixed after that.
    """
    num_buckets = read_json(spark, f"{output}/_buckets")
    if num_buckets is None:
        default_buckets = max(_MIN_BUCKETS, spark.sparkContext.defaultParallelism)
        num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(default_buckets)))
        write_json(spark, f"{output}/_buckets", num_buckets)
    return F.pmod(F.xxhash64("unit"), F.lit(num_buckets)).alias("bucket")


class StreamJob(ABC):
    """Applies each micro-batch to tables under `output`, which also holds the checkpoint.

    On restart, Spark replays the unfinished batch with the same ID. `apply_batch` is idempotent:
    it produces the same tables regardless of how far the first attempt got.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        self.progress = f"{output}/checkpoint"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before the rows reach `apply_batch`."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Run a batch every `trigger_interval`, or process all available data and stop if None."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                self.apply_batch(batch_df, batch_id)

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        writer = writer.option("checkpointLocation", self.progress)
        if trigger_interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{trigger_interval.total_seconds()} seconds"
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new rows since the last checkpoint and return `result()`."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def files_of(self, batch_id: int) -> DataFrame:
        """Return the `uri` and `landed` timestamp of each file in a batch.

        Assumes a single file source. Reads the source's metadata log, because empty files produce
        no rows in the batch.
        """

        def get_next_log_offset(after_batch_id: int) -> int:
            offset = read_json(self.spark, f"{self.progress}/offsets/{after_batch_id}")
            return offset["logOffset"] + 1 if after_batch_id >= 0 else 0

        log_offsets = range(
            get_next_log_offset(batch_id - 1), get_next_log_offset(batch_id)
        )
        base_paths = (
            f"{self.progress}/sources/0/{log_offset}" for log_offset in log_offsets
        )
        log_paths = [
            path if exists(self.spark, path) else f"{path}.compact"
            for path in base_paths
        ]
        files = self.spark.read.json(
            log_paths, "path string, timestamp bigint, batchId bigint"
        )
        batch_files = files.filter(F.col("batchId").isin(*log_offsets)).distinct()
        return batch_files.selectExpr(
            "path AS uri", "timestamp_millis(timestamp) AS landed"
        )
