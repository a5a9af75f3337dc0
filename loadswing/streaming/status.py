"""Streaming status table with each unit's latest load and trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadswing.functions import grading
from loadswing.functions.times import to_day
from loadswing.functions.values import all_not_null, finite_or_null
from loadswing.operators.duty import filter_units_with_valid
from loadswing.settings import RUN_KEYS, STANDARD_RULES
from loadswing.sources.files import checkpoint
from loadswing.sources.run_states import RunStateStore
from loadswing.sources.stored import PartitionOverwriteTable, partition_names
from loadswing.streaming.job import StreamJob, unit_bucket

_STATUS_SCHEMA = (
    "unit string, run_number bigint, local_time timestamp_ntz, mwsel double, "
    "zscore_norm bigint, load_share double, reading_id bigint, bucket bigint"
)
_FRAME_TYPE = "array<struct<local_time timestamp_ntz, reading_id bigint, mwsel double>>"
_FRAME_COLUMNS = ("local_time", "reading_id", "mwsel")


class UnitStatusStream(StreamJob):
    """Maintains `unit_status`, with one row per unit.

    A late-arriving row can make any of a unit's runs the latest again, so the last window frame of
    every run is persisted. A finished run's frame is read only when such a row arrives. No state
    is held in executor memory between batches.
    """

    def __init__(self, spark: SparkSession, output: str, units: DataFrame) -> None:
        super().__init__(spark, output)
        self.ratings = filter_units_with_valid(units, "rated_mw")
        self.bucket = unit_bucket(spark, output)
        self.frames = RunStateStore(spark, output, _FRAME_TYPE)
        self.board = PartitionOverwriteTable(
            spark, f"{output}/unit_status", _STATUS_SCHEMA, "bucket"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_not_null(*RUN_KEYS, "local_time"))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load = finite_or_null("mwsel").alias("mwsel")
        incoming = checkpoint(
            _get_latest_frames(
                batch_df.select(*RUN_KEYS, "local_time", "reading_id", load)
            )
        )
        prev_states = self.frames.recall(
            incoming.select(*RUN_KEYS).distinct(), batch_id
        )
        by_run = incoming.unionByName(
            prev_states.select(*RUN_KEYS, F.inline("state"))
        ).groupBy(*RUN_KEYS)
        newest_first = F.sort_array(
            F.collect_list(F.struct(*_FRAME_COLUMNS)), asc=False
        )
        states = by_run.agg(
            F.slice(newest_first, 1, STANDARD_RULES.frame_rows).alias("state")
        )
        states = self.frames.save(
            states, to_day(F.col("state")[0]["local_time"]), batch_id
        )

        frames = states.select(*RUN_KEYS, self.bucket, F.inline("state"))
        latest_reading = F.max(F.struct(*_FRAME_COLUMNS))
        zscore = grading.zscore(
            latest_reading["mwsel"], F.avg("mwsel"), F.stddev_samp("mwsel")
        )
        run_statuses = frames.groupBy(*RUN_KEYS, "bucket").agg(
            *(latest_reading[name].alias(name) for name in _FRAME_COLUMNS),
            grading.classify_trend(zscore, STANDARD_RULES).alias("zscore_norm"),
        )
        buckets = partition_names(states, self.bucket)
        self.board.revise(
            buckets, lambda existing: self._latest(existing, run_statuses)
        )

    def result(self) -> DataFrame:
        return self.board.read().drop("reading_id", "bucket")

    def _latest(self, existing: DataFrame, run_statuses: DataFrame) -> DataFrame:
        """Return each unit's latest status, preferring the new trend for the same reading."""
        prev_statuses = existing.drop("load_share").withColumn("_new", F.lit(False))
        status = F.struct(
            "local_time", "reading_id", "_new", "run_number", "mwsel", "zscore_norm"
        )
        return (
            prev_statuses.unionByName(run_statuses.withColumn("_new", F.lit(True)))
            .groupBy("unit", "bucket")
            .agg(F.max(status).alias("status"))
            .select("unit", "bucket", "status.*")
            .join(self.ratings, "unit", "left")
            .withColumn("load_share", F.col("mwsel") / F.col("rated_mw"))
        )


def _get_latest_frames(readings: DataFrame) -> DataFrame:
    """Return the latest `frame_rows` readings of each run.

    Spark applies this limit in each task before the shuffle, so a large run does not cause skew.
    """
    window = Window.partitionBy(*RUN_KEYS).orderBy(
        F.desc("local_time"), F.desc("reading_id")
    )
    ranked = readings.withColumn("_age", F.row_number().over(window))
    return ranked.filter(F.col("_age") <= STANDARD_RULES.frame_rows).drop("_age")
