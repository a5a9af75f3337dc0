"""Streaming load statistics per unit: sliding windows and operating sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadswing.functions import moments
from loadswing.functions.times import (
    to_day,
    floor_micros,
    interval_literal,
    timedelta_to_micros,
    to_micros,
)
from loadswing.functions.values import all_not_null, is_finite, is_positive
from loadswing.sources.files import materialize
from loadswing.sources.stored import PartitionOverwriteTable, partition_names
from loadswing.streaming.job import StreamJob

WINDOW_LENGTH = "15 minutes"
WINDOW_SLIDE = "5 minutes"
SESSION_GAP = timedelta(minutes=30)

_WINDOW_SCHEMA = (
    "unit string, window_start timestamp_ntz, readings bigint, "
    "avg_mw double, std_mw double, min_mw double, max_mw double, day date"
)
_SESSION_SCHEMA = (
    "unit string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "readings bigint, highest_mw double, end_day date"
)


class LoadWindowStream(StreamJob):
    """Maintains `load_windows` by merging each batch's statistics into the existing windows."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.windows = PartitionOverwriteTable(
            spark, f"{output}/load_windows", _WINDOW_SCHEMA, "day"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(
            all_not_null("unit", "local_time") & is_finite("mwsel")
        )
        return valid_df.select("unit", "local_time", "mwsel")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = F.window("local_time", WINDOW_LENGTH, WINDOW_SLIDE)[
            "start"
        ].alias("window_start")
        updates_df = batch_df.groupBy("unit", window_start).agg(
            moments.of_values(F.col("mwsel")).alias("_added")
        )
        updates_df = materialize(updates_df, "load-windows")
        days = partition_names(updates_df, to_day("window_start"))
        self.windows.revise(
            days, lambda existing_df: _merge_windows(existing_df, updates_df), batch_id
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("day")


class OperatingSessionStream(StreamJob):
    """Maintains `operating_sessions`: periods of positive load with no gap over `SESSION_GAP`."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.sessions = PartitionOverwriteTable(
            spark, f"{output}/operating_sessions", _SESSION_SCHEMA, "end_day"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        operating_df = stream_df.filter(
            all_not_null("unit", "local_time") & is_positive("mwsel")
        )
        return operating_df.select("unit", "local_time", "mwsel")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate into `SESSION_GAP`-wide time buckets, as readings in one bucket share a session.
        reading_intervals = batch_df.select(
            "unit",
            F.col("local_time").alias("start_time"),
            F.col("local_time").alias("end_time"),
            F.lit(1).alias("readings"),
            F.col("mwsel").alias("highest_mw"),
        )
        time_bucket = floor_micros(
            to_micros("start_time"), timedelta_to_micros(SESSION_GAP)
        )
        partial_sessions = materialize(
            _aggregate_sessions(reading_intervals, time_bucket), "session-pieces"
        )

        # Sessions that end more than `SESSION_GAP` before the batch's first reading cannot change.
        first_day = partial_sessions.agg(
            to_day(F.min("start_time") - interval_literal(SESSION_GAP))
        ).scalar()
        candidate_sessions = self.sessions.read().filter(F.col("end_day") >= first_day)
        self.sessions.revise(
            partition_names(
                candidate_sessions.unionByName(partial_sessions), "end_day"
            ),
            lambda existing_df: _merge_sessions(
                existing_df.unionByName(partial_sessions)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("end_day")


def _merge_windows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge the moments in `updates_df` into the existing window statistics."""
    existing_moments = moments.from_statistics(
        *map(F.col, ("readings", "avg_mw", "std_mw", "min_mw", "max_mw"))
    )
    joined_df = existing_df.select(
        "unit", "window_start", existing_moments.alias("_held")
    )
    joined_df = joined_df.join(updates_df, ["unit", "window_start"], "full")
    old = F.col("_held")
    new = F.col("_added")
    merged = F.col("_merged")
    merge_expr = (
        F.when(old.isNull(), new)
        .when(new.isNull(), old)
        .otherwise(moments.merge(old, new))
    )
    return joined_df.withColumn("_merged", merge_expr).select(
        "unit",
        "window_start",
        merged["n"].alias("readings"),
        merged["mean"].alias("avg_mw"),
        moments.deviation(merged).alias("std_mw"),
        merged["low"].alias("min_mw"),
        merged["high"].alias("max_mw"),
        to_day("window_start").alias("day"),
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions at most `SESSION_GAP` apart. A unit has at most two per time bucket."""
    by_start = Window.partitionBy("unit").orderBy("start_time")
    max_previous_end = F.max("end_time").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("start_time") - max_previous_end > interval_literal(
        SESSION_GAP
    )
    flagged_df = partial_sessions.withColumn("_opens", is_new_session)
    sessionized_df = flagged_df.withColumn(
        "_session", F.count_if("_opens").over(by_start)
    )
    return _aggregate_sessions(sessionized_df, F.col("_session"))


def _aggregate_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    aggregated_df = partial_sessions.groupBy("unit", group_key.alias("_group")).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("readings").alias("readings"),
        F.max("highest_mw").alias("highest_mw"),
    )
    return aggregated_df.drop("_group").withColumn("end_day", to_day("end_time"))
