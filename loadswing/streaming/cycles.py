"""Streaming cycle detection: up-to-date counts per run and alerts for deep load drops."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadswing.functions.grading import (
    COUNT_SCHEMA,
    grade_count_aggs,
    is_deep_cycle,
    count_sum_aggs,
)
from loadswing.functions.times import to_day
from loadswing.functions.values import all_not_null
from loadswing.operators.chunks import CHUNK_COLUMN, drop_overlap_rows
from loadswing.operators.detector import (
    FALL_COLUMNS,
    LOOK_AHEAD,
    mark_turns,
    with_grades,
)
from loadswing.operators.joins import lookup
from loadswing.operators.running import (
    RunningAggregate,
    cumulative_window,
    with_running_aggregates,
)
from loadswing.operators.summaries import with_start_stop_cycle
from loadswing.settings import RAW_READINGS, RUN_KEYS, STANDARD_RULES, CycleRules
from loadswing.sources.files import checkpoint
from loadswing.sources.run_states import RunStateStore
from loadswing.sources.stored import BatchLog, PartitionOverwriteTable, partition_names
from loadswing.sources.tables import READING_SCHEMA
from loadswing.streaming.job import StreamJob, unit_bucket

_RUN_DAY_KEYS = (*RUN_KEYS, "day")
_RUN_COUNTS_SCHEMA = f"unit string, run_number bigint, {COUNT_SCHEMA}, readings bigint"
_READING_LOG_SCHEMA = f"{READING_SCHEMA}, bucket bigint, day date, batch bigint"
# `home_day` is the earliest day in a run's first batch. Late data never changes it.
_DAILY_STATS_SCHEMA = (
    f"day date, home_day date, {COUNT_SCHEMA}, readings bigint, last_peak double"
)
_ALERT_SCHEMA = (
    "reading_id bigint, unit string, run_number bigint, local_time timestamp_ntz, "
    "max_group double, min_mwsel double, partial_drop double, cycle_type double"
)
# Readings with a null timestamp sort last in their run, so they are assigned the maximum date.
_NULL_DAY_SENTINEL = "9999-12-31"


class RegradeResult(NamedTuple):
    """The regraded run `days`, their current `falls`, and all daily stats of those runs (`figures`)."""

    days: DataFrame
    falls: DataFrame
    figures: DataFrame


class IncrementalCycleDetector:
    """Regrades only the part of each run that a batch can affect.

    It logs the readings and stores the counts and last peak per run and day. A new row affects only
    later rows and the two preceding ones, so a run is regraded from roughly the day of its earliest
    new row, resuming from the stored peak. Even for a run spanning months, the cost is limited to
    its recent days.

    Each batch reads the state of open runs, and that of finished runs only for late data. It reads
    only the required day partitions of the log, whose files are sorted by unit bucket.
    """

    def __init__(self, spark: SparkSession, output: str, rules: CycleRules) -> None:
        self.rules = rules
        self.bucket = unit_bucket(spark, output)
        self.log = BatchLog(
            spark, f"{output}/readings", _READING_LOG_SCHEMA, "day", order=("bucket",)
        )
        self.runs = RunStateStore(
            spark, output, f"array<struct<{_DAILY_STATS_SCHEMA}>>"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> RegradeResult:
        """Ingest a batch, update the run state and return the regraded results."""
        day = F.coalesce(to_day("local_time"), F.lit(_NULL_DAY_SENTINEL).cast("date"))
        new_readings = batch_df.select(
            *RAW_READINGS.columns, self.bucket, day.alias("day")
        )
        new_days = checkpoint(new_readings.select(*_RUN_DAY_KEYS).distinct())
        buckets = partition_names(new_days, self.bucket)
        prior_states = self.runs.recall(new_days.select(*RUN_KEYS).distinct(), batch_id)
        plan = checkpoint(
            self._plan(prior_states.select(*RUN_KEYS, F.inline("state")), new_days)
        )

        required_days = plan.filter("_needed").select(
            *_RUN_DAY_KEYS, "home_day", "_regrade", "_peak_before"
        )
        partitions = partition_names(required_days, "day")
        self.log.compact(partitions, batch_id)
        self.log.append(new_readings, batch_id)
        log_df = self.log.read(partitions).filter(
            F.col("bucket").isin(*map(int, buckets))
        )
        readings = lookup(
            log_df.drop("bucket", "batch"), required_days, _RUN_DAY_KEYS, "inner"
        )
        graded_df = checkpoint(self._regrade(readings))

        updated_stats = graded_df.groupBy(*_RUN_DAY_KEYS, "home_day").agg(
            *grade_count_aggs(),
            F.sum("readings").alias("readings"),
            F.max_by("_last_peak", "_last_peak_place").alias("last_peak"),
        )
        daily_stats = updated_stats.unionByName(
            plan.filter("NOT _regrade").select(updated_stats.columns)
        )
        state_agg = F.collect_list(F.struct(daily_stats.drop(*RUN_KEYS).columns)).alias(
            "state"
        )
        states = daily_stats.groupBy(*RUN_KEYS).agg(state_agg)
        states = self.runs.save(states, F.col("state")[0]["home_day"], batch_id)
        return RegradeResult(
            plan.filter("_regrade").select(*_RUN_DAY_KEYS, "home_day"),
            graded_df.filter(F.isnotnull("cycle_type")),
            states.select(*RUN_KEYS, F.inline("state")),
        )

    def _plan(self, prior_stats: DataFrame, new_days: DataFrame) -> DataFrame:
        """Flag the run days to regrade (`_regrade`) and read (`_needed`), and add the prior peak."""
        run_days = prior_stats.join(
            new_days.withColumn("_new", F.lit(True)), list(_RUN_DAY_KEYS), "full"
        )
        by_run = Window.partitionBy(*RUN_KEYS)
        later_days = by_run.orderBy(F.desc("day")).rowsBetween(
            Window.unboundedPreceding, -1
        )

        def count_readings_until(flag_col: str) -> Column:
            reading_count = F.sum(F.when(~F.col(flag_col), F.col("readings"))).over(
                later_days
            )
            return F.coalesce(reading_count, F.lit(0))

        day_cols = ("home_day", "day")
        unchanged_peak_day = F.when(
            ~F.col("_regrade") & F.isnotnull("last_peak"), F.col("day")
        )
        return (
            run_days.withColumn(
                "_changed",
                F.count("_new").over(cumulative_window(by_run.orderBy("day"))) > 0,
            )
            .withColumn("_regrade", count_readings_until("_changed") < LOOK_AHEAD)
            .withColumn(
                "_needed", count_readings_until("_regrade") < self.rules.frame_rows - 1
            )
            .withColumn(
                "_peak_before", F.max_by("last_peak", unchanged_peak_day).over(by_run)
            )
            .withColumn(
                "home_day", F.coalesce(*(F.min(day).over(by_run) for day in day_cols))
            )
        )

    def _regrade(self, readings: DataFrame) -> DataFrame:
        """Return one row per graded fall, plus one per run day aggregating its other readings."""
        chunks, df = mark_turns(readings, RAW_READINGS, self.rules)
        df = with_running_aggregates(
            drop_overlap_rows(df).filter("_regrade"),
            chunks,
            max_group=RunningAggregate.latest("max_mwsel"),
            _place=RunningAggregate.count(),
        )
        df = df.drop(CHUNK_COLUMN).withColumn(
            "max_group", F.coalesce("max_group", "_peak_before")
        )
        fall_cols = [
            F.when(F.isnotnull("cycle_type"), F.col(name)).alias(name)
            for name in ("reading_id", "local_time", *FALL_COLUMNS)
        ]
        peak_position = F.when(F.isnotnull("max_mwsel"), F.col("_place"))
        return (
            with_grades(df, "mwsel", self.rules.min_peak)
            .groupBy(*_RUN_DAY_KEYS, "home_day", *fall_cols)
            .agg(
                F.count("*").alias("readings"),
                F.max_by("max_mwsel", peak_position).alias("_last_peak"),
                F.max(peak_position).alias("_last_peak_place"),
            )
        )


class CycleSummaryStream(StreamJob):
    """Maintains `cycle_summary`: cycle counts per run over all rows received so far."""

    def __init__(
        self, spark: SparkSession, output: str, rules: CycleRules = STANDARD_RULES
    ) -> None:
        super().__init__(spark, output)
        self.detector = IncrementalCycleDetector(spark, output, rules)
        self.summary = PartitionOverwriteTable(
            spark,
            f"{output}/cycle_summary",
            f"{_RUN_COUNTS_SCHEMA}, home_day date",
            "home_day",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_not_null(*RUN_KEYS)).select(*RAW_READINGS.columns)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        regraded_days, _, daily_stats = self.detector.absorb(batch_df, batch_id)
        by_run = daily_stats.groupBy(*RUN_KEYS, "home_day")
        totals = with_start_stop_cycle(
            by_run.agg(*count_sum_aggs(), F.sum("readings").alias("readings"))
        )
        self.summary.revise(
            partition_names(regraded_days, "home_day"),
            lambda existing_df: existing_df.join(
                regraded_days, list(RUN_KEYS), "anti"
            ).unionByName(totals),
        )

    def result(self) -> DataFrame:
        return self.summary.read().drop("home_day")


class CycleAlertStream(StreamJob):
    """Maintains `cycle_alerts`: deep drops, updated or retracted if later rows invalidate them."""

    def __init__(
        self, spark: SparkSession, output: str, rules: CycleRules = STANDARD_RULES
    ) -> None:
        super().__init__(spark, output)
        self.detector = IncrementalCycleDetector(spark, output, rules)
        self.alerts = PartitionOverwriteTable(
            spark, f"{output}/cycle_alerts", f"{_ALERT_SCHEMA}, day date", "day"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_not_null(*RUN_KEYS, "local_time")).select(
            *RAW_READINGS.columns
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        regraded_days, falls, _ = self.detector.absorb(batch_df, batch_id)
        self.alerts.revise(
            partition_names(regraded_days, "day"),
            lambda existing_df: _replace_days(
                existing_df, regraded_days, falls.filter(is_deep_cycle())
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("day")


def _replace_days(
    existing_df: DataFrame, run_days: DataFrame, updates_df: DataFrame
) -> DataFrame:
    return existing_df.join(run_days, list(_RUN_DAY_KEYS), "anti").unionByName(
        updates_df.select(existing_df.columns)
    )
