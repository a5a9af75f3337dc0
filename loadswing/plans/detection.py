"""Queries that detect, describe and count load cycles."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loadswing.jobs.backfill import backfill_days
from loadswing.jobs.cycle_analysis import write_events, write_summary
from loadswing.jobs.refresh import WeeklyRefresh
from loadswing.jobs.retention import retire_events
from loadswing.operators import cycle_details, rule_sets
from loadswing.operators.cleaning import clean
from loadswing.operators.summaries import (
    count_cycles,
    count_cycles_with_duplicates,
    observed_cycles,
)
from loadswing.operators.time_frames import count_cycles_by_time
from loadswing.settings import RUN_KEYS, Series
from loadswing.sources.files import create_scratch_folder
from loadswing.sources.tables import read_readings, read_table, read_units

BACKFILL_DAYS = (date(2025, 3, 17), date(2025, 3, 19))
RETENTION_CUTOFF = datetime(2025, 3, 17)
USER_EVENTS = Series(
    keys=("user_id",), time="ts", value="value", tiebreakers=("event_id", "value")
)


def detect_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each reading with its statistics, trend, peak or trough, cycle, drop and grade."""
    return write_events(
        read_readings(spark, sf_dir),
        create_scratch_folder(spark, "events"),
        by_day=False,
    )


def cycle_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full and partial load cycle counts per run, as a measure of wear."""
    return write_summary(
        read_readings(spark, sf_dir), create_scratch_folder(spark, "summary")
    )


def cycle_summary_observed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the cycles observed in the readings, excluding each run's own start and stop."""
    return observed_cycles(count_cycles(read_readings(spark, sf_dir)))


def slow_recovery_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cycles with troughs forward-filled, so that slow recoveries are also graded."""
    return count_cycles(read_readings(spark, sf_dir), carry_trough=True).drop(
        "readings"
    )


def time_frame_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cycles using a five-minute window, for units with other sampling rates or gaps."""
    return count_cycles_by_time(clean(read_readings(spark, sf_dir)))


def other_signal_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the cycle detector on each user's values in the `events` table."""
    return count_cycles_with_duplicates(
        read_table(spark, sf_dir, "events"), USER_EVENTS
    )


def rule_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each run's cycles under every rule to measure sensitivity to the settings."""
    rules = rule_sets.load_rules(read_table(spark, sf_dir, "cycle_rules"))
    return rule_sets.sweep_rules(read_readings(spark, sf_dir), rules)


def unit_rule_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cycles in a mixed fleet using the rule assigned to each unit in the units table."""
    readings = read_readings(spark, sf_dir)
    units = read_units(spark, sf_dir)
    assigned_rules = read_table(spark, sf_dir, "cycle_rules").join(
        units, "rule_id", "semi"
    )
    return rule_sets.count_by_unit_rule(
        readings, units, rule_sets.load_rules(assigned_rules)
    )


def turning_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's peaks and troughs, mapped to the readings where the load reversed."""
    return cycle_details.turning_points(read_readings(spark, sf_dir))


def trend_stretches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each run's rising, steady and falling segments, with their length and net change."""
    return cycle_details.trend_stretches(read_readings(spark, sf_dir))


def cycle_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per cycle with its time range, peak, minimum load, drop and grade."""
    return cycle_details.cycle_catalog(read_readings(spark, sf_dir))


def grading_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many cycles are excluded from the counts, by unit and reason."""
    return cycle_details.grading_outcomes(cycle_catalog(spark, sf_dir))


def deepest_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five deepest graded drops per unit, for inspection."""
    return cycle_details.deepest_cycles(read_readings(spark, sf_dir))


def incremental_summary_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the events and summary tables in weekly batches, recomputing only affected runs."""
    readings = read_readings(spark, sf_dir)
    refresh = WeeklyRefresh(
        spark, create_scratch_folder(spark, "refresh"), readings.schema
    )
    return refresh.catch_up(readings)


def backfill_event_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill three days of the events table, handling runs that cross the range boundaries."""
    readings = read_readings(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "backfill")
    write_events(readings, output_dir)
    events = backfill_days(readings, output_dir, *BACKFILL_DAYS)
    trend_columns = ("running_std", "zscore_norm", "next_state")
    cycle_columns = ("cycle_group", "max_group", "partial_drop", "cycle_type")
    return events.select(
        "reading_id", "event_day", *RUN_KEYS, *trend_columns, *cycle_columns
    )


def retire_old_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prune events of runs that ended before the cutoff, keeping rows needed for cycle counts."""
    output_dir = create_scratch_folder(spark, "retention")
    write_events(read_readings(spark, sf_dir), output_dir)
    cycle_columns = ("cycle_group", "partial_drop", "cycle_type")
    events = retire_events(spark, output_dir, RETENTION_CUTOFF)
    return events.select(
        "reading_id", *RUN_KEYS, "local_time", "mwsel", *cycle_columns, "retired"
    )
