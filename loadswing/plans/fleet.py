"""Operational reports at the run, unit, site and fleet level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadswing.operators import coincidence, duty, fleet, runs, sketches
from loadswing.operators.cleaning import clean
from loadswing.operators.detector import graded_falls
from loadswing.operators.summaries import count_cycles
from loadswing.sources.tables import read_readings, read_units


def run_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each run's time range, hours, energy, peak load, load movement and cycle counts."""
    readings = read_readings(spark, sf_dir)
    return runs.run_profile(clean(readings), graded_falls(readings))


def start_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each start as hot, warm or cold based on the unit's preceding downtime."""
    return runs.start_types(read_readings(spark, sf_dir))


def start_up_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each start's time to half load, since fast cold starts cause the most stress."""
    readings = read_readings(spark, sf_dir)
    units = read_units(spark, sf_dir)
    return runs.start_up_times(runs.start_types(readings), clean(readings), units)


def fleet_cycle_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up cycle counts by unit, by site, by model and for the whole fleet."""
    return fleet.roll_up_cycle_counts(
        count_cycles(read_readings(spark, sf_dir)), read_units(spark, sf_dir)
    )


def daily_unit_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily starts and cycles per unit, with trailing seven-day and cumulative totals."""
    readings = read_readings(spark, sf_dir)
    return fleet.count_daily_cycles(readings, graded_falls(readings))


def site_load_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate units with different sampling rates into one five-minute load curve per site."""
    return fleet.site_load_curve(
        clean(read_readings(spark, sf_dir)), read_units(spark, sf_dir)
    )


def load_band_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hours each unit spends in each 10% band of its rated capacity."""
    return duty.load_band_hours(
        clean(read_readings(spark, sf_dir)), read_units(spark, sf_dir)
    )


def ramp_limit_breaches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the intervals in which a unit's ramp rate exceeded its limit."""
    return duty.ramp_limit_breaches(
        clean(read_readings(spark, sf_dir)), read_units(spark, sf_dir)
    )


def coincident_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match deep drops across units to distinguish site-wide disturbances from unit faults."""
    drops = graded_falls(read_readings(spark, sf_dir))
    return coincidence.coincident_drops(drops, read_units(spark, sf_dir))


def co_cycling_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group units that drop load together, which may indicate a common cause."""
    drops = graded_falls(read_readings(spark, sf_dir))
    return coincidence.co_cycling_groups(drops, read_units(spark, sf_dir))


def approx_load_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate load percentiles for each unit model."""
    return sketches.load_percentiles(
        read_readings(spark, sf_dir), read_units(spark, sf_dir)
    )


def approx_drop_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate daily and cumulative percentiles of the fleet's graded drop depths."""
    return sketches.drop_percentiles(graded_falls(read_readings(spark, sf_dir)))


def approx_active_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts of active units and runs per day and per trailing week."""
    return sketches.estimate_active_runs(read_readings(spark, sf_dir))
