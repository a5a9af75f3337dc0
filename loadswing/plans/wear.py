"""Queries on unit wear from load cycling: fatigue, overhauls and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadswing.jobs.cycle_causes import write_cycle_causes
from loadswing.operators import duty, outages, rainflow, stops, unit_log
from loadswing.operators.cleaning import clean
from loadswing.operators.detector import graded_falls
from loadswing.operators.rule_sets import calibrate_rules
from loadswing.operators.runs import run_spans
from loadswing.plans.detection import rule_sweep
from loadswing.sources.files import create_scratch_folder
from loadswing.sources.tables import read_log, read_readings, read_units


def level_crossings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count level crossings at each 10% of rated capacity, as a threshold-free cycling spectrum."""
    return duty.level_crossings(
        clean(read_readings(spark, sf_dir)), read_units(spark, sf_dir)
    )


def rainflow_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each run's rainflow cycles by load range, including slow and nested cycles."""
    return rainflow.build_range_histogram(_load_single_cycles(spark, sf_dir))


def rainflow_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the from-to rainflow matrix per unit model, for fatigue life assessment."""
    return rainflow.build_from_to_matrix(
        _load_single_cycles(spark, sf_dir), read_units(spark, sf_dir)
    )


def fatigue_damage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each unit's fatigue damage in equivalent cycles over its full rated capacity."""
    return rainflow.compute_fatigue_damage(
        _load_single_cycles(spark, sf_dir), read_units(spark, sf_dir)
    )


def rule_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the rule whose deep cycle counts best match rainflow counting, per unit model."""
    cycles = _load_single_cycles(spark, sf_dir)
    return calibrate_rules(rule_sweep(spark, sf_dir), cycles, read_units(spark, sf_dir))


def cycles_since_overhaul(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum each unit's equivalent full cycles since its overhaul and flag units due for another."""
    readings = read_readings(spark, sf_dir)
    wear_events = unit_log.build_wear_events(
        run_spans(readings), graded_falls(readings)
    )
    return unit_log.cycles_since_overhaul(
        wear_events, read_units(spark, sf_dir), read_log(spark, sf_dir)
    )


def cycles_before_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize a unit's cycles in the 24 hours before each of its trips."""
    readings = read_readings(spark, sf_dir)
    trips = unit_log.get_distinct_trips(read_log(spark, sf_dir))
    return unit_log.cycles_before_trips(readings, graded_falls(readings), trips)


def trip_log_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sudden stops missing from the log, and logged trips with no match in the readings."""
    run_stops = stops.classify_run_stops(
        clean(read_readings(spark, sf_dir)), read_units(spark, sf_dir)
    )
    return stops.audit_trips(run_stops, read_log(spark, sf_dir))


def cycle_cause_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write drop counts by cause: meter fault, trip, setpoint change or site disturbance."""
    return write_cycle_causes(spark, sf_dir, create_scratch_folder(spark, "causes"))


def unit_reliability_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each unit's service hours, hours between trips and downtime after trips."""
    readings = read_readings(spark, sf_dir)
    trips = unit_log.get_distinct_trips(read_log(spark, sf_dir))
    return outages.build_reliability_report(readings, trips, read_units(spark, sf_dir))


def _load_single_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rainflow.extract_rainflow_cycles(clean(read_readings(spark, sf_dir)))
