"""Queries that expose each detector step, for debugging why a reading was or was not graded.

Each query returns every reading with one step's output. Spark prunes the unused steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadswing.operators.detector import detect_cycles
from loadswing.operators.ordering import number_readings
from loadswing.settings import RUN_KEYS
from loadswing.sources.tables import read_readings

_READING_COLUMNS = ("reading_id", *RUN_KEYS, "local_time")


def series_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign global and per-run row numbers to readings, ordered by unit, run and time."""
    return number_readings(read_readings(spark, sf_dir).select(*_READING_COLUMNS))


def running_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cumulative mean load within each run."""
    return _read_with_derived_columns(spark, sf_dir, "running_avg")


def running_std(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cumulative sample standard deviation of the load within each run."""
    return _read_with_derived_columns(spark, sf_dir, "running_std")


def rolling_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean load over a rolling window of the current and five preceding rows."""
    return _read_with_derived_columns(spark, sf_dir, "rolling5_avg")


def rolling_std(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the load over the rolling window."""
    return _read_with_derived_columns(spark, sf_dir, "rolling5_std")


def rolling_min(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minimum load over the rolling window."""
    return _read_with_derived_columns(spark, sf_dir, "rolling5_min")


def rolling_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the maximum load over the rolling window."""
    return _read_with_derived_columns(spark, sf_dir, "rolling5_max")


def zscore_running(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each load's z-score from the rolling mean and the cumulative standard deviation."""
    return _read_with_derived_columns(spark, sf_dir, "zscore")


def zscore_rolling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each load's z-score within its rolling window, which determines the trend."""
    return _read_with_derived_columns(spark, sf_dir, "zscore5")


def trend_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the load at each reading as rising (1), steady (0) or falling (-1)."""
    return _read_with_derived_columns(spark, sf_dir, "zscore_norm")


def next_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trend of each reading and of the next reading in the same run."""
    return _read_with_derived_columns(spark, sf_dir, "zscore_norm", "next_state")


def peak_marker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark the last row of each rising segment with the rolling maximum load."""
    return _read_with_derived_columns(spark, sf_dir, "max_mwsel")


def trough_marker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark the last row of each falling segment with the rolling minimum load."""
    return _read_with_derived_columns(spark, sf_dir, "min_mwsel")


def cycle_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each reading a cycle number, the running count of peaks."""
    return _read_with_derived_columns(spark, sf_dir, "cycle_group")


def peak_forward_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill the latest peak within each run."""
    return _read_with_derived_columns(spark, sf_dir, "max_group")


def cycle_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag readings that end a cycle, meaning the next reading is a peak."""
    return _read_with_derived_columns(spark, sf_dir, "cycle_end")


def partial_drop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak-to-trough drop as a fraction of the peak, on graded rows."""
    return _read_with_derived_columns(spark, sf_dir, "partial_drop")


def cycle_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade each drop: 1 for a full cycle, or 0.75, 0.5, 0.1 or 0 for a partial cycle."""
    return _read_with_derived_columns(spark, sf_dir, "partial_drop", "cycle_type")


def _read_with_derived_columns(
    spark: SparkSession, sf_dir: str, *derived: str
) -> DataFrame:
    return detect_cycles(
        read_readings(spark, sf_dir).select(*_READING_COLUMNS, "mwsel"), derived=derived
    )
