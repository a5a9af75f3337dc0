"""Load curve resampling, smoothing, downsampling, segmentation and setpoint analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadswing.jobs.curation import write_archive
from loadswing.operators import periodicity, plateaus, resampling, reversals, setpoints
from loadswing.operators.cleaning import clean
from loadswing.operators.smoothing import smooth_loads
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import create_scratch_folder
from loadswing.sources.tables import read_readings, read_table


def resample_minute_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample runs to the one-minute grid that the six-row window assumes, filling short gaps."""
    return resampling.resample(clean(read_readings(spark, sf_dir)))


def smoothed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply exponential smoothing to the load, giving a baseline with no hard window cutoff."""
    return smooth_loads(clean(read_readings(spark, sf_dir)))


def chart_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample runs for charts, keeping the minimum and maximum load per 15-minute bucket."""
    return resampling.chart_extremes(clean(read_readings(spark, sf_dir)))


def compress_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive only the readings needed to reconstruct each run within a 2 MW tolerance."""
    return write_archive(
        read_readings(spark, sf_dir), create_scratch_folder(spark, "archive")
    )


def load_plateaus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each run into plateaus of steady load."""
    return plateaus.find_load_plateaus(clean(read_readings(spark, sf_dir)))


def deadband_reversals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find alternating peaks and troughs using a 10 MW deadband, at any sampling rate."""
    return reversals.find_deadband_reversals(clean(read_readings(spark, sf_dir)))


def floored_running_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct each run's setpoint as a running sum of signed steps, floored at zero."""
    levels = setpoints.compute_setpoint_levels(read_table(spark, sf_dir, "load_steps"))
    return levels.select("step_id", *RUN_KEYS, "local_time", "level_kw", "floored")


def setpoint_tracking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each run's load with its setpoint to separate commanded and uncommanded changes."""
    steps = read_table(spark, sf_dir, "load_steps")
    return setpoints.compute_tracking_errors(clean(read_readings(spark, sf_dir)), steps)


def order_response_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure response and settling times per setpoint to find slow or oscillating controls."""
    steps = read_table(spark, sf_dir, "load_steps")
    return setpoints.response_times(clean(read_readings(spark, sf_dir)), steps)


def load_periodicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each unit's load periodicity at periods up to an hour, to reveal control hunting."""
    return periodicity.load_periodicity(resample_minute_grid(spark, sf_dir))
