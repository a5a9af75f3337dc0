"""Data quality queries that validate, clean and correct readings for reliable cycle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadswing.jobs.curation import (
    CorrectedReadingsTable,
    write_clean_readings,
    write_relabelled_readings,
)
from loadswing.operators import meter_faults, runs
from loadswing.operators.cleaning import clean, build_quality_report
from loadswing.operators.fixes import compute_restated_counts
from loadswing.sources.files import create_scratch_folder
from loadswing.sources.tables import read_readings, read_table, read_units


def clean_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the latest valid version of each reading and quarantine all other rows."""
    return write_clean_readings(
        read_readings(spark, sf_dir), create_scratch_folder(spark, "clean")
    )


def reading_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each unit's incomplete, implausible, duplicate and late readings."""
    return build_quality_report(read_readings(spark, sf_dir), read_units(spark, sf_dir))


def merge_reading_fixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the corrections into the clean readings table and return the full table."""
    table = CorrectedReadingsTable(spark, create_scratch_folder(spark, "fixes"))
    table.start_from(clean(read_readings(spark, sf_dir)))
    table.merge(read_table(spark, sf_dir, "reading_fixes"), batch_name="all")
    return table.read()


def summary_changes_after_fixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the cycle counts that change when the corrections are merged."""
    return compute_restated_counts(
        read_readings(spark, sf_dir), read_table(spark, sf_dir, "reading_fixes")
    )


def assign_missing_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing run numbers for readings that would otherwise be excluded from all counts."""
    return runs.assign_missing_runs(read_readings(spark, sf_dir))


def overlapping_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find overlapping runs of the same unit, which may double-count cycles and hours."""
    return runs.overlapping_runs(read_readings(spark, sf_dir))


def sampling_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sampling gaps in each run, which row-based windows silently ignore."""
    return meter_faults.sampling_gaps(clean(read_readings(spark, sf_dir)))


def stuck_meter_stretches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find meter flatlines, which the detector would misclassify as steady load."""
    return meter_faults.find_flatlines(clean(read_readings(spark, sf_dir)))


def despike_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace meter spikes and dropouts so that they are not detected as peaks or troughs."""
    return meter_faults.despike(clean(read_readings(spark, sf_dir)))


def despiked_cycle_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each run's cycle counts before and after cleaning and despiking."""
    readings = read_readings(spark, sf_dir)
    return meter_faults.count_despiked_cycles(clean(readings), readings)


def reconcile_unit_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize unit name case and padding to match the units table, and count spurious runs."""
    readings = read_readings(spark, sf_dir)
    units = read_units(spark, sf_dir)
    return write_relabelled_readings(
        readings, units, create_scratch_folder(spark, "names")
    )
