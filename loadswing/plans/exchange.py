"""CSV ingestion and export queries, and jobs that take CSV exports as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadswing.functions.csv_fields import HEADER_NAMES
from loadswing.jobs import cycle_analysis
from loadswing.jobs.csv_load import load_exports
from loadswing.jobs.history import write_lifetime_history
from loadswing.sources.csv_reader import (
    EXPORTED_READINGS,
    get_accepted_readings,
    read_exports,
)
from loadswing.sources.csv_writer import read_export, unpack_exports, write_export
from loadswing.sources.files import create_scratch_folder
from loadswing.sources.tables import read_readings, read_table, read_units

_LINE_KEYS = ("file_id", "line_no")
_READING_COLUMNS = tuple(HEADER_NAMES.values())


def cycle_analysis_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job: load CSV exports, detect and count cycles, overwrite both result tables."""
    output_dir = create_scratch_folder(spark, "analysis")
    return cycle_analysis.analyze_exports(
        spark, _unpack_to_folder(spark, sf_dir), output_dir
    )


def observed_cycles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the observed cycles per run in the CSV exports, without writing any tables."""
    return cycle_analysis.observe_exports(spark, _unpack_to_folder(spark, sf_dir))


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the CSV exports as typed readings, regardless of column order and header case."""
    return get_accepted_readings(
        read_exports(spark, _unpack_to_folder(spark, sf_dir))
    ).select(*_READING_COLUMNS)


def csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV exports into a table of typed readings, quarantining malformed lines."""
    load_result = load_exports(
        spark, _unpack_to_folder(spark, sf_dir), create_scratch_folder(spark, "ingest")
    )
    return load_result.readings.select(*_LINE_KEYS, *_READING_COLUMNS)


def csv_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the rejected CSV lines with their file ID, line number and rejection reason."""
    load_result = load_exports(
        spark, _unpack_to_folder(spark, sf_dir), create_scratch_folder(spark, "ingest")
    )
    return load_result.quarantine.select(*_LINE_KEYS, "reason", "raw_line")


def csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all columns of the readings to CSV and read them back."""
    return _round_trip_csv(read_readings(spark, sf_dir))


def csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export only the four columns used by the analysis to CSV and read them back."""
    return _round_trip_csv(read_readings(spark, sf_dir).select(*_READING_COLUMNS))


def events_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the events table with annotated readings from the CSV exports and return it."""
    readings = get_accepted_readings(
        read_exports(spark, _unpack_to_folder(spark, sf_dir))
    )
    output_dir = create_scratch_folder(spark, "events")
    events = cycle_analysis.write_events(readings, output_dir, EXPORTED_READINGS)
    return events.drop("file_name", "extras")


def summary_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the events and summary tables from the readings table and return the summary."""
    output_dir = create_scratch_folder(spark, "analysis")
    return cycle_analysis.analyze_readings(read_readings(spark, sf_dir), output_dir)


def lifetime_history_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the CSV archive with the live readings and compute lifetime totals per unit."""
    exports_dir = _unpack_to_folder(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "history")
    readings = read_readings(spark, sf_dir)
    units = read_units(spark, sf_dir)
    return write_lifetime_history(exports_dir, readings, units, output_dir)


def _unpack_to_folder(spark: SparkSession, sf_dir: str) -> str:
    """Unpack the `csv_exports` table into a scratch folder of CSV files and return its path."""
    exports_dir = create_scratch_folder(spark, "exports")
    unpack_exports(read_table(spark, sf_dir, "csv_exports"), exports_dir)
    return exports_dir


def _round_trip_csv(readings: DataFrame) -> DataFrame:
    path = write_export(
        readings, create_scratch_folder(readings.sparkSession, "export")
    )
    return read_export(readings.sparkSession, path, readings.schema)
