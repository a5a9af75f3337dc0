"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadswing.sources.files import create_scratch_folder
from loadswing.sources.tables import read_units, stream_table
from loadswing.streaming.activity import LoadWindowStream, OperatingSessionStream
from loadswing.streaming.cycles import CycleAlertStream, CycleSummaryStream
from loadswing.streaming.ingest import CsvIngestStream, DistinctReadingStream
from loadswing.streaming.status import UnitStatusStream
from loadswing.streaming.trips import TripContextStream, union_streams


def stream_cycle_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of alerts for deep drops, updating it when late readings arrive."""
    job = CycleAlertStream(spark, create_scratch_folder(spark, "alerts"))
    return job.catch_up(stream_table(spark, sf_dir, "load_readings"))


def stream_cycle_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each run's cycle counts as readings arrive."""
    job = CycleSummaryStream(spark, create_scratch_folder(spark, "live-summary"))
    return job.catch_up(stream_table(spark, sf_dir, "load_readings"))


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive, skipping duplicate deliveries, and maintain a manifest."""
    job = CsvIngestStream(spark, create_scratch_folder(spark, "live-ingest"))
    return job.catch_up(stream_table(spark, sf_dir, "csv_exports"))


def stream_distinct_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the stream so that resent readings do not add rows to the rolling windows."""
    job = DistinctReadingStream(spark, create_scratch_folder(spark, "distinct"))
    return job.catch_up(stream_table(spark, sf_dir, "load_readings"))


def stream_load_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain load statistics per unit over 15-minute sliding windows."""
    job = LoadWindowStream(spark, create_scratch_folder(spark, "windows"))
    return job.catch_up(stream_table(spark, sf_dir, "load_readings"))


def stream_operating_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect operating sessions from the load alone, for when run numbers are missing or stuck."""
    job = OperatingSessionStream(spark, create_scratch_folder(spark, "sessions"))
    return job.catch_up(stream_table(spark, sf_dir, "load_readings"))


def stream_unit_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a status table of each unit's latest load, fraction of rated capacity and trend."""
    job = UnitStatusStream(
        spark, create_scratch_folder(spark, "status"), read_units(spark, sf_dir)
    )
    return job.catch_up(stream_table(spark, sf_dir, "load_readings"))


def stream_trip_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Capture the ten minutes of readings before each trip, regardless of arrival order."""
    job = TripContextStream(spark, create_scratch_folder(spark, "trips"))
    streams = [
        stream_table(spark, sf_dir, name) for name in ("load_readings", "unit_log")
    ]
    return job.catch_up(union_streams(*streams))
