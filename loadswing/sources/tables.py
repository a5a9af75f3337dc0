"""Readers for the fleet's input tables, each a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

READING_SCHEMA = "reading_id bigint, local_time timestamp_ntz, unit string, run_number bigint, mwsel double"

# Limit the micro-batch size when processing a backlog, so that an interruption loses little work.
BYTES_PER_BATCH = 256 * 2**30

# Explicit schemas for the tables that support streaming reads, which cannot infer a schema.
SCHEMAS = {
    "load_readings": f"{READING_SCHEMA}, received_at timestamp_ntz, remark string",
    "csv_exports": "file_id bigint, file_name string, landed_at timestamp_ntz, csv_text string",
    "unit_log": (
        "entry_id bigint, local_time timestamp_ntz, unit string, run_number bigint, "
        "entry_kind string, entry_text string"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw load readings, including duplicates and invalid rows."""
    return read_table(spark, folder, "load_readings")


def read_units(spark: SparkSession, folder: str) -> DataFrame:
    """Read the asset register, which has one row per unit."""
    return read_table(spark, folder, "plant_units")


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the operator log of trips, overhauls and remarks."""
    return read_table(spark, folder, "unit_log")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up Parquet files as they are added to it."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def require_columns(df: DataFrame, schema: str) -> None:
    """Raise `ValueError` if a column in `schema` is missing from `df` or has a different type."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{name} must be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise ValueError("; ".join(errors))
