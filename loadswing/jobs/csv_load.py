"""Load a folder of CSV exports into a typed readings table and a quarantine table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadswing.sources.csv_reader import (
    get_accepted_readings,
    read_exports,
    get_rejected_lines,
)

DESTINATIONS = ("readings", "quarantine")


class CsvLoadResult(NamedTuple):
    readings: DataFrame
    quarantine: DataFrame


def load_exports(spark: SparkSession, input_folder: str, output: str) -> CsvLoadResult:
    """Replace `csv_lines/table=readings` and `csv_lines/table=quarantine` under `output`.

    As two partitions of one write, they take a single pass and always come from the same files.
    """
    lines = read_exports(spark, input_folder).withColumn("table", destination_table())
    path = f"{output}/csv_lines"
    writer = lines.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="table")
    return split_by_destination(spark.read.schema(lines.schema).parquet(path))


def destination_table() -> Column:
    """Return which of the `DESTINATIONS` a parsed line is routed to."""
    return F.when(F.isnull("reason"), "readings").otherwise("quarantine")


def split_by_destination(lines: DataFrame) -> CsvLoadResult:
    """Split lines into readings and quarantine by the `table` column from `destination_table`."""

    def filter_by_table(name: str) -> DataFrame:
        return lines.filter(F.col("table") == name).drop("table")

    return CsvLoadResult(
        get_accepted_readings(filter_by_table("readings")),
        get_rejected_lines(filter_by_table("quarantine")),
    )
