"""The `cycle_events` table, written by the analysis job and updated by backfill and retention."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadswing.functions.times import to_day
from loadswing.operators.tasks import estimate_num_tasks
from loadswing.sources.files import exists, read_json, write_json
from loadswing.sources.stored import PartitionOverwriteTable

EVENTS_TABLE = "cycle_events"
EVENT_DAY_COLUMN = "event_day"
# The weekly refresh writes its events to this table instead.
VERSIONS_TABLE = "cycle_event_versions"
# Repartition events by day if the average file would otherwise have fewer rows than this.
LEAST_FILE_ROWS = 10_000


def with_event_day(events: DataFrame, time: str = "local_time") -> DataFrame:
    """Add the `event_day` partition column, which is null for events without a timestamp."""
    return events.withColumn(EVENT_DAY_COLUMN, to_day(time))


def needs_repartition(readings: DataFrame, time: str) -> bool:
    """Return whether writing one file per detector task per day would produce small files."""
    num_days, num_rows = (
        readings.groupBy(to_day(time)).count().agg(F.count("*"), F.sum("count")).first()
    )
    return not num_days or num_rows < LEAST_FILE_ROWS * num_days * estimate_num_tasks(
        readings.sparkSession, num_rows
    )


def overwrite_events(
    events: DataFrame, output: str, regroup: bool = True
) -> PartitionOverwriteTable:
    """Overwrite the whole table. `events` must include `event_day`; `regroup` adds a shuffle."""
    table = open_events_table(events.sparkSession, output, events.schema)
    replace(table, regroup=regroup).replace(events)
    write_json(table.spark, f"{table.path}/_schema", events.schema.jsonValue())
    return table


def open_events_table(
    spark: SparkSession, output: str, schema: StructType | None = None
) -> PartitionOverwriteTable:
    """Open the table under `output`. Without `schema`, `overwrite_events` must have written it."""
    if exists(spark, f"{output}/{VERSIONS_TABLE}"):
        raise ValueError(
            f"{output} is kept by the weekly refresh, and is not stored by {EVENT_DAY_COLUMN}"
        )
    path = f"{output}/{EVENTS_TABLE}"
    if schema is None:
        schema_json = read_json(spark, f"{path}/_schema")
        if schema_json is None:
            raise ValueError(f"{path} holds no finished events table")
        schema = StructType.fromJson(schema_json)
    return PartitionOverwriteTable(spark, path, schema, EVENT_DAY_COLUMN)
