"""Backfill daily partitions of the events table written by the cycle analysis job."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.functions.times import timestamp_literal
from loadswing.jobs.events_table import open_events_table, with_event_day
from loadswing.operators.detector import detect_cycles
from loadswing.operators.joins import lookup
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import materialize


def backfill_days(
    readings: DataFrame, output: str, first_day: date, last_day: date
) -> DataFrame:
    """Overwrite and return the `cycle_events` partitions from `first_day` through `last_day`.

    Running statistics and cycle numbers accumulate from the start of a run, so every run with a
    reading in the range is recomputed in full. Other runs are skipped and other partitions are
    unchanged. Raises `ValueError` if the stored events are not partitioned by day.
    """
    if last_day < first_day:
        raise ValueError(f"the last day, {last_day}, is before the first, {first_day}")
    days = [
        str(first_day + timedelta(days=n))
        for n in range((last_day - first_day).days + 1)
    ]
    local_time = F.col("local_time")
    in_range = (local_time >= timestamp_literal(days[0])) & (
        local_time < timestamp_literal(str(last_day + timedelta(days=1)))
    )

    affected_runs = (
        readings.filter(in_range)
        .select(*RUN_KEYS, F.lit(True).alias("_touched"))
        .distinct()
    )
    affected_readings = lookup(
        readings, materialize(affected_runs, "backfilled-runs"), RUN_KEYS
    )
    affected_readings = affected_readings.filter(in_range | F.col("_touched")).select(
        readings.columns
    )
    events = with_event_day(detect_cycles(affected_readings).filter(in_range))

    table = open_events_table(readings.sparkSession, output, events.schema)
    table.revise(days, lambda _: events)
    return table.read(days)
