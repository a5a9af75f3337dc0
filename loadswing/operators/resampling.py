"""Resample runs onto a regular time grid and downsample them for charts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.functions.times import (
    floor_micros,
    floor_time,
    from_micros,
    timedelta_to_micros,
    to_micros,
)
from loadswing.operators.intervals import intervals, is_bridged, load_change
from loadswing.settings import RUN_KEYS


def resample(
    clean_readings: DataFrame, step: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Resample the load at every multiple of `step`, interpolating linearly across short gaps.

    Each reading generates the grid points since the previous reading. After a long gap, it
    generates only its own timestamp, and only if that falls on the grid.
    """
    step_micros = timedelta_to_micros(step)
    reading_micros = F.col("_at")
    grid_micros = F.col("_grid")
    gap_micros = F.col("gap_micros")
    grid_start = (
        floor_micros(
            reading_micros - F.when(is_bridged(), gap_micros).otherwise(1), step_micros
        )
        + step_micros
    )
    grid_end = floor_micros(reading_micros, step_micros)
    grid_times = F.when(
        grid_start <= grid_end, F.sequence(grid_start, grid_end, F.lit(step_micros))
    )
    interpolated_mw = F.col("previous_mw") + load_change() * (
        (gap_micros - (reading_micros - grid_micros)) / gap_micros
    )
    return (
        intervals(clean_readings)
        .withColumn("_at", to_micros("local_time"))
        .withColumn("_grid", F.explode(grid_times))
        .select(
            *RUN_KEYS,
            from_micros(grid_micros).alias("grid_time"),
            F.when(grid_micros == reading_micros, F.col("mwsel"))
            .otherwise(interpolated_mw)
            .alias("mwsel"),
            (grid_micros != reading_micros).alias("interpolated"),
        )
    )


def chart_extremes(
    clean_readings: DataFrame, bucket: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return the first, last, minimum and maximum reading per run and `bucket`.

    This is M4 downsampling (Jugel et al., 2014). Ties on load are broken by the earliest reading.
    """
    reading = F.struct("local_time", "reading_id", "mwsel").alias("reading")
    lowest, highest = (
        F.min(F.struct(sort_key.alias("rank"), reading))["reading"]
        for sort_key in (F.col("mwsel"), -F.col("mwsel"))
    )
    return (
        clean_readings.groupBy(
            *RUN_KEYS, floor_time("local_time", bucket).alias("bucket_start")
        )
        .agg(F.array(F.min(reading), F.max(reading), lowest, highest).alias("_chosen"))
        .select(*RUN_KEYS, "bucket_start", F.inline(F.array_distinct("_chosen")))
        .select("reading_id", *RUN_KEYS, "bucket_start", "local_time", "mwsel")
    )
