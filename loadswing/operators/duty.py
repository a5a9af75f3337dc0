"""Unit duty metrics, measured against rated capacity and ramp limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE
from loadswing.functions.values import is_positive
from loadswing.operators.chunks import drop_overlap_rows
from loadswing.operators.intervals import (
    intervals,
    is_bridged,
    load_change,
    partition_clean_readings,
    with_previous_reading,
)
from loadswing.operators.joins import lookup
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.settings import RUN_KEYS

NUM_LOAD_BANDS = 10
# Prevents rounding error from flagging a ramp at exactly the limit as a breach.
RAMP_TOLERANCE = 1e-6


def filter_units_with_valid(units: DataFrame, col_name: str) -> DataFrame:
    """Return the units with a valid, positive value in `col_name`, such as `rated_mw`."""
    return units.filter(is_positive(col_name)).select("unit", col_name)


def load_band(load_col: str) -> Column:
    """Bucket a load into zero-based 10% bands of `rated_mw`. All overloads fall in band 10."""
    scaled_load = NUM_LOAD_BANDS * F.col(load_col) / F.col("rated_mw")
    return F.floor(
        F.least(F.greatest(scaled_load, F.lit(0)), F.lit(NUM_LOAD_BANDS))
    ).cast("int")


def level_crossings(clean_df: DataFrame, units: DataFrame) -> DataFrame:
    """Count each unit's upward and downward load crossings at every 10% of rated capacity."""
    previous_load = F.col("previous_mw")
    current_load = F.col("mwsel")

    def count_crossings(band: int) -> Column:
        level = F.col("rated_mw") * band / NUM_LOAD_BANDS
        return F.struct(
            F.lit(band).alias("tenth"),
            level.alias("level_mw"),
            F.count_if((previous_load < level) & (current_load >= level)).alias(
                "up_crossings"
            ),
            F.count_if((previous_load >= level) & (current_load < level)).alias(
                "down_crossings"
            ),
        )

    return (
        lookup(
            intervals(clean_df),
            filter_units_with_valid(units, "rated_mw"),
            ["unit"],
            "inner",
        )
        .groupBy("unit", "rated_mw")
        .agg(
            F.array(*map(count_crossings, range(1, NUM_LOAD_BANDS + 1))).alias(
                "_levels"
            )
        )
        .select("unit", F.inline("_levels"))
    )


def load_band_hours(clean_df: DataFrame, units: DataFrame) -> DataFrame:
    """Sum the hours per unit and load band, assuming the load is constant until the next reading."""
    bridged_intervals = intervals(clean_df).filter(is_bridged())
    duration = F.col("_micros")
    return (
        lookup(
            bridged_intervals,
            filter_units_with_valid(units, "rated_mw"),
            ["unit"],
            "inner",
        )
        .groupBy("unit", load_band("previous_mw").alias("band"))
        .agg(F.sum(F.col("gap_micros").cast("double")).alias("_micros"))
        .select(
            "unit",
            "band",
            (duration / MICROS_PER_HOUR).alias("band_hours"),
            (duration / F.sum(duration).over(Window.partitionBy("unit"))).alias(
                "time_share"
            ),
        )
    )


def ramp_rate() -> Column:
    """Return the absolute rate of load change over a row's interval, in MW per minute."""
    return F.abs(load_change()) / (F.col("gap_micros") / MICROS_PER_MINUTE)


def is_ramp_breach() -> Column:
    """Return whether the ramp rate exceeds the row's `ramp_limit`."""
    return ramp_rate() - F.col("ramp_limit") > RAMP_TOLERANCE


def ramp_limit_breaches(clean_df: DataFrame, units: DataFrame) -> DataFrame:
    """Group consecutive intervals that exceed the unit's ramp limit in one direction into episodes."""
    readings_with_limits = lookup(
        clean_df, filter_units_with_valid(units, "ramp_limit"), ["unit"], "inner"
    )
    partitioner, chunked_df = partition_clean_readings(readings_with_limits, behind=2)
    direction = F.col("direction")
    ramp_direction = F.when(load_change() > 0, "up").otherwise("down")
    chunked_df = (
        with_previous_reading(chunked_df, partitioner)
        .withColumn("_rate", ramp_rate())
        .withColumn("direction", F.when(is_ramp_breach(), ramp_direction))
        .withColumn(
            "_opens", ~direction.eqNullSafe(F.lag(direction).over(partitioner.window()))
        )
    )
    start = RunningAggregate.latest(F.when(F.col("_opens"), F.col("previous_time")))
    net_change = F.max_by("mwsel", "local_time") - F.min_by("previous_mw", "local_time")
    episodes = (
        with_running_aggregates(
            drop_overlap_rows(chunked_df).filter(direction.isNotNull()),
            partitioner,
            start_time=start,
        )
        .groupBy(*RUN_KEYS, "start_time", "direction")
        .agg(
            F.max("local_time").alias("end_time"),
            F.count("*").alias("intervals"),
            net_change.alias("change_mw"),
            F.max("_rate").alias("highest_rate"),
        )
    )
    return episodes.select(
        *RUN_KEYS,
        "start_time",
        "end_time",
        "direction",
        "intervals",
        "change_mw",
        "highest_rate",
    )
