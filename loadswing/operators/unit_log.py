"""Trips and overhauls from the operator log, correlated with the readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.functions.grading import (
    START_STOP_CYCLES,
    cycle_weight,
    is_cycle,
    is_deep_cycle,
)
from loadswing.functions.times import (
    MICROS_PER_SECOND,
    floor_micros,
    timedelta_to_micros,
    to_micros,
)
from loadswing.functions.values import all_not_null, finite_or_null
from loadswing.operators.joins import lookup, union_all
from loadswing.operators.running import RunningAggregate
from loadswing.operators.time_frames import with_trailing_measures
from loadswing.settings import RUN_KEYS, Series
from loadswing.sources.files import materialize

TRIP_CONTEXT = timedelta(minutes=10)


def filter_entries_by_kind(unit_log: DataFrame, kind: str) -> DataFrame:
    """Return the log entries of the given kind, ignoring case and surrounding spaces."""
    return unit_log.filter(F.col("entry_kind").rlike(rf"(?i)\A *{kind} *\z"))


def get_distinct_trips(unit_log: DataFrame) -> DataFrame:
    """Return the distinct trips that have a non-null unit and timestamp."""
    trips = filter_entries_by_kind(unit_log, "trip").filter(
        all_not_null("unit", "local_time")
    )
    return trips.select(
        "entry_id", "unit", F.col("local_time").alias("trip_time")
    ).distinct()


def with_tripped(runs: DataFrame, unit_log: DataFrame) -> DataFrame:
    """Add a `tripped` flag indicating whether a trip was logged for each run."""
    tripped_runs = (
        filter_entries_by_kind(unit_log, "trip")
        .select(*RUN_KEYS, F.lit(True).alias("tripped"))
        .distinct()
    )
    return runs.join(tripped_runs, list(RUN_KEYS), "left").fillna({"tripped": False})


def build_wear_events(spans: DataFrame, load_drops: DataFrame) -> DataFrame:
    """Return every start and timestamped load drop with its `wear` in equivalent full cycles."""
    starts = spans.select(
        *RUN_KEYS,
        F.col("start_time").alias("local_time"),
        F.lit(True).alias("is_start"),
        F.lit(START_STOP_CYCLES).alias("wear"),
    )
    cycles = load_drops.filter(F.isnotnull("local_time")).select(
        *RUN_KEYS,
        "local_time",
        F.lit(False).alias("is_start"),
        cycle_weight().alias("wear"),
    )
    return starts.unionByName(cycles)


def cycles_since_overhaul(
    wear_events: DataFrame, units: DataFrame, unit_log: DataFrame
) -> DataFrame:
    """Sum each registered unit's wear since its last overhaul and compare it with its allowance."""
    last_overhauls = (
        filter_entries_by_kind(unit_log, "overhaul")
        .groupBy("unit")
        .agg(F.max("local_time").alias("last_overhaul"))
    )
    wear_since_overhaul = (
        lookup(wear_events, last_overhauls, ["unit"])
        .filter(
            F.isnull("last_overhaul") | (F.col("local_time") > F.col("last_overhaul"))
        )
        .groupBy("unit")
        .agg(F.count_if("is_start").alias("starts"), F.sum("wear").alias("wear"))
    )
    cycles_used = F.coalesce("wear", F.lit(0)).cast("decimal(18,2)")
    return (
        units.join(last_overhauls, "unit", "left")
        .join(wear_since_overhaul, "unit", "left")
        .select(
            "unit",
            "last_overhaul",
            F.coalesce("starts", F.lit(0)).alias("starts"),
            cycles_used.alias("equivalent_cycles"),
            (cycles_used >= F.col("cycle_allowance")).alias("due"),
        )
    )


def cycles_before_trips(
    readings: DataFrame,
    load_drops: DataFrame,
    trips: DataFrame,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count the unit's readings and cycles in the `lookback` period before each trip.

    `trips` comes from `get_distinct_trips`. Trips are unioned with the readings and counted with
    trailing aggregates, so the cost per reading does not depend on how many trips follow it.
    """
    events = union_all(
        [
            readings.select(
                "unit", "local_time", "reading_id", F.lit(1).alias("_reading")
            ),
            load_drops.select(
                "unit",
                "local_time",
                "reading_id",
                is_cycle().cast("int").alias("_cycle"),
                is_deep_cycle().cast("int").alias("_deep"),
                "partial_drop",
            ),
        ]
    ).withColumn(
        "_span", floor_micros(to_micros("local_time"), timedelta_to_micros(lookback))
    )
    trip_buckets = (
        _explode_time_buckets(trips, lookback).select("unit", "_span").distinct()
    )
    nearby_events = lookup(events, trip_buckets, ["unit", "_span"], "semi").drop(
        "_span"
    )
    timeline = union_all(
        [trips.withColumnRenamed("trip_time", "local_time"), nearby_events]
    )
    # Only trips have an `entry_id`, so they sort before readings with the same timestamp.
    history = with_trailing_measures(
        materialize(timeline, "trip-history"),
        Series(keys=("unit",), tiebreakers=("entry_id", "reading_id")),
        lookback,
        readings=(RunningAggregate.sum, "_reading"),
        cycles=(RunningAggregate.sum, "_cycle"),
        deep_cycles=(RunningAggregate.sum, "_deep"),
        deepest_drop=(RunningAggregate.max, "partial_drop"),
    )
    count_cols = ["readings", "cycles", "deep_cycles"]
    return (
        history.filter(F.isnotnull("entry_id"))
        .select(
            "entry_id",
            "unit",
            F.col("local_time").alias("trip_time"),
            *count_cols,
            "deepest_drop",
        )
        .fillna(0, count_cols)
    )


def trip_context(
    readings: DataFrame, trips: DataFrame, lookback: timedelta = TRIP_CONTEXT
) -> DataFrame:
    """Join each trip from `get_distinct_trips` to the unit's readings in the `lookback` period."""
    bucketed_readings = readings.withColumn("_at", to_micros("local_time"))
    bucketed_readings = bucketed_readings.withColumn(
        "_span", floor_micros("_at", timedelta_to_micros(lookback))
    )
    micros_before_trip = F.col("_trip_at") - F.col("_at")
    return (
        lookup(
            bucketed_readings,
            _explode_time_buckets(trips, lookback),
            ["unit", "_span"],
            "inner",
        )
        .filter(micros_before_trip.between(0, timedelta_to_micros(lookback)))
        .select(
            "entry_id",
            "reading_id",
            "unit",
            "trip_time",
            (micros_before_trip / MICROS_PER_SECOND).alias("seconds_before"),
            finite_or_null("mwsel").alias("mwsel"),
        )
    )


def _explode_time_buckets(trips: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Emit each trip in its own and the previous bucket, turning a range join into an equi-join."""
    bucket = floor_micros("_trip_at", timedelta_to_micros(bucket_size))
    trips_with_micros = trips.select(
        "entry_id", "unit", "trip_time", to_micros("trip_time").alias("_trip_at")
    )
    return trips_with_micros.withColumn(
        "_span", F.explode(F.array(bucket, bucket - timedelta_to_micros(bucket_size)))
    )
