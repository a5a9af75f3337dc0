"""Classification of run stops and reconciliation with the trips in the operator log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.functions.times import micros_between
from loadswing.functions.values import all_not_null
from loadswing.operators.duty import is_ramp_breach, filter_units_with_valid
from loadswing.operators.intervals import intervals
from loadswing.operators.joins import lookup
from loadswing.operators.unit_log import filter_entries_by_kind
from loadswing.settings import RUN_KEYS


def classify_run_stops(clean_readings: DataFrame, units: DataFrame) -> DataFrame:
    """Return each run's last positive load, the time of the next reading, and its `stop_kind`.

    A stop is `sudden` if that final drop exceeded the unit's ramp limit, and `gradual` otherwise.
    Runs where this cannot be determined are labeled `never_loaded`, `still_loaded` or `no_limit`.
    """
    loaded_at = F.when(F.col("mwsel") > 0, F.col("local_time"))
    dropped_at = F.when(
        (F.col("previous_mw") > 0) & (F.col("mwsel") <= 0), F.col("local_time")
    )
    final_drops = (
        intervals(clean_readings)
        .groupBy(*RUN_KEYS)
        .agg(
            F.max_by("mwsel", loaded_at).alias("previous_mw"),
            F.max_by("mwsel", dropped_at).alias("mwsel"),
            F.when(F.max(dropped_at) > F.max(loaded_at), F.max(dropped_at)).alias(
                "stop_time"
            ),
            micros_between(F.max(loaded_at), F.max(dropped_at)).alias("gap_micros"),
        )
    )
    stop_kind = (
        F.when(F.isnull("previous_mw"), "never_loaded")
        .when(F.isnull("stop_time"), "still_loaded")
        .when(F.isnull("ramp_limit"), "no_limit")
        .when(is_ramp_breach(), "sudden")
        .otherwise("gradual")
    )
    return lookup(
        final_drops, filter_units_with_valid(units, "ramp_limit"), ["unit"]
    ).select(
        *RUN_KEYS,
        F.col("previous_mw").alias("stop_from_mw"),
        "stop_time",
        stop_kind.alias("stop_kind"),
    )


def audit_trips(stops: DataFrame, unit_log: DataFrame) -> DataFrame:
    """Add `logged_trips` and a `finding` to the output of `classify_run_stops`.

    A sudden stop is `confirmed` if a trip was logged and `unlogged` otherwise. Any other trip is
    `unconfirmed`, including trips of runs found only in the log, which are labeled `no_readings`.
    """
    trips = filter_entries_by_kind(unit_log, "trip").filter(all_not_null(*RUN_KEYS))
    trip_counts = trips.groupBy(*RUN_KEYS).agg(
        F.count_distinct("entry_id").alias("logged_trips")
    )
    runs = trip_counts.join(stops, list(RUN_KEYS), "full")
    runs = runs.fillna({"logged_trips": 0, "stop_kind": "no_readings"})
    is_sudden = F.col("stop_kind") == "sudden"
    has_trips = F.col("logged_trips") > 0
    finding = (
        F.when(is_sudden & has_trips, "confirmed")
        .when(is_sudden, "unlogged")
        .when(has_trips, "unconfirmed")
    )
    return runs.withColumn("finding", finding)
