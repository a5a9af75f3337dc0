"""Service hours and trip outage hours per unit.

Runs and outages may overlap arbitrarily, so a sweep-line algorithm makes a single pass over each
unit's timeline instead of comparing intervals pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.functions.times import MICROS_PER_HOUR, to_micros
from loadswing.operators.chunks import ChunkPartitioner, drop_overlap_rows
from loadswing.operators.cleaning import clean
from loadswing.operators.joins import lookup, union_all
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.operators.runs import run_spans
from loadswing.sources.files import checkpoint, materialize


def build_reliability_report(
    readings: DataFrame, trips: DataFrame, units: DataFrame
) -> DataFrame:
    """Compute reliability metrics per registered unit from readings and `get_distinct_trips` output.

    An outage lasts from a trip to the unit's next clean reading above 0 MW. If there is none, the
    unit is `still_down` and the outage lasts until the fleet's last reading. Service time is the
    time within any run and outside all outages.
    """
    max_time = readings.agg(to_micros(F.max("local_time"))).first()[0]
    timeline = materialize(
        _build_event_timeline(readings, checkpoint(trips)), "instants"
    )
    partitioner = ChunkPartitioner.of(timeline, ["unit"], ["at"], ahead=1)
    chunked_df = partitioner.spread(timeline).withColumn(
        "_next", F.lead("at").over(partitioner.window())
    )
    state_df = with_running_aggregates(
        drop_overlap_rows(chunked_df),
        partitioner,
        _runs=RunningAggregate.sum(F.col("starts") - F.col("ends")),
        _is_down=RunningAggregate.latest("goes_down"),
    )
    interval_end = (
        F.col("at") if max_time is None else F.least("_next", F.lit(max_time))
    )
    duration = F.greatest(interval_end - F.col("at"), F.lit(0))
    is_down = F.col("_is_down").eqNullSafe(True)
    totals = state_df.groupBy("unit").agg(
        F.sum("starts").alias("starts"),
        F.sum("trips").alias("trips"),
        (
            F.sum(F.when((F.col("_runs") > 0) & ~is_down, duration)) / MICROS_PER_HOUR
        ).alias("service_hours"),
        (F.sum(F.when(is_down, duration)) / MICROS_PER_HOUR).alias("outage_hours"),
        F.max_by(is_down, "at").alias("still_down"),
    )
    report = units.select("unit").join(totals, "unit", "left").fillna(0).fillna(False)
    return report.withColumns(
        {
            "hours_per_trip": F.try_divide("service_hours", "trips"),
            "outage_share": F.try_divide(
                "outage_hours", F.expr("outage_hours + service_hours")
            ),
        }
    )


def _build_event_timeline(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate run starts, run ends, trips and on-load readings by unit and timestamp (`at`).

    A reading with the same timestamp as a trip does not end that trip's outage.
    """
    tripped_unit_readings = lookup(
        readings, trips.select("unit").distinct(), ["unit"], "semi"
    )
    event_dfs = [
        run_spans(readings).selectExpr(
            "unit",
            "stack(2, start_time, 'start', end_time, 'end') AS (local_time, kind)",
        ),
        trips.selectExpr(
            "unit", "trip_time AS local_time", "'trip' AS kind", "true AS goes_down"
        ),
        clean(tripped_unit_readings)
        .filter("mwsel > 0")
        .selectExpr("unit", "local_time", "false AS goes_down"),
    ]
    count_aggs = (
        F.count_if(F.col("kind") == kind).alias(f"{kind}s")
        for kind in ("start", "end", "trip")
    )
    grouped_events = union_all(event_dfs).groupBy(
        "unit", to_micros("local_time").alias("at")
    )
    return grouped_events.agg(*count_aggs, F.max("goes_down").alias("goes_down"))
