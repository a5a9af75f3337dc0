"""Run-level spans, overlaps, start types and totals, and imputation of missing run numbers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_micros,
    timedelta_to_micros,
    micros_between,
    to_micros,
)
from loadswing.functions.values import all_not_null
from loadswing.operators.chunks import ChunkPartitioner
from loadswing.operators.duty import filter_units_with_valid
from loadswing.operators.intervals import intervals, is_bridged, load_change
from loadswing.operators.joins import lookup
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.operators.summaries import with_cycle_total
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import checkpoint, materialize

# A start is hot or warm if the unit was idle for less than the corresponding number of hours.
HOT_START_HOURS = 8
WARM_START_HOURS = 48

_PARTNERS_PER_ROW = 10_000


def run_spans(readings: DataFrame) -> DataFrame:
    """Return the `start_time` and `end_time` of every run that has a timestamped reading."""
    return (
        readings.filter(all_not_null(*RUN_KEYS, "local_time"))
        .groupBy(*RUN_KEYS)
        .agg(
            F.min("local_time").alias("start_time"),
            F.max("local_time").alias("end_time"),
        )
    )


def overlapping_runs(readings: DataFrame) -> DataFrame:
    """Return each pair of a unit's runs that overlap (bounds inclusive), with the overlap interval.

    A sweep line ranks each unit's runs by start time. A run overlaps the later runs whose rank is
    at most the cumulative start count at its end, so only overlapping pairs are ever generated.
    """
    bounds = F.posexplode(F.array("start_time", "end_time")).alias("_is_end", "_time")
    endpoints = run_spans(readings).select(*RUN_KEYS, bounds)
    partitioner = ChunkPartitioner.of(
        endpoints, ["unit"], ("_time", "_is_end", "run_number"), mark_by=RUN_KEYS
    )
    start_counts = with_running_aggregates(
        partitioner.spread(endpoints),
        partitioner,
        _starts=RunningAggregate.count(F.col("_is_end") == 0),
    )
    ranked_runs = start_counts.groupBy(*RUN_KEYS).agg(
        F.min("_time").alias("start_time"),
        F.max("_time").alias("end_time"),
        F.min("_starts").alias("_number"),
        F.max("_starts").alias("_reach"),
    )
    ranked_runs = materialize(ranked_runs, "run-spans")

    # One long run can overlap many others, so distribute its matches in batches to avoid skew.
    batch_start = F.col("_first")
    max_rank = F.col("_reach")
    batch_starts = F.sequence(F.col("_number") + 1, max_rank, F.lit(_PARTNERS_PER_ROW))
    overlapping_ranks = F.sequence(
        batch_start, F.least(batch_start + _PARTNERS_PER_ROW - 1, max_rank)
    )
    earlier_runs = (
        ranked_runs.filter(max_rank > F.col("_number"))
        .withColumn("_first", F.explode(batch_starts))
        .repartition(
            readings.sparkSession.sparkContext.defaultParallelism, *RUN_KEYS, "_first"
        )
        .withColumn("_number", F.explode(overlapping_ranks))
    )
    pairs = earlier_runs.alias("a").join(ranked_runs.alias("b"), ["unit", "_number"])
    return pairs.select(
        "unit",
        F.least("a.run_number", "b.run_number").alias("run_a"),
        F.greatest("a.run_number", "b.run_number").alias("run_b"),
        F.col("b.start_time").alias("overlap_start"),
        F.least("a.end_time", "b.end_time").alias("overlap_end"),
    )


def start_types(readings: DataFrame) -> DataFrame:
    """Classify each start by the idle hours since the latest end of the unit's earlier runs."""
    spans = run_spans(readings)
    partitioner = ChunkPartitioner.of(
        spans, ["unit"], ("start_time", "run_number"), mark_by=RUN_KEYS
    )
    spans_with_prev_stop = with_running_aggregates(
        partitioner.spread(spans),
        partitioner,
        _stop=RunningAggregate.max("end_time").before(),
    )
    idle = F.col("idle_hours")
    start_type = (
        F.when(idle.isNull(), "unknown")
        .when(idle < 0, "overlap")
        .when(idle < HOT_START_HOURS, "hot")
        .when(idle < WARM_START_HOURS, "warm")
        .otherwise("cold")
    )
    idle_hours = (micros_between("_stop", "start_time") / MICROS_PER_HOUR).alias(
        "idle_hours"
    )
    return spans_with_prev_stop.select(*RUN_KEYS, "start_time", idle_hours).withColumn(
        "start_type", start_type
    )


def start_up_times(
    starts: DataFrame, clean_readings: DataFrame, units: DataFrame
) -> DataFrame:
    """Return the minutes from each start in `start_types` until the load first reached half rating.

    Only units with a valid rating are included. The value is null if the run never reached it.
    """
    ratings = filter_units_with_valid(units, "rated_mw")
    half_load_times = (
        lookup(clean_readings, ratings, ["unit"], "inner")
        .filter(F.col("mwsel") >= F.col("rated_mw") / 2)
        .groupBy(*RUN_KEYS)
        .agg(F.min("local_time").alias("_reached"))
    )
    minutes = (micros_between("start_time", "_reached") / MICROS_PER_MINUTE).alias(
        "minutes_to_half_load"
    )
    rated_starts = lookup(starts, ratings, ["unit"], "semi").join(
        half_load_times, list(RUN_KEYS), "left"
    )
    return rated_starts.select(*RUN_KEYS, "start_time", "start_type", minutes)


def run_profile(clean_readings: DataFrame, load_drops: DataFrame) -> DataFrame:
    """Return each run's span, hours, energy (trapezoidal rule), load movement and cycle count."""

    def sum_bridged_intervals(value: Column) -> Column:
        return F.sum(F.when(is_bridged(), value).otherwise(0))

    hours = F.col("gap_micros") / MICROS_PER_HOUR
    profile = (
        intervals(clean_readings)
        .groupBy(*RUN_KEYS)
        .agg(
            F.count("*").alias("readings"),
            F.min("local_time").alias("start_time"),
            F.max("local_time").alias("end_time"),
            F.max("mwsel").alias("highest_mw"),
            (sum_bridged_intervals(F.col("gap_micros")) / MICROS_PER_HOUR).alias(
                "covered_hours"
            ),
            sum_bridged_intervals(
                hours * (F.col("mwsel") + F.col("previous_mw")) / 2
            ).alias("energy_mwh"),
            sum_bridged_intervals(F.abs(load_change())).alias("movement_mw"),
        )
    )
    return with_cycle_total(profile, load_drops, "cycles")


def assign_missing_runs(
    readings: DataFrame, tolerance: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Impute missing run numbers from the unit's nearest reading that has one, within `tolerance`.

    Ties are broken by earlier time, then by lowest run number. Only the time buckets around
    unassigned readings are sorted. Two running aggregates find the nearest candidate in each
    direction, which avoids a pairwise join.
    """
    run_number = F.col("run_number")
    bucket_micros = timedelta_to_micros(tolerance)
    bucket = floor_micros(to_micros("local_time"), bucket_micros)
    valid_readings = readings.filter(all_not_null("unit", "local_time"))
    nearby_buckets = F.explode(
        F.array(bucket - bucket_micros, bucket, bucket + bucket_micros)
    ).alias("_slot")
    search_buckets = checkpoint(
        valid_readings.filter(run_number.isNull())
        .select("unit", nearby_buckets)
        .distinct()
    )
    bucketed_readings = valid_readings.select(
        "reading_id", *RUN_KEYS, "local_time", bucket.alias("_slot")
    )
    nearby_readings = checkpoint(
        lookup(bucketed_readings, search_buckets, ["unit", "_slot"], "semi")
    )
    partitioner = ChunkPartitioner.of(
        nearby_readings, ["unit"], ("local_time", "run_number", "reading_id")
    )

    def build_candidate(rank: Column) -> Column:
        return F.when(
            run_number.isNotNull(),
            F.struct("local_time", rank.alias("rank"), run_number),
        )

    def score_candidate(candidate_col: str) -> Column:
        offset = micros_between("local_time", f"{candidate_col}.local_time")
        distance = F.abs(offset)
        sort_key = F.struct(
            distance.alias("distance"),
            offset.alias("offset"),
            f"{candidate_col}.run_number",
        )
        return F.when(distance <= timedelta_to_micros(tolerance), sort_key)

    readings_with_candidates = with_running_aggregates(
        partitioner.spread(nearby_readings),
        partitioner,
        # Bitwise NOT reverses the order of run numbers and, unlike negation, cannot overflow.
        _earlier=RunningAggregate.max(build_candidate(F.bitwise_not(run_number))),
        _later=RunningAggregate.min(build_candidate(run_number)).backward(),
    )
    nearest = F.least(score_candidate("_earlier"), score_candidate("_later"))
    return readings_with_candidates.filter(run_number.isNull()).select(
        "reading_id",
        "unit",
        "local_time",
        nearest["run_number"].alias("assigned_run"),
        (nearest["offset"] / MICROS_PER_SECOND).alias("offset_seconds"),
    )
