"""Detect meter faults, as opposed to unit faults: sampling gaps, flatlines and spikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadswing.functions.grading import is_cycle
from loadswing.functions.times import MICROS_PER_SECOND
from loadswing.operators import detector
from loadswing.operators.chunks import ChunkPartitioner, drop_overlap_rows
from loadswing.operators.intervals import (
    load_change,
    partition_clean_readings,
    with_previous_reading,
)
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.operators.summaries import summarize_events, with_cycle_total
from loadswing.settings import RUN_KEYS, STANDARD_RULES, CycleRules
from loadswing.sources.files import materialize

# A spike differs from the median of the readings within this many rows by more than both thresholds
# below: a multiple of the median absolute deviation (MAD), and an absolute minimum in MW.
SPIKE_WINDOW_RADIUS = 3
SPIKE_DEVIATIONS = 4.5
MIN_SPIKE_MW = 5.0


def sampling_gaps(clean_df: DataFrame, factor: int = 3) -> DataFrame:
    """Return the intervals longer than `factor` times their run's lower median interval."""
    partitioner, chunked_df = partition_clean_readings(clean_df, behind=1)
    gap = F.col("gap_micros")
    intervals_df = drop_overlap_rows(
        with_previous_reading(chunked_df, partitioner)
    ).filter(gap.isNotNull())
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap_micros)")
    gaps_df = intervals_df.withColumn(
        "_usual", median.over(Window.partitionBy(*partitioner.partition))
    )
    if partitioner.any_cut:
        # Safe to broadcast: one row per split run, bounded in count and bytes by `ChunkPartitioner.of`.
        run_medians = F.broadcast(
            _compute_lower_median_gaps(partitioner.cut_rows(intervals_df))
        )
        gaps_df = gaps_df.join(run_medians, list(RUN_KEYS), "left")
        gaps_df = gaps_df.withColumn("_usual", F.coalesce("_median", "_usual"))
    return gaps_df.filter(gap > factor * F.col("_usual")).select(
        *RUN_KEYS,
        F.col("previous_time").alias("gap_start"),
        F.col("local_time").alias("gap_end"),
        (gap / MICROS_PER_SECOND).alias("gap_seconds"),
        (F.col("_usual") / MICROS_PER_SECOND).alias("usual_seconds"),
        load_change().alias("load_change_mw"),
    )


def find_flatlines(clean_df: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find periods of at least `min_readings` consecutive readings with the same non-zero load."""
    partitioner, chunked_df = partition_clean_readings(clean_df, behind=1, ahead=1)
    load = F.col("mwsel")
    chunked_df = chunked_df.withColumns(
        {
            "_repeats": load.eqNullSafe(F.lag(load).over(partitioner.window())),
            "_repeated": load.eqNullSafe(F.lead(load).over(partitioner.window())),
        }
    )
    flatline_df = drop_overlap_rows(chunked_df).filter(
        (load != 0) & (F.col("_repeats") | F.col("_repeated"))
    )
    start = RunningAggregate.latest(F.when(~F.col("_repeats"), F.col("local_time")))
    return (
        with_running_aggregates(flatline_df, partitioner, start_time=start)
        .groupBy(*RUN_KEYS, "start_time")
        .agg(
            F.max("local_time").alias("end_time"),
            F.count("*").alias("readings"),
            F.max(load).alias("mwsel"),
        )
        .filter(F.col("readings") >= min_readings)
    )


def despike(clean_df: DataFrame) -> DataFrame:
    """Flag short spikes and dropouts, and replace them with the local median (a Hampel filter)."""
    partitioner, chunked_df = partition_clean_readings(
        clean_df, behind=SPIKE_WINDOW_RADIUS, ahead=SPIKE_WINDOW_RADIUS
    )
    despiked_df = drop_overlap_rows(_with_spikes(chunked_df, partitioner.window()))
    return despiked_df.select(
        "reading_id", *RUN_KEYS, "local_time", "mwsel", "is_spike", "despiked_mw"
    )


def count_despiked_cycles(
    clean_df: DataFrame, raw_df: DataFrame, rules: CycleRules = STANDARD_RULES
) -> DataFrame:
    """Count each run's cycles after `despike`, alongside its cycle count in `raw_df`.

    The chunk overlap covers both the filter and the detector, so they share a single sort.
    """
    behind = SPIKE_WINDOW_RADIUS + rules.frame_rows
    ahead = SPIKE_WINDOW_RADIUS + detector.LOOK_AHEAD
    partitioner, chunked_df = partition_clean_readings(clean_df, behind, ahead)
    despiked_df = _with_spikes(chunked_df, partitioner.window())
    marked_df = detector.with_turn_features(
        despiked_df, partitioner.window(), "despiked_mw", rules
    )
    counted_df = detector.with_chunk_row_counts(
        marked_df, partitioner, spikes=F.col("is_spike")
    )
    summary = summarize_events(
        detector.grade_turns(counted_df, partitioner, "despiked_mw", rules.min_peak),
        F.sum("spikes").alias("spikes"),
        F.count_if(is_cycle()).alias("cycles_despiked"),
    )
    return with_cycle_total(
        summary, detector.graded_falls(raw_df, rules=rules), "cycles_raw"
    )


def _compute_lower_median_gaps(intervals_df: DataFrame) -> DataFrame:
    """Compute each run's exact lower median gap from a cumulative histogram, for any run length."""
    histogram = materialize(
        intervals_df.groupBy(*RUN_KEYS, "gap_micros").count(), "gap-lengths"
    )
    partitioner = ChunkPartitioner.of(histogram, RUN_KEYS, ["gap_micros"])
    total = RunningAggregate.sum("count")
    cumulative_df = with_running_aggregates(
        partitioner.spread(histogram), partitioner, _up_to=total, _from=total.backward()
    )
    upper_half_df = cumulative_df.filter(
        F.col("_up_to") >= F.col("_from") - F.col("count")
    )
    return upper_half_df.groupBy(*RUN_KEYS).agg(F.min("gap_micros").alias("_median"))


def _with_spikes(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `is_spike` and `despiked_mw`. Readings with an incomplete window are never flagged."""
    offsets = range(-SPIKE_WINDOW_RADIUS, SPIKE_WINDOW_RADIUS + 1)
    neighbor_cols = {
        f"_near_{i}": F.lead("mwsel", offset).over(window)
        for i, offset in enumerate(offsets)
    }
    loads = [F.col(name) for name in neighbor_cols]
    local_median = F.col("_middle")
    deviation = F.abs(F.col("mwsel") - local_median)
    is_spike = (
        loads[0].isNotNull()
        & loads[-1].isNotNull()
        & (deviation > MIN_SPIKE_MW)
        & (
            deviation
            > SPIKE_DEVIATIONS * _median([F.abs(load - local_median) for load in loads])
        )
    )
    return (
        df.withColumns(neighbor_cols)
        .withColumn("_middle", _median(loads))
        .withColumn("is_spike", is_spike)
        .withColumn(
            "despiked_mw",
            F.when(F.col("is_spike"), local_median).otherwise(F.col("mwsel")),
        )
    )


def _median(values: Sequence[Column]) -> Column:
    return F.sort_array(F.array(*values))[len(values) // 2]
