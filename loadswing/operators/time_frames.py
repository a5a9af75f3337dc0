"""Aggregates over a trailing time window, at a constant cost per row.

A RANGE frame rescans all its rows for every row, which is quadratic on a densely sampled series.
This module splits time into blocks of the window length, so any frame is a suffix of one block
plus a prefix of the next (van Herk, 1992). Each row is replicated into the next block, where one
running aggregate scans forward over the block's own rows and another backward over the copies.

This costs two shuffles and doubles the row count, so short, sparse runs still use a RANGE frame.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions import moments
from loadswing.functions.times import timedelta_to_micros, to_micros
from loadswing.functions.values import uniform_hash
from loadswing.operators import detector
from loadswing.operators.chunks import ChunkPartitioner
from loadswing.operators.joins import lookup
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.operators.summaries import summarize_events
from loadswing.settings import CLEAN_READINGS, STANDARD_RULES, CycleRules, Series
from loadswing.sources.files import checkpoint, materialize

# A factory for an order-independent running aggregate, and the name of its input column.
Measure = tuple[Callable[[Column], RunningAggregate], str]

# Use blocks for runs with about this many rows in a window, or `_SPANS_PER_RUN` times this overall.
DENSE_ROWS = 128
_SPANS_PER_RUN = 1024
_SAMPLES_PER_DENSE_SPAN = 8


def with_trailing_measures(
    df: DataFrame, series: Series, window_duration: timedelta, **measures: Measure
) -> DataFrame:
    """Add each measure per series, from `window_duration` earlier (inclusive) to the current row.

    Keys and timestamps must not be null.
    """
    block_micros = timedelta_to_micros(window_duration)
    time_micros = F.col("_at")
    offset = F.col("_offset")
    is_copy = F.col("_copy") == 1
    replicated_df = (
        df.withColumn("_at", to_micros(series.time))
        .withColumns({"_offset": F.pmod(time_micros, F.lit(block_micros))})
        .withColumn("_copy", F.explode(F.lit([0, 1])))
        .withColumn(
            "_block", time_micros - offset + F.col("_copy").cast("long") * block_micros
        )
    )
    partitioner = ChunkPartitioner.of(
        replicated_df,
        (*series.keys, "_block"),
        ("_offset", "_copy", *series.tiebreakers),
        mark_by=(*series.keys, *series.order),
    )
    partial_aggs = {}
    for name, (agg_factory, input_col) in measures.items():
        partial_aggs[f"_head_{name}"] = agg_factory(F.when(~is_copy, F.col(input_col)))
        partial_aggs[f"_tail_{name}"] = agg_factory(
            F.when(is_copy, F.col(input_col))
        ).backward()
    merged_cols = [
        partial_aggs[f"_head_{name}"]
        .merge(F.col(f"_tail_{name}"), F.col(f"_head_{name}"))
        .alias(name)
        for name in measures
    ]
    aggregated_df = with_running_aggregates(
        partitioner.deal(partitioner.spread(replicated_df)), partitioner, **partial_aggs
    )
    return aggregated_df.filter(~is_copy).select(*df.columns, *merged_cols)


def count_cycles_by_time(
    clean_readings: DataFrame,
    window_duration: timedelta = timedelta(minutes=5),
    rules: CycleRules = STANDARD_RULES,
    dense_rows: int = DENSE_ROWS,
) -> DataFrame:
    """Count cycles using a time-based window instead of a row-based one, at any sampling rate.

    Expects at most one row per run and timestamp. `dense_rows` only selects the execution strategy.
    """
    series = CLEAN_READINGS
    clean_readings = clean_readings.select(*series.columns)
    dense_or_long_keys = checkpoint(
        _find_dense_or_long_series(clean_readings, series, window_duration, dense_rows)
    )
    if dense_or_long_keys.isEmpty():
        return _count_by_range(clean_readings, series, window_duration, rules)
    sparse_readings = lookup(clean_readings, dense_or_long_keys, series.keys, "anti")
    dense_or_long_readings = materialize(
        lookup(clean_readings, dense_or_long_keys, series.keys, "semi"), "dense-runs"
    )
    sparse_counts = _count_by_range(sparse_readings, series, window_duration, rules)
    return sparse_counts.unionByName(
        _count_by_blocks(dense_or_long_readings, series, window_duration, rules)
    )


def _find_dense_or_long_series(
    df: DataFrame, series: Series, window_duration: timedelta, dense_rows: int
) -> DataFrame:
    """Return the keys of series too dense or long for a RANGE frame, using a hash-based sample."""
    is_sampled = (
        uniform_hash(*series.keys, series.time) < _SAMPLES_PER_DENSE_SPAN / dense_rows
    )
    block = F.floor(to_micros(series.time) / timedelta_to_micros(window_duration))
    block_counts = df.filter(is_sampled).groupBy(*series.keys, block).count()
    weight = F.greatest(F.max("count"), F.sum("count") / _SPANS_PER_RUN).alias("weight")
    series_weights = block_counts.groupBy(*series.keys).agg(weight)
    return series_weights.filter(
        F.col("weight") >= min(dense_rows, _SAMPLES_PER_DENSE_SPAN)
    ).drop("weight")


def _count_by_range(
    df: DataFrame, series: Series, window_duration: timedelta, rules: CycleRules
) -> DataFrame:
    series_partitioner = ChunkPartitioner(series.keys, ("_at",))
    window = series_partitioner.window().rangeBetween(
        -timedelta_to_micros(window_duration), Window.currentRow
    )
    micros_df = df.withColumn("_at", to_micros(series.time))
    moments_df = micros_df.withColumn(
        "_frame", moments.of_values(F.col(series.value), window)
    )
    return _grade_and_count(moments_df, series_partitioner, series, rules)


def _count_by_blocks(
    df: DataFrame, series: Series, window_duration: timedelta, rules: CycleRules
) -> DataFrame:
    moments_df = with_trailing_measures(
        df, series, window_duration, _frame=(RunningAggregate.moments, series.value)
    )
    partitioner = ChunkPartitioner.of(
        df, series.keys, series.order, ahead=detector.LOOK_AHEAD
    )
    return _grade_and_count(moments_df, partitioner, series, rules)


def _grade_and_count(
    moments_df: DataFrame,
    partitioner: ChunkPartitioner,
    series: Series,
    rules: CycleRules,
) -> DataFrame:
    """Grade and count cycles from rows whose `_frame` column holds the rolling window's moments."""
    window_moments = F.col("_frame")
    rolling_stats = moments_df.withColumns(
        {
            "rolling5_avg": window_moments["mean"],
            "rolling5_std": moments.deviation(window_moments),
            "rolling5_min": window_moments["low"],
            "rolling5_max": window_moments["high"],
        }
    )
    chunked_df = partitioner.spread(
        detector.with_trend(rolling_stats.drop("_frame"), series.value, rules)
    )
    marked_df = detector.with_chunk_row_counts(
        detector.with_markers(chunked_df, partitioner.window()), partitioner
    )
    return summarize_events(
        detector.grade_turns(marked_df, partitioner, series.value, rules.min_peak)
    )
