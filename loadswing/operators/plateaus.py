"""Split runs into constant-load segments that approximately minimize a penalized squared error.

Change points are detected with PELT (Killick, Fearnhead and Eckley, 2012), which is exact but slow
on long periods of stable load. It therefore runs twice per chunk: first on short blocks with a
small penalty, to pre-aggregate the readings into near-constant subsegments, and then on those
subsegments with the full penalty.

Each chunk boundary adds at most one penalty. If that is a significant fraction of a run's cost,
the run is stable and has few subsegments left, so these are re-segmented across chunk boundaries.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.operators.chunks import CHUNK_COLUMN, ChunkPartitioner
from loadswing.operators.joins import union_all
from loadswing.operators.kernels import iter_chunk_bounds, map_chunks, take_with_columns
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import checkpoint, materialize

_BLOCK_ROWS = 128
_PIECE_PENALTY_FRACTION = 1 / 32
_MAX_CUT_COST_FRACTION = 0.025

_PIECE_COLUMNS = (
    *RUN_KEYS,
    "start_time",
    "end_time",
    "readings",
    "level_mw",
    "_squares",
)
_SEGMENTATION_SCHEMA = "_segment timestamp_ntz, _cost double, _merged bigint"


def find_load_plateaus(clean_readings: DataFrame, penalty: float = 400.0) -> DataFrame:
    """Return one row per run segment with its mean load. `penalty` is the cost per segment in MW^2."""
    subsegments = clean_readings.select(
        *RUN_KEYS,
        F.col("local_time").alias("start_time"),
        F.col("local_time").alias("end_time"),
        F.lit(1).cast("long").alias("readings"),
        F.col("mwsel").alias("level_mw"),
        F.lit(0.0).alias("_squares"),
    )
    partitioner = ChunkPartitioner.of(subsegments, RUN_KEYS, ["start_time"])
    mean_load = F.sum(F.col("level_mw") * F.col("readings")) / F.sum("readings")
    segments = (
        partitioner.spread(
            _segment(subsegments, partitioner, penalty).withColumn(
                "start_time", F.col("_segment")
            )
        )
        .groupBy(*partitioner.partition, "start_time")
        .agg(
            F.max("end_time").alias("end_time"),
            F.sum("readings").alias("readings"),
            mean_load.alias("level_mw"),
        )
    )
    numbered = with_running_aggregates(
        segments, partitioner, segment_no=RunningAggregate.count()
    )
    return numbered.select(
        *RUN_KEYS, "segment_no", "start_time", "end_time", "readings", "level_mw"
    )


def _segment(
    subsegments: DataFrame, partitioner: ChunkPartitioner, penalty: float
) -> DataFrame:
    """Merge subsegments and label each with its segment's start time in `_segment`."""
    segmented = map_chunks(
        partitioner.spread(subsegments),
        partitioner,
        partial(_segment_chunks, penalty),
        _SEGMENTATION_SCHEMA,
    )
    if not partitioner.any_cut:
        return segmented.select(*_PIECE_COLUMNS, "_segment")

    segmented = materialize(segmented, "plateaus")
    has_high_boundary_cost = penalty * F.max(
        CHUNK_COLUMN
    ) > _MAX_CUT_COST_FRACTION * F.sum("_cost")
    is_row_count_halved = F.sum("_merged") >= 2 * F.count("*")
    split_runs = segmented.filter(F.isnotnull(CHUNK_COLUMN)).groupBy(*RUN_KEYS)
    # Safe to broadcast: one row per split run, and `ChunkPartitioner.of` limits their count and byte size.
    stable_runs = checkpoint(
        split_runs.agg(
            (has_high_boundary_cost & is_row_count_halved).alias("_quiet")
        ).filter("_quiet")
    )
    if stable_runs.isEmpty():
        return segmented.select(*_PIECE_COLUMNS, "_segment")
    finalized = segmented.join(F.broadcast(stable_runs), list(RUN_KEYS), "anti").select(
        *_PIECE_COLUMNS, "_segment"
    )
    pending = segmented.join(F.broadcast(stable_runs), list(RUN_KEYS), "semi").select(
        *_PIECE_COLUMNS
    )
    return union_all(
        [
            finalized,
            _segment(
                pending,
                ChunkPartitioner.of(pending, RUN_KEYS, partitioner.order),
                penalty,
            ),
        ]
    )


def _segment_chunks(penalty: float, table: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Run both PELT passes on each chunk and return one row per subsegment.

    A segment's `_cost` is stored on its first subsegment. `_merged` counts the input rows merged
    into each subsegment.
    """
    input_stats = [
        table[name].to_numpy() for name in ("readings", "level_mw", "_squares")
    ]
    block_starts = [
        np.arange(start, end, _BLOCK_ROWS) for start, end in iter_chunk_bounds(bounds)
    ]
    block_bounds = np.concatenate([*block_starts, bounds[-1:]])
    subsegment_starts = _find_optimal_segment_starts(
        *input_stats[:2], block_bounds, penalty * _PIECE_PENALTY_FRACTION
    )
    reading_counts, levels, squared_errors = _pool_statistics(
        *input_stats, subsegment_starts
    )
    merged_counts = np.diff(subsegment_starts, append=table.num_rows)

    segment_starts = _find_optimal_segment_starts(
        reading_counts, levels, np.searchsorted(subsegment_starts, bounds), penalty
    )
    costs = np.zeros(len(subsegment_starts))
    costs[segment_starts] = (
        _pool_statistics(reading_counts, levels, squared_errors, segment_starts)[2]
        + penalty
    )
    segment_rows = np.repeat(
        subsegment_starts[segment_starts],
        np.diff(segment_starts, append=len(subsegment_starts)),
    )
    return take_with_columns(
        table,
        subsegment_starts,
        end_time=table["end_time"].take(subsegment_starts + merged_counts - 1),
        readings=reading_counts,
        level_mw=levels,
        _squares=squared_errors,
        _segment=table["start_time"].take(segment_rows),
        _cost=costs,
        _merged=merged_counts,
    )


def _pool_statistics(
    reading_counts: np.ndarray,
    levels: np.ndarray,
    squared_errors: np.ndarray,
    starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pooled count, mean and squared error of the subsegment groups beginning at `starts`."""
    counts = np.add.reduceat(reading_counts, starts)
    means = np.add.reduceat(reading_counts * levels, starts) / counts
    deviations = levels - np.repeat(means, np.diff(starts, append=len(levels)))
    return (
        counts,
        means,
        np.add.reduceat(squared_errors + reading_counts * deviations**2, starts),
    )


def _find_optimal_segment_starts(
    weights: np.ndarray, levels: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the start indices of the minimum-cost segmentation.

    The search is vectorized across sequences, advancing each by one subsegment per step. Each
    candidate is a possible start of a sequence's current segment, and tracks that segment's weight
    and mean and the cumulative cost. It is pruned once its cost exceeds the best by at least `penalty`.
    """
    seq_starts = bounds[:-1]
    seq_lengths = np.diff(bounds)
    best_start = np.empty(len(levels), dtype=np.int64)
    best_cost = np.zeros(len(seq_starts))
    seq_id = start = np.empty(0, dtype=np.int64)
    weight = mean = cost = np.empty(0)
    active_seqs = np.arange(len(seq_starts))
    for step in range(seq_lengths.max()):
        active_seqs = active_seqs[seq_lengths[active_seqs] > step]
        keep_mask = (cost < best_cost[seq_id] + penalty) & (seq_lengths[seq_id] > step)
        seq_id = np.concatenate([seq_id[keep_mask], active_seqs])
        start = np.concatenate([start[keep_mask], seq_starts[active_seqs] + step])
        cost = np.concatenate([cost[keep_mask], best_cost[active_seqs] + penalty])
        weight = np.concatenate([weight[keep_mask], np.zeros(len(active_seqs))])
        mean = np.concatenate([mean[keep_mask], np.zeros(len(active_seqs))])

        indices = seq_starts[seq_id] + step
        delta = levels[indices] - mean
        weight_fraction = weights[indices] / (weight + weights[indices])
        cost += weight * weight_fraction * delta * delta
        mean += weight_fraction * delta
        weight += weights[indices]

        best_cost[active_seqs] = np.inf
        np.minimum.at(best_cost, seq_id, cost)
        is_best = cost == best_cost[seq_id]
        best_start[indices[is_best]] = start[is_best]

    segment_starts = [len(levels)]
    while segment_starts[-1] > 0:
        segment_starts.append(best_start[segment_starts[-1] - 1])
    return np.array(segment_starts[:0:-1])
