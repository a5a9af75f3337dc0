"""Detect alternating peaks and troughs with a hysteresis (deadband) filter that ignores small swings.

The filter state consists of two readings: the last reversal and the extremum since then or, before
the first reversal, the running minimum and maximum. Replaying them restores the state. They also
summarize a whole chunk regardless of its initial state, because all states converge at the first
swing that exceeds the deadband. A long run is therefore processed in three parallel steps: reduce
each chunk to its two readings, run a prefix scan over those summaries, and replay the resulting
initial state before each chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.operators.chunks import CHUNK_COLUMN, IS_OWNED_COLUMN, ChunkPartitioner
from loadswing.operators.intervals import partition_clean_readings
from loadswing.operators.kernels import iter_chunk_bounds, map_chunks, take_with_columns
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import materialize


def find_deadband_reversals(
    clean_readings: DataFrame, band_mw: float = 10.0
) -> DataFrame:
    """Return the extrema confirmed by a later reading that reverses by more than `band_mw`."""
    partitioner, rows = partition_clean_readings(
        clean_readings.select(*RUN_KEYS, "local_time", "reading_id", "mwsel")
    )
    if partitioner.any_cut:
        chunk_summaries = map_chunks(
            partitioner.cut_rows(rows), partitioner, partial(_summarize_chunks, band_mw)
        )
        # At most two rows per chunk, so `MAX_CHUNKS` limits how many rows one task scans.
        initial_states = map_chunks(
            chunk_summaries,
            ChunkPartitioner(RUN_KEYS, partitioner.order),
            partial(_compute_initial_states, band_mw),
        )
        rows = rows.unionByName(
            initial_states.withColumn(IS_OWNED_COLUMN, F.lit(False))
        )
    reversals = map_chunks(
        rows,
        partitioner,
        partial(_find_chunk_reversals, band_mw),
        "_is_peak boolean, confirmed_at timestamp_ntz",
    )
    if partitioner.any_cut:
        reversals = materialize(reversals, "reversals")
    return with_running_aggregates(
        reversals, partitioner, reversal_no=RunningAggregate.count()
    ).select(
        *RUN_KEYS,
        "reversal_no",
        F.when(F.col("_is_peak"), "peak").otherwise("trough").alias("point_kind"),
        "reading_id",
        "local_time",
        "mwsel",
        "confirmed_at",
    )


class _DeadbandResult(NamedTuple):
    """Row indices of each (extremum, confirming reading) pair and of the final filter state."""

    confirmed: list[tuple[int, int]]
    memory: list[int]


def _apply_deadband_filter(
    loads: Sequence[float], row_indices: Sequence[int], band: float
) -> _DeadbandResult:
    """Apply the deadband filter to the loads at `row_indices`."""
    min_row = max_row = row_indices[0]
    direction, confirmed = 0, []
    for row in row_indices:
        load = loads[row]
        if direction <= 0 and load - loads[min_row] > band:
            confirmed.append((min_row, row))
            direction, max_row = 1, row
        elif direction >= 0 and loads[max_row] - load > band:
            confirmed.append((max_row, row))
            direction, min_row = -1, row
        elif direction >= 0 and load > loads[max_row]:
            max_row = row
        elif direction <= 0 and load < loads[min_row]:
            min_row = row
    return _DeadbandResult(confirmed, sorted({min_row, max_row}))


def _summarize_chunks(band: float, table: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Reduce each chunk to the one or two readings that make up its final filter state.

    Only local extrema can be part of that state, so other readings are skipped.
    """
    loads = table["mwsel"].to_numpy()
    summary_rows = []
    for start, end in iter_chunk_bounds(bounds):
        change_rows = (
            start + 1 + np.flatnonzero(loads[start + 1 : end] != loads[start : end - 1])
        )
        is_rising = loads[change_rows] > loads[change_rows - 1]
        extremum_rows = np.append(
            start, change_rows[np.diff(is_rising, append=~is_rising[-1:])]
        )
        result = _apply_deadband_filter(
            loads[extremum_rows].tolist(), range(len(extremum_rows)), band
        )
        summary_rows.append(extremum_rows[result.memory])
    return take_with_columns(table, np.concatenate(summary_rows))


def _compute_initial_states(
    band: float, memories: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Compute the initial filter state of every chunk except the first of each run.

    `memories` contains the chunk summaries from `_summarize_chunks`.
    """
    loads = memories["mwsel"].to_pylist()
    chunk_ids = memories[CHUNK_COLUMN].to_pylist()
    state_rows, target_chunk_ids = [], []
    for start, end in iter_chunk_bounds(bounds):
        state = [start]
        for row in range(start + 1, end):
            if chunk_ids[row] != chunk_ids[row - 1]:
                state_rows += state
                target_chunk_ids += [chunk_ids[row]] * len(state)
            state = _apply_deadband_filter(loads, [*state, row], band).memory
    return take_with_columns(memories, state_rows, **{CHUNK_COLUMN: target_chunk_ids})


def _find_chunk_reversals(band: float, table: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Return the extremum of each reversal confirmed by a reading that the chunk owns."""
    loads = table["mwsel"].to_numpy().tolist()
    results = [
        _apply_deadband_filter(loads, range(*chunk), band)
        for chunk in iter_chunk_bounds(bounds)
    ]
    pairs = [pair for result in results for pair in result.confirmed]
    extremum_rows, confirming_rows = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    confirming_readings = take_with_columns(table, confirming_rows)
    reversals = take_with_columns(
        table,
        extremum_rows,
        _is_peak=pc.greater(
            table["mwsel"].take(extremum_rows), confirming_readings["mwsel"]
        ),
        confirmed_at=confirming_readings["local_time"],
    )
    # Drop reversals confirmed by replayed readings, since an earlier chunk already emitted them.
    return reversals.filter(confirming_readings[IS_OWNED_COLUMN])
