"""Piecewise linear compression of each run's readings."""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.operators.chunks import CHUNK_COLUMN, ChunkPartitioner
from loadswing.operators.intervals import partition_clean_readings
from loadswing.operators.kernels import iter_chunk_bounds, map_chunks, take_with_columns
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import materialize

# Prevents rounding error from retaining a reading that deviates by exactly the tolerance.
_EPSILON_MW = 2e-10


def compress(clean_readings: DataFrame, tolerance_mw: float = 2.0) -> DataFrame:
    """Keep the readings needed to linearly interpolate all others to within `tolerance_mw`.

    Every chunk keeps its own first and last reading. A second pass removes those where the segments
    next to a chunk boundary have enough tolerance left, so a long flat run keeps only its
    endpoints.
    """
    columns = ("reading_id", *RUN_KEYS, "local_time", "mwsel")
    partitioner, chunked = partition_clean_readings(clean_readings.select(*columns))
    chunked = chunked.withColumn("_slack", F.lit(tolerance_mw + _EPSILON_MW))
    compressed = map_chunks(chunked, partitioner, _compress_chunks, "_from_edge bigint")
    if not partitioner.any_cut:
        return compressed.select(*columns)

    compressed = materialize(compressed, "line-ends")
    # Four rows per chunk, so `MAX_CHUNKS` limits the task size. The inner two are kept as anchors.
    is_near_boundary = F.isnotnull(CHUNK_COLUMN) & (F.col("_from_edge") <= 1)
    slack = F.when(F.col("_from_edge") == 0, F.col("_slack")).otherwise(-inf)
    boundary_rows = compressed.filter(is_near_boundary).withColumn("_slack", slack)
    recompressed = map_chunks(
        boundary_rows, ChunkPartitioner(RUN_KEYS, partitioner.order), _compress_chunks
    )
    return (
        compressed.filter(~is_near_boundary).unionByName(recompressed).select(*columns)
    )


def _compress_chunks(table: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Return segment endpoints, each with the tolerance left by its two segments as `_slack`."""
    times = table["local_time"].cast(pa.int64()).to_numpy()
    loads = table["mwsel"].to_numpy()
    slack = table["_slack"].to_numpy()
    retained_indices = []
    edge_distances = []
    remaining_slack = []
    for start, end in iter_chunk_bounds(bounds):
        elapsed = times[start:end] - times[start]
        chunk_loads = loads[start:end]
        tolerances = slack[start:end]
        endpoints = np.fromiter(
            _find_segment_endpoints(
                elapsed.tolist(), chunk_loads.tolist(), tolerances.tolist()
            ),
            np.int64,
        )
        point_slack = tolerances - np.abs(
            chunk_loads - np.interp(elapsed, elapsed[endpoints], chunk_loads[endpoints])
        )
        segment_slack = np.minimum.reduceat(point_slack, endpoints)
        positions = np.arange(len(endpoints))
        retained_indices.append(start + endpoints)
        edge_distances.append(np.minimum(positions, positions[::-1]))
        remaining_slack.append(
            np.minimum(segment_slack, segment_slack[np.maximum(positions - 1, 0)])
        )
    row_indices, edge_distances, remaining_slack = map(
        np.concatenate, (retained_indices, edge_distances, remaining_slack)
    )
    return take_with_columns(
        table, row_indices, _from_edge=edge_distances, _slack=remaining_slack
    )


def _find_segment_endpoints(
    times: list[int], loads: list[float], tolerances: list[float]
) -> Iterator[int]:
    """Yield endpoint indices, extending each segment while skipped readings stay in tolerance."""
    yield 0
    anchor, min_slope, max_slope = 0, -inf, inf
    for i in range(1, len(times)):
        load_delta = loads[i] - loads[anchor]
        time_delta = times[i] - times[anchor]
        if not min_slope <= load_delta / time_delta <= max_slope:
            anchor, min_slope, max_slope = i - 1, -inf, inf
            load_delta = loads[i] - loads[anchor]
            time_delta = times[i] - times[anchor]
            yield anchor
        min_slope = max(min_slope, (load_delta - tolerances[i]) / time_delta)
        max_slope = min(max_slope, (load_delta + tolerances[i]) / time_delta)
    if len(times) > 1:
        yield len(times) - 1
