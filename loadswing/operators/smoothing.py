"""Exponentially weighted moving average (EWMA) of the load, exact for runs of any length."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.operators.chunks import CHUNK_COLUMN, ChunkPartitioner
from loadswing.operators.intervals import partition_clean_readings
from loadswing.operators.kernels import iter_chunk_bounds, map_chunks, take_with_columns
from loadswing.settings import RUN_KEYS


def smooth_loads(clean_readings: DataFrame, span_rows: int = 6) -> DataFrame:
    """Compute `smoothed_mw` for each reading as an EWMA with alpha = 2 / (`span_rows` + 1).

    Each chunk is smoothed independently, as if it started a run. Because the recurrence is linear,
    the only correction needed is one offset per chunk, which decays by a constant factor per row.
    """
    weight = 2 / (span_rows + 1)
    partitioner, chunked_df = partition_clean_readings(
        clean_readings.select("reading_id", *RUN_KEYS, "local_time", "mwsel")
    )

    def smooth_per_chunk(df: DataFrame) -> DataFrame:
        kernel = partial(_smooth_chunks, weight)
        return map_chunks(df, partitioner, kernel, "smoothed_mw double, _place bigint")

    smoothed_df = smooth_per_chunk(chunked_df)
    if partitioner.any_cut:
        chunk_endpoints = (
            smooth_per_chunk(partitioner.cut_rows(chunked_df))
            .groupBy(*partitioner.partition)
            .agg(
                F.min_by("mwsel", "_place").alias("_first"),
                F.max_by("smoothed_mw", "_place").alias("_last"),
                F.pow(F.lit(1 - weight), F.count("*")).alias("_fade"),
            )
        )
        # One row per chunk; `ChunkPartitioner.of` bounds both their count and their size in bytes.
        offsets = map_chunks(
            chunk_endpoints,
            ChunkPartitioner(RUN_KEYS, (CHUNK_COLUMN,)),
            _compute_chunk_offsets,
            "_lag double",
        )
        decayed_offset = F.coalesce(
            F.col("_lag") * F.pow(F.lit(1 - weight), "_place"), F.lit(0.0)
        )
        smoothed_df = smoothed_df.join(
            F.broadcast(offsets), list(partitioner.partition), "left"
        )
        smoothed_df = smoothed_df.withColumn(
            "smoothed_mw", F.col("smoothed_mw") + decayed_offset
        )
    return smoothed_df.select("reading_id", *RUN_KEYS, "local_time", "smoothed_mw")


def _smooth_chunks(weight: float, table: pa.Table, bounds: np.ndarray) -> pa.Table:
    chunk_starts = np.repeat(bounds[:-1], np.diff(bounds))
    loads_by_chunk = table["mwsel"].to_pandas().groupby(chunk_starts)
    smoothed_loads = loads_by_chunk.ewm(alpha=weight, adjust=False).mean().to_numpy()
    row_indices = np.arange(table.num_rows)
    return take_with_columns(
        table,
        row_indices,
        smoothed_mw=smoothed_loads,
        _place=row_indices - chunk_starts + 1,
    )


def _compute_chunk_offsets(ends: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Compute each chunk's offset: the preceding smoothed load minus the chunk's first load."""
    first_load, last_smoothed, decay = (
        ends[name].to_numpy() for name in ("_first", "_last", "_fade")
    )
    offsets = np.zeros(ends.num_rows)
    for start, end in iter_chunk_bounds(bounds):
        for i in range(start + 1, end):
            offsets[i] = (
                last_smoothed[i - 1] + offsets[i - 1] * decay[i - 1] - first_load[i]
            )
    return take_with_columns(ends, np.arange(ends.num_rows), _lag=offsets)
