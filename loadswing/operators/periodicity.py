"""Detect periodic load swings using the autocorrelation of each unit's load changes.

Runs are partitioned into fixed-length time blocks, each overlapping the start of the next. Both
sides of a lagged pair are then in the same block, so the grid is shuffled only once and pairs are
never materialized as rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.functions.times import MICROS_PER_MINUTE, floor_micros, to_micros
from loadswing.operators.kernels import map_groups
from loadswing.settings import RUN_KEYS

# Below this sum of squares, the load is treated as constant and its correlation is undefined.
_MIN_SUM_SQUARES = 1e-9
_LAGS_PER_BLOCK = 64
_LAG_SUMS_SCHEMA = "unit string, lag_minutes int, pairs bigint, products double, early double, late double"


def load_periodicity(grid: DataFrame, longest_lag: int = 60) -> DataFrame:
    """Compute the number of load change `pairs` and their `correlation` per unit and `lag_minutes`.

    `grid` must contain runs on a one-minute grid, as returned by `resample`. A load change requires
    two consecutive minutes. A pair may span a gap, but not two runs. Values are not mean-centered.
    """
    block = _LAGS_PER_BLOCK * longest_lag
    minute = F.col("_minute")
    block_starts = (
        floor_micros(minute - offset, block) for offset in (0, longest_lag + 1)
    )
    minutes = grid.select(
        *RUN_KEYS,
        "mwsel",
        F.round(to_micros("grid_time") / MICROS_PER_MINUTE).cast("long"),
    )
    blocks = minutes.toDF(*RUN_KEYS, "mwsel", "_minute").withColumn(
        "_block", F.explode(F.array_distinct(F.array(*block_starts)))
    )
    kernel = partial(_sum_lagged_pairs, longest_lag, block)
    lag_sums = map_groups(
        blocks, (*RUN_KEYS, "_block"), kernel, _LAG_SUMS_SCHEMA, ["_minute"]
    )
    early_sum_sq = F.sum("early")
    late_sum_sq = F.sum("late")
    correlation = F.try_divide(F.sum("products"), F.sqrt(early_sum_sq * late_sum_sq))
    return lag_sums.groupBy("unit", "lag_minutes").agg(
        F.sum("pairs").alias("pairs"),
        F.when(
            F.least(early_sum_sq, late_sum_sq) >= _MIN_SUM_SQUARES, correlation
        ).alias("correlation"),
    )


def _sum_lagged_pairs(
    longest_lag: int, block: int, table: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Compute partial sums per block and lag, over pairs whose earlier change starts in the block."""
    minutes = table["_minute"].to_numpy()
    loads = table["mwsel"].to_numpy()
    minute_deltas = np.diff(minutes, append=0)
    minute_deltas[bounds[1:] - 1] = longest_lag + 1
    has_change = minute_deltas == 1
    changes = np.where(has_change, np.diff(loads, append=0), 0)
    is_owned = has_change & (minutes < table["_block"].to_numpy() + block)

    # Index all blocks on one minute axis, capping gaps at `longest_lag + 1` to keep it compact.
    end_offsets = np.cumsum(minute_deltas.clip(max=longest_lag + 1))
    offsets = np.append(0, end_offsets[:-1])
    row_by_offset = np.full(end_offsets[-1], -1)
    row_by_offset[offsets] = np.arange(len(offsets))

    units = table["unit"].take(bounds[:-1])
    lag_tables = []
    for lag in range(1, longest_lag + 1):
        lead_rows = row_by_offset[offsets + lag]
        is_pair = is_owned & (lead_rows >= 0) & has_change[lead_rows]
        early = np.where(is_pair, changes, 0)
        late = np.where(is_pair, changes[lead_rows], 0)
        terms = {
            "pairs": is_pair,
            "products": early * late,
            "early": early**2,
            "late": late**2,
        }
        sums = {
            name: np.add.reduceat(term, bounds[:-1]) for name, term in terms.items()
        }
        lag_table = pa.table(
            {"unit": units, "lag_minutes": np.full(len(units), lag), **sums}
        )
        lag_tables.append(lag_table.filter(sums["pairs"] > 0))
    return pa.concat_tables(lag_tables).combine_chunks()
