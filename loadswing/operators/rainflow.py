"""Four-point rainflow counting (Amzallag et al., 1994) and fatigue damage using Miner's rule.

The result does not depend on the order in which cycles are closed, so each chunk of a long run
extracts its closed cycles independently. Its residue, usually a few dozen readings, is counted the
same way in the next pass.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.values import is_positive
from loadswing.operators.chunks import CHUNK_COLUMN, ChunkPartitioner, drop_overlap_rows
from loadswing.operators.duty import load_band, filter_units_with_valid
from loadswing.operators.intervals import intervals, partition_clean_readings
from loadswing.operators.joins import lookup, union_all
from loadswing.operators.kernels import iter_chunk_bounds, map_chunks, take_with_columns
from loadswing.settings import CLEAN_READINGS, RUN_KEYS
from loadswing.sources.files import materialize

# Exponent of the material's fatigue (S-N) curve; 3 is standard for welded steel.
FATIGUE_EXPONENT = 3

# Nested cycles close only one chunk at a time, so the chunk size grows each pass, up to this factor.
_MAX_CHUNK_SCALE = 16


def extract_rainflow_cycles(clean_readings: DataFrame) -> DataFrame:
    """Return one row per cycle of each run, with `low_mw`, `high_mw` and a `closed` flag.

    `closed` is false for half cycles. `local_time` is the timestamp of the cycle's later extremum.
    """
    points = clean_readings.select(*CLEAN_READINGS.columns)
    cycle_dfs = []
    for iteration in count():
        # Stagger the chunk boundaries on alternate passes so that no cycle stays split across one.
        scale = min(4**iteration, _MAX_CHUNK_SCALE)
        partitioner = ChunkPartitioner.of(
            points, RUN_KEYS, ["local_time"], scale=scale, staggered=iteration % 2 == 1
        )
        pass_result = map_chunks(
            partitioner.spread(points),
            partitioner,
            _close_cycles,
            "previous_mw double, closed boolean",
        )
        if not partitioner.any_cut:
            cycle_dfs.append(pass_result)
            break
        pass_result = materialize(pass_result, "rainflow")
        cycle_dfs.append(pass_result.filter(F.isnotnull("closed")))
        points = pass_result.filter(F.isnull("closed")).select(*CLEAN_READINGS.columns)
        # Diverging or converging swings leave an irreducible residue that is too large for one task.
        if iteration > 0 and not _is_reducible(points):
            half_cycles = intervals(points).filter(F.isnotnull("previous_mw"))
            cycle_dfs.append(half_cycles.withColumn("closed", F.lit(False)))
            break
    return union_all(cycle_dfs).select(
        *RUN_KEYS,
        "local_time",
        F.least("mwsel", "previous_mw").alias("low_mw"),
        F.greatest("mwsel", "previous_mw").alias("high_mw"),
        "closed",
    )


def build_range_histogram(cycles: DataFrame, bin_mw: float = 10.0) -> DataFrame:
    """Count the cycles from `extract_rainflow_cycles` per run and load range bin."""
    load_range = F.col("high_mw") - F.col("low_mw")
    return cycles.groupBy(
        *RUN_KEYS, F.floor(load_range / bin_mw).alias("range_bin")
    ).agg(
        F.count_if("closed").alias("closed_cycles"),
        F.count_if(~F.col("closed")).alias("half_cycles"),
        F.max(load_range).alias("largest_range_mw"),
    )


def build_from_to_matrix(cycles: DataFrame, units: DataFrame) -> DataFrame:
    """Sum weighted cycles by unit model and by low and high load band, relative to rated capacity."""
    rated_units = units.filter(is_positive("rated_mw")).select(
        "unit", "unit_model", "rated_mw"
    )
    bands = load_band("low_mw").alias("low_band"), load_band("high_mw").alias(
        "high_band"
    )
    return (
        lookup(cycles, rated_units, ["unit"], "inner")
        .groupBy("unit_model", *bands)
        .agg(F.sum(_cycle_weight()).alias("weighted_cycles"))
    )


def compute_fatigue_damage(cycles: DataFrame, units: DataFrame) -> DataFrame:
    """Compute fatigue damage per rated unit, normalized to one closed cycle over its rated capacity."""
    stress = F.pow(F.col("high_mw") - F.col("low_mw"), FATIGUE_EXPONENT)
    totals = cycles.groupBy("unit").agg(
        F.sum(_cycle_weight()).alias("weighted_cycles"),
        F.sum(_cycle_weight() * stress).alias("_stress"),
    )
    mean_stress = F.col("_stress") / F.col("weighted_cycles")
    damage = filter_units_with_valid(units, "rated_mw").join(totals, "unit", "left")
    return damage.select(
        "unit",
        "weighted_cycles",
        F.try_divide("_stress", F.pow("rated_mw", FATIGUE_EXPONENT)).alias("damage"),
        F.pow(mean_stress, 1 / FATIGUE_EXPONENT).alias("equivalent_range_mw"),
    ).fillna(0.0, ["weighted_cycles", "damage"])


def _cycle_weight() -> Column:
    return F.when(F.col("closed"), 1.0).otherwise(0.5)


def _close_cycles(table: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Return closed cycles, plus half cycles for unsplit runs or the residue (null `closed`) for chunks."""
    loads = table["mwsel"].to_numpy()
    values = loads.tolist()
    is_unsplit = table[CHUNK_COLUMN].is_null().to_numpy()
    closed_cycles, half_cycles, residue = [], [], []
    for start, end in iter_chunk_bounds(bounds):
        stack = []
        for row in (start + _find_extrema(loads[start:end])).tolist():
            while len(stack) >= 3:
                a = values[stack[-3]]
                b = values[stack[-2]]
                c = values[stack[-1]]
                d = values[row]
                is_enclosed = a <= c < b <= d or a >= c > b >= d
                if not is_enclosed:
                    break
                closed_cycles.append((stack.pop(), stack.pop()))
            stack.append(row)
        if is_unsplit[start]:
            half_cycles += zip(stack[1:], stack)
        else:
            residue += zip(stack, stack)
    later_rows, earlier_rows = (
        np.array(closed_cycles + half_cycles + residue, dtype=np.int64).reshape(-1, 2).T
    )
    closed_flags = (
        [True] * len(closed_cycles) + [False] * len(half_cycles) + [None] * len(residue)
    )
    return take_with_columns(
        table, later_rows, previous_mw=loads[earlier_rows], closed=closed_flags
    )


def _find_extrema(loads: np.ndarray) -> np.ndarray:
    """Return the indices of both endpoints and all local extrema, ignoring consecutive duplicates."""
    change_indices = np.flatnonzero(np.concatenate([[True], loads[1:] != loads[:-1]]))
    is_rising = loads[change_indices[1:]] > loads[change_indices[:-1]]
    is_extremum = np.ones(len(change_indices), dtype=bool)
    is_extremum[1:-1] = is_rising[1:] != is_rising[:-1]
    return change_indices[is_extremum]


def _is_reducible(points: DataFrame) -> bool:
    """Return whether any run still has a non-extremum point or a cycle that can be closed."""
    partitioner, rows = partition_clean_readings(points, behind=3)
    names = ("_d", "_c", "_b", "_a")
    lag_columns = {
        name: F.lag("mwsel", offset).over(partitioner.window())
        for offset, name in enumerate(names)
    }
    d, c, b, a = map(F.col, names)
    is_non_extremum = (c == d) | ((b < c) & (c < d)) | ((b > c) & (c > d))
    is_enclosed = (F.least(b, c) >= F.least(a, d)) & (
        F.greatest(b, c) <= F.greatest(a, d)
    )
    reducible_rows = drop_overlap_rows(rows.withColumns(lag_columns)).filter(
        is_non_extremum | (a.isNotNull() & is_enclosed)
    )
    return not reducible_rows.isEmpty()
