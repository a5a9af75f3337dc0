"""Load cycle detection.

Each reading is compared with a short rolling window and classified as rising, steady or falling.
The last row of a rising segment marks a peak, and the last row of a falling segment marks a trough.
A marker holds the window's max or min, not the row's own value. A cycle runs from one peak to the
row before the next.

A cycle is graded on its last row, and only if that row is a trough. As a result, a fall counts only
when the following rise lasts exactly one row, and the last cycle of a series never counts. Enable
`carry_trough` to also grade slower recoveries.

`detect_cycles` annotates every reading. `graded_falls` returns only the graded readings, which is
cheaper and sufficient for most reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadswing.functions import grading, moments
from loadswing.functions.grading import FALLING, RISING, STEADY
from loadswing.functions.values import all_not_null, finite_or_null, quoted
from loadswing.operators.chunks import (
    CHUNK_COLUMN,
    IS_OWNED_COLUMN,
    ChunkPartitioner,
    drop_overlap_rows,
    position,
)
from loadswing.operators.joins import lookup
from loadswing.operators.running import (
    RunningAggregate,
    cumulative_window,
    with_running_aggregates,
)
from loadswing.operators.tasks import deal
from loadswing.settings import RAW_READINGS, STANDARD_RULES, CycleRules, Series

# Columns added by `detect_cycles`. "rolling5" covers the current row and the five preceding rows.
DERIVED_SCHEMA = (
    "running_avg double, running_std double, "
    "rolling5_avg double, rolling5_std double, rolling5_min double, rolling5_max double, "
    "zscore double, zscore5 double, zscore_norm bigint, next_state bigint, "
    "max_mwsel double, min_mwsel double, cycle_group bigint, max_group double, "
    "partial_drop double, cycle_type double"
)
DERIVED_COLUMNS = tuple(column.split()[0] for column in DERIVED_SCHEMA.split(","))
# Optional output column, required to resume a series from an event.
MOMENTS_COLUMN = "_moments"
MOMENTS_SCHEMA = f"{MOMENTS_COLUMN} struct<n bigint, mean double, squares double, low double, high double>"
FALL_COLUMNS = ("max_group", "min_mwsel", "partial_drop", "cycle_type")

# These depend on all preceding rows of a series, so series split across chunks need a second pass.
_HISTORY_COLUMNS = {
    MOMENTS_COLUMN,
    "running_avg",
    "running_std",
    "zscore",
    "cycle_group",
    "max_group",
    "partial_drop",
    "cycle_type",
}

# A row ends a cycle if the next row is a peak, which in turn depends on the row after that.
LOOK_AHEAD = 2
# Approximate fraction of rows that are peaks or falls in a noisy signal. Only used to size tasks.
TURN_FRACTION = 0.25


def detect_cycles(
    readings: DataFrame,
    series: Series = RAW_READINGS,
    rules: CycleRules = STANDARD_RULES,
    derived: Sequence[str] = DERIVED_COLUMNS,
    past: DataFrame | None = None,
) -> DataFrame:
    """Return every reading with its input columns followed by the `derived` columns.

    `derived` may include any of `DERIVED_COLUMNS`, `cycle_end` and `MOMENTS_COLUMN`. Non-finite
    values become null but still occupy a row in the window frames. A reading with a null key belongs
    to no series: it is classified as steady, and its other derived columns are null.

    To resume incrementally, pass `past` with the keys of each series and the `detector_state` of its
    last finalized event. `readings` must include that event and enough preceding rows to fill the
    window frames. Those rows are excluded from the result.
    """
    partitioner, marked_df = mark_turns(readings, series, rules)
    events = drop_overlap_rows(marked_df)
    if past is not None:
        is_finalized = position(series.order) <= F.col("_past.position")
        events = lookup(events, past, series.keys).filter(
            ~is_finalized.eqNullSafe(True)
        )
    if _HISTORY_COLUMNS.intersection(derived):
        events = _with_history(events, partitioner, series, rules)
    null_key_df = (
        readings.filter(~all_not_null(*series.keys))
        .drop(*derived)
        .withColumn(series.value, _finite_value(series))
        .withColumn("zscore_norm", F.lit(STEADY).cast("long"))
    )
    passthrough_cols = [
        quoted(name) for name in readings.columns if name not in derived
    ]
    return events.unionByName(null_key_df, allowMissingColumns=True).select(
        *passthrough_cols, *derived
    )


def detector_state(series: Series = RAW_READINGS) -> Column:
    """Return the state struct that `detect_cycles` needs to resume a series after this event."""
    event_position = position(series.order).alias("position")
    return F.struct(event_position, MOMENTS_COLUMN, "cycle_group", "max_group").alias(
        "_past"
    )


def graded_falls(
    readings: DataFrame,
    series: Series = RAW_READINGS,
    rules: CycleRules = STANDARD_RULES,
) -> DataFrame:
    """Return the readings that `detect_cycles` grades, with the series columns and `FALL_COLUMNS`."""
    partitioner, marked_df = mark_turns(readings, series, rules)
    falls = grade_turns(
        with_chunk_row_counts(marked_df, partitioner),
        partitioner,
        series.value,
        rules.min_peak,
    )
    return falls.filter(F.col("cycle_type").isNotNull()).select(
        *series.columns, *FALL_COLUMNS
    )


def partition_series(
    readings: DataFrame,
    series: Series,
    behind: int,
    ahead: int = LOOK_AHEAD,
    weight: float = 1,
) -> tuple[ChunkPartitioner, DataFrame]:
    """Partition readings with non-null keys into chunks, replacing non-finite values with null.

    Each reading counts as `weight` rows when sizing tasks.
    """
    keyed_df = readings.filter(all_not_null(*series.keys))
    keyed_df = keyed_df.withColumn(series.value, _finite_value(series))
    partitioner = ChunkPartitioner.of(
        keyed_df, series.keys, series.order, behind=behind, ahead=ahead
    )
    partitioner = replace(partitioner, total_rows=partitioner.total_rows * weight)
    return partitioner, partitioner.deal(partitioner.spread(keyed_df))


def mark_turns(
    readings: DataFrame, series: Series, rules: CycleRules
) -> tuple[ChunkPartitioner, DataFrame]:
    """Partition readings into chunks and add the features that depend only on nearby rows.

    Overlap rows are retained. The last overlap row before a chunk has the correct trend, so a trend
    change can be detected on the chunk's first row.
    """
    partitioner, chunked_df = partition_series(
        readings, series, behind=rules.frame_rows
    )
    return partitioner, with_turn_features(
        chunked_df, partitioner.window(), series.value, rules
    )


def with_turn_features(
    df: DataFrame, window: WindowSpec, value_col: str, rules: CycleRules
) -> DataFrame:
    """Add rolling statistics, trend and turning point markers to an already chunked DataFrame."""
    stats_df = df.withColumns(frame_statistics(value_col, window, rules.frame_rows))
    return with_markers(with_trend(stats_df, value_col, rules), window)


def frame_statistics(
    value_col: str, window: WindowSpec, frame_rows: int
) -> dict[str, Column]:
    """Return rolling statistics over the trailing `frame_rows` rows. Nulls count toward the frame size."""
    frame = window.rowsBetween(1 - frame_rows, Window.currentRow)
    return {
        "rolling5_avg": F.avg(value_col).over(frame),
        "rolling5_std": F.stddev_samp(value_col).over(frame),
        "rolling5_min": F.min(value_col).over(frame),
        "rolling5_max": F.max(value_col).over(frame),
    }


def with_trend(df: DataFrame, value_col: str, rules: CycleRules) -> DataFrame:
    """Add `zscore5` and the trend column `zscore_norm`. Requires the `frame_statistics` columns."""
    zscore = grading.zscore(
        F.col(value_col), F.col("rolling5_avg"), F.col("rolling5_std")
    )
    scored_df = df.withColumn("zscore5", zscore)
    return scored_df.withColumn(
        "zscore_norm", grading.classify_trend(F.col("zscore5"), rules)
    )


def with_markers(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `next_state` and the `markers` columns to the output of `with_trend`."""
    lookahead_df = df.withColumns(
        {
            "next_state": F.lead("zscore_norm").over(window),
            "_state_after": F.lead("zscore_norm", 2).over(window),
        }
    )
    states = [F.col(name) for name in ("zscore_norm", "next_state", "_state_after")]
    marked_df = lookahead_df.withColumns(
        markers(states, F.col("rolling5_min"), F.col("rolling5_max"))
    )
    return marked_df.drop("_state_after")


def markers(
    states: Sequence[Column], rolling_min: Column, rolling_max: Column
) -> dict[str, Column]:
    """Derive the peak, trough and cycle end columns from the trends of a row and the next two rows."""
    state, next_state, state_after_next = states
    return {
        "max_mwsel": F.when(
            grading.is_trend_end(RISING, state, next_state), rolling_max
        ),
        "min_mwsel": F.when(
            grading.is_trend_end(FALLING, state, next_state), rolling_min
        ),
        "cycle_end": grading.is_trend_end(RISING, next_state, state_after_next),
    }


def with_grades(df: DataFrame, value_col: str, min_peak: Column | float) -> DataFrame:
    """Add `partial_drop` and `cycle_type`. Requires the markers and the cycle peak, `max_group`."""
    relative_drop = grading.relative_drop(
        F.col("max_group"), F.col("min_mwsel"), min_peak
    )
    drops_df = df.withColumn("partial_drop", F.when(F.col("cycle_end"), relative_drop))
    return drops_df.withColumn(
        "cycle_type", grading.grade_drop(F.col("partial_drop"), F.col(value_col))
    )


def with_chunk_row_counts(
    df: DataFrame, partitioner: ChunkPartitioner, **conditions: Column
) -> DataFrame:
    """Drop overlap rows and store each chunk's row count in `readings` on its last row.

    Each entry in `conditions` adds a similar count of matching rows. Downstream filters keep the
    last row of each chunk, so no counts or series are lost.
    """
    is_last = ~F.lead(IS_OWNED_COLUMN, 1, False).over(partitioner.window())
    count_cols = {
        name: F.when(
            is_last,
            F.count_if(F.col(IS_OWNED_COLUMN) & condition).over(
                cumulative_window(partitioner.window())
            ),
        )
        for name, condition in {"readings": F.lit(True), **conditions}.items()
    }
    return drop_overlap_rows(df.withColumns(count_cols))


def grade_turns(
    df: DataFrame,
    partitioner: ChunkPartitioner,
    value_col: str,
    min_peak: Column | float,
    *,
    variant: Sequence[str] = (),
    carry_trough: bool = False,
) -> DataFrame:
    """Grade the output of `with_chunk_row_counts`, keeping only falls and each chunk's last row.

    `variant` lists extra key columns that distinguish multiple sets of markers for the same series.
    With `carry_trough`, the latest turning point is forward-filled like the peak and, if it is a
    trough, is used to grade the cycle's last row.
    """
    partitioner = replace(partitioner, keys=(*partitioner.keys, *variant))
    is_peak, is_trough, is_last = map(
        F.isnotnull, ("max_mwsel", "min_mwsel", "readings")
    )
    fill_cols = {"max_group": F.col("max_mwsel")}
    if carry_trough:
        fill_cols["_turn"] = F.when(
            is_peak | is_trough, F.struct("min_mwsel", value_col)
        )
        is_fill_source = is_peak | is_trough
        is_fall = F.col("cycle_end")
    else:
        is_fill_source = is_peak
        is_fall = F.col("cycle_end") & is_trough

    turning_points = df.filter(is_fill_source | is_fall | is_last)
    turning_points = turning_points.withColumns(
        {
            name: F.last(col, True).over(cumulative_window(partitioner.window()))
            for name, col in fill_cols.items()
        }
    )
    falls = turning_points.filter(is_fall | is_last)
    if partitioner.any_cut:
        # A peak follows every fall, so at most one fall per chunk has its peak in an earlier chunk.
        # Only those falls and each chunk's last row share a window partition across chunks; all
        # other rows stay partitioned by chunk.
        subpartition = F.when(
            F.col("max_group").isNotNull() & ~is_last, F.col(CHUNK_COLUMN)
        )
        partition_keys = (*partitioner.keys, "_apart")
        falls = deal(
            falls.withColumn("_apart", subpartition),
            partition_keys,
            partitioner.total_rows * TURN_FRACTION,
        )
        cross_chunk_window = cumulative_window(
            Window.partitionBy(*partition_keys).orderBy(CHUNK_COLUMN, is_last)
        )
        falls = falls.withColumns(
            {name: F.last(name, True).over(cross_chunk_window) for name in fill_cols}
        )
        falls = falls.drop("_apart")
    if carry_trough:
        falls = falls.withColumns(
            {name: F.col("_turn")[name] for name in ("min_mwsel", value_col)}
        )
    return with_grades(falls, value_col, min_peak)


def _finite_value(series: Series) -> Column:
    return finite_or_null(F.col(series.value).cast("double"))


def _with_history(
    df: DataFrame, partitioner: ChunkPartitioner, series: Series, rules: CycleRules
) -> DataFrame:
    """Add `_HISTORY_COLUMNS` to a DataFrame that has the marker columns."""
    aggregates = {
        MOMENTS_COLUMN: RunningAggregate.moments(series.value),
        "cycle_group": RunningAggregate.count(F.col("max_mwsel").isNotNull()),
        "max_group": RunningAggregate.latest("max_mwsel"),
    }
    df = with_running_aggregates(df, partitioner, **aggregates)
    if "_past" in df.columns:
        prior_state = F.col("_past")
        df = df.withColumns(
            {
                name: aggregate.merge(prior_state[name], F.col(name))
                for name, aggregate in aggregates.items()
            }
        )
    stddev = moments.deviation(F.col(MOMENTS_COLUMN))
    df = df.withColumns(
        {
            "running_avg": F.col(MOMENTS_COLUMN)["mean"],
            "running_std": stddev,
            "zscore": grading.zscore(
                F.col(series.value), F.col("rolling5_avg"), stddev
            ),
        }
    )
    return with_grades(df, series.value, rules.min_peak)
