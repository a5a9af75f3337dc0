"""Compute running aggregates over series that `ChunkPartitioner` has split into chunks.

This is a parallel prefix scan. Each chunk first aggregates its own rows. The chunk totals, one row
per chunk, are then accumulated in order and carried into the following chunks. Unsplit series skip
the second step, and their rows are never reshuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadswing.functions import moments
from loadswing.functions.values import as_column
from loadswing.operators.chunks import CHUNK_COLUMN, ChunkPartitioner


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate defined by three functions.

    `over_rows` aggregates rows over a window frame, `over_chunks` merges those partial results over
    a window frame, and `combine` merges an earlier result with a later one, both non-null. For
    order-independent aggregates, `over_group` computes a chunk's total without sorting the chunk.
    """

    over_rows: Callable[[WindowSpec], Column]
    over_chunks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    over_group: Column | None = None
    exclusive: bool = False
    reverse: bool = False
    entire: bool = False

    def merge(self, earlier: Column, later: Column) -> Column:
        """Apply `combine` to two partial results. If either is null, return the other."""
        both_non_null = earlier.isNotNull() & later.isNotNull()
        return F.when(both_non_null, self.combine(earlier, later)).otherwise(
            F.coalesce(later, earlier)
        )

    def before(self) -> RunningAggregate:
        """Return a copy that excludes the current row, so the first row's result is null."""
        return replace(self, exclusive=True)

    def backward(self) -> RunningAggregate:
        """Return a copy that accumulates in reverse, from the end of the series."""
        return replace(self, reverse=True)

    def overall(self) -> RunningAggregate:
        """Return a copy that assigns every row the aggregate of its entire series."""
        return replace(self, entire=True, combine=lambda series_total, _: series_total)

    def frame(self, window: WindowSpec) -> WindowSpec:
        """Apply this aggregate's frame bounds to an ordered window."""
        end = Window.unboundedFollowing if self.entire else Window.currentRow
        return window.rowsBetween(Window.unboundedPreceding, end)

    @classmethod
    def _of(
        cls,
        value: Column | str,
        agg_func: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> RunningAggregate:
        """Build an aggregate from a function that also merges its partial results, such as sum or max."""

        def aggregate_over(values: Column, frame: WindowSpec) -> Column:
            return agg_func(values).over(frame)

        values = as_column(value)
        return cls(
            lambda frame: aggregate_over(values, frame),
            aggregate_over,
            combine,
            agg_func(values),
        )

    @classmethod
    def sum(cls, value: Column | str) -> RunningAggregate:
        return cls._of(value, F.sum, lambda earlier, later: earlier + later)

    @classmethod
    def count(cls, condition: Column | None = None) -> RunningAggregate:
        """Build a running count of all rows, or only of those matching `condition`."""
        return cls.sum(
            F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
        )

    @classmethod
    def sum_since(cls, value: Column, reset_condition: Column) -> RunningAggregate:
        """Build a running sum from the latest row matching `reset_condition`, inclusive.

        The result is a struct with the sum in its `total` field.
        """

        def build_state(total: Column, restarted: Column) -> Column:
            return F.struct(total.alias("total"), restarted.alias("restarted"))

        def aggregate_over(
            amount: Column, restarted: Column, frame: WindowSpec
        ) -> Column:
            total = F.sum(amount).over(frame)
            total_before_reset = F.last(F.when(restarted, total - amount), True).over(
                frame
            )
            return build_state(
                total - F.coalesce(total_before_reset, F.lit(0)),
                F.max(restarted).over(frame),
            )

        return cls(
            lambda frame: aggregate_over(value, reset_condition, frame),
            lambda state, frame: aggregate_over(
                state["total"], state["restarted"], frame
            ),
            lambda earlier, later: F.when(later["restarted"], later).otherwise(
                build_state(earlier["total"] + later["total"], earlier["restarted"])
            ),
        )

    @classmethod
    def min(cls, value: Column | str) -> RunningAggregate:
        return cls._of(value, F.min, F.least)

    @classmethod
    def max(cls, value: Column | str) -> RunningAggregate:
        return cls._of(value, F.max, F.greatest)

    @classmethod
    def latest(cls, value: Column | str) -> RunningAggregate:
        """Build an aggregate that forward-fills the last non-null value."""
        last_non_null = cls._of(
            value, lambda values: F.last(values, True), lambda _, later: later
        )
        return replace(last_non_null, over_group=None)

    @classmethod
    def moments(cls, value: Column | str) -> RunningAggregate:
        """Build a running moments aggregate, using the struct described in `loadswing.functions.moments`."""
        compute_moments = partial(moments.of_values, as_column(value))
        return cls(compute_moments, moments.of_parts, moments.merge, compute_moments())


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Limit an ordered window to the rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_aggregates(
    rows: DataFrame, partitioner: ChunkPartitioner, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each running aggregate.

    `rows` must already be partitioned by `partitioner` and must not contain overlap rows.
    """
    result = _aggregate_within_chunks(rows, partitioner, aggregates).withColumns(
        {
            name: F.lag(name).over(partitioner.window(aggregate.reverse))
            for name, aggregate in aggregates.items()
            if aggregate.exclusive
        }
    )
    if not partitioner.any_cut:
        return result
    for reverse in (False, True):
        same_direction_aggs = {
            name: agg for name, agg in aggregates.items() if agg.reverse == reverse
        }
        if same_direction_aggs:
            # Safe to broadcast: one row per chunk, and `ChunkPartitioner.of` limits their count and byte size.
            carry_values = F.broadcast(
                _compute_carry_values(rows, partitioner, same_direction_aggs, reverse)
            )
            result = result.join(carry_values, list(partitioner.partition), "left")
    return result.withColumns(
        {
            name: agg.merge(F.col(_carry_column_name(name)), F.col(name))
            for name, agg in aggregates.items()
        }
    ).drop(*map(_carry_column_name, aggregates))


def _aggregate_within_chunks(
    rows: DataFrame,
    partitioner: ChunkPartitioner,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {
            name: aggregate.over_rows(
                aggregate.frame(partitioner.window(aggregate.reverse))
            )
            for name, aggregate in aggregates.items()
        }
    )


def _compute_chunk_totals(
    rows: DataFrame,
    partitioner: ChunkPartitioner,
    aggregates: Mapping[str, RunningAggregate],
    reverse: bool,
) -> DataFrame:
    """Compute the aggregate totals for each chunk of the split series."""
    split_rows = partitioner.cut_rows(rows)
    if all(aggregate.over_group is not None for aggregate in aggregates.values()):
        totals = [
            aggregate.over_group.alias(name) for name, aggregate in aggregates.items()
        ]
        return split_rows.groupBy(*partitioner.partition).agg(*totals)
    is_last = F.lead(CHUNK_COLUMN).over(partitioner.window(reverse)).isNull()
    return (
        _aggregate_within_chunks(split_rows, partitioner, aggregates)
        .withColumn("_is_last", is_last)
        .filter("_is_last")
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _compute_carry_values(
    rows: DataFrame,
    partitioner: ChunkPartitioner,
    aggregates: Mapping[str, RunningAggregate],
    reverse: bool,
) -> DataFrame:
    """For each chunk of a split series, aggregate the preceding chunks, or all chunks if `entire` is set."""
    series_window = Window.partitionBy(*partitioner.keys).orderBy(
        F.desc(CHUNK_COLUMN) if reverse else CHUNK_COLUMN
    )
    cumulative_totals = _compute_chunk_totals(
        rows, partitioner, aggregates, reverse
    ).withColumns(
        {
            name: aggregate.over_chunks(F.col(name), aggregate.frame(series_window))
            for name, aggregate in aggregates.items()
        }
    )
    carry_columns = [
        (F.col(name) if aggregate.entire else F.lag(name).over(series_window)).alias(
            _carry_column_name(name)
        )
        for name, aggregate in aggregates.items()
    ]
    return cumulative_totals.select(*partitioner.partition, *carry_columns)
