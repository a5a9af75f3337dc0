"""Cycle counts per series."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.grading import (
    COUNT_COLUMNS,
    GRADES,
    OBSERVED_COLUMNS,
    START_STOP_CYCLES,
    grade_count_aggs,
    is_cycle,
)
from loadswing.functions.values import all_not_null, finite_or_null
from loadswing.operators import detector
from loadswing.settings import (
    RAW_READINGS,
    RUN_KEYS,
    STANDARD_RULES,
    CycleRules,
    Series,
)


def summarize_events(
    events: DataFrame, *extra_aggs: Column, keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Count graded rows by `keys`, adding one full cycle for the start and stop.

    `extra_aggs` are additional aggregates. Rows with a null key have no series and are excluded.
    """
    counts = (
        events.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(*grade_count_aggs(), *extra_aggs)
    )
    return with_start_stop_cycle(counts)


def with_start_stop_cycle(counts: DataFrame) -> DataFrame:
    """Add one full cycle to each run's counts for its start and stop."""
    return counts.withColumn(
        "qty_full_cycles", F.col("qty_full_cycles") + START_STOP_CYCLES
    )


def equivalent_cycles() -> Column:
    """Return a summary row's equivalent full cycles: the exact grade-weighted sum of its counts."""
    return sum(
        F.col(name) * Decimal(str(grade)) for name, grade in zip(COUNT_COLUMNS, GRADES)
    )


def with_cycle_total(
    runs: DataFrame, load_drops: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, the number of each run's `load_drops` that are full or partial cycles."""
    totals = (
        load_drops.filter(is_cycle())
        .groupBy(*RUN_KEYS)
        .agg(F.count("*").alias(output_col))
    )
    return runs.join(totals, list(RUN_KEYS), "left").fillna({output_col: 0})


def count_cycles(
    readings: DataFrame,
    series: Series = RAW_READINGS,
    rules: CycleRules = STANDARD_RULES,
    *,
    carry_trough: bool = False,
) -> DataFrame:
    """Return one row per series with its five cycle counts and its number of `readings`.

    Equivalent to summarizing `detect_cycles`, but computes only what the counts depend on. With
    `carry_trough`, a cycle is graded by its last trough even if the recovery takes several rows.
    """
    partitioner, marked_df = detector.mark_turns(readings, series, rules)
    counted_df = detector.with_chunk_row_counts(marked_df, partitioner)
    load_drops = detector.grade_turns(
        counted_df, partitioner, series.value, rules.min_peak, carry_trough=carry_trough
    )
    return summarize_events(
        load_drops, F.sum("readings").alias("readings"), keys=series.keys
    )


def observed_cycles(summary: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Return a summary's observed cycle counts, excluding the start-stop cycle and slight drops."""
    observed_counts = summary.withColumn(
        "qty_full_cycles", F.col("qty_full_cycles") - START_STOP_CYCLES
    )
    renamed_cols = [
        F.col(old).alias(new) for old, new in zip(COUNT_COLUMNS, OBSERVED_COLUMNS)
    ]
    return observed_counts.select(*keys, *renamed_cols)


def count_cycles_with_duplicates(
    df: DataFrame, series: Series, rules: CycleRules = STANDARD_RULES
) -> DataFrame:
    """Run `count_cycles` on input that may have exact duplicates, which chunking cannot split.

    Duplicates are counted before the shuffle. Once they fill a window frame, each extra duplicate
    only adds a steady row next to a steady row and changes no grade, so only the count is needed.
    """
    sanitized_df = df.withColumn(series.value, finite_or_null(series.value))
    duplicate_counts = (
        sanitized_df.filter(all_not_null(*series.keys)).groupBy(*series.columns).count()
    )
    copy_indices = F.sequence(F.lit(1), F.least("count", F.lit(rules.frame_rows)))
    summary = count_cycles(
        duplicate_counts.withColumn("_copy", F.explode(copy_indices)), series, rules
    )
    row_counts = df.groupBy(*series.keys).agg(F.count("*").alias("readings"))
    return row_counts.join(summary.drop("readings"), list(series.keys))
