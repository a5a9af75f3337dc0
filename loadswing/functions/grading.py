"""Expressions that derive trends, turning points, load drops, grades and counts from statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadswing.settings import CycleRules

RISING, STEADY, FALLING = 1, 0, -1

# A partial cycle's grade is the highest of these thresholds that its relative drop exceeds.
PARTIAL_GRADES = (0.75, 0.5, 0.1)
FULL_GRADE = 1.0
SLIGHT_GRADE = 0.0
GRADES = (FULL_GRADE, *PARTIAL_GRADES, SLIGHT_GRADE)
DEEP_GRADE = 0.5

# Summary count columns, one for each of `GRADES`.
COUNT_COLUMNS = (
    "qty_full_cycles",
    "qty_partial_cycles_75",
    "qty_partial_cycles_50",
    "qty_partial_cycles_10",
    "qty_partial_cycles_0",
)
COUNT_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
# Columns of the observed cycles report, which excludes `SLIGHT_GRADE`.
OBSERVED_COLUMNS = (
    "qty_full_cycles",
    "qty_partial_75",
    "qty_partial_50",
    "qty_partial_10",
)

# A unit's startup and shutdown count as one full cycle that does not appear in its readings.
START_STOP_CYCLES = 1


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of `value`, or 0 if the standard deviation is 0."""
    return F.when(stddev == 0, 0.0).otherwise(F.try_divide(value - mean, stddev))


def classify_trend(score: Column, rules: CycleRules) -> Column:
    """Classify a z-score as rising, steady or falling. A null score is steady."""
    trend = F.when(score > rules.rise_z, RISING).when(score < rules.fall_z, FALLING)
    return trend.otherwise(STEADY).cast("long")


def is_trend_end(direction: int, trend: Column, next_trend: Column) -> Column:
    """Return whether a row ends a trend in `direction`, including at the end of the series."""
    return trend.eqNullSafe(direction) & ~next_trend.eqNullSafe(direction)


def relative_drop(peak: Column, trough: Column, min_peak: Column | float) -> Column:
    """Return the drop as a fraction of `peak`; null unless it is nonzero and above `min_peak`."""
    return F.when(peak > min_peak, F.try_divide(peak - trough, peak))


def grade_drop(drop: Column, load: Column) -> Column:
    """Grade a relative drop. A full cycle needs zero load on this row, not just in its window."""
    grade = F.when((drop == 1) & (load == 0), FULL_GRADE)
    for threshold in PARTIAL_GRADES:
        grade = grade.when(drop > threshold, threshold)
    return grade.when(drop.isNotNull(), SLIGHT_GRADE)


def is_cycle() -> Column:
    """Return whether `cycle_type` is a full or partial cycle rather than a slight drop."""
    return F.col("cycle_type") > SLIGHT_GRADE


def is_deep_cycle() -> Column:
    """Return whether `cycle_type` indicates a load drop of more than 50%."""
    return F.col("cycle_type") >= DEEP_GRADE


def cycle_weight() -> Column:
    """Return `cycle_type` as a decimal fraction of a full cycle, so that sums are exact."""
    return F.col("cycle_type").cast("decimal(3,2)")


def grade_count_aggs() -> list[Column]:
    """Return aggregates that count rows per `cycle_type`, without adding `START_STOP_CYCLES`."""
    return [
        F.count_if(F.col("cycle_type") == grade).alias(name)
        for grade, name in zip(GRADES, COUNT_COLUMNS)
    ]


def count_sum_aggs() -> list[Column]:
    """Return aggregates that sum each of `COUNT_COLUMNS`."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]
