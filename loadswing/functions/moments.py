"""Mergeable summary statistics: count, mean, variance, minimum and maximum.

Moments are a struct of `n`, `mean`, `squares` (sum of squared deviations from the mean), `low` and
`high`. Merging follows Chan, Golub and LeVeque (1983), which avoids the catastrophic cancellation
of a naive sum of squares. Constant input (`low == high`) has a standard deviation of exactly zero.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _moments(
    n: Column, mean: Column, m2: Column, min_value: Column, max_value: Column
) -> Column:
    return F.struct(
        n.alias("n"),
        mean.alias("mean"),
        m2.alias("squares"),
        min_value.alias("low"),
        max_value.alias("high"),
    )


def of_values(value: Column, frame: WindowSpec | None = None) -> Column:
    """Compute the moments of non-null values over a group, or over a window frame if given."""
    aggs = [agg_func(value) for agg_func in (F.count, F.avg, F.var_pop, F.min, F.max)]
    n, mean, variance, min_value, max_value = (
        aggs if frame is None else [agg.over(frame) for agg in aggs]
    )
    return _moments(n, mean, variance * n, min_value, max_value)


def from_statistics(
    n: Column, mean: Column, stddev: Column, min_value: Column, max_value: Column
) -> Column:
    """Reconstruct moments from stored statistics. `stddev` is the sample standard deviation."""
    return _moments(
        n, mean, F.coalesce(stddev * stddev * (n - 1), F.lit(0.0)), min_value, max_value
    )


def of_parts(part: Column, frame: WindowSpec) -> Column:
    """Merge partial moments over a window frame that starts at the first row of its partition."""
    reference_mean = F.first(part["mean"], ignorenulls=True).over(frame)
    delta = part["mean"] - reference_mean
    n = F.sum(part["n"]).over(frame)
    mean_delta = F.try_divide(F.sum(part["n"] * delta).over(frame), n)
    m2 = (
        F.sum(part["squares"] + part["n"] * delta * delta).over(frame)
        - n * mean_delta * mean_delta
    )
    min_value = F.min(part["low"]).over(frame)
    max_value = F.max(part["high"]).over(frame)
    return _moments(n, reference_mean + mean_delta, m2, min_value, max_value)


def merge(left: Column, right: Column) -> Column:
    """Merge the moments of two sets of values."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    right_weight = right["n"] / n
    merged = _moments(
        n,
        left["mean"] + delta * right_weight,
        left["squares"] + right["squares"] + delta * delta * left["n"] * right_weight,
        F.least(left["low"], right["low"]),
        F.greatest(left["high"], right["high"]),
    )
    return F.when(left["n"] == 0, right).when(right["n"] == 0, left).otherwise(merged)


def deviation(moments: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    stddev = F.sqrt(moments["squares"] / (moments["n"] - 1))
    is_constant = moments["low"] == moments["high"]
    return F.when(moments["n"] > 1, F.when(is_constant, 0.0).otherwise(stddev))
