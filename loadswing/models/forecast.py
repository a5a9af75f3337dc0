"""Forecast a run's next load from six lags using threshold autoregression (Tong, 1983).

Load behaves differently on a ramp, on a hold and after a sudden dip, so a single linear model
barely beats a persistence forecast (repeating the last load). Readings are grouped into contexts by
the direction and size of their last three changes, and each context gets its own least-squares
weights. The normal equations consist of sums, so one aggregation fits all contexts.
"""

from __future__ import annotations

import json
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.values import finite_or_null
from loadswing.models.scoring import is_held_out
from loadswing.operators.chunks import drop_overlap_rows
from loadswing.operators.intervals import partition_clean_readings

NUM_LAGS = 6

# Thresholds for classifying a change as a move or a jump, as fractions of the recent load.
_MOVE_FRACTION = 0.03
_JUMP_FRACTION = 0.3
# Ridge regularisation strength, as a number of pseudo-observations that repeat the last load.
_PRIOR_READINGS = 10
_LAG_PAIRS = tuple(combinations_with_replacement(range(NUM_LAGS), 2))


def forecast_loads(clean_readings: DataFrame, holdout_start: date) -> DataFrame:
    """Train on readings before `holdout_start` and predict `forecast_mw` for the holdout set."""
    chunks, rows = partition_clean_readings(clean_readings, behind=NUM_LAGS)
    lag_exprs = {
        f"_lag_{lag}": F.lag("mwsel", lag).over(chunks.window())
        for lag in range(1, NUM_LAGS + 1)
    }
    lags = [F.col(name) for name in lag_exprs]
    rows = drop_overlap_rows(rows.withColumns(lag_exprs)).filter(lags[-1].isNotNull())
    rows = rows.withColumn("_situation", _situation(lags))
    # Features and target are relative to the last load, so zero weights give a persistence forecast.
    features = [load - lags[0] for load in lags[1:]]

    held_out = is_held_out("local_time", holdout_start)
    weights = _fit_weights_by_context(
        rows.filter(~held_out), [*features, F.col("mwsel") - lags[0]]
    )
    predicted_change = sum(
        F.col("_weights")[i] * feature for i, feature in enumerate(features)
    )
    holdout_rows = rows.filter(held_out).withColumn(
        "_weights", weights[F.col("_situation")]
    )
    return holdout_rows.select(
        "reading_id",
        "mwsel",
        lags[0].alias("previous_mw"),
        F.coalesce(finite_or_null(lags[0] + predicted_change), lags[0]).alias(
            "forecast_mw"
        ),
    )


def _situation(lags: list[Column]) -> Column:
    """Encode the last three changes as a context key, using five bins from jump down to jump up."""
    scale = F.greatest(*map(F.abs, lags[:4]), F.lit(1.0))
    context = F.lit(0)
    for later, earlier in zip(lags[:3], lags[1:]):
        relative_change = F.abs(later - earlier) / scale
        size = (
            F.when(relative_change > _JUMP_FRACTION, 2)
            .when(relative_change > _MOVE_FRACTION, 1)
            .otherwise(0)
        )
        context = context * 5 + F.when(later > earlier, size).otherwise(-size)
    return context.cast("string")


def _fit_weights_by_context(rows: DataFrame, terms: list[Column]) -> Column:
    """Return a map from context (up to 125) to fitted weights. The last of `terms` is the target."""
    sums = F.array(*(F.sum(terms[left] * terms[right]) for left, right in _LAG_PAIRS))
    context_stats = rows.groupBy("_situation").agg(F.count("*"), sums).collect()
    weights = {
        context: _solve_ridge(product_sums, num_readings)
        for context, num_readings, product_sums in context_stats
        if np.isfinite(product_sums).all()
    }
    return F.from_json(F.lit(json.dumps(weights)), "map<string, array<double>>")


def _solve_ridge(product_sums: list[float], num_readings: int) -> list[float]:
    moments, (left, right) = np.zeros((NUM_LAGS, NUM_LAGS)), zip(*_LAG_PAIRS)
    moments[left, right] = moments[right, left] = product_sums
    gram = moments[:-1, :-1]
    response = moments[:-1, -1]
    ridge = (
        _PRIOR_READINGS * gram.diagonal().mean() / num_readings * np.eye(NUM_LAGS - 1)
    )
    return np.linalg.lstsq(gram + ridge, response)[0].tolist()
