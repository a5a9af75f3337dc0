"""Reliability models for cycling wear: trip risk per run and survival analysis of cycles to trip."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.functions.grading import START_STOP_CYCLES, cycle_weight
from loadswing.models.scoring import is_held_out, with_probability
from loadswing.operators import detector
from loadswing.operators.chunks import ChunkPartitioner
from loadswing.operators.joins import lookup, union_all
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.operators.runs import run_spans
from loadswing.operators.summaries import equivalent_cycles
from loadswing.operators.unit_log import (
    filter_entries_by_kind,
    get_distinct_trips,
    with_tripped,
)
from loadswing.settings import RAW_READINGS, RUN_KEYS, STANDARD_RULES
from loadswing.sources.files import materialize

MIN_FAILURES = 5

_WEIBULL_FIT_SCHEMA = "unit_model string, runs bigint, failures bigint, weibull_shape double, weibull_scale double"


def predict_trip_risk(
    readings: DataFrame, units: DataFrame, unit_log: DataFrame, holdout_start: date
) -> DataFrame:
    """Predict the trip `risk` for each run of a registered unit, as of the run's start.

    Uses logistic regression on the unit's wear since its last overhaul, its average cycling
    intensity, and its historical trip rate.
    """
    runs = lookup(
        get_history_at_run_start(readings, unit_log), units, ["unit"], "inner"
    )
    runs = with_tripped(runs, unit_log).withColumn(
        "held_out", is_held_out("start_time", holdout_start)
    )
    starts = F.col("starts")
    recent_wear = F.col("wear_since_overhaul")
    features = [
        F.log1p(recent_wear),
        F.log1p(F.try_divide(recent_wear, F.col("cycle_allowance"))),
        F.log1p((F.col("wear") - starts) / (starts + 1)),
        F.col("trips") / (starts + 2),
        F.log1p(starts),
    ]
    classifier = LogisticRegression(regParam=0.01, maxIter=30)
    scored = with_probability(runs, classifier, features, F.col("tripped"), "risk")
    return scored.select(*RUN_KEYS, "tripped", "held_out", "risk")


def get_history_at_run_start(readings: DataFrame, unit_log: DataFrame) -> DataFrame:
    """Return the unit's point-in-time starts, trips and wear just before each run's `start_time`."""
    starts = materialize(run_spans(readings).select(*RUN_KEYS, "start_time"), "starts")
    events = union_all(
        [
            starts.select(
                *RUN_KEYS,
                F.col("start_time").alias("_time"),
                F.lit(START_STOP_CYCLES).alias("_wear"),
            ),
            _get_confirmed_falls(readings).select(
                "unit", "_time", cycle_weight().alias("_wear")
            ),
            get_distinct_trips(unit_log).select(
                "unit", F.col("trip_time").alias("_time"), "entry_id"
            ),
            filter_entries_by_kind(unit_log, "overhaul").select(
                "unit",
                F.col("local_time").alias("_time"),
                F.lit(True).alias("_overhaul"),
            ),
        ]
    ).dropna(subset=["unit", "_time"])
    # Aggregate to one row per timestamp so that events at a run's start cannot leak into its history.
    events_by_time = events.groupBy("unit", "_time").agg(
        F.count("run_number").alias("_starts"),
        F.count("entry_id").alias("_trips"),
        F.zeroifnull(F.sum("_wear")).alias("_wear"),
        (F.count("_overhaul") > 0).alias("_overhaul"),
    )
    events_by_time = materialize(events_by_time, "unit-history")
    chunks = ChunkPartitioner.of(events_by_time, ["unit"], ["_time"])
    is_overhaul = F.col("_overhaul")
    history = with_running_aggregates(
        chunks.spread(events_by_time),
        chunks,
        starts=RunningAggregate.sum("_starts").before(),
        trips=RunningAggregate.sum("_trips").before(),
        wear=RunningAggregate.sum("_wear").before(),
        _recent=RunningAggregate.sum_since(
            F.when(is_overhaul, 0).otherwise(F.col("_wear")), is_overhaul
        ).before(),
    )
    history_at_start = history.where("_starts > 0").withColumnRenamed(
        "_time", "start_time"
    )
    run_history = starts.join(history_at_start, ["unit", "start_time"]).select(
        *RUN_KEYS,
        "start_time",
        "starts",
        "trips",
        F.col("wear").cast("double"),
        F.col("_recent.total").cast("double").alias("wear_since_overhaul"),
    )
    return run_history.fillna(0)


def fit_trip_lifetimes(
    summary: DataFrame, units: DataFrame, unit_log: DataFrame
) -> DataFrame:
    """Fit a Weibull distribution per unit model to the equivalent cycles at which runs trip.

    Runs that ended normally are right-censored. The fit uses only run counts per distinct lifetime.
    Lifetimes are multiples of 0.05 whose sum is bounded by the number of readings n, so there are
    O(sqrt(n)) distinct values.
    """
    lifetimes = with_tripped(
        summary.select(*RUN_KEYS, equivalent_cycles().alias("life")), unit_log
    )
    unit_models = units.where(F.isnotnull("unit_model")).select("unit", "unit_model")
    return (
        lookup(lifetimes, unit_models, ["unit"], "inner")
        .groupBy("unit_model", F.col("life").cast("double").alias("life"))
        .agg(F.count("*").alias("runs"), F.count_if("tripped").alias("failures"))
        .groupBy("unit_model")
        .applyInPandas(_fit_unit_model, _WEIBULL_FIT_SCHEMA)
    )


def _get_confirmed_falls(readings: DataFrame) -> DataFrame:
    """Return graded load falls, with `_time` taken from the last reading each grade depends on."""
    timestamped = readings.where(F.isnotnull("local_time"))
    chunks, rows = detector.mark_turns(timestamped, RAW_READINGS, STANDARD_RULES)
    rows = rows.withColumn(
        "_time", F.lead("local_time", detector.LOOK_AHEAD).over(chunks.window())
    )
    with_counts = detector.with_chunk_row_counts(rows, chunks)
    falls = detector.grade_turns(with_counts, chunks, "mwsel", STANDARD_RULES.min_peak)
    return falls.where(F.col("cycle_type") > 0)


def _fit_unit_model(lives: pd.DataFrame) -> pd.DataFrame:
    lifetimes, runs, failures = (
        lives[name].to_numpy() for name in ("life", "runs", "failures")
    )
    is_estimable = failures.sum() >= MIN_FAILURES and np.count_nonzero(failures) > 1
    shape, scale = (
        _fit_weibull(lifetimes, runs, failures) if is_estimable else (None, None)
    )
    return pd.DataFrame(
        [(lives["unit_model"][0], runs.sum(), failures.sum(), shape, scale)]
    )


def _fit_weibull(
    lifetimes: np.ndarray, runs: np.ndarray, failures: np.ndarray
) -> tuple[float, float]:
    """Estimate the Weibull shape and scale by maximum likelihood.

    The slope of the profile log-likelihood decreases with the shape, so bisection finds its root.
    """
    log_lifetimes = np.log(lifetimes / lifetimes.max())
    mean_log_at_failure = failures @ log_lifetimes / failures.sum()
    low, high = 1e-6, 1e18
    for _ in range(64):
        shape = np.sqrt(low * high)
        exposure = runs * np.exp(shape * log_lifetimes)
        slope = (
            1 / shape + mean_log_at_failure - exposure @ log_lifetimes / exposure.sum()
        )
        low, high = (shape, high) if slope > 0 else (low, shape)
    return shape, lifetimes.max() * (exposure.sum() / failures.sum()) ** (1 / shape)
