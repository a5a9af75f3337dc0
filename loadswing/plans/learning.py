"""Pattern mining and predictive models trained on the fleet's history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadswing.models import reliability, shapes
from loadswing.models.dip_causes import score_dips
from loadswing.models.dip_patterns import find_recurring_dips
from loadswing.models.forecast import forecast_loads
from loadswing.models.neighbours import find_nearest_runs
from loadswing.models.regimes import label_regimes
from loadswing.operators.cleaning import clean
from loadswing.operators.summaries import count_cycles
from loadswing.sources.tables import read_log, read_readings, read_table, read_units

# Predictive models train on data before this date. The rest is held out for testing.
HELD_OUT_FROM = date(2025, 3, 24)


def similar_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each run's five nearest neighbours across the fleet by load curve shape."""
    return find_nearest_runs(
        shapes.compute_run_shapes(clean(read_readings(spark, sf_dir)))
    )


def run_shape_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster runs into five operating patterns by load curve shape."""
    return shapes.cluster_shapes(
        shapes.compute_run_shapes(clean(read_readings(spark, sf_dir)))
    )


def unusual_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an anomaly score for each run's load curve relative to common fleet patterns."""
    return shapes.score_shape_anomalies(
        shapes.compute_run_shapes(clean(read_readings(spark, sf_dir)))
    )


def dip_cause_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a meter fault classifier on sudden dips labelled by engineers and score every dip."""
    reviews = read_table(spark, sf_dir, "dip_reviews")
    return score_dips(clean(read_readings(spark, sf_dir)), reviews, HELD_OUT_FROM)


def trip_risk_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each run's trip probability from the unit's history as of the run's start."""
    readings = read_readings(spark, sf_dir)
    units = read_units(spark, sf_dir)
    return reliability.predict_trip_risk(
        readings, units, read_log(spark, sf_dir), HELD_OUT_FROM
    )


def trip_life_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the distribution of equivalent cycles until a run trips, for each unit model."""
    summary = count_cycles(read_readings(spark, sf_dir))
    return reliability.fit_trip_lifetimes(
        summary, read_units(spark, sf_dir), read_log(spark, sf_dir)
    )


def load_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the load one step ahead from recent readings, as a baseline for anomalies."""
    return forecast_loads(clean(read_readings(spark, sf_dir)), HELD_OUT_FROM)


def operating_regimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each reading as idle, ramping, holding or hunting, without fixed thresholds."""
    return label_regimes(clean(read_readings(spark, sf_dir)))


def recurring_dip_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dip patterns that recur across the fleet and list their occurrences."""
    return find_recurring_dips(clean(read_readings(spark, sf_dir)))
