"""Tests for the ML models: brute-force references, held-out accuracy and synthetic patterns."""

from __future__ import annotations

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadswing.functions.times import timestamp_literal
from loadswing.functions.values import uniform_hash
from loadswing.models import messages, neighbours
from loadswing.models.dip_causes import score_dips
from loadswing.models.dip_patterns import find_recurring_dips
from loadswing.models.forecast import forecast_loads
from loadswing.models.neighbours import find_nearest_runs, split_cells
from loadswing.models.regimes import label_regimes
from loadswing.models.reliability import get_history_at_run_start
from loadswing.models.shapes import (
    cluster_shapes,
    compute_run_shapes,
    score_shape_anomalies,
)
from loadswing.operators.cleaning import clean
from loadswing.plans import all_queries, learning
from loadswing.plans.learning import HELD_OUT_FROM
from loadswing.settings import RUN_KEYS
from loadswing.sources.tables import (
    SCHEMAS,
    read_log,
    read_readings,
    read_table,
    read_units,
)
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    group_by_run,
    minute,
    make_readings,
    run_reference_sql,
    make_df,
)


def true_shapes(folder):
    runs = group_by_run(run_reference_sql("clean_readings", folder))
    shapes = {
        run: brute_force.shape([row.mwsel for row in rows])
        for run, rows in runs.items()
    }
    return {run: shape for run, shape in shapes.items() if shape is not None}


def make_shapes_df(spark, points):
    rows = [
        ("unit", run_number, point.tolist()) for run_number, point in enumerate(points)
    ]
    return make_df(spark, rows, "unit string, run_number bigint, shape array<double>")


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def large_sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def shapes(sample):
    return true_shapes(sample)


def test_shapes_of_chunked_runs_match_brute_force(strained, awkward_fleet):
    actual = compute_run_shapes(clean(read_readings(strained, awkward_fleet))).collect()
    expected = [
        (*run, *shape.tolist()) for run, shape in true_shapes(awkward_fleet).items()
    ]
    assert_same_rows([(unit, run, *shape) for unit, run, shape in actual], expected)


def assert_are_neighbours(actual, shapes):
    points, hits = np.array(list(shapes.values())), []
    k, actual = min(5, len(shapes) - 1), group_by_run(
        actual.collect(), "neighbour_rank"
    )
    for run, shape in shapes.items():
        nearest = [(row.other_unit, row.other_run_number) for row in actual[run]]
        distances = [row.distance for row in actual[run]]
        assert [row.neighbour_rank for row in actual[run]] == list(range(1, k + 1))
        assert len({run, *nearest}) == k + 1 and distances == sorted(distances)
        assert distances == pytest.approx(
            [np.linalg.norm(shape - shapes[key]) for key in nearest]
        )
        radius = np.sort(np.linalg.norm(points - shape, axis=1))[k]
        hits += [distance <= radius + 1e-9 for distance in distances]
    assert sum(hits) >= 0.9 * len(hits)


def test_similar_runs(spark, sample, shapes):
    assert_are_neighbours(learning.similar_runs(spark, sample), shapes)


@pytest.mark.parametrize("count", [1, 3, 1500])
def test_neighbour_search_on_random_shapes_with_duplicates(spark, count):
    points = np.random.default_rng(0).random((count, 16))
    points[::3] = 1.0
    actual = find_nearest_runs(make_shapes_df(spark, points), leaf_shapes=200)
    assert_are_neighbours(
        actual, {("unit", run): point for run, point in enumerate(points)}
    )


def test_split_cells_bounds_cell_size(spark):
    shape = F.array(*(uniform_hash("id", F.lit(dim)) for dim in range(16)))
    cells = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit([1.0] * 16)).otherwise(shape).alias("shape"),
        uniform_hash("id").alias("draw"),
        F.lit(0).cast("long").alias("cell"),
    )
    sizes = [
        size
        for _, size in split_cells(cells, 60_000, 100).groupBy("cell").count().collect()
    ]
    assert sum(sizes) == 60_000 and max(sizes) < 150


def test_stalled_tree_search_falls_back_to_exact_search(spark, monkeypatch):
    # Every pass builds the same single tree, so only the first can find new neighbours.
    monkeypatch.setattr(neighbours, "TREES_PER_PASS", 1)
    monkeypatch.setattr(neighbours, "count", lambda *_: repeat(0))
    points = np.random.default_rng(0).random((200, 16))
    actual = find_nearest_runs(make_shapes_df(spark, points), leaf_shapes=6)
    assert_are_neighbours(
        actual, {("unit", run): point for run, point in enumerate(points)}
    )


def test_shape_clusters(spark, sample, shapes):
    rows = learning.run_shape_clusters(spark, sample).collect()
    assert sorted(row[:2] for row in rows) == sorted(shapes)
    points = np.array([shapes[row[:2]] for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    distances = [row.distance for row in rows]
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1)
    )
    assert np.square(distances).sum() <= 1.1 * brute_force.min_kmeans_cost(points)


def test_five_distinct_shapes_get_five_clusters(spark):
    points = np.ones((204, 16))
    points[:4, 0] = [0.999999, 0.99, 0.5, -1000]
    rows = cluster_shapes(make_shapes_df(spark, points)).collect()
    assert {row.cluster_id for row in rows} == set(range(5))


def test_anomaly_scores_match_pca_reconstruction_error(spark, sample, shapes):
    centred = np.array(list(shapes.values())) - np.mean(list(shapes.values()), axis=0)
    components = np.linalg.svd(centred, full_matrices=False)[2][:3]
    errors = np.linalg.norm(
        centred - centred @ components.T @ components, axis=1
    ).tolist()
    expected = [(*run, error) for run, error in zip(shapes, errors)]
    assert_same_rows(learning.unusual_runs(spark, sample), expected)


@pytest.mark.parametrize(
    "points", [np.eye(16)[:4], np.ones((9, 16))], ids=["few", "all equal"]
)
def test_anomaly_scores_are_zero_for_few_or_identical_shapes(spark, points):
    expected = [("unit", run_number, 0.0) for run_number in range(len(points))]
    assert_same_rows(score_shape_anomalies(make_shapes_df(spark, points)), expected)


def test_dip_classifier_auc_on_held_out_labels(spark, large_sample):
    scores = defaultdict(list)
    for row in (
        learning.dip_cause_classifier(spark, large_sample).filter("held_out").collect()
    ):
        scores[row.verdict].append(row.sensor_score)
    assert brute_force.area_under_roc(scores["sensor"], scores["real"]) >= 0.85


def test_every_dip_is_scored_without_label_leakage(strained, awkward_fleet):
    readings = clean(read_readings(strained, awkward_fleet))
    reviews = read_table(strained, awkward_fleet, "dip_reviews")
    scored = score_dips(readings, reviews, HELD_OUT_FROM)
    dips = run_reference_sql(
        "clean_intervals", awkward_fleet, "previous_mw > 20 AND mwsel < previous_mw / 2"
    )
    expected = [
        (dip.reading_id, dip.local_time.date() >= HELD_OUT_FROM) for dip in dips
    ]
    valid_scores = scored.filter(F.col("sensor_score").between(0, 1))
    assert_same_rows(valid_scores.select("reading_id", "held_out"), expected)

    training_reviews = reviews.join(scored.filter("held_out"), "reading_id", "anti")
    rescored = score_dips(readings, training_reviews, HELD_OUT_FROM)
    assert_same_rows(rescored.drop("verdict"), scored.drop("verdict").collect())


def test_single_class_training_data_gives_neutral_scores(spark, awkward_fleet):
    reviews = read_table(spark, awkward_fleet, "dip_reviews").filter("verdict = 'real'")
    scored = score_dips(
        clean(read_readings(spark, awkward_fleet)), reviews, HELD_OUT_FROM
    )
    assert {row.sensor_score for row in scored.collect()} == {0.5}


def test_trip_risk_auc_on_held_out_runs(spark, large_sample):
    predictions = learning.trip_risk_model(spark, large_sample).collect()
    known_units = {row.unit for row in read_units(spark, large_sample).collect()}
    spans = [
        span
        for span in run_reference_sql("run_spans", large_sample)
        if span.unit in known_units
    ]
    expected = [(*span[:2], span.start_time.date() >= HELD_OUT_FROM) for span in spans]
    assert_same_rows(
        [(row.unit, row.run_number, row.held_out) for row in predictions], expected
    )
    positive_scores = [row.risk for row in predictions if row.held_out and row.tripped]
    negative_scores = [
        row.risk for row in predictions if row.held_out and not row.tripped
    ]
    assert brute_force.area_under_roc(positive_scores, negative_scores) >= 0.62


def test_run_history_is_point_in_time_correct(spark, strained, awkward_fleet):
    cutoff = datetime(2025, 3, 19, 23, 58)
    readings = read_readings(spark, awkward_fleet)
    log = read_log(spark, awkward_fleet)
    before_cutoff = F.col("local_time") < timestamp_literal(str(cutoff))
    masked = readings.withColumn("mwsel", F.when(before_cutoff, F.col("mwsel")))
    started = F.col("start_time") <= timestamp_literal(str(cutoff))
    expected = (
        get_history_at_run_start(masked, log.filter(before_cutoff))
        .filter(started)
        .collect()
    )
    tables = read_readings(strained, awkward_fleet), read_log(strained, awkward_fleet)
    assert_same_rows(get_history_at_run_start(*tables).filter(started), expected)


def test_runs_with_same_start_time_have_same_history(session):
    rows = [
        (0, minute(0), "A", 1, 5.0),
        *((run, minute(9), "A", run, 5.0) for run in (2, 3)),
    ]
    readings = make_df(
        session, [(*row, None, None) for row in rows], SCHEMAS["load_readings"]
    )
    log = make_df(session, [(1, minute(9), "A", 2, "trip", None)], SCHEMAS["unit_log"])
    expected = [("A", run, minute(9), 1, 0, 1.0, 1.0) for run in (2, 3)]
    assert_same_rows(
        get_history_at_run_start(readings, log).filter("run_number > 1"), expected
    )


def test_weibull_fit_maximizes_censored_likelihood(spark, awkward_fleet):
    model_by_unit = {
        row.unit: row.unit_model for row in read_units(spark, awkward_fleet).collect()
    }
    trips = read_log(spark, awkward_fleet).filter(
        F.col("entry_kind").isin("trip", " TRIP ")
    )
    tripped = {(row.unit, row.run_number) for row in trips.collect()}
    lifetimes = defaultdict(list)
    for unit, run, *counts in run_reference_sql("cycle_summary", awkward_fleet):
        lifetime = np.dot(counts, [100, 75, 50, 10, 0]) / 100
        lifetimes[model_by_unit.get(unit)].append((lifetime, (unit, run) in tripped))

    def log_likelihood(model, shape, scale):
        lifetime, failed = np.array(lifetimes[model]).T
        log_hazard = np.log(shape / scale) + (shape - 1) * np.log(lifetime / scale)
        return failed @ log_hazard - ((lifetime / scale) ** shape).sum()

    fits = learning.trip_life_fit(spark, awkward_fleet).collect()
    assert {fit.unit_model for fit in fits} == set(lifetimes) - {None}
    assert any(fit.weibull_shape for fit in fits)
    for model, runs, failures, shape, scale in fits:
        assert (runs, failures) == (
            len(lifetimes[model]),
            sum(failed for _, failed in lifetimes[model]),
        )
        assert (shape is None) == (scale is None) == (failures < 5)
        for factor in (1 - 1e-5, 1 + 1e-5) if shape else ():
            assert log_likelihood(model, shape, scale) > log_likelihood(
                model, shape * factor, scale
            )
            assert log_likelihood(model, shape, scale) > log_likelihood(
                model, shape, scale * factor
            )


def test_forecast_beats_naive_baseline(spark, large_sample):
    prediction_columns = ("forecast_mw", "previous_mw")
    rmse_exprs = [
        F.sqrt(F.avg((F.col(name) - F.col("mwsel")) ** 2))
        for name in prediction_columns
    ]
    forecast_rmse, naive_rmse = (
        learning.load_forecast(spark, large_sample).agg(*rmse_exprs).first()
    )
    assert forecast_rmse <= 0.95 * naive_rmse


def test_forecast_does_not_leak_current_or_future_loads(spark, strained, awkward_fleet):
    cutoff = "2025-03-24 00:10:00"
    predicate = f"place > 6 AND local_time BETWEEN '{HELD_OUT_FROM}' AND '{cutoff}'"
    forecastable = run_reference_sql("clean_intervals", awkward_fleet, predicate)
    expected = {row.reading_id: row.previous_mw for row in forecastable}
    load = F.when(
        F.col("local_time") < timestamp_literal(cutoff), F.col("mwsel")
    ).otherwise(999.0)
    input_dfs = (
        clean(read_readings(strained, awkward_fleet)),
        clean(read_readings(spark, awkward_fleet)).withColumn("mwsel", load),
    )
    original_forecast, masked_forecast = (
        forecast_loads(df, HELD_OUT_FROM)
        .filter(F.col("reading_id").isin(*expected))
        .drop("mwsel")
        for df in input_dfs
    )
    assert (
        expected
        and dict(original_forecast.select("reading_id", "previous_mw").collect())
        == expected
    )
    assert_same_rows(original_forecast, masked_forecast.collect())


def test_regimes_match_synthetic_schedule(session):
    rng, loads, expected = np.random.default_rng(0), {}, []
    for unit in range(12):
        peak_load = rng.uniform(50, 400)
        hold_length = 30 if unit else 700
        phases = [
            ("idle", np.zeros(15)),
            ("ramp-up", np.linspace(0.08, 0.92, 12)),
            ("hold", np.ones(hold_length)),
            ("hunting", np.tile([0.4, 1.0], 8)),
            ("hold", np.ones(25)),
            ("ramp-down", np.linspace(0.92, 0.08, 12)),
            ("idle", np.zeros(10)),
        ]
        curve = np.concatenate([fractions for _, fractions in phases])
        loads[str(unit)] = peak_load * (curve + rng.normal(0, 0.003, len(curve)))
        expected += [regime for regime, fractions in phases for _ in fractions]
    actual = sorted(label_regimes(make_readings(session, loads)).collect())
    assert [row.reading_id for row in actual] == list(range(len(expected)))
    assert all(0.2 <= row.confidence <= 1 for row in actual)
    hits = Counter(
        regime for regime, row in zip(expected, actual) if row.regime.endswith(regime)
    )
    assert all(
        hits[regime] >= 0.85 * count for regime, count in Counter(expected).items()
    )


def test_regimes_are_independent_of_block_size(spark, monkeypatch):
    monkeypatch.setattr(messages, "GROUP_BLOCKS", 10)
    steps = np.random.default_rng(1).normal(0, 3, 1100)
    readings = make_readings(
        spark, {"long": 100 + steps.cumsum(), "short": 50 + steps[:40].cumsum()}
    )
    expected = label_regimes(readings, block_rows=1100).collect()
    for block_rows in (16, 512):
        assert_same_rows(label_regimes(readings, block_rows), expected)


def test_regimes_label_every_clean_reading(spark, awkward_fleet):
    labelled = (
        learning.operating_regimes(spark, awkward_fleet).dropna().select("reading_id")
    )
    expected = [
        (row.reading_id,) for row in run_reference_sql("clean_readings", awkward_fleet)
    ]
    assert_same_rows(labelled, expected)


def test_regime_labels_match_load_statistics_on_mixed_fleet(spark, sample):
    labelled = learning.operating_regimes(spark, sample)
    change = F.col("mwsel") - F.lag("mwsel").over(
        Window.partitionBy(*RUN_KEYS).orderBy("local_time")
    )
    medians = (
        labelled.withColumn("change", change)
        .groupBy("regime")
        .agg(
            F.median("mwsel").alias("load"),
            F.median("change").alias("change"),
            F.median(F.abs("change")).alias("swing"),
        )
    )
    regimes = {row.regime: row for row in medians.collect()}
    assert (
        regimes["idle"].load < 1 < regimes["low hold"].load < regimes["high hold"].load
    )
    assert regimes["ramp-down"].change < -3 and regimes["ramp-up"].change > 3
    assert regimes["hunting"].swing > 10 * regimes["high hold"].swing


def test_empty_input_gives_empty_results(spark, awkward_fleet, tmp_path):
    for table in Path(awkward_fleet).iterdir():
        pq.write_table(pq.read_schema(table).empty_table(), tmp_path / table.name)
    queries = [
        query
        for query in all_queries().values()
        if query.__module__ == learning.__name__
    ]
    with ThreadPoolExecutor(len(queries)) as pool:
        assert all(
            pool.map(lambda query: query(spark, str(tmp_path)).isEmpty(), queries)
        )


def test_recurring_dips_are_matched_regardless_of_length(session):
    loads, expected = {}, []
    for time_scale, peak_load in ((1, 50.0), (2, 120.0), (3, 400.0)):
        sawtooth = np.repeat([0.25, 0.5, 0.75], time_scale).tolist()
        hold = [1.0] * 20
        one_off_dip = [0.7, 0.7] if time_scale == 1 else []
        curve = [
            *hold,
            *sawtooth,
            *hold,
            0.0,
            1.0,
            0.0,
            *hold,
            *one_off_dip,
            *hold,
            0.5,
            0.0,
        ]
        unit, length = str(time_scale), len(sawtooth)
        loads[unit] = [peak_load * fraction for fraction in curve]
        expected += [
            ("deep:dcb", unit, 1, minute(20), minute(19 + length), length, 0.75, 3, 3),
            (
                "total:dad",
                unit,
                1,
                minute(40 + length),
                minute(42 + length),
                3,
                1.0,
                3,
                3,
            ),
        ]
    assert_same_rows(find_recurring_dips(make_readings(session, loads)), expected)


def test_dip_start_and_end_are_correct_for_any_length(session):
    lengths = (3, 20, 30, 60, 600)
    loads = {str(length): [100] * 40 + [30] * length + [100] * 40 for length in lengths}
    expected = [
        ("deep:d", str(n), 1, minute(40), minute(39 + n), n, 0.7, 5, 5) for n in lengths
    ]
    assert_same_rows(find_recurring_dips(make_readings(session, loads)), expected)
