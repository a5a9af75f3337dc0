"""Test rainflow counting, reversals, smoothing, compression and plateaus against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import floor, inf
from random import Random

import numpy as np
import pytest

from loadswing.operators.chunks import CHUNK_ROWS_SETTING
from loadswing.operators.cleaning import clean
from loadswing.operators.compression import compress
from loadswing.operators.plateaus import find_load_plateaus
from loadswing.operators.rainflow import extract_rainflow_cycles
from loadswing.operators.reversals import find_deadband_reversals
from loadswing.plans import signals, wear
from loadswing.sources.tables import read_readings, read_units
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    group_by_run,
    make_readings,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def runs(awkward_fleet):
    return group_by_run(run_reference_sql("clean_readings", awkward_fleet))


@pytest.fixture(scope="module")
def cycles(runs):
    return {
        run: brute_force.rainflow([row.mwsel for row in rows])
        for run, rows in runs.items()
    }


@pytest.fixture(scope="module")
def coarse(spark):
    """Return a session with 400-row chunks, large enough for a low-variance chunk to be reduced."""
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_SETTING, "400")
    return session


def test_rainflow_histogram(session, awkward_fleet, cycles):
    bins = defaultdict(list)
    for run, group_cycles in cycles.items():
        for low, high, closed in group_cycles:
            bins[(*run, floor((high - low) / 10))].append((high - low, closed))
    expected = []
    for key, group_cycles in bins.items():
        ranges, closed = zip(*group_cycles)
        expected.append((*key, closed.count(True), closed.count(False), max(ranges)))
    assert_same_rows(wear.rainflow_cycles(session, awkward_fleet), expected)


def test_rainflow_with_residues_longer_than_largest_chunk(strained):
    diverging = [float((-1) ** n * n) for n in range(340)]
    loads = {
        "widening": diverging,
        "unwound": [*diverging[::-1], 5000.0],
        "flat": [3.0] * 900,
    }
    expected = [
        (unit, 1, *cycle)
        for unit in loads
        for cycle in brute_force.rainflow(loads[unit])
    ]
    assert_same_rows(
        extract_rainflow_cycles(make_readings(strained, loads)).drop("local_time"),
        expected,
    )


def test_rainflow_matrix(spark, awkward_fleet, cycles):
    units = {row.unit: row for row in read_units(spark, awkward_fleet).collect()}
    weights = Counter()
    for (unit, _), run_cycles in cycles.items():
        if unit in units and 0 < (rated_mw := units[unit].rated_mw or 0) < inf:
            for low, high, closed in run_cycles:
                bins = [
                    min(max(floor(10 * load / rated_mw), 0), 10) for load in (low, high)
                ]
                weights[(units[unit].unit_model, *bins)] += 1.0 if closed else 0.5
    expected = [(*cell, weight) for cell, weight in weights.items()]
    assert_same_rows(wear.rainflow_matrix(spark, awkward_fleet), expected)


def test_fatigue_damage(spark, awkward_fleet, cycles):
    expected = []
    for unit in read_units(spark, awkward_fleet).collect():
        if 0 < (unit.rated_mw or 0) < inf:
            unit_cycles = [
                cycle
                for run, group in cycles.items()
                if run[0] == unit.unit
                for cycle in group
            ]
            weights = np.array([1.0 if closed else 0.5 for *_, closed in unit_cycles])
            relative_ranges = np.array(
                [(high - low) / unit.rated_mw for low, high, _ in unit_cycles]
            )
            total = float(weights.sum())
            damage = float(weights @ relative_ranges**3)
            equivalent_range = (
                unit.rated_mw * (damage / total) ** (1 / 3) if unit_cycles else None
            )
            expected.append((unit.unit, total, damage, equivalent_range))
    assert_same_rows(wear.fatigue_damage(spark, awkward_fleet), expected)


def test_rule_calibration(spark, awkward_fleet, cycles):
    models = {
        unit.unit: unit.unit_model
        for unit in read_units(spark, awkward_fleet).collect()
    }
    scores = defaultdict(Counter)
    for rule, unit, run, full, over_75, over_50, *_ in run_reference_sql(
        "rule_sweep", awkward_fleet
    ):
        if models.get(unit):
            detected = full - 1 + over_75 + over_50
            closed_cycles = [cycle for cycle in cycles.get((unit, run), []) if cycle[2]]
            target = sum(high > 20 and low < high / 2 for low, high, _ in closed_cycles)
            error = abs(detected - target)
            scores[models[unit], rule].update(
                runs=1, found=detected, target=target, error=error
            )
    best_rules = dict(
        sorted(scores, key=lambda key: (scores[key]["error"], key[1]), reverse=True)
    )
    expected = [
        (*key, *scores[key].values(), key in best_rules.items()) for key in scores
    ]
    assert_same_rows(wear.rule_calibration(spark, awkward_fleet), expected)


def test_deadband_reversals(session, awkward_fleet):
    rng = Random(0)
    random_walks = {
        f"±{n}": np.cumsum(rng.choices(range(-n, n + 1), k=400)) for n in (1, 2, 3, 6)
    }
    readings = clean(read_readings(session, awkward_fleet)).drop("deliveries")
    readings = readings.unionByName(make_readings(session, random_walks))
    expected = []
    for run, rows in group_by_run(readings.collect()).items():
        reversals = brute_force.reversals([row.mwsel for row in rows])
        for reversal_no, (kind, idx, confirmation_idx) in enumerate(reversals, 1):
            extremum = (rows[idx].reading_id, rows[idx].local_time, rows[idx].mwsel)
            expected.append(
                (*run, reversal_no, kind, *extremum, rows[confirmation_idx].local_time)
            )
    assert_same_rows(find_deadband_reversals(readings), expected)


def test_smoothed_load(session, awkward_fleet, runs):
    expected = [
        (row.reading_id, *run, row.local_time, smoothed)
        for run, rows in runs.items()
        for row, smoothed in zip(
            rows, brute_force.smooth_loads([row.mwsel for row in rows])
        )
    ]
    assert_same_rows(signals.smoothed_load(session, awkward_fleet), expected)


def test_compression_retains_few_readings_and_interpolates_within_tolerance(
    session, awkward_fleet, runs
):
    compressed = signals.compress_series(session, awkward_fleet).collect()
    retained = {row.reading_id: row for row in compressed}
    baseline_count = 0
    assert len(retained) == len(compressed)
    for rows in runs.values():
        times = np.array(
            [(row.local_time - rows[0].local_time).total_seconds() for row in rows]
        )
        loads = np.array([row.mwsel for row in rows])
        is_retained = np.array([row.reading_id in retained for row in rows])
        stored_loads = [
            retained[row.reading_id].mwsel for row in rows if row.reading_id in retained
        ]
        assert (
            is_retained[0]
            and is_retained[-1]
            and stored_loads == loads[is_retained].tolist()
        )
        assert (
            np.abs(np.interp(times, times[is_retained], stored_loads) - loads).max()
            <= 2 + 1e-9
        )
        baseline_count += brute_force.count_greedy_endpoints(times, loads)
    assert len(retained) <= 1.5 * baseline_count


def test_long_linear_run_compresses_to_endpoints(strained):
    readings = make_readings(
        strained, {"straight": [n / 10 + n % 2 / 4 for n in range(500)]}
    )
    assert sorted(row.reading_id for row in compress(readings).collect()) == [0, 499]


def test_plateaus_cover_each_run_at_near_optimal_cost(coarse, awkward_fleet):
    noise = np.random.default_rng(0).normal(0, 0.05, 3000)
    steady_loads = {
        "constant": [7.1] * 3000,
        "murmur": 50 + noise,
        "creep": np.arange(3000) / 1000,
    }
    steady_loads |= {
        f"step at {i}": [0.0] * i + [6.0] * (1000 - i) for i in range(340, 460, 4)
    }
    readings = clean(read_readings(coarse, awkward_fleet)).drop("deliveries")
    readings = readings.unionByName(make_readings(coarse, steady_loads))
    plateaus = group_by_run(find_load_plateaus(readings).collect(), "start_time")
    assert len(plateaus["constant", 1]) == 1
    for run, rows in group_by_run(readings.collect()).items():
        loads = np.array([row.mwsel for row in rows])
        start = 0
        cost = 0.0
        for segment_no, segment in enumerate(plateaus[run], 1):
            end = start + segment.readings
            expected_span = (
                segment_no,
                rows[start].local_time,
                rows[end - 1].local_time,
            )
            assert (
                segment.segment_no,
                segment.start_time,
                segment.end_time,
            ) == expected_span
            assert segment.level_mw == pytest.approx(
                loads[start:end].mean(), rel=1e-9, abs=1e-9
            )
            start, cost = (
                end,
                cost + 400 + ((loads[start:end] - segment.level_mw) ** 2).sum(),
            )
        assert start == len(rows)
        assert cost <= 1.1 * brute_force.min_segmentation_cost(loads), run
