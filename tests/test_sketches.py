"""Test that sketch estimates stay within their stated error bounds."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from loadswing.operators.sketches import DROP_PERCENTILES, LOAD_PERCENTILES
from loadswing.plans import fleet
from loadswing.sources.tables import read_readings, read_units
from tests.helpers import run_reference_sql


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, data_dir, awkward_fleet):
    return (
        awkward_fleet if request.param == "awkward" else str(data_dir / request.param)
    )


def assert_is_percentile(estimate, pct, values):
    assert estimate in values
    assert 100 * np.mean(values < estimate) <= pct + 0.5
    assert 100 * np.mean(values <= estimate) >= pct - 0.5


def test_load_percentiles(spark, folder):
    loads = read_readings(spark, folder).join(read_units(spark, folder), "unit", "left")
    loads = (
        loads.select("unit_model", "mwsel")
        .toArrow()
        .to_pandas()
        .fillna({"unit_model": ""})
    )
    loads_by_model = dict(
        list(loads[np.isfinite(loads.mwsel)].groupby("unit_model").mwsel)
    )
    actual = fleet.approx_load_percentiles(spark, folder).collect()
    assert len(actual) == len(loads_by_model) * len(LOAD_PERCENTILES)
    for model, pct, reading_count, estimate in actual:
        assert reading_count == len(loads_by_model[model or ""])
        assert_is_percentile(estimate, pct, loads_by_model[model or ""].to_numpy())


def test_drop_percentiles(spark, folder):
    drops = defaultdict(list)
    is_timed_drop = "partial_drop IS NOT NULL AND local_time IS NOT NULL"
    for row in run_reference_sql("partial_drop", folder, is_timed_drop):
        drops[row.local_time.date()].append(row.partial_drop)
    actual = fleet.approx_drop_percentiles(spark, folder).collect()
    assert len(actual) == len(drops) * len(DROP_PERCENTILES)
    for row in actual:
        daily_drops = np.array(drops[row.event_day])
        cumulative_drops = np.concatenate(
            [drops[day] for day in drops if day <= row.event_day]
        )
        assert (row.drops_day, row.drops_to_date) == (
            len(daily_drops),
            len(cumulative_drops),
        )
        assert_is_percentile(row.depth_day, row.pct, daily_drops)
        assert_is_percentile(row.depth_to_date, row.pct, cumulative_drops)


def test_active_runs(spark, folder):
    run_days = read_readings(spark, folder).selectExpr(
        "unit", "run_number", "date(local_time) AS day"
    )
    active_runs = run_days.dropna().distinct().collect()
    actual = fleet.approx_active_runs(spark, folder).collect()
    assert sorted(row.event_day for row in actual) == sorted(
        {row.day for row in active_runs}
    )
    for row in actual:
        for days, suffix in ((1, "day"), (7, "7d")):
            runs = {
                run[:2]
                for run in active_runs
                if 0 <= (row.event_day - run.day).days < days
            }
            assert row[f"runs_{suffix}"] == pytest.approx(len(runs), rel=0.05, abs=2)
            assert row[f"units_{suffix}"] == pytest.approx(
                len(dict(runs)), rel=0.05, abs=2
            )
