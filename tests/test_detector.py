"""Tests for the cycle detector: hand-computed cases and property-based checks."""

from __future__ import annotations

from math import inf, nan, sqrt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadswing import (
    CycleRules,
    Series,
    count_cycles,
    detect_cycles,
    graded_falls,
    observed_cycles,
    summarize_events,
)
from loadswing.operators.detector import DERIVED_COLUMNS, DERIVED_SCHEMA
from loadswing.operators.ordering import sort_readings
from loadswing.operators.rule_sets import count_by_unit_rule, load_rules, sweep_rules
from loadswing.sources.tables import require_columns
from tests.helpers import START, assert_same_rows, group_by_run, make_readings, make_df

# Each case holds the input loads, then the expected trends, drops, grades and five cycle counts.
CASES = {
    "full": ([0, 100, 0, 100], [0, 1, -1, 1], [1.0], [1.0], (2, 0, 0, 0, 0)),
    "deep": ([50, 100, 20, 100], [0, 1, -1, 1], [0.8], [0.75], (1, 1, 0, 0, 0)),
    "exactly 75": ([50, 100, 25, 100], [0, 1, -1, 1], [0.75], [0.5], (1, 0, 1, 0, 0)),
    "exactly 50": ([50, 100, 50, 100], [0, 1, -1, 1], [0.5], [0.1], (1, 0, 0, 1, 0)),
    "exactly 10": ([95, 100, 90, 100], [0, 1, -1, 1], [0.1], [0.0], (1, 0, 0, 0, 1)),
    "stale zero": ([0, 100, 10, 100], [0, 1, -1, 1], [1.0], [0.75], (1, 1, 0, 0, 0)),
    "negative": ([50, 100, -10, 100], [0, 1, -1, 1], [1.1], [0.75], (1, 1, 0, 0, 0)),
    "low peak": ([10, 20, 0, 20], [0, 1, -1, 1], [], [], (1, 0, 0, 0, 0)),
    "slow recovery": (
        [50, 100, 0, 100, 110],
        [0, 1, -1, 1, 1],
        [],
        [],
        (1, 0, 0, 0, 0),
    ),
    "no recovery": ([50, 100, 0], [0, 1, -1], [], [], (1, 0, 0, 0, 0)),
    "two": (
        [50, 100, 40, 100, 0, 100],
        [0, 1, -1, 1, -1, 1],
        [0.6, 1],
        [0.5, 1],
        (2, 0, 1, 0, 0),
    ),
    "six rows": ([100] + [5] * 6, [0, -1, -1, -1, -1, -1, 0], [], [], (1, 0, 0, 0, 0)),
    "flat": ([0.1] * 40, [0] * 40, [], [], (1, 0, 0, 0, 0)),
    "ramp": (list(range(7)), [0] + [1] * 6, [], [], (1, 0, 0, 0, 0)),
    "single": ([7], [0], [], [], (1, 0, 0, 0, 0)),
    "no load": ([None, nan], [0, 0], [], [], (1, 0, 0, 0, 0)),
    "null": ([50, 100, None, 0, 100], [0, 1, 0, -1, 1], [1.0], [1.0], (2, 0, 0, 0, 0)),
    "nan": ([50, 100, nan, 0, 100], [0, 1, 0, -1, 1], [1.0], [1.0], (2, 0, 0, 0, 0)),
    "infinite": (
        [50, 100, inf, 0, 100],
        [0, 1, 0, -1, 1],
        [1.0],
        [1.0],
        (2, 0, 0, 0, 0),
    ),
    "peak long ago": (
        [50, 200] + [100] * 300 + [60, 100],
        [0, 1] + [-1] * 5 + [0] * 295 + [-1, 1],
        [0.7],
        [0.5],
        (1, 0, 1, 0, 0),
    ),
}


def case_readings(session):
    return make_readings(session, {name: case[0] for name, case in CASES.items()})


def test_trends_drops_and_grades(session):
    events = group_by_run(detect_cycles(case_readings(session)).collect())
    for name, (_, trends, drops, grades, _) in CASES.items():
        graded = [row for row in events[name, 1] if row.cycle_type is not None]
        assert [row.zscore_norm for row in events[name, 1]] == trends, name
        assert [row.partial_drop for row in graded] == drops, name
        assert [row.cycle_type for row in graded] == grades, name

    ramp_end = events["ramp", 1][-1]
    assert (ramp_end.running_avg, ramp_end.rolling5_avg) == (3, 3.5)
    assert ramp_end.zscore == pytest.approx(2.5 / sqrt(14 / 3))
    assert ramp_end.zscore5 == pytest.approx(2.5 / sqrt(3.5))
    flat_stats = [
        (row.running_std, row.rolling5_std, row.zscore) for row in events["flat", 1]
    ]
    assert flat_stats == [(None, None, None)] + [(0, 0, 0)] * 39


def test_cycle_counts(session):
    summary = count_cycles(case_readings(session))
    assert_same_rows(
        summary, [(name, 1, *case[4], len(case[0])) for name, case in CASES.items()]
    )
    expected = [
        (name, 1, case[4][0] - 1, *case[4][1:4]) for name, case in CASES.items()
    ]
    assert_same_rows(observed_cycles(summary), expected)


def test_carry_trough_grades_slow_recoveries(session):
    loads = {"short": [50, 100, 0, 100, 110], "long": [50, 100, 0, *range(100, 160)]}
    summary = count_cycles(make_readings(session, loads), carry_trough=True).drop(
        "readings"
    )
    assert_same_rows(summary, [(name, 1, 2, 0, 0, 0, 0) for name in loads])


def test_readings_with_null_run_key_have_zero_trend_and_are_not_counted(spark):
    events = detect_cycles(make_readings(spark, {None: [0, 100, 0, 100]}))
    expected_row = tuple(
        0 if name == "zscore_norm" else None for name in DERIVED_COLUMNS
    )
    assert_same_rows(events.select(*DERIVED_COLUMNS), [expected_row] * 4)
    assert summarize_events(events).isEmpty()


def test_tiebreakers_order_equal_timestamps(session):
    readings = case_readings(session)
    tied_readings = readings.withColumn("local_time", F.lit(START)).orderBy(
        F.desc("reading_id")
    )
    assert_same_rows(count_cycles(tied_readings), count_cycles(readings).collect())


def test_supports_custom_series_columns_and_preserves_extra_columns(session):
    readings = session.range(40).select(
        F.lit("pump").alias("asset"),
        F.col("id").alias("step"),
        (F.col("id") % 2 * 10).cast("int").alias("flow"),
        F.create_map(F.lit("n"), "id").alias("tag.set"),
    )
    events = detect_cycles(
        readings, Series(("asset",), "step", "flow"), CycleRules(min_peak=5)
    )
    assert events.columns == [*readings.columns, *DERIVED_COLUMNS]
    require_columns(events, DERIVED_SCHEMA)
    graded = events.filter("cycle_type = 1").collect()
    assert sorted(row["tag.set"]["n"] for row in graded) == list(range(2, 40, 2))


LOADS = st.lists(
    st.sampled_from([None, 0.0, 21.3, 48.7, 100.1, 103.9]), min_size=1, max_size=40
)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(LOADS, min_size=25, max_size=25))
def test_chunking_and_fast_paths_match_full_detection(spark, strained, runs):
    loads = {str(index): run * 3 for index, run in enumerate(runs)}
    events = detect_cycles(make_readings(spark, loads))
    chunked = make_readings(strained, loads)
    assert_same_rows(detect_cycles(chunked), events.collect())
    assert_same_rows(
        count_cycles(chunked).drop("readings"), summarize_events(events).collect()
    )
    falls = graded_falls(chunked)
    assert_same_rows(
        falls, events.filter("cycle_type >= 0").select(falls.columns).collect()
    )


def test_sorting_puts_nulls_last(spark):
    sorted_readings = sort_readings(
        make_readings(spark, {None: [1], "b": [2, 3], "B": [4]})
    )
    assert [row.mwsel for row in sorted_readings.collect()] == [4, 2, 3, 1]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="two rows"):
        CycleRules(frame_rows=1)
    with pytest.raises(ValueError, match="key"):
        Series(keys=())


def test_large_rule_set_is_evaluated_in_multiple_passes(spark):
    rule_exprs = ("2 + int(id % 3) AS frame_rows", "0.1d AS rise_z", "-0.05d AS fall_z")
    rules = load_rules(
        spark.range(300).selectExpr("id AS rule_id", "id AS min_peak", *rule_exprs)
    )
    loads = [0, 150, 0, 150]
    sweep_counts = sweep_rules(make_readings(spark, {"A": loads}), rules)
    assert_same_rows(
        sweep_counts, [(n, "A", 1, 1 + (n < 150), 0, 0, 0, 0) for n in range(300)]
    )

    units = make_df(
        spark, [(str(n), n) for n in range(300)], "unit string, rule_id bigint"
    )
    unit_counts = count_by_unit_rule(
        make_readings(spark, {str(n): loads for n in range(301)}), units, rules
    )
    expected = [(str(n), 1, n, 1 + (n < 150), 0, 0, 0, 0) for n in range(300)]
    assert_same_rows(unit_counts, [*expected, ("300", 1, None, 2, 0, 0, 0, 0)])


def test_sweep_without_rules_is_empty(spark):
    assert sweep_rules(case_readings(spark), {}).isEmpty()
