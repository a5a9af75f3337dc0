"""Test that task sizes and shuffle volumes stay small as tables grow."""

from __future__ import annotations

import re
import tracemalloc
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from loadswing import count_cycles
from loadswing.jobs import events_table, refresh, retention
from loadswing.jobs.cycle_analysis import write_events
from loadswing.models import regimes
from loadswing.operators.cleaning import (
    join_dedup_candidates,
    clean,
    build_quality_report,
)
from loadswing.operators.fixes import apply_fixes
from loadswing.operators.joins import BROADCAST_BYTES_SETTING, lookup
from loadswing.operators.rainflow import extract_rainflow_cycles
from loadswing.operators.rule_sets import sweep_rules
from loadswing.operators.tasks import TASK_ROWS_SETTING
from loadswing.operators.unit_log import cycles_before_trips
from loadswing.settings import STANDARD_RULES
from tests.helpers import assert_same_rows, minute, make_readings, make_df
from tests.test_scaling import get_physical_plan


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "100")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.loadswing.chunkRows", "128")
    return session


@pytest.fixture
def fleet(small_tasks, tmp_path):
    """Return a Parquet-backed DataFrame with ten runs of sixty readings each."""
    loads = {f"U{unit}": [0, 100, 0, 100, 50] * 12 for unit in range(10)}
    make_readings(small_tasks, loads).coalesce(1).write.parquet(str(tmp_path / "fleet"))
    return small_tasks.read.parquet(str(tmp_path / "fleet"))


def max_shuffle_partitions(df) -> int:
    return max(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\), ", get_physical_plan(df)
            ),
        )
    )


def test_regime_decoding_uses_bounded_memory_for_large_batches():
    def profile_decode(num_blocks):
        features = dict.fromkeys(
            ("level", "drift", "zigzag"), [np.linspace(0, 1, 128)] * num_blocks
        )
        messages = dict.fromkeys(("entering", "leaving"), [[1.0] * 6] * num_blocks)
        batch = pa.record_batch({"block": [0] * num_blocks, **features, **messages})
        tracemalloc.start()
        table = pa.Table.from_batches(regimes._decode(model, [batch]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return table["state"].to_pylist(), peak_bytes

    means = np.array(list(regimes.INITIAL_MEANS.values()))
    model = regimes.RegimeModel(
        np.full(6, 1 / 6), np.full((6, 6), 1 / 6), means, np.ones((6, 3))
    )
    (small_states, small_peak), (large_states, large_peak) = profile_decode(
        500
    ), profile_decode(4000)
    assert large_states == small_states * 8 and large_peak < 2 * small_peak


def test_refresh_sorts_only_run_boundary_rows(spark, tmp_path, monkeypatch):
    sorted_row_counts = []
    original_leading = refresh._leading

    def spy_leading(df, *args):
        sorted_row_counts.append(df.count())
        return original_leading(df, *args)

    monkeypatch.setattr(refresh, "_leading", spy_leading)
    readings = make_readings(spark, {"A": [0, 100, 0, 100, None] * 100})
    readings = readings.withColumn("received_at", F.col("local_time"))
    summary = refresh.WeeklyRefresh(spark, str(tmp_path), readings.schema).catch_up(
        readings
    )
    assert 7 <= min(sorted_row_counts) and max(sorted_row_counts) <= 10
    assert_same_rows(
        summary.drop("batches", "last_batch"), count_cycles(readings).collect()
    )


def test_duplicate_count_partitions_scale_with_row_count(fleet):
    units = make_df(fleet.sparkSession, [("U0", 100.0)], "unit string, rated_mw double")
    readings = fleet.withColumn("received_at", F.col("local_time"))
    report = build_quality_report(
        readings.union(readings.filter("reading_id < 3")), units
    )
    assert max_shuffle_partitions(report) >= 6
    expected = [("U0", 63, 3), *((f"U{unit}", 60, 0) for unit in range(1, 10))]
    assert_same_rows(report.select("unit", "readings", "repeats"), expected)


def test_trip_history_partitions_scale_with_row_count(fleet):
    trips = [(unit, f"U{unit}", minute(30)) for unit in range(10)]
    schema = "entry_id bigint, unit string, trip_time timestamp_ntz"
    drops = fleet.filter("mwsel = 50").selectExpr(
        "*", "0.5d AS cycle_type", "0.6d AS partial_drop"
    )
    history = cycles_before_trips(
        fleet, drops, make_df(fleet.sparkSession, trips, schema)
    )
    assert max_shuffle_partitions(history) >= 12
    assert_same_rows(history, [(*trip, 30, 6, 6, 0.6) for trip in trips])


def test_only_duplicate_and_invalid_rows_join_large_dedup_table(fleet):
    fleet.sparkSession.conf.set(BROADCAST_BYTES_SETTING, "0")
    readings = fleet.withColumn(
        "mwsel", F.when(F.col("reading_id") != 99, F.col("mwsel"))
    )
    dedup_df = (
        fleet.filter("reading_id < 70")
        .withColumnRenamed("reading_id", "kept")
        .drop("mwsel")
    )
    joined_df = join_dedup_candidates(readings, dedup_df).select("reading_id", "kept")
    assert_same_rows(joined_df, [(99, None), *((n, n) for n in range(70))])


def test_clean_distributes_unique_readings_and_preaggregates_hot_key(fleet):
    duplicates = fleet.filter("reading_id = 0").withColumns(
        {
            "reading_id": F.explode(F.sequence(F.lit(1000), F.lit(1299))),
            "mwsel": F.lit(7.0),
        }
    )
    cleaned_df = clean(fleet.union(duplicates))
    assert max_shuffle_partitions(cleaned_df) >= 6 and "LeftSemi" in get_physical_plan(
        cleaned_df
    )
    unique_rows = [
        (row.reading_id, row.mwsel, 1) for row in fleet.collect() if row.reading_id
    ]
    assert_same_rows(
        cleaned_df.select("reading_id", "mwsel", "deliveries"),
        [(1299, 7.0, 301), *unique_rows],
    )


@pytest.mark.parametrize(("least_rows", "is_regrouped"), [(100, False), (101, True)])
def test_events_are_rebalanced_only_to_avoid_small_files(
    fleet, tmp_path, monkeypatch, least_rows, is_regrouped
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(events_table, "LEAST_FILE_ROWS", least_rows)
    assert write_events(fleet, str(tmp_path)).count() == 600
    assert ("REBALANCE" in plans[-1]) == is_regrouped
    assert (tmp_path / "cycle_events" / "event_day=2025-03-03").is_dir()


def test_retention_drops_expired_rows_before_shuffle(fleet, tmp_path, monkeypatch):
    joined_row_counts = []

    def spy_lookup(df, lookup_df, keys):
        if "_first_id" in lookup_df.columns:
            joined_row_counts.append(df.count())
        return lookup(df, lookup_df, keys)

    # The first run has one recently received row, so the entire run is retained.
    events = fleet.selectExpr(
        "*",
        "if(reading_id = 9, TIMESTAMP_NTZ '2026-01-01', local_time) AS received_at",
        "if(reading_id % 60 = 30, 1d, null) AS cycle_type",
    )
    events_table.overwrite_events(events_table.with_event_day(events), str(tmp_path))
    monkeypatch.setattr(retention, "lookup", spy_lookup)
    fleet.sparkSession.conf.set(BROADCAST_BYTES_SETTING, "100")
    retained_df = retention.retire_events(
        fleet.sparkSession, str(tmp_path), datetime(2025, 4, 1)
    )
    expected = [(n, n >= 60) for n in range(600) if n < 60 or n % 30 == 0]
    assert_same_rows(retained_df.select("reading_id", "retired"), expected)
    assert joined_row_counts == [len(expected)]


def test_rainflow_partitions_scale_with_row_count(spark, fleet):
    cycles = extract_rainflow_cycles(fleet)
    assert max_shuffle_partitions(cycles) >= 6
    assert_same_rows(
        cycles,
        extract_rainflow_cycles(spark.read.parquet(*fleet.inputFiles())).collect(),
    )


def test_sweep_partitions_scale_with_rule_count(fleet):
    one_rule, four_rules = (
        sweep_rules(fleet, dict.fromkeys(range(n), STANDARD_RULES)) for n in (1, 4)
    )
    assert 6 <= max_shuffle_partitions(one_rule) < max_shuffle_partitions(four_rules)
    counts = count_cycles(fleet).drop("readings").collect()
    assert_same_rows(four_rules, [(rule, *row) for rule in range(4) for row in counts])


def test_apply_fixes_partitions_scale_with_row_count(fleet):
    fleet.sparkSession.conf.set(BROADCAST_BYTES_SETTING, "0")
    deletes = fleet.filter("reading_id >= 500").withColumn("fix_kind", F.lit("delete"))
    fixed_df = apply_fixes(fleet, deletes)
    assert max_shuffle_partitions(fixed_df) >= 6
    assert_same_rows(fixed_df.select("reading_id"), [(n,) for n in range(500)])
