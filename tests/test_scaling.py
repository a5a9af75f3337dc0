"""Tests for the primitives that keep a skewed key from being processed in a single task."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadswing import count_cycles, detect_cycles
from loadswing.functions import moments
from loadswing.operators import chunks as chunking
from loadswing.operators.chunks import CHUNK_COLUMN, IS_OWNED_COLUMN, ChunkPartitioner
from loadswing.operators.cleaning import clean
from loadswing.operators.coincidence import co_cycling_groups
from loadswing.operators.components import find_components_by_group
from loadswing.operators.joins import lookup, salted_join
from loadswing.operators.kernels import map_chunks, take_with_columns
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.operators.setpoints import with_floored_sum
from loadswing.operators.time_frames import count_cycles_by_time
from loadswing.settings import Series
from loadswing.sources.files import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from loadswing.sources.tables import read_readings
from tests.helpers import assert_same_rows, minute, make_df


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark, num_rows=300_000):
    """Build a DataFrame where a third of the rows have key 0, half of them with a null time."""
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 0, 1 + id div 300) AS key",
        "if(id % 2 = 0, 5, null) AS time",
        "id",
    )


def test_splits_only_long_series_into_balanced_chunks(spark):
    df = make_skewed_df(spark)
    chunked_df = ChunkPartitioner.of(
        df, ["key"], ["time", "id"], behind=5, ahead=2
    ).spread(df)
    counts = F.count("*").alias("seen"), F.count_if(IS_OWNED_COLUMN).alias("own")
    sizes = chunked_df.groupBy("key", CHUNK_COLUMN).agg(*counts).collect()
    assert sum(size.own for size in sizes) == 300_000
    assert sum(size.seen for size in sizes) < 310_000
    assert max(size.seen for size in sizes) < 1.5 * chunking.DEFAULT_CHUNK_ROWS
    assert {size.key for size in sizes if size[CHUNK_COLUMN] is not None} == {0}


def test_chunk_count_is_bounded(strained, monkeypatch):
    monkeypatch.setattr(chunking, "MAX_CHUNKS", 200)
    df = strained.range(50_000).selectExpr("id % 2 AS key", "id")
    assert 20 < ChunkPartitioner.of(df, ["key"], ["id"]).ranges.count() <= 200


def test_wide_keys_reduce_chunk_count(strained, monkeypatch):
    monkeypatch.setattr(chunking, "MAX_RANGE_BYTES", 200_000)
    df = strained.range(20_000).selectExpr("repeat(string(id % 2), 1000) AS key", "id")
    assert 20 < ChunkPartitioner.of(df, ["key"], ["id"]).ranges.count() <= 200


def test_wrong_size_estimate_does_not_change_chunk_ranges(strained, monkeypatch):
    df = make_skewed_df(strained, 3000)
    expected = ChunkPartitioner.of(df, ["key"], ["id"]).ranges.collect()
    monkeypatch.setattr(chunking, "_input_bytes", lambda _: 10**15)
    assert_same_rows(ChunkPartitioner.of(df, ["key"], ["id"]).ranges, expected)


def test_sorting_samples_in_chunks_gives_same_ranges(strained, monkeypatch):
    df = make_skewed_df(strained, 9000)
    expected = ChunkPartitioner.of(
        df, ["key"], ["time", "id"], behind=5, ahead=2
    ).ranges.collect()
    monkeypatch.setattr(chunking, "MAX_MARKS_PER_SORT", 2000)
    samples = df.select("key", chunking.position(["time", "id"]).alias("_position"))
    sort_sizes = (
        chunking._index_samples(samples, ["key"], 3000, 5, 2)
        .groupBy("key", CHUNK_COLUMN)
        .count()
    )
    assert sort_sizes.agg(F.max("count")).first()[0] < 500
    actual = ChunkPartitioner.of(
        df, ["key"], ["time", "id"], behind=5, ahead=2
    ).ranges.collect()
    assert sorted(actual) == sorted(expected)


def test_range_and_block_time_frames_give_same_counts(spark, data_dir):
    readings = materialize(
        clean(read_readings(spark, str(data_dir / "sf0.01"))), "clean"
    )
    by_range = count_cycles_by_time(readings, dense_rows=10**9)
    assert (
        get_physical_plan(by_range).count("Exchange"),
        get_physical_plan(by_range).count("Sort "),
    ) == (1, 1)
    for dense_rows in (1, 8):
        assert_same_rows(
            count_cycles_by_time(readings, dense_rows=dense_rows), by_range.collect()
        )


def test_direct_links_at_large_site_match_brute_force(spark):
    rng = Random(0)
    drops = [(str(rng.randrange(200)), rng.randrange(80) / 4) for _ in range(300)]
    drops_df = make_df(
        spark,
        [(n, unit, minute(time), 1.0) for n, (unit, time) in enumerate(drops)],
        "reading_id bigint, unit string, local_time timestamp_ntz, cycle_type double",
    )
    neighbours = defaultdict(set)
    for unit, time in drops:
        neighbours[unit] |= {
            other for other, other_time in drops if abs(other_time - time) <= 2
        }
    units = make_df(
        spark, [(unit, 1) for unit in neighbours], "unit string, site_id bigint"
    )
    links = co_cycling_groups(drops_df, units).select("unit", "links")
    assert_same_rows(
        links, [(unit, len(linked) - 1) for unit, linked in neighbours.items()]
    )


def test_chunks_include_overlap_rows_across_all_tree_levels(strained):
    df = strained.range(8000).selectExpr("id div 9000 AS key", "id")
    partitioner = ChunkPartitioner.of(df, ["key"], ["id"], behind=10, ahead=3)
    assert partitioner.most_per_series > 32 * 32
    visible_ids = defaultdict(list)
    owned_ids = defaultdict(list)
    for row in partitioner.spread(df).orderBy("id").collect():
        visible_ids[row[CHUNK_COLUMN]].append(row.id)
        owned_ids[row[CHUNK_COLUMN]] += [row.id] * row[IS_OWNED_COLUMN]
    assert [i for chunk in sorted(owned_ids) for i in owned_ids[chunk]] == list(
        range(8000)
    )
    for chunk, ids in owned_ids.items():
        assert visible_ids[chunk] == list(
            range(max(ids[0] - 10, 0), min(ids[-1] + 4, 8000))
        )


def test_running_aggregates(session):
    rng = Random(0)
    values = [None] * 20 + [
        rng.choice([None, 10**9 + rng.randrange(99)]) for _ in range(200)
    ]
    df = make_df(
        session, [(1, *row) for row in enumerate(values)], "key int, at int, x bigint"
    )
    partitioner = ChunkPartitioner.of(df, ["key"], ["at"])
    result = with_running_aggregates(
        partitioner.spread(df),
        partitioner,
        total=RunningAggregate.sum("x"),
        previous=RunningAggregate.latest("x").before(),
        least_to_come=RunningAggregate.min("x").backward(),
        greatest=RunningAggregate.max("x").overall(),
        in_lap=RunningAggregate.sum_since(F.lit(1), F.col("at") % 30 == 0),
        spread=RunningAggregate.moments("x"),
    )
    for row in result.withColumn(
        "spread", moments.deviation(F.col("spread"))
    ).collect():
        preceding, prefix, suffix = (
            [value for value in frame if value is not None]
            for frame in (values[: row.at], values[: row.at + 1], values[row.at :])
        )
        assert row.total == (sum(prefix) if prefix else None)
        assert row.previous == (preceding[-1] if preceding else None)
        assert row.least_to_come == min(suffix, default=None)
        assert row.greatest == max(preceding + suffix)
        assert row.in_lap.total == row.at % 30 + 1
        assert row.spread == (
            pytest.approx(np.std(prefix, ddof=1)) if len(prefix) > 1 else None
        )


def test_floored_sum_matches_recurrence(session):
    steps = [2, -5, 3, -1, -(2**63), -(2**63)] + Random(0).choices(range(-9, 10), k=300)
    df = make_df(
        session, [(1, *row) for row in enumerate(steps)], "key int, at int, step long"
    )
    levels = list(
        accumulate(steps, lambda level, step: max(level + step, 0), initial=0)
    )
    expected = [
        (1, n, step, levels[n + 1], levels[n] + step < 0)
        for n, step in enumerate(steps)
    ]
    assert levels[1:5] == [2, 0, 3, 2]
    assert_same_rows(
        with_floored_sum(df, Series(("key",), "at", "step"), "level"), expected
    )


def test_kernels_receive_complete_sorted_chunks(spark):
    def summarize_chunks(table, bounds):
        ids_by_chunk = np.split(table["id"].to_numpy(), bounds[1:-1])
        in_order = [bool((np.diff(ids) > 0).all()) for ids in ids_by_chunk]
        return take_with_columns(
            table, bounds[:-1], size=np.diff(bounds), in_order=in_order
        )

    df = make_skewed_df(spark, 900_000)
    key_partitioner = ChunkPartitioner(keys=("key",), order=("id",))
    summary = map_chunks(
        df, key_partitioner, summarize_chunks, "size bigint, in_order boolean"
    )
    expected = [(key, size, True) for key, size in df.groupBy("key").count().collect()]
    assert_same_rows(summary.select("key", "size", "in_order"), expected)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_regular_join(strained, how):
    df = make_skewed_df(strained, 3000).withColumn("key", F.nullif("key", F.lit(4)))
    lookup_df = make_df(
        strained, [(0, "a"), (0, "b"), (2, "c"), (None, "d")], "key long, tag string"
    )
    salted_df = salted_join(df, lookup_df, ["key"], how, rows_per_salt=50)
    assert_same_rows(salted_df, df.join(lookup_df, "key", how).collect())


def test_lookup_broadcasts_only_within_size_limit(spark, strained):
    for session, is_salted in ((spark, False), (strained, True)):
        joined_df = lookup(
            make_skewed_df(session), session.range(9).toDF("key"), ["key"]
        )
        assert ("_salt" in get_physical_plan(joined_df)) == is_salted


def test_connected_components_of_chain_and_star_graphs(session):
    chain = Random(0).sample(range(100), 60)
    edges = [(1, *pair) for pair in zip(chain, chain[1:])] + [(1, 300, 300)]
    edges += [(2, 250, leaf) for leaf in range(200, 230)]
    expected = [(node, min(chain)) for node in sorted(chain)[1:]]
    expected += [(node, 200) for node in (*range(201, 230), 250)]
    graph = make_df(session, edges, "site int, node bigint, other bigint")
    assert_same_rows(find_components_by_group(graph, "site"), expected)


def test_scratch_uses_shared_folder_and_cleanup_is_scoped(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    long_lived_df = materialize(session.range(3), "lasting")
    with short_lived_scratch(session):
        materialize(long_lived_df, "brief")
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1 and long_lived_df.count() == 3


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )
    stub_df = SimpleNamespace(
        sparkSession=SimpleNamespace(conf={}, sparkContext=context)
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        ChunkPartitioner.of(stub_df, ["key"], ["time"])


@pytest.mark.parametrize("operator", [count_cycles, detect_cycles])
def test_unskewed_runs_use_one_shuffle_one_sort_and_no_python_udfs(
    spark, data_dir, operator
):
    plan = get_physical_plan(operator(read_readings(spark, str(data_dir / "sf0.001"))))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
    assert "Python" not in plan and "Arrow" not in plan


def test_count_cycles_scans_once_and_prunes_columns(strained, awkward_fleet):
    plan = get_physical_plan(count_cycles(read_readings(strained, awkward_fleet)))
    assert plan.count("load_readings.parquet") <= 1
    assert "remark" not in plan and "received_at" not in plan
    assert "PushedFilters: [IsNotNull(unit), IsNotNull(run_number)]" in plan
    assert "SinglePartition" not in plan and "NestedLoop" not in plan


def test_second_pass_over_chunked_run_pushes_down_key_filter(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(
        detect_cycles(read_readings(session, str(data_dir / "sf0.1")))
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    pushed_filters = (
        "GreaterThanOrEqual(unit,TS-000000), LessThanOrEqual(unit,TS-000000)"
    )
    assert [pushed_filters in scan for scan in scans] == [False, True, False]
    assert "remark" not in scans[1] and "SinglePartition" not in plan
