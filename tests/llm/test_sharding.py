from __future__ import annotations

from collections import defaultdict
from random import Random

from pyspark.sql import functions as F

from loadswing.llm.queries import document_shards
from loadswing.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_published_algorithm(spark):
    rng = Random(1)
    shard_counts = (1, 2, 24, 25, 1000, 2**31 - 1)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    df = make_df(spark, [(key,) for key in keys], "key long")
    for key, *shards in df.select(
        "key", *(jump_hash(df.key, n) for n in shard_counts)
    ).collect():
        assert shards == [reference_jump_hash(key, count) for count in shard_counts]


def test_adding_shards_moves_proportional_fraction_of_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(assign_shards(df, n).drop("slot").collect()) for n in (24, 30)
    )
    moves = {
        row.doc_id: row.grown_shard
        for row in find_rows_to_reshard(df, 24, 30).collect()
    }
    assert {**before, **moves} == after
    assert 0.19 < len(moves) / 20_000 < 0.21


def test_slots_are_contiguous_with_hot_key_nulls_and_duplicates(session):
    documents = make_documents(session, ["text"] * 900, ["hot", "hot", None, *"abcdef"])
    null_id_df = documents.limit(3).withColumn("doc_id", F.lit(None))
    df = with_conflicting_columns(documents.union(documents).union(null_id_df))
    sharded_df = assign_shards(df, 4, key="source")
    assert sharded_df.columns == [
        *(name for name in df.columns if name != "slot"),
        "shard",
        "slot",
    ]
    slots_by_shard = defaultdict(list)
    shards_by_source = defaultdict(set)
    for row in sharded_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        shards_by_source[row.source].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, slots_by_shard.values())) == 1803 and set(
        map(len, shards_by_source.values())
    ) == {1}


def test_shard_key_can_be_any_column_with_values_of_any_length(spark):
    rows = assign_shards(
        make_df(spark, zip(EDGE_CASE_TEXTS), "url string"), 3, key="url"
    ).collect()
    assert {row.url for row in rows} == set(EDGE_CASE_TEXTS)
    assert len({(row.shard, row.slot) for row in rows}) == len(EDGE_CASE_TEXTS)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(spark.range(200).toDF("doc_id"), 3)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=30)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert sorted(written_df.collect()) == sorted(sharded_df.collect())


def test_document_shards_computes_byte_sizes_without_python_udfs(spark, tmp_path):
    make_documents(spark, [None, "", "é"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    shards = document_shards(spark, str(tmp_path))
    actual = [row[:3] for row in sorted(shards.collect())]
    assert actual == [(0, 8, 0), (1, 8, 0), (2, 10, 235179326)]
    assert "Python" not in get_physical_plan(
        shards
    ) and "SinglePartition" not in get_physical_plan(shards)
    assert assign_shards(make_documents(spark, []), 24).count() == 0
