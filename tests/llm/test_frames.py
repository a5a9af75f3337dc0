from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadswing.llm import frames
from loadswing.llm.frames import add_row_number_by_hash


@pytest.mark.parametrize(
    "doc_id, text",
    [("null", "string(id)"), ("7", "'same'")],
    ids=["no id", "one repeated row"],
)
def test_row_numbering_spreads_skewed_key_across_partitions(
    spark, monkeypatch, doc_id, text
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.loadswing.chunkRows", "500")
    skewed_df = session.range(20_000).selectExpr(
        f"if(id % 2 = 0, {doc_id}, id) AS doc_id",
        f"if(id % 2 = 0, {text}, string(id)) AS text",
        "if(id % 2 = 0, 0, id % 3) AS shard",
    )
    numbered_df = add_row_number_by_hash(skewed_df, "shard", ["doc_id"], "slot")
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 5000
    for shard, row_count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(row_count)
        )

    monkeypatch.setattr(frames, "DEFAULT_CHUNK_ROWS", 10**9)
    unchunked_rows = add_row_number_by_hash(
        skewed_df, "shard", ["doc_id"], "slot"
    ).collect()
    assert {row[:4] for row in rows} == set(map(tuple, unchunked_rows))
