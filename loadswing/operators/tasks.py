"""Shuffle partition sizing based on row counts.

Spark sizes tasks by compressed bytes. Readings compress so well that one task can end up sorting
or hashing millions of rows. Estimates only affect partitioning; every row is still processed.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadswing.sources.files import checkpoint

TASK_ROWS_SETTING = "spark.loadswing.taskRows"
DEFAULT_TASK_ROWS = 500_000
# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLES_PER_TASK = 100
# Deliberately low, so that sampling is skipped only for files that are certain to have few rows.
_MIN_ROW_BYTES = 4


def estimate_num_tasks(spark: SparkSession, total_rows: float) -> int:
    """Return the number of tasks to use for approximately `total_rows` rows."""
    return max(_get_min_tasks(spark), ceil(total_rows / _get_rows_per_task(spark)))


def needs_more_tasks(spark: SparkSession, total_rows: float) -> bool:
    """Return whether `total_rows` needs more tasks than the minimum Spark uses for a shuffle."""
    return estimate_num_tasks(spark, total_rows) > _get_min_tasks(spark)


def deal(df: DataFrame, keys: Sequence[str], total_rows: float) -> DataFrame:
    """Repartition if needed for an immediately following window, join or aggregation by `keys`."""
    spark = df.sparkSession
    if not needs_more_tasks(spark, total_rows):
        return df
    return df.repartition(estimate_num_tasks(spark, total_rows), *keys)


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` that are nearly unique per row. Keys must not be null.

    Map-side partial aggregation would hold a whole input split in memory without reducing it.
    It is therefore used only for hot keys, each of which would otherwise cause a skewed task.
    """
    spark, keys = df.sparkSession, list(keys)

    def aggregate_by_keys(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggregates)

    if not needs_more_tasks(spark, estimate_input_bytes(df) / _MIN_ROW_BYTES):
        return aggregate_by_keys(df)
    key_counts = estimate_key_counts(df, keys)
    is_hot = F.col("count") > _get_rows_per_task(spark) / 4
    total_rows, num_hot_keys = key_counts.agg(
        F.zeroifnull(F.sum("count")), F.count_if(is_hot)
    ).first()
    if not num_hot_keys:
        return aggregate_by_keys(deal(df, keys, total_rows))
    hot_keys = (
        key_counts.filter(is_hot).orderBy(F.desc("count"), *keys).limit(MAX_HOT_KEYS)
    )
    non_hot_results = aggregate_by_keys(
        deal(df.join(F.broadcast(hot_keys), keys, "anti"), keys, total_rows)
    )
    return non_hot_results.unionByName(
        aggregate_by_keys(df.join(F.broadcast(hot_keys), keys, "semi"))
    )


def estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each key's `count` from a small sample. Reliable only for hot keys and the total."""
    fraction = min(1.0, _SAMPLES_PER_TASK / _get_rows_per_task(df.sparkSession))
    sampled_keys = df.select(*keys).sample(fraction, seed=0)
    return checkpoint(
        sampled_keys.groupBy(*keys).agg((F.count("*") / fraction).alias("count"))
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest file-based source of `df`, without scanning it."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [leaves.apply(i) for i in range(leaves.size())]
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    return max(
        (size for relation in relations if (size := relation.sizeInBytes()) < 2**62),
        default=0,
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if rows_per_task < 1:
        raise ValueError(f"{TASK_ROWS_SETTING} must be at least 1")
    return rows_per_task


def _get_min_tasks(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, spark.sparkContext.defaultParallelism)
