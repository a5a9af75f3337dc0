"""Helpers for adding columns to an arbitrary DataFrame without column name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions.values import quoted, row_hash, uniform_hash
from loadswing.operators.chunks import DEFAULT_CHUNK_ROWS, ChunkPartitioner
from loadswing.operators.joins import lookup
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.sources.files import checkpoint, materialize

_BUCKETS_PER_PARTITION = 4
_BUCKET_KEY = ["_group", "_lane"]
_BUCKET_SORT_COLUMNS = ["_draw", "_tiebreak"]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once, and add its fields as columns."""
    packed = df.select(pack_row(df), struct_col.alias("_fields"))
    field_names = packed.schema["_fields"].dataType.names
    return unpack_row(packed.select("_row", "_fields.*"), df, field_names)


def filter_single_eval(df: DataFrame, condition: Column) -> DataFrame:
    """Filter by a condition that is evaluated once per row."""
    packed = df.select(pack_row(df), condition.alias("_kept"))
    return unpack_row(packed.filter("_kept"), df, [])


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, how: str = "left", **keys: Column
) -> DataFrame:
    """Join `df` to `lookup_df`. `keys` maps each lookup key column to an expression on `df`.

    Uses a broadcast join if `lookup_df` is small enough, and a salted join otherwise.
    """
    keyed = df.select(
        pack_row(df),
        row_hash(df.schema).alias("_spread"),
        *(value.alias(name) for name, value in keys.items()),
    )
    added_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup_df.columns if name not in keys]
    )
    return unpack_row(lookup(keyed, lookup_df, list(keys), how), df, added_cols)


def add_row_number_by_hash(
    df: DataFrame, group_col: str, id_cols: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, ordered by a hash of `id_cols`.

    To avoid sending a whole group to one task, each is split into hash-range buckets in proportion
    to its row count, and each bucket's numbering is offset by the rows in earlier buckets. A bucket
    oversized by a hot key is split further. The numbers are independent of the partitioning.
    `group_col` must not contain nulls. `group_col` and `id_cols` are read three times.
    """
    group_sizes = checkpoint(df.groupBy(F.col(group_col).alias("_group")).count())
    total_rows = group_sizes.agg(F.sum("count")).first()[0] or 1
    num_buckets = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_per_group = group_sizes.select(
        "_group", F.ceil(F.col("count") / total_rows * num_buckets).alias("_lanes")
    )

    hashed = df.select(
        pack_row(df),
        F.col(group_col).alias("_group"),
        uniform_hash(*id_cols).alias("_draw"),
        row_hash(df.schema).alias("_tiebreak"),
    )
    bucket_id = F.floor(F.col("_draw") * F.col("_lanes"))
    bucketed = lookup(hashed, buckets_per_group, ["_group"]).withColumn(
        "_lane", bucket_id
    )
    running_total = F.sum("count").over(Window.partitionBy("_group").orderBy("_lane"))
    is_oversized = F.col("count") > max(
        _BUCKETS_PER_PARTITION * total_rows / num_buckets, DEFAULT_CHUNK_ROWS
    )
    bucket_stats = {"_before": running_total - F.col("count"), "_is_full": is_oversized}
    offsets = checkpoint(
        bucketed.groupBy(*_BUCKET_KEY).count().withColumns(bucket_stats).drop("count")
    )

    with_offsets = lookup(bucketed, offsets, _BUCKET_KEY)
    row_number = F.row_number().over(
        Window.partitionBy(*_BUCKET_KEY).orderBy(*_BUCKET_SORT_COLUMNS)
    )
    ranked = with_offsets.filter("NOT _is_full").withColumn("_place", row_number)
    if not offsets.filter("_is_full").isEmpty():
        ranked_oversized = _number_oversized_buckets(with_offsets.filter("_is_full"))
        ranked = ranked.union(ranked_oversized.select(ranked.columns))
    numbered = ranked.select("_row", F.expr("_before + _place - 1").alias(name))
    return unpack_row(numbered, df, [name])


def add_row_number_in_order(
    df: DataFrame, group_col: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add zero-based row numbers within each group of a materialized DataFrame, chunk by chunk.

    `order` must have no ties within a group.
    """
    partitioner = ChunkPartitioner.of(df, [group_col], order)
    numbered = with_running_aggregates(
        partitioner.spread(df), partitioner, _place=RunningAggregate.count()
    )
    return numbered.select(*df.columns, (F.col("_place") - 1).alias(name))


def _number_oversized_buckets(df: DataFrame) -> DataFrame:
    """Number rows chunk by chunk, after materializing them with a unique ID to break ties."""
    with_ids = materialize(
        df.withColumn("_serial", F.monotonically_increasing_id()), "lanes"
    )
    partitioner = ChunkPartitioner.of(
        with_ids, _BUCKET_KEY, [*_BUCKET_SORT_COLUMNS, "_serial"]
    )
    return with_running_aggregates(
        partitioner.spread(with_ids), partitioner, _place=RunningAggregate.count()
    )


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a `_row` struct so they cannot collide with temporary columns."""
    return F.struct(*map(quoted, df.columns)).alias("_row")


def unpack_row(
    packed: DataFrame, source_df: DataFrame, added_cols: Sequence[str]
) -> DataFrame:
    """Restore the columns of `source_df` from `_row`, followed by `added_cols`."""
    replaced = {name.lower() for name in added_cols}
    source_cols = [
        F.col("_row")[name].alias(name)
        for name in source_df.columns
        if name.lower() not in replaced
    ]
    return packed.select(*source_cols, *added_cols)
