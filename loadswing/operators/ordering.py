"""Global ordering and row numbering of readings, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions.values import all_not_null, quoted
from loadswing.operators.chunks import CHUNK_COLUMN, ChunkPartitioner
from loadswing.settings import RAW_READINGS, Series


def sort_readings(readings: DataFrame, series: Series = RAW_READINGS) -> DataFrame:
    """Sort by series and time, nulls last."""
    return readings.orderBy(*map(F.asc_nulls_last, (*series.keys, *series.order)))


def number_readings(readings: DataFrame, series: Series = RAW_READINGS) -> DataFrame:
    """Add 1-based row numbers in `sort_readings` order.

    `table_position` is the global row number, and `run_position` is the row number within the
    series. A row with a null key belongs to no series, so its `run_position` is null.
    """
    # Number the table as two long series: rows with a non-null leading key, then rows with a null one.
    leading_key = F.col(series.keys[0])
    flagged_df = readings.withColumn("_trailing", leading_key.isNull())
    non_null_count = readings.agg(F.count(leading_key)).first()[0]

    partitioner = ChunkPartitioner.of(
        flagged_df, ["_trailing"], (*series.keys, *series.order)
    )
    chunked_df = partitioner.spread(flagged_df)
    series_window = Window.partitionBy(*partitioner.partition).orderBy(
        *map(F.asc_nulls_last, series.keys)
    )
    numbered_df = chunked_df.withColumns(
        {
            "_place": F.row_number().over(partitioner.window()).cast("long"),
            "_series_start": F.rank().over(series_window),
        }
    )
    table_position = F.col("_place") + F.when(
        F.col("_trailing"), non_null_count
    ).otherwise(0)
    run_position = F.col("_place") - F.col("_series_start") + 1
    if partitioner.any_cut:
        # Safe to broadcast: one row per chunk, bounded in count and bytes by `ChunkPartitioner.of`.
        chunk_offsets = F.broadcast(
            _compute_chunk_offsets(chunked_df, partitioner, series.keys)
        )
        numbered_df = numbered_df.join(
            chunk_offsets, list(partitioner.partition), "left"
        )
        table_position += F.zeroifnull("_before")
        run_position += F.zeroifnull(
            F.when(F.col("_series_start") == 1, F.col("_series_before"))
        )
    return numbered_df.select(
        *map(quoted, readings.columns),
        table_position.alias("table_position"),
        F.when(all_not_null(*series.keys), run_position).alias("run_position"),
    )


def _compute_chunk_offsets(
    chunked_df: DataFrame, partitioner: ChunkPartitioner, keys: Sequence[str]
) -> DataFrame:
    """Count the rows preceding each chunk, both in total and within the series it continues."""

    def count_preceding_rows(*partition_keys: str) -> Column:
        chunk_window = Window.partitionBy(*partition_keys).orderBy(CHUNK_COLUMN)
        return F.sum("count").over(
            chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return (
        chunked_df.groupBy(*partitioner.partition, *keys)
        .count()
        .withColumn("_series_before", count_preceding_rows(*keys))
        .groupBy(*partitioner.partition)
        .agg(
            F.sum("count").alias("count"),
            F.max("_series_before").alias("_series_before"),
        )
        .withColumn("_before", count_preceding_rows(*partitioner.keys))
        .drop("count")
    )
