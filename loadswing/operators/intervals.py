"""Intervals between consecutive clean readings of a run."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.times import timedelta_to_micros, micros_between
from loadswing.operators.chunks import ChunkPartitioner, drop_overlap_rows
from loadswing.settings import CLEAN_READINGS

# The load is treated as unknown during gaps longer than this.
MAX_BRIDGED_GAP = timedelta(minutes=10)


def partition_clean_readings(
    clean_df: DataFrame, behind: int = 0, ahead: int = 0
) -> tuple[ChunkPartitioner, DataFrame]:
    """Partition clean readings into chunks with `behind` preceding and `ahead` following overlap rows."""
    partitioner = ChunkPartitioner.of(
        clean_df, CLEAN_READINGS.keys, CLEAN_READINGS.order, behind=behind, ahead=ahead
    )
    return partitioner, partitioner.spread(clean_df)


def with_previous_reading(df: DataFrame, partitioner: ChunkPartitioner) -> DataFrame:
    """Add `previous_time`, `previous_mw` and `gap_micros`. All are null on a run's first reading."""
    window = partitioner.window()
    lagged_df = df.withColumns(
        {
            "previous_time": F.lag("local_time").over(window),
            "previous_mw": F.lag("mwsel").over(window),
        }
    )
    return lagged_df.withColumn(
        "gap_micros", micros_between("previous_time", "local_time")
    )


def intervals(clean_df: DataFrame) -> DataFrame:
    """Return each clean reading with the `with_previous_reading` columns for the interval it ends."""
    partitioner, chunked_df = partition_clean_readings(clean_df, behind=1)
    return drop_overlap_rows(with_previous_reading(chunked_df, partitioner))


def load_change() -> Column:
    """Return the change in load since the previous reading."""
    return F.col("mwsel") - F.col("previous_mw")


def is_bridged() -> Column:
    """Return whether a row's interval is short enough to assume the unit ran continuously."""
    return F.col("gap_micros") <= timedelta_to_micros(MAX_BRIDGED_GAP)
