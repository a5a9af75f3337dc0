"""Prune the events of old runs, keeping only the rows that their cycle counts depend on."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadswing.functions.times import timestamp_literal
from loadswing.functions.values import all_not_null
from loadswing.jobs.events_table import EVENT_DAY_COLUMN, open_events_table
from loadswing.operators.joins import fits_broadcast, lookup, prefilter_by_key_hash
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import materialize
from loadswing.sources.stored import partition_names


def retire_events(spark: SparkSession, output: str, cutoff: datetime) -> DataFrame:
    """Delete expired rows from the `cycle_events` table and return it with a `retired` flag.

    A run is retired if all its rows were received before `cutoff`. Its graded rows are retained, as
    is its first row so that its start is still counted. A row with a null run key expires based on
    its own `received_at`. Only day partitions with expired rows are rewritten, so rerunning with
    the same cutoff rewrites nothing.
    """
    table = open_events_table(spark, output)
    is_old = F.col("received_at") < timestamp_literal(str(cutoff))
    first_row = F.min(F.struct(F.isnull("local_time"), "local_time", "reading_id"))
    has_run_key = all_not_null(*RUN_KEYS)
    is_old_null_safe = is_old.eqNullSafe(True)
    runs = (
        table.read()
        .filter(has_run_key)
        .groupBy(*RUN_KEYS)
        .agg(
            F.bool_and(is_old).alias("retired"),
            first_row["reading_id"].alias("_first_id"),
            F.bool_or(is_old_null_safe).alias("_any_old"),
            F.bool_and(is_old_null_safe & F.isnotnull("reading_id")).alias("_plain"),
        )
    )
    runs = materialize(runs.filter("_any_old"), "old-runs")
    retired_runs = runs.filter("retired").select(*RUN_KEYS, "_first_id")
    # For all other runs (the vast majority), `retired` can be derived from each row alone.
    mixed_runs = runs.filter(~F.col("_plain")).select(*RUN_KEYS, "retired")

    is_prunable = F.isnull("cycle_type") & (F.col("reading_id") != F.col("_first_id"))
    is_expired = F.when(has_run_key, is_prunable).otherwise(is_old).eqNullSafe(True)

    def drop_expired_rows(events: DataFrame) -> DataFrame:
        if not fits_broadcast(retired_runs):
            # The join requires a shuffle, so drop the rows known to be expired first.
            first_row_keys = retired_runs.withColumnRenamed("_first_id", "reading_id")
            may_be_retained = (
                ~is_old_null_safe | F.isnotnull("cycle_type") | F.isnotnull("retired")
            )
            flagged_events = lookup(events, mixed_runs, RUN_KEYS)
            events = prefilter_by_key_hash(
                flagged_events,
                first_row_keys,
                first_row_keys.columns,
                also=may_be_retained,
            ).drop("retired")
        return lookup(events, retired_runs, RUN_KEYS).filter(~is_expired)

    table.revise(
        _find_days_with_expired_rows(table.read(), retired_runs, is_old),
        drop_expired_rows,
    )
    is_retired = F.coalesce("retired", has_run_key & is_old_null_safe)
    return lookup(table.read(), mixed_runs, RUN_KEYS).withColumn("retired", is_retired)


def _find_days_with_expired_rows(
    events: DataFrame, retired_runs: DataFrame, is_old: Column
) -> list[str]:
    """Return the day partitions that contain expired rows.

    A retired run has expired rows on a day unless all its ungraded rows have the first row's id.
    """
    has_run_key = all_not_null(*RUN_KEYS)
    first_id = F.col("_first_id")
    daily_id_ranges = (
        events.filter(F.when(has_run_key, F.isnull("cycle_type")).otherwise(is_old))
        .groupBy(*RUN_KEYS, EVENT_DAY_COLUMN)
        .agg(F.min("reading_id").alias("_low"), F.max("reading_id").alias("_high"))
    )
    has_expired = (
        ~has_run_key | (F.col("_low") != first_id) | (F.col("_high") != first_id)
    )
    return partition_names(
        daily_id_ranges.join(retired_runs, list(RUN_KEYS), "left").filter(has_expired),
        EVENT_DAY_COLUMN,
    )
