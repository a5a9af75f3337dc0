"""Fleet aggregations by day, unit, site and model."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions.grading import FULL_GRADE, PARTIAL_GRADES, count_sum_aggs
from loadswing.functions.times import to_day, floor_time, interval_literal
from loadswing.functions.values import all_not_null
from loadswing.operators.joins import lookup, union_all
from loadswing.settings import RUN_KEYS


def roll_up_cycle_counts(summary: DataFrame, units: DataFrame) -> DataFrame:
    """Roll up per-run cycle counts to unit, site, model and fleet level."""
    level_to_col = {"unit": "unit", "site": "site_id", "model": "unit_model"}
    group_cols = list(level_to_col.values())
    level_labels = [
        F.when(F.grouping(column) == 0, level) for level, column in level_to_col.items()
    ]
    totals = (
        lookup(summary, units.select(*group_cols), ["unit"])
        .groupingSets([*([column] for column in group_cols), []], *group_cols)
        .agg(
            F.coalesce(*level_labels, F.lit("fleet")).alias("rollup_level"),
            F.count("*").alias("runs"),
            *count_sum_aggs(),
        )
    )
    return totals.select("rollup_level", *totals.drop("rollup_level").columns)


def count_daily_cycles(readings: DataFrame, falls: DataFrame) -> DataFrame:
    """Count starts and cycles per unit and day, with rolling 7-day and cumulative cycle totals.

    Only days with readings are included. The windows run over daily aggregates, so their size is
    bounded by the number of days rather than the number of readings.
    """
    day = to_day("local_time").alias("event_day")
    run_days = (
        readings.filter(all_not_null(*RUN_KEYS, "local_time"))
        .select(*RUN_KEYS, day)
        .distinct()
    )
    is_start = F.col("event_day") == F.min("event_day").over(
        Window.partitionBy(*RUN_KEYS)
    )
    graded_df = falls.filter(F.isnotnull("local_time")).select(
        "unit", day, "cycle_type"
    )
    daily_counts = (
        union_all([run_days.withColumn("_start", is_start), graded_df])
        .groupBy("unit", "event_day")
        .agg(
            F.count_if("_start").alias("starts"),
            F.count_if(F.col("cycle_type") == FULL_GRADE).alias("full_cycles"),
            F.count_if(F.col("cycle_type").isin(*PARTIAL_GRADES)).alias(
                "partial_cycles"
            ),
        )
    )
    day_window = Window.partitionBy("unit").orderBy(F.unix_date("event_day"))
    total_cycles = F.sum(F.col("full_cycles") + F.col("partial_cycles"))
    return daily_counts.select(
        "*",
        total_cycles.over(day_window.rangeBetween(-6, 0)).alias("cycles_7d"),
        total_cycles.over(day_window).alias("cycles_to_date"),
    )


def site_load_curve(
    clean_df: DataFrame, units: DataFrame, bucket_size: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sum mean unit loads per site and time bucket, and add the change from the previous bucket."""
    unit_loads = clean_df.groupBy(
        "unit", floor_time("local_time", bucket_size).alias("bucket_start")
    ).agg(F.avg("mwsel").alias("_load"))
    site_loads = (
        lookup(unit_loads, filter_units_with_site(units), ["unit"], "inner")
        .groupBy("site_id", "bucket_start")
        .agg(F.count("*").alias("active_units"), F.sum("_load").alias("total_mw"))
    )
    # Copy each total into the next bucket to avoid a window that sorts a site's entire history.
    start = F.col("bucket_start")
    target_buckets = F.posexplode(
        F.array(start, start + interval_literal(bucket_size))
    ).alias("_age", "bucket_start")
    is_current = F.col("_age") == 0
    current_total = F.max(F.when(is_current, F.col("total_mw")))
    return (
        site_loads.select("site_id", "active_units", "total_mw", target_buckets)
        .groupBy("site_id", "bucket_start")
        .agg(
            F.max(F.when(is_current, F.col("active_units"))).alias("active_units"),
            current_total.alias("total_mw"),
            (current_total - F.max(F.when(~is_current, F.col("total_mw")))).alias(
                "change_mw"
            ),
        )
        .filter(F.isnotnull("active_units"))
    )


def filter_units_with_site(units: DataFrame) -> DataFrame:
    """Return the units with a non-null `site_id`."""
    return units.filter(F.isnotnull("site_id")).select("unit", "site_id")
