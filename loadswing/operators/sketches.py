"""Fleet-wide estimates from mergeable sketches, whose size does not depend on the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions.times import to_day
from loadswing.functions.values import all_not_null, is_finite
from loadswing.operators.joins import lookup
from loadswing.operators.running import cumulative_window
from loadswing.settings import RUN_KEYS

LOAD_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)
DROP_PERCENTILES = (50, 90, 99)

# At these sizes, both quantile sketches have a rank error below 0.1 percentage points.
_PERCENTILE_ACCURACY = 2000
_KLL_SIZE = 4096
# 2^14 registers give distinct counts a standard error of about 0.8 percent.
_HLL_BITS = 14


def load_percentiles(
    readings: DataFrame, units: DataFrame, percentiles: Sequence[int] = LOAD_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the finite loads per unit model, grouping unknown models together."""
    loads = readings.filter(is_finite("mwsel")).select("unit", "reading_id", "mwsel")
    ranks = [percentile / 100 for percentile in percentiles]
    return (
        lookup(loads, units.select("unit", "unit_model"), ["unit"])
        .groupBy("unit_model")
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("mwsel", ranks, _PERCENTILE_ACCURACY).alias("_loads"),
        )
        .select("*", _explode_percentiles(percentiles))
        .select(
            "unit_model",
            "pct",
            "readings",
            F.get("_loads", F.col("_at")).alias("load_mw"),
        )
    )


def drop_percentiles(
    load_drops: DataFrame, percentiles: Sequence[int] = DROP_PERCENTILES
) -> DataFrame:
    """Estimate daily and cumulative percentiles of the graded load drops.

    Each drop is added to one daily sketch, so the window merges only one sketch per calendar day.
    """
    daily_sketches = (
        load_drops.filter(F.isnotnull("local_time"))
        .groupBy(to_day("local_time").alias("event_day"))
        .agg(
            F.count("*").alias("drops_day"),
            F.kll_sketch_agg_double("partial_drop", _KLL_SIZE).alias("_day"),
        )
    )
    to_date_window = cumulative_window(Window.partitionBy("pct").orderBy("event_day"))
    ranks = F.lit([percentile / 100 for percentile in percentiles])

    def get_quantile(sketch: Column) -> Column:
        return F.get(F.kll_sketch_get_quantile_double(sketch, ranks), F.col("_at"))

    return daily_sketches.select("*", _explode_percentiles(percentiles)).select(
        "event_day",
        "pct",
        "drops_day",
        F.sum("drops_day").over(to_date_window).alias("drops_to_date"),
        get_quantile(F.col("_day")).alias("depth_day"),
        get_quantile(
            F.kll_merge_agg_double("_day", _KLL_SIZE).over(to_date_window)
        ).alias("depth_to_date"),
    )


def estimate_active_runs(readings: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct unit and run counts for each day with readings."""
    key_hashes = {"units": F.xxhash64("unit"), "runs": F.xxhash64(*RUN_KEYS)}
    daily_sketches = (
        readings.filter(all_not_null(*RUN_KEYS, "local_time"))
        .groupBy(to_day("local_time").alias("_day"))
        .agg(
            *(
                F.hll_sketch_agg(key_hash, _HLL_BITS).alias(name)
                for name, key_hash in key_hashes.items()
            )
        )
    )
    exploded_sketches = daily_sketches.withColumn(
        "_age", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_event_day = F.col("_age") == 0
    daily_aggs = [
        F.max(F.when(is_event_day, F.hll_sketch_estimate(name))).alias(f"{name}_day")
        for name in key_hashes
    ]
    weekly_aggs = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_7d")
        for name in key_hashes
    ]
    trailing_weeks = exploded_sketches.groupBy(
        F.date_add("_day", F.col("_age")).alias("event_day")
    )
    return trailing_weeks.agg(*daily_aggs, *weekly_aggs).filter(
        F.isnotnull("units_day")
    )


def _explode_percentiles(percentiles: Sequence[int]) -> Column:
    return F.posexplode(F.lit(list(percentiles))).alias("_at", "pct")
