"""Validate and deduplicate raw readings to one valid reading per run and timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.times import interval_literal
from loadswing.functions.values import (
    all_not_null,
    finite_or_null,
    is_finite,
    is_positive,
)
from loadswing.operators.joins import (
    fits_broadcast,
    lookup,
    lookup_high_cardinality,
    prefilter_by_key_hash,
)
from loadswing.operators.tasks import aggregate_high_cardinality
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import materialize

READING_KEY = (*RUN_KEYS, "local_time")

OVERLOAD_RATIO = 1.25
LATENESS_THRESHOLD = timedelta(hours=1)


def is_valid() -> Column:
    """Check that a reading has a unit, run, timestamp and finite load, which may be negative."""
    return all_not_null(*READING_KEY) & is_finite("mwsel")


def invalid_reason() -> Column:
    """Return a reading's first validation failure, or null if it is valid."""
    return (
        F.when(F.isnull("unit"), "missing_unit")
        .when(F.isnull("run_number"), "missing_run")
        .when(F.isnull("local_time"), "missing_time")
        .when(finite_or_null("mwsel").isNull(), "missing_load")
    )


def clean(readings: DataFrame) -> DataFrame:
    """Keep the latest valid record per reading key, and count its valid `deliveries`.

    Uses an aggregate rather than a window, so even a million duplicates of one reading are reduced
    before the shuffle.
    """
    return aggregate_high_cardinality(
        readings.filter(is_valid()),
        READING_KEY,
        F.max("reading_id").alias("reading_id"),
        F.max_by("mwsel", "reading_id").alias("mwsel"),
        F.count("*").alias("deliveries"),
    )


def get_rejected_readings(readings: DataFrame, clean_readings: DataFrame) -> DataFrame:
    """Return the readings missing from their stored `clean` output, each with a `reason`."""
    duplicated = clean_readings.filter(F.col("deliveries") > 1)
    latest_ids = duplicated.select(*READING_KEY, F.col("reading_id").alias("_kept_id"))
    reason = invalid_reason().when(
        F.col("reading_id") != F.col("_kept_id"), "superseded"
    )
    with_reason = join_dedup_candidates(readings, latest_ids).withColumn(
        "reason", reason
    )
    return with_reason.filter(F.isnotnull("reason")).drop("_kept_id")


def join_dedup_candidates(readings: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Join `readings` to `latest_records`, retaining at least the invalid and matching rows.

    Most readings are valid and unique. Those are not shuffled, however large `latest_records` is.
    """
    if fits_broadcast(latest_records):
        return readings.join(F.broadcast(latest_records), list(READING_KEY), "left")
    candidates = prefilter_by_key_hash(
        readings, latest_records, READING_KEY, also=invalid_reason().isNotNull()
    )
    return lookup_high_cardinality(
        materialize(candidates, "doubtful-readings"), latest_records, READING_KEY
    )


def build_quality_report(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Count each unit's incomplete, out-of-range, duplicate and late readings."""
    unit_ratings = units.select(
        "unit",
        F.lit(True).alias("_registered"),
        F.when(is_positive("rated_mw"), F.col("rated_mw")).alias("rated_mw"),
    )
    load = finite_or_null("mwsel")
    keyed_readings = readings.filter(all_not_null(*READING_KEY))
    duplicates_by_key = aggregate_high_cardinality(
        keyed_readings, READING_KEY, (F.count("*") - 1).alias("repeats")
    )
    duplicates_by_unit = (
        duplicates_by_key.filter("repeats > 0")
        .groupBy("unit")
        .agg(F.sum("repeats").alias("repeats"))
    )
    delay = F.col("received_at") - F.col("local_time")
    counts = (
        lookup(readings, unit_ratings, ["unit"])
        .groupBy("unit")
        .agg(
            (F.count("_registered") > 0).alias("registered"),
            F.count("*").alias("readings"),
            F.count_if(F.isnull("run_number")).alias("missing_run"),
            F.count_if(F.isnull("local_time")).alias("missing_time"),
            F.count_if(load.isNull()).alias("missing_load"),
            F.count_if(load < 0).alias("negative_load"),
            F.count_if(load > OVERLOAD_RATIO * F.col("rated_mw")).alias("over_rating"),
            F.count_if(delay > interval_literal(LATENESS_THRESHOLD)).alias("late_rows"),
        )
    )
    return counts.join(duplicates_by_unit, "unit", "left").select(
        *counts.drop("late_rows").columns,
        F.zeroifnull("repeats").alias("repeats"),
        "late_rows",
    )
