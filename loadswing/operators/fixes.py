"""Corrections to clean readings, and their effect on the cycle counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.values import all_not_null, finite_or_null
from loadswing.operators.cleaning import READING_KEY, clean
from loadswing.operators.detector import graded_falls
from loadswing.operators.joins import lookup, lookup_high_cardinality
from loadswing.settings import RUN_KEYS, Series
from loadswing.sources.files import materialize


def invalid_fix_reason() -> Column:
    """Return the reason a fix is invalid, or null if it is valid."""
    fix_kind = F.col("fix_kind")
    return (
        F.when(~all_not_null(*READING_KEY), "missing_key")
        .when(fix_kind.isNull() | ~fix_kind.isin("upsert", "delete"), "unknown_kind")
        .when((fix_kind == "upsert") & finite_or_null("mwsel").isNull(), "missing_load")
    )


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest valid fix for each reading, breaking ties by highest `fix_id`.

    A null `issued_at` sorts earliest. This is safe to apply incrementally: deduplicating a previous
    result together with new fixes is equivalent to deduplicating all fixes.
    """
    latest_fix = F.max(F.struct("issued_at", "fix_id", "fix_kind", "mwsel")).alias(
        "fix"
    )
    valid_fixes = fixes.filter(invalid_fix_reason().isNull())
    return (
        valid_fixes.groupBy(*READING_KEY).agg(latest_fix).select(*READING_KEY, "fix.*")
    )


def apply_fixes(target_df: DataFrame, latest_fixes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to readings that hold a key, `mwsel` and the `fix_id` that set it."""
    unchanged_df = lookup_high_cardinality(
        target_df, latest_fixes.select(*READING_KEY), READING_KEY, "anti"
    )
    upserts = latest_fixes.filter(F.col("fix_kind") == "upsert")
    return unchanged_df.unionByName(upserts.select(*target_df.columns))


def compute_restated_counts(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return the cycle counts, by run and grade, that change when `fixes` are applied to clean readings.

    Only runs referenced by a fix are graded. The before and after versions are graded together.
    """
    latest_fixes = get_latest_fixes(fixes)
    affected_readings = lookup(
        readings, latest_fixes.select(*RUN_KEYS).distinct(), RUN_KEYS, "semi"
    )
    joined_df = clean(affected_readings).join(
        latest_fixes.withColumnRenamed("mwsel", "_fixed_mw"), list(READING_KEY), "full"
    )
    fix_kind = F.col("fix_kind")
    corrected_load = F.when(fix_kind.isNull(), F.col("mwsel")).when(
        fix_kind == "upsert", F.col("_fixed_mw")
    )
    exploded_loads = F.posexplode(F.array("mwsel", corrected_load)).alias(
        "_version", "mwsel"
    )
    versions_df = joined_df.select(*READING_KEY, exploded_loads).filter(
        F.isnotnull("mwsel")
    )
    return (
        graded_falls(
            materialize(versions_df, "fixed-runs"), Series(keys=(*RUN_KEYS, "_version"))
        )
        .groupBy(*RUN_KEYS, "cycle_type")
        .agg(
            F.count_if(F.col("_version") == 0).alias("count_before"),
            F.count_if(F.col("_version") == 1).alias("count_after"),
        )
        .filter(F.col("count_before") != F.col("count_after"))
    )
