"""Resolution of the unit names in readings against the unit registry.

A run logged under two spellings is counted as two runs, each of which adds a full cycle for its
start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.values import quoted
from loadswing.operators.joins import lookup
from loadswing.sources.files import checkpoint


def match_names(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Return the `resolved_unit` and `match_kind` for each distinct `logged_unit` in the readings.

    A name found in the registry is `exact`. Other names are matched ignoring case and surrounding
    spaces: `repaired` if one registered name matches, `ambiguous` if several do, else `unknown`.
    Only repaired names are changed.
    """
    logged_names = (
        readings.select(F.col("unit").alias("logged_unit")).dropna().distinct()
    )
    exact_names = units.select(
        F.col("unit").alias("logged_unit"), F.lit(True).alias("_is_exact")
    )
    normalized_names = units.groupBy(_normalize_name("unit")).agg(
        F.count("*").alias("_fitting"), F.min("unit").alias("_registered")
    )
    match_kind = (
        F.when(F.col("_is_exact"), "exact")
        .when(F.col("_fitting") == 1, "repaired")
        .when(F.col("_fitting") > 1, "ambiguous")
        .otherwise("unknown")
    )
    resolved_unit = F.when(match_kind == "repaired", F.col("_registered")).otherwise(
        F.col("logged_unit")
    )
    matches = (
        logged_names.join(exact_names, "logged_unit", "left")
        .select("*", _normalize_name("logged_unit"))
        .join(normalized_names, "_plain", "left")
        .select(
            "logged_unit",
            resolved_unit.alias("resolved_unit"),
            match_kind.alias("match_kind"),
        )
    )
    return checkpoint(matches)


def relabel_units(readings: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace each reading's `unit` with the resolved name, keeping the original in `logged_unit`."""
    corrections = matches.filter(F.col("match_kind") == "repaired").drop("match_kind")
    original_df = readings.withColumn("logged_unit", F.col("unit"))
    joined_df = lookup(original_df, corrections, ["logged_unit"])
    resolved_df = joined_df.withColumn("unit", F.coalesce("resolved_unit", "unit"))
    return resolved_df.select(*map(quoted, original_df.columns))


def build_name_report(relabelled_readings: DataFrame, matches: DataFrame) -> DataFrame:
    """Add reading and run counts for each logged name.

    `phantom_runs` counts the runs of a repaired name that also appear under its registered name.
    """
    runs = relabelled_readings.groupBy("logged_unit", "unit", "run_number").count()
    is_repaired = F.col("unit") != F.col("logged_unit")
    unchanged_runs = runs.filter(~is_repaired).select(
        "unit", "run_number", F.lit(True).alias("_exists")
    )
    totals = (
        runs.join(unchanged_runs, ["unit", "run_number"], "left")
        .groupBy("logged_unit")
        .agg(
            F.sum("count").alias("readings"),
            F.count("run_number").alias("runs"),
            F.count_if(is_repaired & F.col("_exists")).alias("phantom_runs"),
        )
    )
    return matches.join(totals, "logged_unit")


def _normalize_name(col_name: str) -> Column:
    return F.lower(F.trim(col_name)).alias("_plain")
