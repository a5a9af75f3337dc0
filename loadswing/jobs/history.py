"""Merge the CSV archive and live readings into one history, and count lifetime cycles per unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.grading import count_sum_aggs
from loadswing.jobs.csv_load import load_exports
from loadswing.operators.cleaning import (
    READING_KEY,
    join_dedup_candidates,
    is_valid,
    invalid_reason,
)
from loadswing.operators.joins import union_all
from loadswing.operators.summaries import count_cycles
from loadswing.operators.tasks import aggregate_high_cardinality
from loadswing.operators.unit_names import match_names, relabel_units
from loadswing.settings import CLEAN_READINGS
from loadswing.sources.stored import replace_table
from loadswing.sources.tables import READING_SCHEMA, require_columns

# Deduplication keeps the row whose lineage sorts highest, so "live" takes priority over "archive".
_LINEAGE_COLUMNS = ("source", "reading_id", "file_id", "file_name", "line_no")
_READING_COLUMNS = (*READING_KEY, "mwsel")


def write_lifetime_history(
    exports_dir: str, readings: DataFrame, units: DataFrame, output: str
) -> DataFrame:
    """Overwrite `reading_history`, `history_quarantine` and `lifetime_cycles`, and return the last.

    Unit names are mapped to registered names first, so a run may span both sources and several
    spellings. Every line in `exports_dir` and every row of `readings` is written either to the
    history, with its lineage and logged unit name, or to the quarantine, with a `reason`.
    """
    require_columns(readings, READING_SCHEMA)
    load_result = load_exports(readings.sparkSession, exports_dir, output)
    archive = load_result.readings.select(
        *_READING_COLUMNS, *_LINEAGE_COLUMNS[2:], _source("archive")
    )
    combined = union_all(
        [readings.select(*_READING_COLUMNS, "reading_id", _source("live")), archive]
    )
    relabelled = relabel_units(combined, match_names(combined, units))

    preferred_row = F.max(F.struct(*_LINEAGE_COLUMNS, "logged_unit", "mwsel")).alias(
        "_best"
    )
    delivery_count = F.count("*").alias("deliveries")
    aggregated = aggregate_high_cardinality(
        relabelled.filter(is_valid()), READING_KEY, preferred_row, delivery_count
    )
    deduplicated = aggregated.select(*READING_KEY, "_best.*", "deliveries")
    history = replace_table(deduplicated, f"{output}/reading_history")

    malformed_lines = load_result.quarantine.select("*", _source("archive"))
    replace_table(
        union_all([_find_rejected_rows(relabelled, history), malformed_lines]),
        f"{output}/history_quarantine",
    )
    return replace_table(lifetime_cycles(history), f"{output}/lifetime_cycles")


def lifetime_cycles(history: DataFrame) -> DataFrame:
    """Return each unit's reading counts by source, time range, run count and total cycle counts."""
    reading_stats = history.groupBy("unit").agg(
        F.count_if(F.col("source") == "archive").alias("archive_readings"),
        F.count_if(F.col("source") == "live").alias("live_readings"),
        F.min("local_time").alias("first_time"),
        F.max("local_time").alias("last_time"),
    )
    runs_by_unit = count_cycles(history, CLEAN_READINGS).groupBy("unit")
    return reading_stats.join(
        runs_by_unit.agg(F.count("*").alias("runs"), *count_sum_aggs()), "unit"
    )


def _find_rejected_rows(readings: DataFrame, history: DataFrame) -> DataFrame:
    lineage = F.struct(*_LINEAGE_COLUMNS)
    retained_rows = history.filter(F.col("deliveries") > 1).select(
        *READING_KEY, lineage.alias("_kept")
    )
    reason = invalid_reason().when(lineage != F.col("_kept"), "superseded")
    flagged_rows = join_dedup_candidates(readings, retained_rows).withColumn(
        "reason", reason
    )
    return flagged_rows.filter(F.isnotnull("reason")).drop("_kept")


def _source(name: str) -> Column:
    return F.lit(name).alias("source")
