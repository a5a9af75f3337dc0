"""Main batch job: build the `cycle_events` and `cycle_summary` tables from readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadswing.jobs.csv_load import load_exports
from loadswing.jobs.events_table import (
    EVENT_DAY_COLUMN,
    EVENTS_TABLE,
    needs_repartition,
    overwrite_events,
    with_event_day,
)
from loadswing.operators.detector import detect_cycles
from loadswing.operators.summaries import (
    count_cycles,
    observed_cycles,
    summarize_events,
)
from loadswing.settings import RAW_READINGS, STANDARD_RULES, CycleRules, Series
from loadswing.sources.csv_reader import (
    EXPORTED_READINGS,
    get_accepted_readings,
    read_exports,
)
from loadswing.sources.stored import (
    replace_catalog_table,
    replace_database_table,
    replace_table,
)

SUMMARY_TABLE = "cycle_summary"


def analyze_exports(
    spark: SparkSession,
    input_folder: str,
    output: str,
    rules: CycleRules = STANDARD_RULES,
) -> DataFrame:
    """Load a folder of CSV exports, quarantine invalid lines, and run `analyze_readings`."""
    readings = load_exports(spark, input_folder, output).readings
    return analyze_readings(readings, output, EXPORTED_READINGS, rules)


def analyze_readings(
    readings: DataFrame,
    output: str,
    series: Series = RAW_READINGS,
    rules: CycleRules = STANDARD_RULES,
) -> DataFrame:
    """Overwrite the events and summary tables under `output`, and return the summary.

    The summary is aggregated from the stored events, so both are consistent and detection runs once.
    """
    events = write_events(readings, output, series, rules)
    summary = summarize_events(
        events, F.count("*").alias("event_rows"), keys=series.keys
    )
    return replace_table(summary, f"{output}/{SUMMARY_TABLE}")


def write_events(
    readings: DataFrame,
    output: str,
    series: Series = RAW_READINGS,
    rules: CycleRules = STANDARD_RULES,
    by_day: bool = True,
) -> DataFrame:
    """Overwrite only the events table (annotated readings), and return it.

    Backfill and retention require `by_day` partitioning, which adds a second shuffle only when
    needed to avoid small files. Without `by_day`, the detector output is written as is, with each
    run's events contiguous and sorted.
    """
    events = detect_cycles(readings, series, rules)
    if not by_day:
        return replace_table(events, f"{output}/{EVENTS_TABLE}")
    should_repartition = needs_repartition(readings, series.time)
    table = overwrite_events(
        with_event_day(events, series.time), output, should_repartition
    )
    return table.read().drop(EVENT_DAY_COLUMN)


def write_summary(
    readings: DataFrame, output: str, rules: CycleRules = STANDARD_RULES
) -> DataFrame:
    """Overwrite only the summary table (cycle counts), and return it."""
    summary = count_cycles(readings, rules=rules).drop("readings")
    return replace_table(summary, f"{output}/{SUMMARY_TABLE}")


def publish_results(
    events: DataFrame, summary: DataFrame, jdbc_url: str | None = None
) -> None:
    """Publish both result tables to `jdbc_url` if given, otherwise to the session catalog."""
    for name, df in ((EVENTS_TABLE, events), (SUMMARY_TABLE, summary)):
        if jdbc_url:
            replace_database_table(df, jdbc_url, name)
        else:
            replace_catalog_table(df, name)


def observe_exports(
    spark: SparkSession, input_path: str, rules: CycleRules = STANDARD_RULES
) -> DataFrame:
    """Return the observed cycles per run in a CSV file or folder, without writing any tables."""
    readings = get_accepted_readings(read_exports(spark, input_path))
    return observed_cycles(count_cycles(readings, EXPORTED_READINGS, rules))
