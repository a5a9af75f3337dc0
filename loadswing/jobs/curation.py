"""Maintain the curated readings tables: cleaned, corrected, and compressed for archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadswing.functions.times import to_day
from loadswing.operators.cleaning import READING_KEY, clean, get_rejected_readings
from loadswing.operators.compression import compress
from loadswing.operators.fixes import apply_fixes, invalid_fix_reason, get_latest_fixes
from loadswing.operators.joins import union_all
from loadswing.operators.unit_names import match_names, build_name_report, relabel_units
from loadswing.sources.stored import (
    PartitionOverwriteTable,
    partition_names,
    replace_table,
)
from loadswing.sources.tables import READING_SCHEMA, require_columns

_CORRECTED_READING_SCHEMA = "unit string, run_number bigint, local_time timestamp_ntz, mwsel double, fix_id bigint"
_CORRECTION_SCHEMA = (
    f"{_CORRECTED_READING_SCHEMA}, issued_at timestamp_ntz, fix_kind string"
)


def write_clean_readings(readings: DataFrame, output: str) -> DataFrame:
    """Overwrite `clean_readings` and `reading_quarantine`, which together hold every input row."""
    require_columns(readings, READING_SCHEMA)
    clean_readings = replace_table(clean(readings), f"{output}/clean_readings")
    replace_table(
        get_rejected_readings(readings, clean_readings), f"{output}/reading_quarantine"
    )
    return clean_readings


def write_relabelled_readings(
    readings: DataFrame, units: DataFrame, output: str
) -> DataFrame:
    """Overwrite `relabelled_readings` using registered unit names and return a name match report."""
    matches = match_names(readings, units)
    relabelled = replace_table(
        relabel_units(readings, matches), f"{output}/relabelled_readings"
    )
    return build_name_report(relabelled, matches)


def write_archive(
    readings: DataFrame, output: str, tolerance_mw: float = 2.0
) -> DataFrame:
    """Overwrite `reading_archive` with readings that reconstruct each run within `tolerance_mw`."""
    return replace_table(
        compress(clean(readings), tolerance_mw), f"{output}/reading_archive"
    )


class CorrectedReadingsTable:
    """The `fixed_readings` table, partitioned by day and updated by merging correction batches.

    The latest correction for each reading, including deletes, is tracked in `applied_fixes`. A
    late-arriving correction never overrides a newer one, so merges are idempotent and batches can
    arrive in any order.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self.readings = PartitionOverwriteTable(
            spark,
            f"{output}/fixed_readings",
            f"{_CORRECTED_READING_SCHEMA}, day date",
            "day",
        )
        self.applied = PartitionOverwriteTable(
            spark, f"{output}/applied_fixes", f"{_CORRECTION_SCHEMA}, day date", "day"
        )

    def start_from(self, clean_readings: DataFrame) -> None:
        """Rebuild the table from clean readings, reapplying previously merged corrections."""
        null_fix_id = F.lit(None).cast("long").alias("fix_id")
        uncorrected = _with_day_column(
            clean_readings.select(*READING_KEY, "mwsel", null_fix_id)
        )
        self.readings.replace(apply_fixes(uncorrected, self.applied.read()))

    def merge(self, fixes: DataFrame, batch_name: str) -> None:
        """Rewrite the partitions affected by `fixes`. Invalid corrections go to `fix_quarantine`."""
        require_columns(fixes, _CORRECTION_SCHEMA)
        flagged_fixes = fixes.withColumn("reason", invalid_fix_reason())
        invalid_fixes = flagged_fixes.filter(F.isnotnull("reason")).distinct()
        replace_table(invalid_fixes, f"{self.output}/fix_quarantine/batch={batch_name}")

        days = partition_names(
            flagged_fixes.filter(F.isnull("reason")), to_day("local_time")
        )
        self.applied.revise(
            days,
            lambda existing: _with_day_column(
                get_latest_fixes(union_all([existing, fixes]))
            ),
        )
        self.readings.revise(
            days, lambda existing: apply_fixes(existing, self.applied.read(days))
        )

    def read(self) -> DataFrame:
        """Return the readings with corrections applied. `fix_id` is null for uncorrected rows."""
        return self.readings.read().drop("day")


def _with_day_column(df: DataFrame) -> DataFrame:
    return df.withColumn("day", to_day("local_time"))
