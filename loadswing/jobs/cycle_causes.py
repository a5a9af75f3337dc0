"""Attribute each counted load drop to a cause, and count cycles by unit and cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadswing.operators.causes import get_cycle_drops, attribute_drop_causes
from loadswing.sources.stored import replace_table
from loadswing.sources.tables import read_log, read_readings, read_table, read_units

DROPS_TABLE = "drop_causes"
COUNTS_TABLE = "cycles_by_cause"


def write_cycle_causes(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Overwrite `drop_causes` and `cycles_by_cause` under `output`, and return the drops.

    The counts are aggregated from the stored drops, so the two tables are consistent.
    """
    attributed_drops = attribute_drop_causes(
        get_cycle_drops(read_readings(spark, tables_dir)),
        steps=read_table(spark, tables_dir, "load_steps"),
        log=read_log(spark, tables_dir),
        reviews=read_table(spark, tables_dir, "dip_reviews"),
        units=read_units(spark, tables_dir),
    )
    drops = replace_table(attributed_drops, f"{output}/{DROPS_TABLE}")
    counts = drops.groupBy("unit", "cause", "cycle_type").agg(
        F.count("*").alias("cycles")
    )
    replace_table(counts, f"{output}/{COUNTS_TABLE}")
    return drops
