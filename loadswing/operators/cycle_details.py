"""Detailed views of the detector's output: turning points, trend segments and individual cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions.grading import DEEP_GRADE
from loadswing.operators.chunks import drop_overlap_rows
from loadswing.operators.detector import (
    FALL_COLUMNS,
    graded_falls,
    mark_turns,
    with_grades,
)
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.settings import RAW_READINGS, RUN_KEYS, STANDARD_RULES, CycleRules


def turning_points(
    readings: DataFrame, rules: CycleRules = STANDARD_RULES
) -> DataFrame:
    """Return each run's numbered peaks and troughs, with the load swing from the previous point.

    A marker can lag the actual turning point, so `source_reading_id` identifies the latest reading
    in its window frame with the marked load level.
    """
    partitioner, marked = mark_turns(readings, RAW_READINGS, rules)
    reading = F.struct("mwsel", "reading_id")
    lag_columns = {
        f"_back_{offset}": F.lag(reading, offset).over(partitioner.window())
        for offset in range(rules.frame_rows)
    }
    level = F.coalesce("max_mwsel", "min_mwsel")
    points = with_running_aggregates(
        drop_overlap_rows(marked.withColumns(lag_columns)).filter(level.isNotNull()),
        partitioner,
        point_no=RunningAggregate.count(),
        _previous_mw=RunningAggregate.latest(level).before(),
    )
    source_ids = [
        F.when(F.col(name)["mwsel"] == level, F.col(name)["reading_id"])
        for name in lag_columns
    ]
    return points.select(
        "reading_id",
        *RUN_KEYS,
        "local_time",
        "point_no",
        F.when(F.isnotnull("max_mwsel"), "peak")
        .otherwise("trough")
        .alias("point_kind"),
        level.alias("level_mw"),
        (level - F.col("_previous_mw")).alias("swing_mw"),
        F.coalesce(*source_ids).alias("source_reading_id"),
    )


def trend_stretches(
    readings: DataFrame, rules: CycleRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per maximal segment of consecutive readings with the same trend in a run."""
    partitioner, marked = mark_turns(readings, RAW_READINGS, rules)
    is_segment_start = ~F.col("zscore_norm").eqNullSafe(
        F.lag("zscore_norm").over(partitioner.window())
    )
    numbered = with_running_aggregates(
        drop_overlap_rows(marked.withColumn("_opens", is_segment_start)),
        partitioner,
        stretch_no=RunningAggregate.count(F.col("_opens")),
        _place=RunningAggregate.count(),
    )
    non_null_position = F.when(F.isnotnull("mwsel"), F.col("_place"))
    return numbered.groupBy(*RUN_KEYS, "stretch_no", "zscore_norm").agg(
        F.count("*").alias("readings"),
        F.min("local_time").alias("start_time"),
        F.max("local_time").alias("end_time"),
        (
            F.max_by("mwsel", non_null_position) - F.min_by("mwsel", non_null_position)
        ).alias("net_change_mw"),
    )


def cycle_catalog(readings: DataFrame, rules: CycleRules = STANDARD_RULES) -> DataFrame:
    """Return one row per cycle. Cycle 0 holds the rows before a run's first peak."""
    partitioner, marked = mark_turns(readings, RAW_READINGS, rules)
    grouped = with_running_aggregates(
        drop_overlap_rows(marked),
        partitioner,
        cycle_group=RunningAggregate.count(F.isnotnull("max_mwsel")),
        max_group=RunningAggregate.latest("max_mwsel"),
    )
    return (
        with_grades(grouped, "mwsel", rules.min_peak)
        .groupBy(*RUN_KEYS, "cycle_group")
        .agg(
            F.count("*").alias("readings"),
            F.min("local_time").alias("start_time"),
            F.max("local_time").alias("end_time"),
            F.max("max_group").alias("peak_mw"),
            F.min("mwsel").alias("lowest_mw"),
            F.count("min_mwsel").alias("troughs"),
            F.bool_or("cycle_end").alias("closed"),
            F.max("partial_drop").alias("partial_drop"),
            F.max("cycle_type").alias("cycle_type"),
        )
    )


def grading_outcomes(
    catalog: DataFrame, rules: CycleRules = STANDARD_RULES
) -> DataFrame:
    """Count each unit's cycles from `cycle_catalog` by outcome: graded, or the reason why not.

    `deep_cycles` counts cycles whose load fell below half their peak, whether graded or not.
    """
    outcome = (
        F.when(F.isnotnull("cycle_type"), "graded")
        .when(~F.col("closed"), "still_open")
        .when(F.col("peak_mw") <= rules.min_peak, "low_peak")
        .when(F.col("troughs") == 0, "no_trough")
        .otherwise("slow_recovery")
    )
    is_deep = F.col("lowest_mw") < F.col("peak_mw") * (1 - DEEP_GRADE)
    return (
        catalog.filter(F.col("cycle_group") > 0)
        .groupBy("unit", outcome.alias("outcome"))
        .agg(F.count("*").alias("cycles"), F.count_if(is_deep).alias("deep_cycles"))
    )


def deepest_cycles(readings: DataFrame, per_unit: int = 5) -> DataFrame:
    """Return each unit's deepest graded falls. Spark also applies the rank limit pre-shuffle."""
    depth_window = Window.partitionBy("unit").orderBy(
        F.desc("partial_drop"), F.desc("max_group"), "reading_id"
    )
    return (
        graded_falls(readings)
        .withColumn("depth_rank", F.row_number().over(depth_window))
        .filter(F.col("depth_rank") <= per_unit)
        .select(
            "unit",
            "depth_rank",
            "run_number",
            "reading_id",
            "local_time",
            *FALL_COLUMNS,
        )
    )
