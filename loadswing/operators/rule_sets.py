"""Count cycles for many detector configurations, evaluating dozens per shuffle of the readings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions import grading
from loadswing.operators import detector
from loadswing.operators.chunks import ChunkPartitioner
from loadswing.operators.joins import lookup, union_all
from loadswing.operators.summaries import summarize_events, with_start_stop_cycle
from loadswing.settings import RAW_READINGS, RUN_KEYS, STANDARD_RULES, CycleRules
from loadswing.sources.files import materialize

# Each rule adds columns to the query plan, so larger rule sets are split into multiple passes.
RULES_PER_PASS = 64

_RULE_PARAMETERS = ("frame_rows", "rise_z", "fall_z", "min_peak")

RulesById = Mapping[int, CycleRules]


def load_rules(rule_table: DataFrame) -> dict[int, CycleRules]:
    """Collect the rules by ID, skipping those whose window frame is too short for a standard deviation."""
    rows = (
        rule_table.filter(F.col("frame_rows") >= 2)
        .select("rule_id", *_RULE_PARAMETERS)
        .collect()
    )
    return {rule_id: CycleRules(*settings) for rule_id, *settings in sorted(rows)}


def sweep_rules(readings: DataFrame, rules: RulesById) -> DataFrame:
    """Count cycles for every combination of run and rule.

    Rules in the same pass are evaluated as separate columns, so they share the sort and the windows.
    Rows are exploded by rule only afterwards, when just the peaks and falls remain.
    """
    if not rules:
        return _run_sweep_pass(readings, {0: STANDARD_RULES}).filter(F.lit(False))
    return _union_pass_counts(
        [_run_sweep_pass(readings, batch) for batch in _split_into_passes(rules)]
    )


def count_by_unit_rule(
    readings: DataFrame, units: DataFrame, rules: RulesById
) -> DataFrame:
    """Count cycles per run using the unit's assigned rule, falling back to the standard rules.

    A unit's readings are shuffled only in the pass that evaluates its rule.
    """
    unit_rules = units.filter(F.col("rule_id").isin(*rules)).select("unit", "rule_id")
    readings_with_rule = lookup(
        readings.select(*RAW_READINGS.columns), unit_rules, ["unit"]
    )
    pass_counts = []
    for batch in _split_into_passes(rules):
        is_in_batch = F.col("rule_id").isin(*batch)
        if not pass_counts:
            is_in_batch |= F.isnull("rule_id")
        pass_counts.append(
            _count_by_rule(readings_with_rule.filter(is_in_batch), batch)
        )
    return _union_pass_counts(pass_counts)


def calibrate_rules(
    sweep: DataFrame, rainflow_cycles: DataFrame, units: DataFrame
) -> DataFrame:
    """Score each rule per unit model against rainflow counting, and flag the best as `chosen`.

    The methods are compared on deep cycles per run: those that drop by more than half from a peak
    high enough for the standard rules to grade. `sweep` is the output of `sweep_rules`, and
    `rainflow_cycles` is the output of `extract_rainflow_cycles`.
    """
    high, low = F.col("high_mw"), F.col("low_mw")
    is_deep = (
        F.col("closed")
        & (high > STANDARD_RULES.min_peak)
        & (low < high * grading.DEEP_GRADE)
    )
    targets = (
        rainflow_cycles.filter(is_deep)
        .groupBy(*RUN_KEYS)
        .agg(F.count("*").alias("_target"))
    )
    unit_models = units.filter(F.isnotnull("unit_model")).select("unit", "unit_model")
    runs = lookup(
        sweep.join(targets, list(RUN_KEYS), "left"), unit_models, ["unit"], "inner"
    )

    grade_columns = zip(grading.GRADES, grading.COUNT_COLUMNS)
    deep_counts = [
        F.col(name) for grade, name in grade_columns if grade >= grading.DEEP_GRADE
    ]
    detected_count = sum(deep_counts) - grading.START_STOP_CYCLES
    target_count = F.coalesce("_target", F.lit(0))
    scores = runs.groupBy("unit_model", "rule_id").agg(
        F.count("*").alias("runs"),
        F.sum(detected_count).alias("found_cycles"),
        F.sum(target_count).alias("target_cycles"),
        F.sum(F.abs(detected_count - target_count)).alias("total_error"),
    )
    rank_window = Window.partitionBy("unit_model").orderBy("total_error", "rule_id")
    return scores.withColumn("chosen", F.row_number().over(rank_window) == 1)


def _split_into_passes(rules: RulesById) -> list[RulesById]:
    """Split the rules into batches, one per pass, always returning at least one batch.

    Rules are sorted by window frame length so that those with the same frame can share its statistics.
    """
    sorted_rules = sorted(rules.items(), key=lambda item: item[1].frame_rows)
    starts = range(0, max(1, len(sorted_rules)), RULES_PER_PASS)
    return [dict(sorted_rules[start : start + RULES_PER_PASS]) for start in starts]


def _union_pass_counts(counts: list[DataFrame]) -> DataFrame:
    return (
        counts[0]
        if len(counts) == 1
        else union_all(materialize(df, "rules") for df in counts)
    )


def _run_sweep_pass(readings: DataFrame, rules: RulesById) -> DataFrame:
    # Size chunks for both sorts in a task: the readings, then their turning points for every rule.
    weight = 1 + len(rules) * detector.TURN_FRACTION
    partitioner, rows = _partition_with_frame_statistics(
        readings, rules.values(), weight
    )
    # For each rule, the names of the trend columns for the current row and the next two.
    trend_columns = {
        rule: [f"_state_{rule_index}_{offset}" for offset in range(3)]
        for rule_index, rule in enumerate(rules.values())
    }
    rows = rows.withColumns(
        {names[0]: _trend(rule) for rule, names in trend_columns.items()}
    )
    window = partitioner.window()
    rows = rows.withColumns(
        {
            names[n]: F.lead(names[0], n).over(window)
            for names in trend_columns.values()
            for n in (1, 2)
        }
    )

    def build_marker_struct(rule_id: int, rule: CycleRules) -> Column:
        extrema = _frame_statistic_column(
            "rolling5_min", rule
        ), _frame_statistic_column("rolling5_max", rule)
        markers = detector.markers(
            [F.col(name) for name in trend_columns[rule]], *extrema
        )
        return F.struct(
            F.lit(rule_id).cast("long").alias("rule_id"),
            F.lit(float(rule.min_peak)).alias("_min_peak"),
            *(marker.alias(name) for name, marker in markers.items()),
        )

    exploded_markers = F.inline(
        F.array(*(build_marker_struct(*item) for item in rules.items()))
    )
    marked_rows = detector.with_chunk_row_counts(rows, partitioner).select(
        "*", exploded_markers
    )
    falls = detector.grade_turns(
        marked_rows, partitioner, "mwsel", F.col("_min_peak"), variant=["rule_id"]
    )
    return summarize_events(falls, keys=("rule_id", *RUN_KEYS))


def _count_by_rule(readings_with_rule: DataFrame, rules: RulesById) -> DataFrame:
    partitioner, rows = _partition_with_frame_statistics(
        readings_with_rule, [STANDARD_RULES, *rules.values()]
    )

    def build_detector_inputs(rule: CycleRules) -> Column:
        return F.struct(
            _trend(rule).alias("zscore_norm"),
            _frame_statistic_column("rolling5_min", rule).alias("rolling5_min"),
            _frame_statistic_column("rolling5_max", rule).alias("rolling5_max"),
            F.lit(float(rule.min_peak)).alias("_min_peak"),
        )

    detector_inputs = F.when(F.isnull("rule_id"), build_detector_inputs(STANDARD_RULES))
    for rule_id, rule in rules.items():
        detector_inputs = detector_inputs.when(
            F.col("rule_id") == rule_id, build_detector_inputs(rule)
        )
    rows = rows.withColumn("_chosen", detector_inputs).select("*", "_chosen.*")
    marked_rows = detector.with_chunk_row_counts(
        detector.with_markers(rows, partitioner.window()), partitioner
    )
    falls = detector.grade_turns(marked_rows, partitioner, "mwsel", F.col("_min_peak"))
    return with_start_stop_cycle(
        falls.groupBy(*RUN_KEYS, "rule_id").agg(*grading.grade_count_aggs())
    )


def _partition_with_frame_statistics(
    readings: DataFrame, rules: Iterable[CycleRules], weight: float = 1
) -> tuple[ChunkPartitioner, DataFrame]:
    """Partition the readings into chunks and add rolling statistics once per distinct frame length."""
    frame_lengths = sorted({rule.frame_rows for rule in rules})
    partitioner, rows = detector.partition_series(
        readings, RAW_READINGS, frame_lengths[-1] - 1, weight=weight
    )
    statistics = {
        f"_{name}_{length}": statistic
        for length in frame_lengths
        for name, statistic in detector.frame_statistics(
            "mwsel", partitioner.window(), length
        ).items()
    }
    return partitioner, rows.withColumns(statistics)


def _frame_statistic_column(statistic: str, rule: CycleRules) -> Column:
    return F.col(f"_{statistic}_{rule.frame_rows}")


def _trend(rule: CycleRules) -> Column:
    mean = _frame_statistic_column("rolling5_avg", rule)
    stddev = _frame_statistic_column("rolling5_std", rule)
    return grading.classify_trend(grading.zscore(F.col("mwsel"), mean, stddev), rule)
