"""Load setpoints, reconstructed from the dispatch steps that raised and lowered them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from loadswing.functions.times import MICROS_PER_SECOND, micros_between
from loadswing.functions.values import all_not_null, quoted
from loadswing.operators.chunks import ChunkPartitioner, drop_overlap_rows
from loadswing.operators.joins import union_all
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.settings import RUN_KEYS, Series
from loadswing.sources.files import materialize

LOAD_STEPS = Series(value="step_kw", tiebreakers=("step_id",))
KW_PER_MW = 1000
TRACKING_TOLERANCE_MW = 2.0
# Loads have only a few decimal places, and their floating-point error is smaller than this.
EPSILON_MW = 1e-9


def with_floored_sum(
    steps: DataFrame, series: Series, output_col: str, only_changes: bool = False
) -> DataFrame:
    """Add `output_col`, a cumulative sum of integer steps clamped at zero, and a `floored` flag.

    With `only_changes`, steps that do not change the sum are filtered out.

    The recurrence level = max(level + step, 0) has a closed form (Lindley, 1952): the unclamped
    sum minus its running minimum, if that is negative. Both terms can be merged across chunks.
    They are decimals because the unclamped sum can overflow 64 bits even when the level does not.
    """
    step = F.coalesce(F.col(series.value), F.lit(0)).cast("decimal(28,0)")
    partitioner = ChunkPartitioner.of(steps, series.keys, series.order)
    prefix_sums = with_running_aggregates(
        partitioner.spread(steps), partitioner, _walk=_walk(step).before()
    )
    prev_level = F.zeroifnull(
        F.col("_walk.total") - F.least(F.col("_walk.lowest"), F.lit(0))
    )
    level = F.greatest(prev_level + step, F.lit(0))
    return (
        prefix_sums.filter(level != prev_level) if only_changes else prefix_sums
    ).select(
        *map(quoted, steps.columns),
        level.cast("long").alias(output_col),
        (prev_level + step < 0).alias("floored"),
    )


def compute_setpoint_levels(steps: DataFrame) -> DataFrame:
    """Return each distinct step of a run with its resulting setpoint, `level_kw`."""
    return with_floored_sum(deduplicate_steps(steps), LOAD_STEPS, "level_kw")


def compute_tracking_errors(clean_readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Return each run's mean and maximum absolute error between the load and the active setpoint.

    This is an as-of join: steps and readings are unioned into one series, with steps sorted first
    on equal timestamps, and the latest level is forward-filled onto each reading.
    """
    order_cols = ("local_time", "step_id")
    loads = clean_readings.select(*RUN_KEYS, "local_time", "mwsel")
    levels = compute_setpoint_levels(steps.filter(F.isnotnull("local_time")))
    # Chunk boundaries depend only on row positions, so they can be found without computing levels.
    partitioner = ChunkPartitioner.of(
        union_all([loads, deduplicate_steps(steps)]), RUN_KEYS, order_cols
    )
    events = partitioner.spread(
        union_all([loads, levels.select(*RUN_KEYS, *order_cols, "level_kw")])
    )
    error = F.abs(F.col("mwsel") - F.col("_setpoint_kw") / KW_PER_MW)
    return (
        with_running_aggregates(
            events, partitioner, _setpoint_kw=RunningAggregate.latest("level_kw")
        )
        .filter(error.isNotNull())
        .groupBy(*RUN_KEYS)
        .agg(
            F.count("*").alias("compared"),
            F.avg(error).alias("mean_error_mw"),
            F.max(error).alias("worst_error_mw"),
        )
    )


def response_times(
    clean_readings: DataFrame,
    steps: DataFrame,
    tolerance_mw: float = TRACKING_TOLERANCE_MW,
) -> DataFrame:
    """Measure the load's response to each timestamped setpoint change, up to the next change.

    The load reaches the target at the first reading within `tolerance_mw`, and settles at the first
    reading from which it stays within tolerance. `overshoot_mw` is how far it went past the target.
    """
    timestamped_steps = deduplicate_steps(steps.filter(F.isnotnull("local_time")))
    levels = with_floored_sum(
        timestamped_steps, LOAD_STEPS, "level_kw", only_changes=True
    )
    change_struct = F.struct(
        "step_id",
        F.when(F.col("step_kw") > 0, "up").otherwise("down").alias("direction"),
        (F.col("level_kw") / KW_PER_MW).alias("target_mw"),
        F.col("local_time").alias("issued"),
    )
    setpoint_changes = levels.select(
        *RUN_KEYS,
        "local_time",
        F.col("step_id").alias("_id"),
        change_struct.alias("_new"),
    )
    events = union_all(
        [
            clean_readings.select(*RUN_KEYS, "local_time", "mwsel"),
            materialize(setpoint_changes, "orders"),
        ]
    )
    # Readings have a null `_id`, so they sort after setpoint changes with the same timestamp.
    partitioner = ChunkPartitioner.of(events, RUN_KEYS, ("local_time", "_id"), ahead=1)
    reading_time = F.when(F.isnotnull("mwsel"), F.col("local_time"))
    chunked_events = partitioner.spread(events).withColumn(
        "_next_read", F.lead(reading_time).over(partitioner.window())
    )
    responses = with_running_aggregates(
        drop_overlap_rows(chunked_events),
        partitioner,
        _order=RunningAggregate.latest("_new"),
    )

    def seconds_since_issued(timestamp: Column) -> Column:
        return micros_between("issued", timestamp) / MICROS_PER_SECOND

    error = F.col("mwsel") - F.col("target_mw")
    overshoot = F.when(F.col("direction") == "up", error).otherwise(-error)
    exceeds_tolerance = F.abs(error) > tolerance_mw + EPSILON_MW
    final_reentry_time = F.max_by("_next_read", F.when(exceeds_tolerance, reading_time))
    settle_time = F.when(F.bool_or(exceeds_tolerance), final_reentry_time).otherwise(
        F.min(reading_time)
    )
    return (
        responses.filter(F.isnotnull("_order"))
        .select(*RUN_KEYS, "local_time", "mwsel", "_next_read", "_order.*")
        .groupBy("step_id", *RUN_KEYS, "direction", "target_mw", "issued")
        .agg(
            F.count("mwsel").alias("readings"),
            seconds_since_issued(F.min(F.when(~exceeds_tolerance, reading_time))).alias(
                "reach_seconds"
            ),
            seconds_since_issued(settle_time).alias("settle_seconds"),
            F.max(F.when(overshoot <= 0, 0.0).otherwise(overshoot)).alias(
                "overshoot_mw"
            ),
        )
        .drop("issued")
    )


def deduplicate_steps(steps: DataFrame) -> DataFrame:
    """Return the distinct steps that have non-null run keys."""
    return steps.filter(all_not_null(*RUN_KEYS)).select(*LOAD_STEPS.columns).distinct()


def _walk(step: Column) -> RunningAggregate:
    """Build a running aggregate of the cumulative sum (`total`) and its minimum (`lowest`)."""

    def build_state(total: Column, min_total: Column) -> Column:
        return F.struct(total.alias("total"), min_total.alias("lowest"))

    def aggregate_over(
        delta: Column, min_prefix_sum: Column, window: WindowSpec
    ) -> Column:
        total = F.sum(delta).over(window)
        return build_state(total, F.min(total - delta + min_prefix_sum).over(window))

    return RunningAggregate(
        lambda window: aggregate_over(step, step, window),
        lambda state, window: aggregate_over(state["total"], state["lowest"], window),
        lambda earlier, later: build_state(
            earlier["total"] + later["total"],
            F.least(earlier["lowest"], earlier["total"] + later["lowest"]),
        ),
    )
