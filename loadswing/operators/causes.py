"""Attribute full and partial load drops to causes, using the plant's other records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.functions.grading import is_cycle
from loadswing.functions.values import all_not_null
from loadswing.operators.chunks import ChunkPartitioner, drop_overlap_rows
from loadswing.operators.coincidence import coincident_drops
from loadswing.operators.detector import mark_turns, with_grades
from loadswing.operators.joins import union_all
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.operators.setpoints import KW_PER_MW, EPSILON_MW, deduplicate_steps
from loadswing.operators.unit_log import get_distinct_trips
from loadswing.settings import RAW_READINGS, RUN_KEYS, STANDARD_RULES, CycleRules
from loadswing.sources.files import materialize

# A drop is classified as ordered if unload orders account for at least this fraction of it.
ORDERED_FRACTION = 0.5


def get_cycle_drops(
    readings: DataFrame, rules: CycleRules = STANDARD_RULES
) -> DataFrame:
    """Return the last reading of each full or partial cycle, with its time range and `fall_mw`.

    `source_reading_id` identifies the reading where the trough load actually occurred.
    """
    partitioner, marked = mark_turns(readings, RAW_READINGS, rules)
    window = partitioner.window()
    reading = F.struct("mwsel", "reading_id")
    lag_columns = {
        f"_back_{n}": F.lag(reading, n).over(window) for n in range(rules.frame_rows)
    }
    # Null timestamps sort last, so a cycle that includes them ends at the last non-null timestamp.
    is_last_timed = (
        F.isnotnull("local_time") & F.lead("local_time").over(window).isNull()
    )
    is_peak = F.isnotnull("max_mwsel")
    is_fall = F.col("cycle_end") & F.isnotnull("min_mwsel")
    lagged = drop_overlap_rows(
        marked.withColumns({**lag_columns, "_is_last_timed": is_last_timed})
    )
    turns = with_running_aggregates(
        lagged.filter(is_peak | is_fall | F.col("_is_last_timed")),
        partitioner,
        _peak=RunningAggregate.latest(
            F.when(is_peak, F.struct("max_mwsel", "local_time"))
        ),
        _latest_time=RunningAggregate.max("local_time"),
    )
    with_peak = turns.withColumn("max_group", F.col("_peak.max_mwsel"))
    trough_ids = [
        F.expr(f"if({name}.mwsel = min_mwsel, {name}.reading_id, null)")
        for name in lag_columns
    ]
    return (
        with_grades(with_peak, "mwsel", rules.min_peak)
        .filter(is_cycle())
        .select(
            *("reading_id", *RUN_KEYS, "local_time", "cycle_type"),
            (F.col("max_group") - F.col("min_mwsel")).alias("fall_mw"),
            F.col("_peak.local_time").alias("start_time"),
            F.when(F.isnotnull("_peak.local_time"), F.col("_latest_time")).alias(
                "end_time"
            ),
            F.coalesce(*trough_ids).alias("source_reading_id"),
        )
    )


def attribute_drop_causes(
    drops: DataFrame,
    steps: DataFrame,
    log: DataFrame,
    reviews: DataFrame,
    units: DataFrame,
) -> DataFrame:
    """Return each `get_cycle_drops` row with the unloading ordered in its cycle and a `cause`.

    The cause is the first match among `meter` (the latest conclusive review of the trough reading
    reports a sensor fault), `trip` (the unit tripped during the cycle), `ordered` and `site`
    (another unit at the site had a coincident deep drop). It defaults to `unexplained`. A cycle
    without timestamps matches no time-based records.
    """
    drops = materialize(drops, "drops")
    unload_steps = deduplicate_steps(steps).filter(F.col("step_kw") < 0)
    orders = unload_steps.withColumn("amount", -F.col("step_kw").cast("decimal(28,0)"))
    trips = get_distinct_trips(log).selectExpr(
        "unit", "trip_time AS local_time", "1 AS amount"
    )
    conclusive_reviews = reviews.filter(F.col("verdict").isin("real", "sensor"))
    verdicts = conclusive_reviews.groupBy(
        F.col("reading_id").alias("source_reading_id")
    ).agg(F.max_by("verdict", "review_id").alias("verdict"))
    enriched = (
        drops.join(verdicts, "source_reading_id", "left")
        .join(
            _sum_over_spans(drops, orders, RUN_KEYS, "ordered_kw"), "reading_id", "left"
        )
        .join(_sum_over_spans(drops, trips, ["unit"], "trips"), "reading_id", "left")
        .join(
            coincident_drops(drops, units)["reading_id", "other_units"],
            "reading_id",
            "left",
        )
        .withColumn("ordered_mw", F.zeroifnull("ordered_kw").cast("double") / KW_PER_MW)
    )
    cause = (
        F.when(F.col("verdict") == "sensor", "meter")
        .when(F.col("trips") > 0, "trip")
        .when(
            F.col("ordered_mw") >= ORDERED_FRACTION * F.col("fall_mw") - EPSILON_MW,
            "ordered",
        )
        .when(F.col("other_units") > 0, "site")
        .otherwise("unexplained")
    )
    output_columns = ("reading_id", *RUN_KEYS, "cycle_type", "fall_mw", "ordered_mw")
    return enriched.select(*output_columns, cause.alias("cause"))


def _sum_over_spans(
    spans: DataFrame, events: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """For each `reading_id`, sum `amount` over the events that match its `keys` and time span.

    Subtracts the running totals at the span's endpoints to avoid a range join.
    """
    endpoints = spans.filter(F.isnotnull("start_time")).selectExpr(
        *keys,
        "reading_id",
        "stack(2, start_time, -1, end_time, 1) AS (local_time, _side)",
    )
    by_time = events.filter(all_not_null("local_time")).groupBy(*keys, "local_time")
    event_totals = by_time.agg(F.sum("amount").alias("amount"), F.lit(0).alias("_side"))
    timeline = materialize(union_all([endpoints, event_totals]), "spans")
    partitioner = ChunkPartitioner.of(
        timeline, keys, ["local_time", "_side", "reading_id"]
    )
    running_totals = with_running_aggregates(
        partitioner.spread(timeline), partitioner, _total=RunningAggregate.sum("amount")
    )
    by_span = running_totals.filter(F.isnotnull("reading_id")).groupBy("reading_id")
    return by_span.agg(F.sum(F.col("_side") * F.col("_total")).alias(output_column))
