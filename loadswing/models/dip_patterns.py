"""Detect load disturbance patterns that recur across the fleet.

Each disturbance is encoded as a short SAX-style word (Lin et al., 2003), with one symbol per slice
for the depth of the dip. Consecutive repeated symbols are collapsed, so a shape has the same word
whether it lasts three readings or thousands. Recurring patterns can then be counted in a single
aggregation, avoiding a quadratic pairwise comparison.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.operators.chunks import drop_overlap_rows
from loadswing.operators.intervals import partition_clean_readings
from loadswing.operators.joins import lookup
from loadswing.operators.reversals import find_deadband_reversals
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.settings import RUN_KEYS, STANDARD_RULES
from loadswing.sources.files import materialize

# A reading is in a dip if it is more than this fraction below both the previous and the next peak.
MIN_DIP_FRACTION = 0.2

_MAX_SLICES = 8
# Symbols are ordered from fully recovered to the disturbance's maximum depth.
_PATTERN_ALPHABET = "abcd"
_EPISODE_KEYS = (*RUN_KEYS, "_first")


def find_recurring_dips(clean_readings: DataFrame, min_units: int = 3) -> DataFrame:
    """Return one row per disturbance whose `pattern` occurs on at least `min_units` units.

    A pattern combines the severity (shallow, deep or total) with the encoded shape. For example,
    `deep:dcb` is a sudden drop with a gradual recovery, and the shape `dad` is a double dip.
    """
    episodes = materialize(
        _encode_patterns(_get_disturbance_readings(clean_readings)), "disturbances"
    )
    pattern_counts = episodes.groupBy("pattern").agg(
        F.count("*").alias("occurrences"), F.count_distinct("unit").alias("units")
    )
    return lookup(
        episodes,
        pattern_counts.filter(F.col("units") >= min_units),
        ["pattern"],
        "inner",
    )


def _with_baseline_load(clean_readings: DataFrame) -> DataFrame:
    """Add the baseline load `_held`: the lower of the previous and next peaks, at any distance.

    A peak must be followed by a relative drop of `MIN_DIP_FRACTION`, so peaks are detected as
    reversals in log load. After a run's last peak, the maximum remaining load is used as the next.
    """
    readings = materialize(
        clean_readings.select(*RUN_KEYS, "local_time", "reading_id", "mwsel"),
        "readings",
    )
    min_load = (1 - MIN_DIP_FRACTION) * STANDARD_RULES.min_peak
    log_readings = readings.withColumn(
        "mwsel", F.log(F.greatest("mwsel", F.lit(min_load)))
    )
    reversals = find_deadband_reversals(log_readings, -log(1 - MIN_DIP_FRACTION))
    peaks = reversals.filter(F.col("point_kind") == "peak").select(
        "reading_id", "point_kind"
    )

    chunks, rows = partition_clean_readings(readings)
    latest_peak = RunningAggregate.latest(
        F.when(F.isnotnull("point_kind"), F.col("mwsel"))
    )
    with_peaks = with_running_aggregates(
        lookup(rows, materialize(peaks, "peaks"), ["reading_id"]),
        chunks,
        _before=latest_peak,
        _after=latest_peak.backward(),
        _to_come=RunningAggregate.max("mwsel").backward(),
    )
    baseline = F.least(
        F.coalesce("_before", "mwsel"), F.coalesce("_after", "_to_come")
    ).alias("_held")
    return materialize(
        with_peaks.select(*RUN_KEYS, "local_time", "mwsel", baseline), "held-loads"
    )


def _get_disturbance_readings(clean_readings: DataFrame) -> DataFrame:
    """Return the readings in each disturbance, with their `_shortfall` and position."""
    chunks, rows = partition_clean_readings(
        _with_baseline_load(clean_readings), behind=2, ahead=2
    )
    window, baseline = chunks.window(), F.col("_held")

    def get_adjacent_flags(name: str) -> tuple[Column, Column]:
        return F.lag(name, 1, False).over(window), F.lead(name, 1, False).over(window)

    shortfall = F.when(
        baseline > STANDARD_RULES.min_peak, 1 - F.col("mwsel") / baseline
    ).otherwise(0.0)
    prev_in_dip, next_in_dip = get_adjacent_flags("_down")
    prev_disturbed, next_disturbed = get_adjacent_flags("_disturbed")
    rows = (
        rows.withColumn("_shortfall", F.least(shortfall, F.lit(1.0)))
        .withColumn("_down", F.col("_shortfall") > MIN_DIP_FRACTION)
        # Dips separated by a single recovered reading belong to the same disturbance.
        .withColumn("_disturbed", F.col("_down") | (prev_in_dip & next_in_dip))
        .withColumns({"_opens": ~prev_disturbed, "_closes": ~next_disturbed})
    )
    return with_running_aggregates(
        drop_overlap_rows(rows).filter("_disturbed"),
        chunks,
        _first=RunningAggregate.latest(F.when(F.col("_opens"), F.col("local_time"))),
        _so_far=RunningAggregate.sum_since(F.lit(1), F.col("_opens")),
        _to_go=RunningAggregate.sum_since(F.lit(1), F.col("_closes")).backward(),
    )


def _encode_patterns(readings: DataFrame) -> DataFrame:
    """Encode each disturbance as a `pattern` from its mean depth in up to `_MAX_SLICES` slices."""
    position = F.col("_so_far.total") - 1
    slice_index = F.floor(
        _MAX_SLICES * position / (position + F.col("_to_go.total"))
    ).alias("_slice")
    slices = readings.groupBy(*_EPISODE_KEYS, slice_index).agg(
        F.max("local_time").alias("end_time"),
        F.count("*").alias("readings"),
        F.avg("_shortfall").alias("depth"),
    )
    episodes = slices.groupBy(*_EPISODE_KEYS).agg(
        F.max("end_time").alias("end_time"),
        F.sum("readings").alias("readings"),
        F.max("depth").alias("depth"),
        F.sort_array(F.collect_list(F.struct("_slice", "depth")))["depth"].alias(
            "_course"
        ),
    )
    depth = F.col("depth")

    def to_symbol(shortfall: Column) -> Column:
        level = F.round((len(_PATTERN_ALPHABET) - 1) * shortfall / depth).cast("int")
        return F.substr(F.lit(_PATTERN_ALPHABET), level + 1, F.lit(1))

    word = F.regexp_replace(
        F.array_join(F.transform("_course", to_symbol), ""), r"(.)\1+", "$1"
    )
    severity = (
        F.when(depth > 0.95, "total").when(depth > 0.5, "deep").otherwise("shallow")
    )
    return episodes.select(
        F.concat_ws(":", severity, word).alias("pattern"),
        *RUN_KEYS,
        F.col("_first").alias("start_time"),
        "end_time",
        "readings",
        "depth",
    )
