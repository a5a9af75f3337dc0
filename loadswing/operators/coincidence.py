"""Detect coincident deep drops across a site's units, which suggest a common cause.

A disturbance can affect every unit of a large site at once, so drop pairs are never enumerated.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions.grading import is_deep_cycle
from loadswing.functions.times import floor_micros, timedelta_to_micros, to_micros
from loadswing.operators.chunks import ChunkPartitioner, drop_overlap_rows
from loadswing.operators.components import find_components_by_group
from loadswing.operators.fleet import filter_units_with_site
from loadswing.operators.joins import lookup
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.sources.files import checkpoint, materialize

COINCIDENCE_WINDOW = timedelta(seconds=120)

_INSTANT_KEYS = ("site_id", "_at")
_WORD_BITS = 64


def coincident_drops(
    falls: DataFrame, units: DataFrame, max_gap: timedelta = COINCIDENCE_WINDOW
) -> DataFrame:
    """For each deep drop, count other units that dropped within `max_gap` and find the nearest."""
    drops = _get_deep_drops(falls, units)
    unique_drops = drops.groupBy(*_INSTANT_KEYS, "unit").agg(
        F.min("reading_id").alias("reading_id")
    )
    instants = _find_nearest_other_units(unique_drops).join(
        _count_units_in_window(unique_drops, timedelta_to_micros(max_gap)),
        list(_INSTANT_KEYS),
    )
    # The first unit at a timestamp is the nearest match for all other units at that timestamp.
    is_first = F.col("unit") == F.col("_first_unit")
    nearest = F.when(is_first, F.col("_nearest_other")).otherwise(F.col("_first_unit"))
    return lookup(
        drops, materialize(instants, "drop-instants"), _INSTANT_KEYS, "inner"
    ).select(
        "reading_id",
        "site_id",
        "unit",
        "local_time",
        "cycle_type",
        (F.col("_units") - 1).alias("other_units"),
        F.when(F.col("_units") > 1, nearest).alias("nearest_unit"),
    )


def co_cycling_groups(
    falls: DataFrame, units: DataFrame, max_gap: timedelta = COINCIDENCE_WINDOW
) -> DataFrame:
    """Group registered units into connected components, linked by drops within `max_gap`.

    If two drops are within `max_gap`, so are all consecutive drops between them. Linking each drop
    to the site's previous one therefore gives the same groups as linking all pairs.
    """
    drops = _get_deep_drops(falls, units).select(*_INSTANT_KEYS, "unit").distinct()
    partitioner = ChunkPartitioner.of(drops, ["site_id"], ("_at", "unit"), behind=1)
    previous = F.lag(F.struct("_at", "unit")).over(partitioner.window())
    edges = (
        drop_overlap_rows(partitioner.spread(drops).withColumn("_previous", previous))
        .filter(F.col("_at") - F.col("_previous._at") <= timedelta_to_micros(max_gap))
        .select(
            "site_id",
            F.col("unit").alias("node"),
            F.col("_previous.unit").alias("other"),
        )
    )
    components = find_components_by_group(edges, "site_id").toDF("unit", "group_unit")
    group_sizes = components.groupBy("group_unit").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        units.join(components, "unit", "left")
        .join(
            _count_coincident_units(drops, timedelta_to_micros(max_gap)), "unit", "left"
        )
        .withColumn("group_unit", F.coalesce("group_unit", "unit"))
    )
    grouped = lookup(members, group_sizes, ["group_unit"]).fillna(
        {"group_size": 1, "links": 0}
    )
    return grouped.select("unit", "group_unit", "group_size", "links")


def _get_deep_drops(falls: DataFrame, units: DataFrame) -> DataFrame:
    deep_drops = falls.filter(is_deep_cycle() & F.isnotnull("local_time")).select(
        "reading_id",
        "unit",
        "local_time",
        "cycle_type",
        to_micros("local_time").alias("_at"),
    )
    return materialize(
        lookup(deep_drops, filter_units_with_site(units), ["unit"], "inner"),
        "deep-drops",
    )


def _count_units_in_window(unique_drops: DataFrame, max_gap_us: int) -> DataFrame:
    """Count the `_units` with a drop within `max_gap_us`, using a sweep line per site."""
    drop_time = F.col("_at")
    unit_partitioner = ChunkPartitioner.of(unique_drops, ["unit"], ["_at"], behind=1)
    # Clip each drop's interval to start after the unit's previous one, to avoid double counting.
    interval_start = F.greatest(
        drop_time - max_gap_us,
        F.lag(drop_time).over(unit_partitioner.window()) + max_gap_us + 1,
    )
    deltas = F.stack(
        F.lit(3),
        F.col("_from"),
        F.lit(1),
        drop_time,
        F.lit(0),
        drop_time + max_gap_us + 1,
        F.lit(-1),
    )
    events = (
        drop_overlap_rows(
            unit_partitioner.spread(unique_drops).withColumn("_from", interval_start)
        )
        .select("site_id", deltas.alias("_at", "_change"))
        .groupBy(*_INSTANT_KEYS)
        .agg(F.sum("_change").alias("_change"))
    )
    site_partitioner = ChunkPartitioner.of(events, ["site_id"], ["_at"])
    running_counts = with_running_aggregates(
        site_partitioner.spread(events),
        site_partitioner,
        _units=RunningAggregate.sum("_change"),
    )
    return running_counts.select(*_INSTANT_KEYS, "_units")


def _find_nearest_other_units(unique_drops: DataFrame) -> DataFrame:
    """Find the unit with the lowest reading id and the nearest other unit, per site and timestamp.

    If several units share a timestamp, the nearest is one of them. Otherwise it comes immediately
    before or after the consecutive timestamps at which only this unit dropped.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_INSTANT_KEYS).orderBy("reading_id")
    )
    drop = F.struct("_at", "reading_id", "unit")
    instants = (
        unique_drops.withColumn("_place", row_number)
        .filter(F.col("_place") <= 2)
        .groupBy(*_INSTANT_KEYS)
        .agg(F.array(F.min(drop), F.max(drop)).alias("_pair"))
    )
    partitioner = ChunkPartitioner.of(instants, ["site_id"], ["_at"], behind=1, ahead=1)
    first_unit = F.col("_pair")[0]["unit"]

    def get_other_unit_drop(pair_column: str) -> Column:
        drops = F.col(pair_column)[0], F.col(pair_column)[1]
        return F.coalesce(
            *(F.when(candidate["unit"] != first_unit, candidate) for candidate in drops)
        )

    def with_time_distance(other: Column) -> Column:
        return other.withField("_at", F.abs(other["_at"] - F.col("_at")))

    neighbour_exprs = {"_earlier": F.lag("_pair"), "_later": F.lead("_pair")}
    with_neighbours = partitioner.spread(instants).withColumns(
        {
            name: expr.over(partitioner.window())
            for name, expr in neighbour_exprs.items()
        }
    )
    with_candidates = with_running_aggregates(
        drop_overlap_rows(with_neighbours),
        partitioner,
        _before=RunningAggregate.latest(get_other_unit_drop("_earlier")),
        _after=RunningAggregate.latest(get_other_unit_drop("_later")).backward(),
    )
    nearest = F.least(
        *map(
            with_time_distance,
            (get_other_unit_drop("_pair"), F.col("_before"), F.col("_after")),
        )
    )
    return with_candidates.select(
        *_INSTANT_KEYS,
        first_unit.alias("_first_unit"),
        nearest["unit"].alias("_nearest_other"),
    )


def _count_coincident_units(drops: DataFrame, max_gap_us: int) -> DataFrame:
    """Count the distinct other units that ever dropped within `max_gap_us` of each unit.

    Units are numbered per site, and each unit's matches are stored in a bitset of 64-bit words.
    Time is divided into buckets of `max_gap_us`, where only a unit's first and last drop matter.
    A bucket's units are candidates for that bucket and for both adjacent ones, ordered by when they
    come within range. A unit's matches in a word are therefore one of that word's cumulative
    bitmasks, found by binary search.
    """
    site_units = drops.select("site_id", "unit").distinct()
    partitioner = ChunkPartitioner.of(site_units, ["site_id"], ["unit"])
    unit_numbers = with_running_aggregates(
        partitioner.spread(site_units), partitioner, _number=RunningAggregate.count()
    )
    unit_buckets = drops.groupBy(
        "site_id", "unit", floor_micros("_at", max_gap_us).alias("_slot")
    ).agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    unit_numbers = checkpoint(unit_numbers.select("unit", "_number"))
    unit_buckets = checkpoint(lookup(unit_buckets, unit_numbers, ["unit"], "inner"))

    # Negate times from the previous bucket, so the range check is always against an upper bound.
    bucket = F.col("_slot")
    first_time = F.col("_first")
    last_time = F.col("_last")
    side = F.col("_side")
    candidates = unit_buckets.withColumn("_side", F.explode(F.lit([-1, 0, 1]))).select(
        "site_id",
        (bucket - side * max_gap_us).alias("_slot"),
        "_side",
        F.floor(F.col("_number") / _WORD_BITS).alias("_word"),
        F.when(side < 0, -last_time)
        .when(side > 0, first_time)
        .otherwise(bucket)
        .alias("time"),
        F.expr(f"shiftleft(1L, int(_number % {_WORD_BITS}))").alias("bit"),
    )
    word_keys = ("site_id", "_slot", "_side", "_word")
    bitmasks = (
        candidates.withColumn(
            "mask", F.bit_or("bit").over(Window.partitionBy(*word_keys).orderBy("time"))
        )
        .groupBy(*word_keys)
        .agg(F.sort_array(F.collect_set(F.struct("time", "mask"))).alias("_masks"))
        .select(*word_keys, "_masks.time", "_masks.mask")
    )

    upper_bound = F.when(side < 0, -first_time).otherwise(last_time) + max_gap_us
    mask_index = F.col("_reached")
    joined = lookup(unit_buckets, checkpoint(bitmasks), ["site_id", "_slot"], "inner")
    joined = joined.withColumn("_reached", F.lit(-1))
    for power in reversed(range(_WORD_BITS.bit_length())):
        probe_index = mask_index + 2**power
        is_in_range = F.get("time", probe_index) <= upper_bound
        joined = joined.withColumn(
            "_reached", F.when(is_in_range, probe_index).otherwise(mask_index)
        )
    return (
        joined.groupBy("unit", "_word")
        .agg(F.bit_count(F.bit_or(F.get("mask", mask_index))).alias("_units"))
        .groupBy("unit")
        .agg((F.sum("_units") - 1).alias("links"))
    )
