"""Skew-resistant window partitioning for series of any length.

A window partitioned by series puts each series into one task, and one run can hold a third of a
table. `ChunkPartitioner` splits long series into ranges of roughly equal row count, and leaves the
others unsplit.

Chunk boundaries come from a sparse, hash-based sample of the sort keys, much as in a range
partitioner. Every sample is a real row, so extending `k` samples past a boundary includes at least
`k` rows. This gives each chunk the overlap rows that window frames, `lag` and `lead` need, without
an extra shuffle. Sampling only determines the boundaries; every row is processed.

For example, to get each row's previous value:

    partitioner = ChunkPartitioner.of(df, keys, order, behind=1)
    chunked = partitioner.spread(df)
    previous = F.lag("value").over(partitioner.window())
    result = drop_overlap_rows(chunked.withColumn("previous", previous))
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil, log, sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from loadswing.functions.values import quoted, uniform_hash
from loadswing.operators.tasks import deal
from loadswing.operators.tasks import estimate_input_bytes as _input_bytes
from loadswing.sources.files import checkpoint, get_shared_folder

# Zero-based chunk index within a series; null if the series is not split.
CHUNK_COLUMN = "_chunk"
# False for overlap rows, which are copied into a chunk only as window context.
IS_OWNED_COLUMN = "_own"

CHUNK_ROWS_SETTING = "spark.loadswing.chunkRows"
DEFAULT_CHUNK_ROWS = 8192
# Above this total row count, chunk size and chunk count both grow with its square root.
CHUNK_GROWTH_THRESHOLD_ROWS = 1_000_000
# Chunk size grows further to keep the chunk count and the measured size of their keys and bounds
# within these limits. This caps the size of every broadcast that has one row per chunk.
MAX_CHUNKS = 500_000
MAX_RANGE_BYTES = 256 * 2**20
# If a series has more samples than this, the samples are also sorted in chunks.
MAX_MARKS_PER_SORT = 1_000_000

# With fewer rows, staggered boundaries could still split the same four adjacent rows.
_MIN_CHUNK_ROWS = 6
_SAMPLES_PER_CHUNK = 128
_MAX_FAN_OUT = 16
# Deliberately high, so that sampling based on the estimated row count rarely undersamples.
_ESTIMATED_ROW_BYTES = 100
_POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class ChunkPartitioner:
    """Chunk boundaries for the series in a table. Create one with `ChunkPartitioner.of`.

    Without `ranges`, every series is one chunk. `most_per_series` estimates the maximum chunks per
    series and only affects the shape of the search tree in `spread`. `may_be_cut` is a predicate
    on the keys that holds for all split series. `total_rows` is also an estimate, and determines
    the number of tasks.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ranges: DataFrame | None = None
    most_per_series: int = 1
    may_be_cut: Column | None = None
    total_rows: float = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        behind: int = 0,
        ahead: int = 0,
        mark_by: Sequence[str] | None = None,
        scale: int = 1,
        staggered: bool = False,
    ) -> ChunkPartitioner:
        """Compute chunk boundaries for `df` in one pass over its key and order columns.

        Keys must not be null, and `df` must be deterministic. Each chunk overlaps at least
        `behind` preceding rows and `ahead` following rows. Without overlap, the boundaries are also
        valid for any other table with these columns.

        Rows are sampled by a hash of `mark_by`, which defaults to the key and order columns. If the
        order columns are expensive to derive, pass source columns so that Spark can sample first.
        For a later pass that must span the default boundaries, `scale` multiplies the chunk size
        and `staggered` offsets every boundary by half a chunk.
        """
        spark = df.sparkSession
        # Fail fast if the cluster has no shared folder, even if no run needs splitting yet.
        get_shared_folder(spark)
        unsplit = cls(tuple(keys), tuple(order))
        min_rows = _get_min_chunk_rows(spark) * scale
        stride = min(_SAMPLES_PER_CHUNK, min_rows)
        offset = stride // 2 if staggered else 0
        sample_hash = uniform_hash(*(mark_by or (*keys, *order))).alias("_draw")
        hashed = df.select(
            *keys,
            position(order).alias(_POSITION_COLUMN),
            unsplit._range_bytes(df),
            sample_hash,
        )

        estimated_size = _compute_chunk_size(
            min_rows, _input_bytes(df) / _ESTIMATED_ROW_BYTES
        )
        while True:
            samples = hashed.filter(F.col("_draw") < stride / estimated_size).persist()
            try:
                stats = _collect_sample_stats(samples, keys, stride - offset)
                rows_per_sample = estimated_size / stride
                chunk_size = _compute_chunk_size(
                    min_rows,
                    stats.marks * rows_per_sample,
                    stats.bytes * rows_per_sample,
                )
                if chunk_size < estimated_size / 2:
                    estimated_size = chunk_size
                    continue
                chunk_size = max(chunk_size, estimated_size)
                unsplit = replace(unsplit, total_rows=stats.marks * rows_per_sample)
                if stats.longest * rows_per_sample <= chunk_size:
                    return unsplit
                downsampled = samples.filter(
                    F.col("_draw") < stride / chunk_size
                ).select(*keys, _POSITION_COLUMN)
                max_series_samples = stats.longest * estimated_size / chunk_size
                indexed = _index_samples(
                    downsampled.distinct(), keys, max_series_samples, behind, ahead
                )
                ranges = checkpoint(_build_chunk_ranges(indexed, keys, stride, offset))
                max_series_chunks = ceil(stats.longest * rows_per_sample / chunk_size)
                return cls(
                    unsplit.keys,
                    unsplit.order,
                    ranges,
                    max_series_chunks,
                    stats.is_long,
                    unsplit.total_rows,
                )
            finally:
                samples.unpersist()

    @property
    def any_cut(self) -> bool:
        """Whether any series is split. If not, operators can skip cross-chunk processing."""
        return self.ranges is not None

    @property
    def partition(self) -> tuple[str, ...]:
        """The partition columns that identify a chunk."""
        return (*self.keys, CHUNK_COLUMN) if self.any_cut else self.keys

    def sort_order(self, reverse: bool = False) -> list[Column]:
        direction = F.desc_nulls_first if reverse else F.asc_nulls_last
        return [direction(name) for name in self.order]

    def window(self, reverse: bool = False) -> WindowSpec:
        """Return an ordered window over each chunk produced by `spread`."""
        return Window.partitionBy(*self.partition).orderBy(*self.sort_order(reverse))

    def spread(self, df: DataFrame) -> DataFrame:
        """Add `CHUNK_COLUMN` and `IS_OWNED_COLUMN`, and copy overlap rows to neighbouring chunks.

        Rows are assigned to chunks by descending a tree of ranges, with one broadcast hash join per
        level, so each row is compared with a few dozen ranges however many chunks its series has.
        No level has more than `MAX_CHUNKS` rows.
        """
        if not self.any_cut:
            return df.withColumns(
                {CHUNK_COLUMN: F.lit(None).cast("long"), IS_OWNED_COLUMN: F.lit(True)}
            )
        columns = list(map(quoted, df.columns))
        join_conditions = [
            *(F.col(key) == F.col(f"_key_{i}") for i, key in enumerate(self.keys)),
            F.col(CHUNK_COLUMN) == F.col("_parent"),
            self._between("_from", "_until"),
        ]
        levels = ceil(log(self.most_per_series, _MAX_FAN_OUT))
        fan_out = int(self.most_per_series ** (1 / levels)) + 1
        chunked = df.withColumn(CHUNK_COLUMN, F.lit(0))
        for level in reversed(range(levels)):
            parent = F.lit(0) if level == levels - 1 else F.expr(f"_node div {fan_out}")
            nodes = self._nodes(level, fan_out).withColumn("_parent", parent)
            chunked = chunked.join(F.broadcast(nodes), join_conditions, "left")
            is_owned = F.lit(True) if level else self._between("_start", "_end")
            chunked = chunked.select(
                *columns,
                F.col("_node").alias(CHUNK_COLUMN),
                is_owned.alias(IS_OWNED_COLUMN),
            )
        return chunked

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition chunked rows across enough tasks to keep downstream window sorts small."""
        return deal(df, self.partition, self.total_rows)

    def cut_rows(self, df: DataFrame) -> DataFrame:
        """Filter chunked rows to split series. The key range filter is pushed down to the scan."""
        return df.filter(self.may_be_cut & F.isnotnull(CHUNK_COLUMN))

    def _range_bytes(self, df: DataFrame) -> Column:
        """Estimate the bytes in a `ranges` entry (keys and four bounds) for a split at this row."""
        columns = [*self.keys, *self.order * 4]
        string_columns = [
            name for name in columns if isinstance(df.schema[name].dataType, StringType)
        ]
        lengths = (
            F.zeroifnull(F.octet_length(quoted(name))) for name in string_columns
        )
        return sum(lengths, F.lit(16 * len(columns)).cast("long")).alias("_bytes")

    def _nodes(self, level: int, fan_out: int) -> DataFrame:
        """Return the ranges at one level of the tree, where level 0 holds the chunks themselves.

        Each bound is flattened into a not-null flag and scalar columns, which compare several
        times faster than a struct.
        """
        nodes = self.ranges.withColumn(
            "_node", F.expr(f"{CHUNK_COLUMN} div {fan_out**level}")
        )
        if level:
            nodes = nodes.groupBy(*self.keys, "_node").agg(
                F.min_by("_from", CHUNK_COLUMN).alias("_from"),
                F.max_by("_until", CHUNK_COLUMN).alias("_until"),
            )
        bounds = ("_from", "_until") if level else ("_from", "_start", "_end", "_until")
        order_indices = range(len(self.order))
        return nodes.selectExpr(
            "_node",
            *(f"{quoted(key)} AS _key_{i}" for i, key in enumerate(self.keys)),
            *(f"{bound} IS NOT NULL AS {bound}" for bound in bounds),
            *(
                f"{bound}.value_{i} AS {bound}_{i}"
                for bound in bounds
                for i in order_indices
            ),
        )

    def _between(self, lower: str, upper: str) -> Column:
        """Check whether a row is in the half-open range [`lower`, `upper`) of `_nodes` bounds."""

        def at_or_after_sql(bound: str) -> str:
            cases = [
                f"WHEN {name} <> {bound}_{i} THEN {name} > {bound}_{i} "
                f"WHEN isnull({name}) <> isnull({bound}_{i}) THEN isnull({name})"
                for i, name in enumerate(map(quoted, self.order))
            ]
            return f"CASE {' '.join(cases)} ELSE true END"

        # A side is unbounded if its flag is false, or null because the series is not split.
        is_before = f"if({upper}, NOT {at_or_after_sql(upper)}, true)"
        return F.expr(f"{is_before} AND if({lower}, {at_or_after_sql(lower)}, true)")


def position(order: Sequence[str]) -> Column:
    """Build a composite sort key from the `order` columns, with nulls last."""
    fields = [
        f"isnull({name}) AS missing_{i}, {name} AS value_{i}"
        for i, name in enumerate(map(quoted, order))
    ]
    return F.expr(f"struct({', '.join(fields)})")


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop the overlap rows once the windows that need them are computed."""
    return df.filter(F.col(IS_OWNED_COLUMN)).drop(IS_OWNED_COLUMN)


def _get_min_chunk_rows(spark: SparkSession) -> int:
    chunk_rows = int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))
    if chunk_rows < _MIN_CHUNK_ROWS:
        raise ValueError(f"{CHUNK_ROWS_SETTING} must be at least {_MIN_CHUNK_ROWS}")
    return chunk_rows


class _SampleStats(NamedTuple):
    """Sample counts (total and longest series), total bytes, and a predicate for long series."""

    marks: int
    longest: int
    bytes: int
    is_long: Column


def _collect_sample_stats(
    samples: DataFrame, keys: Sequence[str], long_threshold: int
) -> _SampleStats:
    series_stats = samples.groupBy(*keys).agg(
        F.count("*").alias("_marks"), F.sum("_bytes").alias("_bytes")
    )
    filter_keys = [
        key
        for key in keys
        if isinstance(samples.schema[key].dataType, (StringType, LongType))
    ]
    long_series_keys = [
        F.when(F.col("_marks") > long_threshold, F.col(key)) for key in filter_keys
    ]
    key_ranges = [F.array(F.min(key), F.max(key)) for key in long_series_keys]
    row = series_stats.agg(
        F.sum("_marks"), F.max("_marks"), F.sum("_bytes"), *key_ranges
    ).first()
    is_long = F.lit(True)
    for key, (min_value, max_value) in zip(filter_keys, row[3:]):
        # Invalid UTF-8 strings do not survive a round trip through Python.
        if "\ufffd" not in f"{min_value}{max_value}":
            is_long &= F.col(key).between(min_value, max_value)
    return _SampleStats(*(value or 0 for value in row[:3]), is_long)


def _compute_chunk_size(
    min_rows: int, total_rows: float, range_bytes: float = 0
) -> float:
    growth = sqrt(max(1.0, total_rows / CHUNK_GROWTH_THRESHOLD_ROWS))
    # A short final chunk per series can double the chunk count; the extra 0.5 is a safety margin.
    required_size = 2.5 * max(total_rows / MAX_CHUNKS, range_bytes / MAX_RANGE_BYTES)
    return max(min_rows * growth, required_size)


def _index_samples(
    samples: DataFrame,
    keys: Sequence[str],
    max_series_samples: float,
    behind: int,
    ahead: int,
) -> DataFrame:
    """Add each sample's `_index` in its series and its lag/lead positions, `_behind`/`_ahead`."""
    partitioner = ChunkPartitioner(tuple(keys), (_POSITION_COLUMN,))
    if max_series_samples > MAX_MARKS_PER_SORT:
        # These chunks also grow, by up to 8x at the maximum sample count for a table.
        scale = ceil(MAX_MARKS_PER_SORT / 8 / _get_min_chunk_rows(samples.sparkSession))
        partitioner = ChunkPartitioner.of(
            samples, keys, [_POSITION_COLUMN], behind=behind, ahead=ahead, scale=scale
        )
    chunked = partitioner.spread(samples)
    chunk_window = partitioner.window()
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    indexed = chunked.withColumns(
        {
            "_index": F.count_if(IS_OWNED_COLUMN).over(running_window) - 1,
            "_behind": F.lag(_POSITION_COLUMN, behind).over(chunk_window),
            "_ahead": F.lead(_POSITION_COLUMN, ahead).over(chunk_window),
        }
    )
    if not partitioner.any_cut:
        return indexed
    chunk_sizes = drop_overlap_rows(chunked).groupBy(*partitioner.partition).count()
    offset = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(CHUNK_COLUMN)
    ) - F.col("count")
    # Safe to broadcast: one row per chunk, and `ChunkPartitioner.of` caps their count and bytes.
    chunk_offsets = F.broadcast(
        chunk_sizes.select(*partitioner.partition, offset.alias("_before"))
    )
    with_offsets = drop_overlap_rows(indexed).join(
        chunk_offsets, list(partitioner.partition), "left"
    )
    return with_offsets.withColumn("_index", F.col("_index") + F.zeroifnull("_before"))


def _build_chunk_ranges(
    samples: DataFrame, keys: Sequence[str], stride: int, offset: int
) -> DataFrame:
    """Return one row per chunk of each split series, with a boundary every `stride` samples.

    A chunk owns the positions in [`_start`, `_end`), and covers [`_from`, `_until`) including
    overlap. A null bound means unbounded.
    """
    series_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last(_POSITION_COLUMN)
    )
    index = F.col("_index")
    chunk_starts = samples.filter((index == 0) | ((index + offset) % stride == 0))
    return chunk_starts.select(
        *keys,
        F.floor((index + offset) / stride).alias(CHUNK_COLUMN),
        F.when(index > 0, F.col("_behind")).alias("_from"),
        F.when(index > 0, F.col(_POSITION_COLUMN)).alias("_start"),
        F.lead(_POSITION_COLUMN).over(series_window).alias("_end"),
        F.lead("_ahead").over(series_window).alias("_until"),
    ).filter(F.isnotnull("_start") | F.isnotnull("_end"))
