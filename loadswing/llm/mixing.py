"""Sample sources to target weights using hash thresholds, without sorting or shuffling any text.

Every document has a deterministic sampling hash, `draw`. A source's target is met by a number of
full passes over it, plus the documents whose hash is below a threshold. The threshold is found from
a histogram of sizes by hash, refining only the bucket that contains it. Samples are nested: a
larger budget includes everything a smaller one does, so small trial mixtures are subsets of the
full one.

Call `measure_documents`, `compute_source_sizes`, `allocate_budgets`, `find_thresholds` and then
`count_copies` or `sample_mixture`. A null source is treated like any other, and empty input
produces an empty mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions.values import quoted
from loadswing.llm.frames import join_lookup, add_row_number_by_hash
from loadswing.llm.text import word_count
from loadswing.operators.joins import lookup, union_all
from loadswing.operators.ordering import number_readings
from loadswing.settings import Series
from loadswing.sources.files import checkpoint, materialize

_SAMPLE_HASH_BITS = 62


def measure_documents(documents: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `source`, `draw` and `size` in words (0 for null text)."""
    size = word_count("text").alias("size")
    return materialize(
        documents.select("doc_id", "source", _draw().alias("draw"), size), "sizes"
    )


def compute_source_sizes(document_sizes: DataFrame) -> DataFrame:
    """Sum document sizes into a `source_size` for each `source`."""
    return checkpoint(
        document_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add `weight` by cycling through `weights`, with sources in code point order, nulls last."""
    by_name = Series(
        keys=("source",), time="source_size", value="source_size", tiebreakers=()
    )
    numbered = number_readings(sources.select("source", "source_size"), by_name)
    weight_index = ((F.col("table_position") - 1) % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    return numbered.select("source", "source_size", weight.alias("weight"))


def allocate_budgets(
    sources: DataFrame, budgets: Sequence[float], max_copies: int
) -> DataFrame:
    """Compute each source's `target` for each `budget` from its `source_size` and `weight`.

    A budget is a multiple of the total size of all sources. Targets are proportional to weight but
    capped at `max_copies` times the source size, with the excess redistributed by weight. Sources
    with a null or non-positive weight get nothing. Budget that no source can fill is unallocated.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
    weighted = checkpoint(sources.select("source", "source_size", weight))
    total_size = weighted.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * max_copies

    def compute_targets(budget: float) -> DataFrame:
        size_per_weight, prev_capped_count = 0.0, None
        while True:
            is_capped = cap <= F.col("weight") * size_per_weight
            capped_count, capped_size, uncapped_weight = weighted.agg(
                F.count_if(is_capped),
                F.zeroifnull(F.sum(F.when(is_capped, cap))),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            if capped_count == prev_capped_count or not uncapped_weight:
                break
            size_per_weight = max(
                size_per_weight, (budget * total_size - capped_size) / uncapped_weight
            )
            prev_capped_count = capped_count
        target = F.least(cap.cast("double"), F.col("weight") * size_per_weight)
        return weighted.withColumns({"budget": F.lit(float(budget)), "target": target})

    return union_all(map(compute_targets, sorted(set(budgets)))).drop("weight")


def find_thresholds(
    document_sizes: DataFrame, targets: DataFrame, buckets: int = 4096
) -> DataFrame:
    """Add each target's number of full `passes` and the hash `threshold` for one extra copy.

    Documents are never split, so a source misses its target by at most half the document at the
    threshold. Rows with the same id and text share a sampling hash. If it equals the threshold,
    `ties` is the number of those rows that get the extra copy.
    """
    if buckets < 2:
        raise ValueError("a histogram needs at least two buckets")
    passes = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    keyed_targets = checkpoint(
        targets.withColumns({"key": _source_join_key(), "passes": passes})
    )
    remainder = F.col("target") - F.col("passes") * F.col("source_size")
    ranges = keyed_targets.filter(remainder > 0).select(
        "key",
        "budget",
        remainder.alias("rest"),
        F.lit(0).cast("long").alias("low"),
        F.lit(2**_SAMPLE_HASH_BITS - 1).alias("high"),
    )
    rows = document_sizes.filter("size > 0").select(
        _source_join_key().alias("key"), "draw", "size"
    )
    rows_in_range = lookup(rows, ranges, ["key"], "inner")

    converged = []
    while True:
        ranges = checkpoint(_find_boundary_buckets(rows_in_range, buckets))
        converged.append(ranges.filter("low = high"))
        ranges = ranges.filter("low < high").drop("size", "rows")
        if ranges.isEmpty():
            break
        rows = lookup(
            rows_in_range.drop("rest", "low", "high"),
            ranges,
            ["key", "budget"],
            "inner",
        )
        rows_in_range = materialize(
            rows.filter("draw BETWEEN low AND high"), "boundary"
        )

    boundaries = union_all(converged).withColumn(
        "taken", F.expr("floor(rest * rows / size + 0.5)")
    )
    thresholds = boundaries.selectExpr(
        "key", "budget", "low + taken div rows AS threshold", "taken % rows AS ties"
    )
    return checkpoint(
        keyed_targets.join(thresholds, ["key", "budget"], "left").fillna(
            0, ["threshold", "ties"]
        )
    )


def count_copies(
    hashed_documents: DataFrame, thresholds: DataFrame, budget: float
) -> DataFrame:
    """Add each row's `copies` in the mixture for `budget`, and its source's size and `target`."""
    budget_thresholds = thresholds.filter(F.col("budget") == budget).drop(
        "source", "budget"
    )
    with_thresholds = join_lookup(
        hashed_documents, budget_thresholds, key=_source_join_key()
    )
    copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")
    with_copies = with_thresholds.withColumn("copies", F.zeroifnull(copies))
    if not budget_thresholds.filter("ties > 0").isEmpty():
        with_copies = _break_threshold_ties(with_copies)
    return with_copies.drop("passes", "threshold", "ties")


def sample_mixture(
    documents: DataFrame, thresholds: DataFrame, budget: float
) -> DataFrame:
    """Return the mixture for `budget`: each row of `documents`, unchanged, once per sampled copy."""
    row_struct = F.struct(*map(quoted, documents.columns)).alias("row")
    hashed_documents = documents.select(row_struct, "source", _draw().alias("draw"))
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        count_copies(hashed_documents, thresholds, budget)
        .select("row", exploded_copies)
        .select("row.*")
    )


def _break_threshold_ties(df: DataFrame) -> DataFrame:
    """Add a copy to the first `ties` rows at each source's threshold, however many are tied."""
    is_tied = F.expr("ties > 0 AND draw = threshold").eqNullSafe(True)
    tied = df.filter(is_tied).withColumn("_source", _source_join_key())
    numbered = add_row_number_by_hash(
        materialize(tied, "ties"), "_source", ["draw"], "_tie"
    )
    resolved = numbered.withColumn("copies", F.expr("copies + int(_tie < ties)"))
    return df.filter(~is_tied).unionByName(resolved.drop("_source", "_tie"))


def _find_boundary_buckets(rows_in_range: DataFrame, buckets: int) -> DataFrame:
    """Narrow each hash range to the bucket where cumulative size passes the remainder, `rest`."""
    bucket = F.expr(f"(draw - low) div ((high - low) div {buckets} + 1)")
    histogram = rows_in_range.groupBy(
        "key", "budget", "rest", bucket.alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    )
    with_remainder = histogram.withColumn(
        "rest", F.col("rest") - (cumulative_size - F.col("size"))
    )
    return with_remainder.filter("rest >= 0 AND rest < size").drop("bucket")


def _draw() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _SAMPLE_HASH_BITS)


def _source_join_key() -> Column:
    """Encode `source` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
