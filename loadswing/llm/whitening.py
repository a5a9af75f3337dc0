"""PCA whitening of embeddings, fitted on the distinct vectors and their counts.

Vectors are deduplicated by aggregation, so even a very frequent one becomes a single row. The mean
and covariance weight each distinct vector by its count, or by 1 if duplicates should not affect the
fit. Each task centres its vectors and accumulates weighted matrix products; only their d x d sum is
collected, where d is the vector dimension. Each distinct vector is whitened once, and the result is
joined back to the original rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from loadswing.functions.values import as_column, is_finite, quoted
from loadswing.llm.frames import join_lookup
from loadswing.llm.shipping import broadcast_with_code
from loadswing.llm.text import to_list_array
from loadswing.sources.files import materialize


@dataclass(frozen=True)
class Moments:
    """The total `weight`, weighted `sums` and covariance of a set of vectors.

    Sums of integer vectors are exact, even beyond the range of a long. The covariance is normalized
    by the total weight.
    """

    weight: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return (self.sums / self.weight).astype(float)


@dataclass(frozen=True)
class Whitener:
    """The top principal `components` as unit column vectors, in descending order of `variances`."""

    fit: Moments
    components: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, moments: Moments, max_components: int | None = None) -> Whitener:
        """Fit up to `max_components` components, each with its largest-magnitude entry positive.

        Components whose variance is within rounding error cannot be scaled to 1 and are dropped.
        """
        if not len(moments.sums):
            return cls(moments, np.zeros((0, 0)), np.zeros(0))
        variances, components = np.linalg.eigh(moments.covariance)
        rtol = len(variances) * np.finfo(float).eps
        noise_floor = rtol * variances[-1] + ((4 * rtol * moments.mean) ** 2).sum()
        top_indices = np.flatnonzero(variances > noise_floor)[::-1][:max_components]
        components = components[:, top_indices]
        largest_entries = components[
            np.abs(components).argmax(axis=0), np.arange(len(top_indices))
        ]
        return cls(
            moments, components * np.sign(largest_entries), variances[top_indices]
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.fit.covariance)

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.fit.mean) @ self.components / np.sqrt(self.variances)


class WhiteningResult(NamedTuple):
    """The whitened `rows`, fitted `model` and maximum deviation of the covariance from identity."""

    rows: DataFrame
    model: Whitener
    identity_error: float


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its elements are non-null and finite."""
    all_finite = F.forall(
        vector, lambda element: F.coalesce(is_finite(element), F.lit(False))
    )
    return as_column(vector).isNotNull() & all_finite


def whiten(
    df: DataFrame,
    vector_col: str = "embedding",
    components: int | None = None,
    count_copies: bool = True,
) -> WhiteningResult:
    """Add `whitened`: each vector projected onto the top `components` and scaled to unit variance.

    With `count_copies`, every row contributes to the fit, including duplicates; otherwise identical
    vectors count once. Vectors that fail `is_valid_vector`, are empty, or differ from the most
    common length (the longest on ties) are excluded and get null. Low-rank data yields fewer
    components, and a single distinct vector yields none. Empty input yields empty output.
    """
    is_integral = isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
    vector = F.col(quoted(vector_col)).cast(
        "array<long>" if is_integral else "array<double>"
    )
    valid_vector = F.when(is_valid_vector(vector) & (F.size(vector) > 0), vector)

    distinct_df = _deduplicate_vectors(df.select(valid_vector.alias("vector")))
    weighted_df = distinct_df.withColumn(
        "weight", F.col("count") if count_copies else F.lit(1)
    )
    model = Whitener.of(compute_weighted_moments(weighted_df), components)
    whitened = _apply_whitening(
        "vector", broadcast_with_code(df.sparkSession, model)
    ).alias("whitened")
    join_keys = (
        key.alias(name) for name, key in _vector_hash_columns(F.col("vector")).items()
    )
    whitened_df = materialize(
        weighted_df.select(*join_keys, "weight", whitened), "whitened"
    )

    covariance = compute_weighted_moments(
        whitened_df.withColumnRenamed("whitened", "vector")
    ).covariance
    error = np.abs(covariance - np.eye(len(covariance))).max(initial=0.0)
    return WhiteningResult(
        join_lookup(
            df, whitened_df.drop("weight"), **_vector_hash_columns(valid_vector)
        ),
        model,
        float(error),
    )


def compute_weighted_moments(vectors: DataFrame) -> Moments:
    """Compute the moments of a fixed-length `vector` column, weighted by an integer `weight`."""
    if isinstance(vectors.schema["vector"].dataType.elementType, IntegralType):
        decimal_totals = _sum_over_batches(
            vectors, _exact_weighted_sums, pa.decimal128(38)
        )
        totals = np.array([int(total) for total in decimal_totals], object)
    else:
        totals = _sum_over_batches(vectors, _weighted_sums, pa.float64())
    if not len(totals):
        return Moments(0, totals, np.zeros((0, 0)))
    total_weight, sums = int(totals[0]), totals[1:]
    mean = (sums / total_weight).astype(float)
    upper_mask = np.triu(np.ones((len(sums), len(sums)), bool))

    def compute_scatter(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = x - mean
        return ((centred.T * weights) @ centred)[np.triu_indices(len(mean))]

    upper_cov = np.zeros(upper_mask.shape)
    upper_cov[upper_mask] = (
        _sum_over_batches(vectors, compute_scatter, pa.float64()) / total_weight
    )
    return Moments(total_weight, sums, np.where(upper_mask, upper_cov, upper_cov.T))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    vector_counts = vectors.groupBy("vector").count()
    distinct_df = materialize(vector_counts, "distinct").where(F.isnotnull("vector"))
    length_counts = distinct_df.groupBy(F.size("vector").alias("length")).agg(
        F.sum("count").alias("rows")
    )
    most_common_length = length_counts.agg(
        F.max(F.struct("rows", "length"))["length"]
    ).first()[0]
    return distinct_df.where(F.size("vector") == F.lit(most_common_length))


def _weighted_sums(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.append(weights.sum(keepdims=True), weights @ x)


def _exact_weighted_sums(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute weighted sums, falling back to Python integers if they could overflow a long."""
    max_abs = max(int(x.max()), -int(x.min()))
    if max_abs * int(weights.sum()) >= 2**63:
        x = x.astype(object)
        weights = weights.astype(object)
    return _weighted_sums(x, weights).astype(object)


def _sum_over_batches(
    vectors: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    dtype: pa.DataType,
) -> np.ndarray:
    """Sum `batch_fn(matrix, weights)` element-wise over batches, per partition and then globally."""
    schema = pa.schema({"cell": pa.int64(), "part": dtype})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch_fn(_to_matrix(batch["vector"]), batch["weight"].to_numpy())
            for batch in batches
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(len(total)), "part": total}, schema
            )

    input_df = vectors.select("vector", F.col("weight").cast("long"))
    partial_sums = input_df.mapInArrow(sum_partition, from_arrow_schema(schema))
    totals = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    return totals.sort_by("cell")["total"].to_numpy()


def _apply_whitening(vector_col: str, model: Broadcast) -> Column:
    def transform(vectors: pa.Array) -> pa.Array:
        result = model.value.transform(_to_matrix(vectors))
        return to_list_array(
            result.ravel(), np.arange(len(result) + 1) * result.shape[1]
        )

    return F.arrow_udf(transform, "array<double>")(vector_col)


def _vector_hash_columns(vector: Column) -> dict[str, Column]:
    """Return two 64-bit hashes of a vector that together form its join key."""
    return {"digest": F.xxhash64(vector), "check": F.xxhash64(F.lit(1), vector)}


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), len(vectors[0]))
