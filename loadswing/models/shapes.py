"""Compute load curve shapes per run, cluster them, and score anomalies."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from loadswing.functions.values import is_finite, is_positive
from loadswing.operators.intervals import partition_clean_readings
from loadswing.operators.running import RunningAggregate, with_running_aggregates
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import materialize

NUM_SLICES = 16


def compute_run_shapes(clean_readings: DataFrame) -> DataFrame:
    """Compute each run's `shape`: its mean load in 16 equal slices, divided by the highest mean.

    Runs with fewer readings than slices, or with no positive slice, are excluded. The result is
    materialised because every consumer reads it several times.
    """
    chunks, rows = partition_clean_readings(clean_readings)
    run_length = F.col("_size")
    slice_index = F.col("_slice")
    numbered = with_running_aggregates(
        rows,
        chunks,
        _place=RunningAggregate.count(),
        _size=RunningAggregate.count().overall(),
    )
    sliced = numbered.filter(run_length >= NUM_SLICES).withColumn(
        "_slice", F.expr(f"{NUM_SLICES} * (_place - 1) div _size")
    )
    means = [F.avg(F.when(slice_index == i, F.col("mwsel"))) for i in range(NUM_SLICES)]
    max_mean = F.array_max("_means")
    shapes = (
        sliced.groupBy(*RUN_KEYS)
        .agg(F.array(*means).alias("_means"))
        .filter(
            is_positive(max_mean)
            & is_finite(F.try_divide(F.array_min("_means"), max_mean))
        )
        .select(
            *RUN_KEYS,
            F.transform("_means", lambda mean: mean / max_mean).alias("shape"),
        )
    )
    return materialize(shapes, "shapes")


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Cluster runs into operating patterns using the lowest-cost of `num_restarts` k-means fits.

    `distance` is the Euclidean distance from a run's shape to its cluster centroid.
    """
    if shapes.isEmpty():
        return shapes.select(
            *RUN_KEYS, F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")
        )
    vectors = shapes.withColumn("features", array_to_vector("shape"))

    @inheritable_thread_target(shapes.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, initSteps=5, tol=1e-3, predictionCol="cluster_id"
        )
        return kmeans.fit(vectors)

    with ThreadPoolExecutor(num_restarts) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(num_restarts)),
            key=lambda model: model.summary.trainingCost,
        )
    clustered = best_model.transform(vectors)
    # Safe to broadcast: there is only one row per cluster.
    centroids = F.broadcast(
        clustered.groupBy("cluster_id").agg(_mean_shape().alias("_centre"))
    )
    offsets = [F.col("shape")[i] - F.col("_centre")[i] for i in range(NUM_SLICES)]
    with_centroids = clustered.join(centroids, "cluster_id")
    return with_centroids.select(
        *RUN_KEYS, "cluster_id", _l2_norm(offsets).alias("distance")
    )


def score_shape_anomalies(shapes: DataFrame, num_components: int = 3) -> DataFrame:
    """Score each shape by its PCA reconstruction error using the top `num_components` components."""
    stats = shapes.agg(F.count("*"), _mean_shape(), F.min(F.array_min("shape")))
    num_shapes, mean_shape, min_value = stats.first()
    if num_shapes <= num_components + 1:
        return shapes.select(*RUN_KEYS, F.lit(0.0).alias("oddness"))
    # Scaling all slices equally preserves the components and prevents overflow when squaring.
    scale = max(1.0, -min_value)
    offset = F.zip_with(
        "shape", F.lit(mean_shape), lambda value, mean: (value - mean) / scale
    )
    centred = shapes.select(*RUN_KEYS, offset.alias("offset"))
    vectors = centred.select(array_to_vector("offset").alias("features"))
    axes = PCA(k=NUM_SLICES, inputCol="features").fit(vectors).pc.toArray().T
    # The axes are orthonormal, so the residual is the projection onto the remaining components.
    residuals = [_dot("offset", axis) for axis in axes[num_components:]]
    return centred.select(*RUN_KEYS, (_l2_norm(residuals) * scale).alias("oddness"))


def _mean_shape() -> Column:
    return F.array(*(F.avg(F.col("shape")[i]) for i in range(NUM_SLICES)))


def _l2_norm(elements: list[Column]) -> Column:
    return F.sqrt(sum(element**2 for element in elements))


def _dot(array_col: str, weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{array_col}[{i}] * {weight:.17e}" for i, weight in enumerate(weights)
        )
    )
