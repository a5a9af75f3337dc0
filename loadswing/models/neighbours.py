"""Approximate nearest neighbour search over run load curves, using a random projection forest.

Each tree recursively splits the shapes along random directions until a leaf holds a few hundred
(Dasgupta and Freund, 2008), and neighbours are searched within each leaf. Median splits keep leaves
small even when many shapes are identical. A cell that is too large for one task is partitioned a
few levels at a time using a sample of its shapes, and the remaining levels are built within tasks.
Trees are added until the target recall is reached, as estimated by an exact search for a sample of
runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadswing.functions.values import uniform_hash
from loadswing.models.shapes import NUM_SLICES
from loadswing.operators.joins import union_all
from loadswing.operators.kernels import take_with_columns
from loadswing.settings import RUN_KEYS
from loadswing.sources.files import materialize

SHAPES_PER_LEAF = 512
TREES_PER_PASS = 6
RECALL_SAMPLE_RUNS = 500

# Recall has plateaued if a pass improves it by less than this.
_MIN_RECALL_GAIN = 0.002
_LEAF_GROWTH_FACTOR = 4
# Approximate task size in leaves, independent of fleet size.
_LEAVES_PER_TASK = 64
# These bound the size of the sample used to split an oversized cell.
_CELLS_PER_SPLIT = 256
_SAMPLE_PER_CELL = 32
# Scaled by a hash of the run and added to every projection to break ties between identical shapes.
_JITTER = 1e-9
_PAIR_SCHEMA = "unit string, run_number long, other_unit string, other_run_number long, distance double"

# Projection direction and median of each node. Nodes are numbered from 1, with children 2n and 2n + 1.
_Tree = tuple[np.ndarray, np.ndarray]


def find_nearest_runs(
    shapes: DataFrame,
    k: int = 5,
    target_recall: float = 0.96,
    leaf_shapes: int = SHAPES_PER_LEAF,
) -> DataFrame:
    """Return each run's `k` nearest other runs, with their exact distance and rank.

    `shapes` is the output of `compute_run_shapes`. If recall plateaus below `target_recall`, the leaf
    size is increased. If it plateaus again, an exact search compares every pair of blocks of shapes.
    """
    num_shapes = max(shapes.count(), 1)
    points = shapes.select(*RUN_KEYS, "shape", uniform_hash(*RUN_KEYS).alias("draw"))
    recall_sample = (
        points.orderBy(uniform_hash("draw")).limit(RECALL_SAMPLE_RUNS).toArrow()
    )

    previous_pairs = []
    recall = 0.0
    tree_offsets = count(0, TREES_PER_PASS)
    for leaf_size in (leaf_shapes, _LEAF_GROWTH_FACTOR * leaf_shapes):
        recall_gain = 1.0
        while recall_gain >= _MIN_RECALL_GAIN and num_shapes >= 2 * leaf_size:
            tree_ids = range(offset := next(tree_offsets), offset + TREES_PER_PASS)
            roots = points.withColumn(
                "cell", F.explode(F.lit(list(tree_ids)).cast("array<long>"))
            )
            pairs = _search(
                split_cells(roots, num_shapes, _LEAVES_PER_TASK * leaf_size),
                k,
                leaf_size,
            )
            nearest = materialize(
                _keep_nearest_pairs(union_all([pairs, *previous_pairs]), k),
                "neighbours",
            )
            previous_recall = recall
            recall = _estimate_recall(nearest, points, recall_sample, k)
            if recall >= target_recall:
                return nearest
            previous_pairs = [nearest.drop("neighbour_rank")]
            recall_gain = recall - previous_recall
    exact_pairs = _search(
        _build_block_pairs(points, ceil(num_shapes / leaf_size)),
        k,
        leaf_shapes=num_shapes,
    )
    return materialize(_keep_nearest_pairs(exact_pairs, k), "neighbours")


def split_cells(cells: DataFrame, size: float, shapes_per_task: int) -> DataFrame:
    """Split each `cell` of about `size` shapes until it holds roughly `shapes_per_task` or fewer.

    Each cell is processed in task-sized partitions, all routed by the same tree built from its sample.
    """
    schema = cells.schema.toNullable()
    while size > shapes_per_task:
        num_partitions = ceil(size / shapes_per_task)
        size = max(size / _CELLS_PER_SPLIT, shapes_per_task / 2)
        sample = cells.filter(uniform_hash("draw", "cell") < _SAMPLE_PER_CELL / size)
        partition_ids = F.explode(
            F.sequence(F.lit(0), F.lit(num_partitions - 1).cast("long"))
        )
        replicated_sample = materialize(sample, "cell-samples").withColumn(
            "portion", partition_ids
        )
        partitioned = cells.withColumn(
            "portion", F.floor(F.col("draw") * num_partitions)
        )
        cogrouped = partitioned.groupBy("cell", "portion").cogroup(
            replicated_sample.groupBy("cell", "portion")
        )
        cells = materialize(cogrouped.applyInArrow(_route_to_leaves, schema), "cells")
    return cells


def _build_block_pairs(points: DataFrame, blocks: int) -> DataFrame:
    """Hash-partition the shapes into blocks and create one `cell` per pair of blocks."""
    block = F.floor(F.col("draw") * blocks)
    other_block = F.col("_other")
    paired = points.withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    cell = F.least(block, other_block) * blocks + F.greatest(block, other_block)
    return paired.withColumn("cell", cell).drop("_other")


def _search(cells: DataFrame, k: int, leaf_shapes: int) -> DataFrame:
    by_cell = cells.groupBy("cell")
    return by_cell.applyInArrow(
        lambda cell: _search_cell(cell, k, leaf_shapes), _PAIR_SCHEMA
    )


def _keep_nearest_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Keep each run's `k` nearest pairs, deduplicating those found by multiple trees."""
    neighbour_keys = ("other_unit", "other_run_number")
    rank = F.dense_rank().over(
        Window.partitionBy(*RUN_KEYS).orderBy("distance", *neighbour_keys)
    )
    ranked = pairs.select(
        *RUN_KEYS, rank.alias("neighbour_rank"), *neighbour_keys, "distance"
    )
    return ranked.filter(F.col("neighbour_rank") <= k).distinct()


def _estimate_recall(
    found: DataFrame, points: DataFrame, recall_sample: pa.Table, k: int
) -> float:
    """Estimate recall by checking the sampled runs' neighbours against an exact search."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            query_idx, neighbour_idx = _find_k_nearest(
                _to_shape_matrix(recall_sample), _to_shape_matrix(table), k + 1
            )
            yield from _build_pairs(
                recall_sample, query_idx, table, neighbour_idx
            ).to_batches()

    # Use k + 1 because each sampled run also matches itself.
    exact_pairs = _keep_nearest_pairs(
        points.mapInArrow(search_batches, _PAIR_SCHEMA), k + 1
    )
    radii = exact_pairs.groupBy(*RUN_KEYS).agg(F.max("distance").alias("_radius"))
    is_true_neighbour = F.col("distance") <= F.col("_radius") + _JITTER
    return (
        found.join(radii, list(RUN_KEYS))
        .agg(F.avg(is_true_neighbour.cast("int")))
        .first()[0]
    )


def _to_shape_matrix(table: pa.Table) -> np.ndarray:
    return table["shape"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_SLICES)


def _build_tree(table: pa.Table, depth: int, seed: int) -> _Tree:
    """Build a random projection tree over `table` with `depth` levels of median splits."""
    shapes = _to_shape_matrix(table)
    jitter = table["draw"].to_numpy() * _JITTER
    rng = np.random.default_rng(seed)
    directions = np.zeros((2**depth, NUM_SLICES))
    medians = np.zeros(2**depth)
    rows_by_node = {1: np.arange(len(shapes))}
    for node in range(1, 2**depth):
        rows = rows_by_node.pop(node)
        # A random linear combination of the centred shapes favours high-variance directions.
        direction = rng.normal(size=len(rows)) @ (
            shapes[rows] - shapes[rows].mean(axis=0)
        )
        directions[node] = direction / (np.linalg.norm(direction) or 1.0)
        projections = shapes[rows] @ directions[node] + jitter[rows]
        order = np.argsort(projections)
        mid = len(rows) // 2
        medians[node] = projections[order[mid - 1 : mid + 1]].mean()
        rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
            rows[order[:mid]],
            rows[order[mid:]],
        )
    return directions, medians


def _assign_leaves(table: pa.Table, tree: _Tree, depth: int) -> np.ndarray:
    """Return the leaf node of `tree` for each shape."""
    shapes = _to_shape_matrix(table)
    jitter = table["draw"].to_numpy() * _JITTER
    (directions, medians), nodes = tree, np.ones(len(shapes), dtype=np.int64)
    for _ in range(depth):
        nodes = 2 * nodes + (
            (shapes * directions[nodes]).sum(axis=1) + jitter > medians[nodes]
        )
    return nodes


def _route_to_leaves(portion: pa.Table, sample: pa.Table) -> pa.Table:
    """Reassign shapes to the leaves of a tree built from `sample`. Larger cells get deeper trees."""
    depth = int(log2(max(sample.num_rows / _SAMPLE_PER_CELL, 1)))
    portion = portion.drop_columns("portion")
    if not depth or not portion.num_rows:
        return portion
    cell_id = portion["cell"][0].as_py()
    leaves = _assign_leaves(
        portion, _build_tree(sample.sort_by("draw"), depth, cell_id), depth
    )
    new_cell_ids = np.random.default_rng(cell_id).integers(2**63, size=2 ** (depth + 1))
    return take_with_columns(
        portion, np.arange(portion.num_rows), cell=new_cell_ids[leaves]
    )


def _search_cell(cell: pa.Table, k: int, leaf_shapes: int) -> pa.Table:
    """Build the remaining tree levels and find each shape's nearest neighbours within its leaf."""
    cell = cell.sort_by("draw")
    depth = int(log2(max(cell.num_rows / leaf_shapes, 1)))
    leaves = _assign_leaves(
        cell, _build_tree(cell, depth, cell["cell"][0].as_py()), depth
    )
    shapes = _to_shape_matrix(cell)
    order = np.argsort(leaves, kind="stable")
    index_pairs = []
    for leaf_rows in np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1):
        query_idx, neighbour_idx = _find_k_nearest(
            shapes[leaf_rows], shapes[leaf_rows], k + 1
        )
        index_pairs.append(
            leaf_rows[
                np.stack([query_idx, neighbour_idx])[:, query_idx != neighbour_idx]
            ]
        )
    query_idx, neighbour_idx = np.concatenate(index_pairs, axis=1)
    return _build_pairs(cell, query_idx, cell, neighbour_idx)


def _find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices pairing each query with its `k` nearest candidates."""
    origin = np.median(candidates, axis=0)
    k = min(k, len(candidates))
    scores = ((candidates - origin) ** 2).sum(axis=1) - 2 * (queries - origin) @ (
        candidates - origin
    ).T
    neighbour_idx = np.argpartition(scores, k - 1, axis=1)[:, :k]
    return np.repeat(np.arange(len(queries)), k), neighbour_idx.ravel()


def _build_pairs(
    queries: pa.Table,
    query_idx: np.ndarray,
    candidates: pa.Table,
    neighbour_idx: np.ndarray,
) -> pa.Table:
    return take_with_columns(
        queries.select(list(RUN_KEYS)),
        query_idx,
        other_unit=candidates["unit"].take(neighbour_idx),
        other_run_number=candidates["run_number"].take(neighbour_idx),
        distance=np.linalg.norm(
            _to_shape_matrix(queries)[query_idx]
            - _to_shape_matrix(candidates)[neighbour_idx],
            axis=1,
        ),
    )
