"""Connected components of a graph whose edges stay within a group, such as a site."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadswing.operators.chunks import ChunkPartitioner
from loadswing.operators.joins import lookup
from loadswing.operators.kernels import iter_chunk_bounds, map_chunks, take_with_columns
from loadswing.sources.files import materialize


def find_components_by_group(edges: DataFrame, group_key: str) -> DataFrame:
    """Map each node to its component's smallest node, given edges (`group_key`, `node`, `other`).

    The smallest node itself has no output row. Each chunk of a group's edges is first contracted in
    memory, which fully resolves any group that fits in one chunk. Larger groups are resolved by
    alternating the large-star and small-star steps of Kiveris et al. (2014). The number of
    iterations grows with the logarithm of a component's size rather than with its diameter.
    """
    canonical_edges = edges.select(
        group_key,
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    canonical_edges = materialize(
        canonical_edges.filter(F.col("node") != F.col("other")).distinct(), "edges"
    )
    partitioner = ChunkPartitioner.of(canonical_edges, [group_key], ("node", "other"))
    contracted = map_chunks(
        partitioner.spread(canonical_edges), partitioner, _contract_edges
    ).select("node", "other")
    stars = materialize(contracted, "stars")
    while partitioner.any_cut and not _is_star_forest(stars):
        stars = materialize(
            _small_star(materialize(_large_star(stars), "stars")), "stars"
        )
    return stars


def _contract_edges(table: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Use union-find to reduce each chunk's edges to a minimal set with the same connectivity."""
    nodes = table["node"].to_pylist()
    neighbours = table["other"].to_pylist()
    row_indices, members, roots = [], [], []
    for start, end in iter_chunk_bounds(bounds):
        parents = {}
        for edge in zip(nodes[start:end], neighbours[start:end]):
            low, high = sorted(_find_root(parents, node) for node in edge)
            if low != high:
                parents[high] = low
        row_indices += [start] * len(parents)
        members += parents
        roots += [_find_root(parents, node) for node in parents]
    return take_with_columns(table, row_indices, node=members, other=roots)


def _find_root(parents: dict, node: object) -> object:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    min_nodes = symmetric_edges.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("_least")
    )
    larger_neighbours = lookup(
        symmetric_edges.filter(F.col("other") > F.col("node")),
        min_nodes,
        ["node"],
        "inner",
    )
    return larger_neighbours.select("other", "_least").toDF("node", "other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("node").agg(F.min("other").alias("_least"))
    source_node = F.when(F.col("other") == F.col("_least"), F.col("node")).otherwise(
        F.col("other")
    )
    linked = lookup(edges, min_nodes, ["node"], "inner").select(source_node, "_least")
    return linked.toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbour."""
    is_unresolved = (F.count("*") > 1) & (F.min("other") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unresolved.alias("_tangled"))
    )
    return nodes.filter("_tangled").isEmpty()
