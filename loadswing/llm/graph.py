"""Bucketing, tiling and connected components, shared by the two near-duplicate searches.

Links are stored as edge lists with two integer columns, `node` and `other`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.operators.joins import lookup, salted_join
from loadswing.sources.files import materialize

LINK_SCHEMA = "node long, other long"
TILE_KEY = ("family", "low_block", "high_block")

# Buckets with more members than this are oversized and are never searched pairwise.
BUCKET_ROWS = 64

_LINKS_PER_CONTRACTION = 1_000_000


def find_bucket_candidates(entries: DataFrame, bucket_rows: int) -> DataFrame:
    """Find the nodes that share a bucket, given index entries (`key`, `node`, `is_home`).

    A bucket qualifies if it has at least two entries and at least one has `is_home` set. Returns one
    row (`leader`, `node`, `is_crowded`) per member, where `leader` is the bucket's smallest node.
    Near-duplicates collide in many buckets, so keying by leader merges those into a few groups.
    """
    buckets = entries.groupBy("key").agg(
        F.count("*").alias("count"),
        F.min("node").alias("leader"),
        F.max("is_home").alias("used"),
    )
    shared_buckets = materialize(
        buckets.filter("used AND count > 1").drop("used"), "buckets"
    )
    members = salted_join(
        entries.drop("is_home"), shared_buckets, ["key"], "inner", counts=shared_buckets
    )
    is_oversized = (F.col("count") > bucket_rows).alias("is_crowded")
    return materialize(
        members.select("leader", "node", is_oversized).distinct(), "mates"
    )


def assign_tiles(members: DataFrame, weight: Column) -> DataFrame:
    """Replicate the `node`s of each `family` into tiles keyed by `TILE_KEY`, for an exact search.

    Members are hashed into blocks with a total `weight` of about 1, and a tile holds one or two
    blocks. Every pair of members shares the tile of their `block`s, unless both are marked
    `is_settled`. A family whose members are all `is_settled` needs no comparisons, whatever its size.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)))

    is_settled = F.col("is_settled")
    block_counts = members.groupBy("family").agg(
        count_blocks(~is_settled).alias("_open"),
        count_blocks(is_settled).alias("_settled"),
    )
    with_counts = lookup(
        members,
        materialize(block_counts.filter("_open > 0"), "blocks"),
        ["family"],
        "inner",
    )
    node_hash = F.xxhash64("node")
    num_open_blocks = F.col("_open")
    block = F.when(is_settled, num_open_blocks + F.pmod(node_hash, "_settled"))
    num_tiles = F.when(is_settled, num_open_blocks).otherwise(
        num_open_blocks + F.col("_settled")
    )
    replicated = with_counts.select(
        *members.columns,
        block.otherwise(F.pmod(node_hash, num_open_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("_partner"),
    )
    return replicated.withColumns(
        {
            "low_block": F.least("block", "_partner"),
            "high_block": F.greatest("block", "_partner"),
        }
    ).drop("_partner")


def connected_components(links: DataFrame, partition_col: str = "node") -> DataFrame:
    """Label every `node` that is linked to another with the smallest node in its `component`.

    Each iteration contracts the links within each partition, materializes them, and redirects each
    link to its target's smallest neighbour (pointer jumping). Links are partitioned by `node`, so
    high-degree nodes must be in `other` to avoid skew. This holds for a component's smallest node
    from the first iteration on.

    If `partition_col` identifies bounded groups of links that few components cross, the first
    iteration partitions by it instead and resolves every component contained in a single group.
    """
    partitioned = links.repartition(partition_col).select("node", "other")
    while True:
        stars = materialize(
            partitioned.mapInArrow(_contract_links, LINK_SCHEMA), "links"
        )
        nodes = materialize(_aggregate_neighbours(stars), "nodes")
        # Converged once every node with a smaller neighbour has degree 1.
        if nodes.filter("least < node AND count > 1").isEmpty():
            return nodes.select("node", F.col("least").alias("component"))
        targets = nodes.withColumnRenamed("node", "other")
        joined = salted_join(stars, targets, ["other"], "inner", counts=targets)
        partitioned = joined.select("node", F.col("least").alias("other")).repartition(
            "node"
        )


def find_neighbours_in_groups(
    bounds: np.ndarray, are_close: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a (2, n) array of the row index pairs within each group that satisfy `are_close`.

    Intended for small groups. Comparisons are vectorised across all groups.
    """
    group_ends = np.repeat(bounds[1:], np.diff(bounds))
    indices = np.arange(bounds[-1])
    pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, np.diff(bounds).max()):
        indices = indices[indices + offset < group_ends[indices]]
        matched = indices[are_close(indices, indices + offset)]
        pairs.append(np.stack([matched, matched + offset]))
    return np.concatenate(pairs, axis=1)


def build_spanning_stars(sources: np.ndarray, targets: np.ndarray) -> pa.Table:
    """Build a spanning forest that links each non-root node to its component's smallest node."""
    node_ids, edges = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    edges = edges.reshape(2, len(sources))
    roots = np.arange(len(node_ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.table({"node": node_ids[non_roots], "other": node_ids[roots[non_roots]]})


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        return build_spanning_stars(
            table["node"].to_numpy(), table["other"].to_numpy()
        ).to_batches()

    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _LINKS_PER_CONTRACTION:
            yield from contract_buffer(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield from contract_buffer(buffer)


def _aggregate_neighbours(links: DataFrame) -> DataFrame:
    """Return each node's degree (`count`) and the minimum of itself and its neighbours (`least`)."""
    endpoints = links.select(F.explode(F.array("node", "other")).alias("node"), "other")
    return endpoints.groupBy("node").agg(
        F.count("*").alias("count"), F.min("other").alias("least")
    )
