"""Exact Jaccard verification on full shingle sets, within candidate clusters of any size.

A cluster that fits in one block is verified by a single task. Larger clusters are pruned and split
on their members' rarest shingles, as in prefix filtering (Xiao et al., 2008). Each resulting family
(subcluster) is compared with its most representative member, which resolves large groups of
near-duplicates in linear time. Only the unmatched members are then compared with all others, in
tiles. No step introduces false negatives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadswing.llm.graph import (
    LINK_SCHEMA,
    TILE_KEY,
    connected_components,
    build_spanning_stars,
    assign_tiles,
)
from loadswing.llm.text import to_list_array, sizes_to_offsets, owners, places
from loadswing.operators.joins import lookup
from loadswing.operators.kernels import iter_chunk_bounds, map_groups, take_with_columns
from loadswing.sources.files import materialize

BLOCK_SHINGLES = 2**18
# Fixed overhead per set, in shingles, which bounds the number of sets in a block.
_PER_SET_OVERHEAD = 2**11
_BLOCKS_PER_PARTITION = 2
_PARTITIONS_PER_AREA = 32
_MATRIX_CELLS = 2**22

# A node can have multiple sets if rows with different texts share an ID.
_SET_KEYS = ["node", "digest"]
_PARTITION_KEYS = ["family", "portion"]
_SHARD_KEYS = [*_PARTITION_KEYS, "shard"]
_SHINGLE_STATS_COLUMNS = ["shingles", "held", "least"]
_SHINGLE_STATS_SCHEMA = (
    "family long, portion long, shard long, "
    "shingles array<long>, held array<long>, least array<long>"
)
_PREFIX_SCHEMA = f"{LINK_SCHEMA}, area long, family long, digest long, shingles array<long>, typicality double"


def find_verified_components(
    sets: DataFrame, threshold_pct: int, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return each `node`'s `component`, equivalent to an all-pairs comparison within its `family`.

    Nodes whose component is their own ID are omitted. `sets` must have the columns `node`,
    `family`, `size`, `digest` and `shingles`.
    """

    def find_edges(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        return _find_edges_in_groups(table, bounds, threshold_pct)

    sets = materialize(sets.where("size > 0"), "candidates")
    weight = F.least((F.col("size") + _PER_SET_OVERHEAD) / block_shingles, F.lit(0.5))
    num_partitions = F.ceil(
        F.sum("size") / (_BLOCKS_PER_PARTITION * block_shingles)
    ).alias("portions")
    cluster_sizes = sets.groupBy("family").agg(
        F.sum(weight).alias("blocks"), num_partitions
    )
    large_clusters = materialize(
        cluster_sizes.where("blocks > 1").drop("blocks"), "clusters"
    )
    small_cluster_edges = map_groups(
        lookup(sets, large_clusters, ["family"], "anti"),
        ["family"],
        find_edges,
        LINK_SCHEMA,
    )
    components = small_cluster_edges.toDF("node", "component")
    if large_clusters.isEmpty():
        return components

    partition_id = F.pmod(F.xxhash64("node"), "portions")
    area_id = F.xxhash64("family", F.floor(partition_id / _PARTITIONS_PER_AREA))
    partitioned = lookup(sets, large_clusters, ["family"], "inner").withColumns(
        {"portion": partition_id, "area": area_id}
    )
    members = _assign_family_centres(partitioned, threshold_pct)
    centre_edges = members.where("is_settled").select("node", "centre", "area")
    tile_edges = map_groups(
        assign_tiles(members, weight), TILE_KEY, find_edges, f"{LINK_SCHEMA}, area long"
    )
    return components.union(
        connected_components(tile_edges.union(centre_edges), "area")
    )


def _assign_family_centres(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Split clusters into families and flag members that match their `centre` as `is_settled`."""
    prefixes = _find_prefix_shingles(sets, threshold_pct)
    exploded = prefixes.select(
        "family", "area", "node", F.explode("shingles").alias("shingle")
    )
    # Each shingle has at most one row per partition (`portion`) at this point.
    min_node = F.min("node").over(Window.partitionBy("family", "shingle"))
    edges = prefixes.select("node", "other", "area").union(
        exploded.select("node", min_node, "area")
    )
    families = connected_components(edges, "area").toDF("node", "family")

    scores = prefixes.select(*_SET_KEYS, "typicality").join(families, "node").distinct()
    scored_sets = materialize(scores, "families")
    centre_keys = scored_sets.groupBy("family").agg(
        F.max(F.struct("typicality", *_SET_KEYS)).alias("best")
    )
    sets = sets.drop(*_PARTITION_KEYS, "portions")
    centres = sets.join(centre_keys.select("family", "best.*"), _SET_KEYS).select(
        "family", F.col("node").alias("centre"), F.col("shingles").alias("central")
    )
    members = sets.join(scored_sets.drop("typicality"), _SET_KEYS)
    with_centres = lookup(members, materialize(centres, "centres"), ["family"], "inner")
    overlap = F.size(F.array_intersect("shingles", "central")).cast("long")
    is_match = (100 + threshold_pct) * overlap >= threshold_pct * (
        F.col("size") + F.size("central")
    )
    return materialize(
        with_centres.withColumn("is_settled", is_match).drop("central"), "families"
    )


def _find_prefix_shingles(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the sets with a prefix shingle: one that could be the rarest a matching pair shares.

    Each partition of a cluster pre-aggregates its shingle counts and sends one list to each hash
    shard. The shards merge the counts and return the shingles that occur in multiple sets. Even a
    shingle present in every member is therefore shuffled only once per partition.

    `other` links a set to one in the same partition that shares a prefix shingle. `shingles` lists
    the prefix shingles for which it is the partition's first set. `typicality` measures how
    frequent its shingles are across the cluster.
    """
    partial_stats = map_groups(
        sets, _PARTITION_KEYS, _compute_partition_shingle_stats, _SHINGLE_STATS_SCHEMA
    )
    merged_stats = map_groups(
        partial_stats, ["family", "shard"], _merge_shingle_stats, _SHINGLE_STATS_SCHEMA
    )
    cogrouped = sets.groupBy(*_PARTITION_KEYS).cogroup(
        merged_stats.groupBy(*_PARTITION_KEYS)
    )
    prefixes = cogrouped.applyInArrow(
        lambda partition, stats: _prefix_filter_partition(
            partition, stats, threshold_pct
        ),
        _PREFIX_SCHEMA,
    )
    return materialize(prefixes, "openings")


def _compute_partition_shingle_stats(sets: pa.Table, _: np.ndarray) -> pa.Table:
    """Compute each shingle's set count (`held`) and minimum set size (`least`) per partition."""
    rows = _explode_shingles(
        sets.select([*_PARTITION_KEYS, "portions", "size", "shingles"])
    )
    rows["shard"] = rows["shingles"] % rows["portions"]
    sizes = rows.groupby([*_SHARD_KEYS, "shingles"], as_index=False, sort=False)["size"]
    return _collect_shingle_stats(sizes.agg(held="count", least="min"))


def _merge_shingle_stats(tallies: pa.Table, _: np.ndarray) -> pa.Table:
    rows = _explode_shingles(tallies)
    grouped = rows.groupby(["family", "shingles"], sort=False)
    totals = rows.assign(
        held=grouped["held"].transform("sum"), least=grouped["least"].transform("min")
    )
    return _collect_shingle_stats(totals[totals["held"] > 1])


def _explode_shingles(table: pa.Table) -> pd.DataFrame:
    """Explode to one row per shingle. Other list columns must be aligned with `shingles`."""
    row_idx = owners(
        sizes_to_offsets(pc.list_value_length(table["shingles"]).to_numpy())
    )
    columns = [
        (
            pc.list_flatten(column)
            if pa.types.is_list(column.type)
            else column.take(row_idx)
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names).to_pandas()


def _collect_shingle_stats(rows: pd.DataFrame) -> pa.Table:
    grouped = pa.Table.from_pandas(rows).group_by(_SHARD_KEYS, use_threads=False)
    aggregated = grouped.aggregate([(name, "list") for name in _SHINGLE_STATS_COLUMNS])
    return aggregated.rename_columns(
        {f"{name}_list": name for name in _SHINGLE_STATS_COLUMNS}
    )


def _prefix_filter_partition(
    sets: pa.Table, shingle_stats: pa.Table, threshold_pct: int
) -> pa.Table:
    """Apply prefix filtering to the sets in one partition.

    A shingle is in a set's prefix if it and the set's more frequent shingles could give enough
    overlap to reach the threshold against the smallest set containing it.
    """
    nodes = sets["node"].to_numpy()
    sizes = sets["size"].to_numpy()
    sorted_stats = _explode_shingles(shingle_stats).sort_values(
        ["held", "shingles"], ascending=False
    )
    shingles, frequencies, min_sizes = (
        sorted_stats[name].to_numpy() for name in _SHINGLE_STATS_COLUMNS
    )
    rank = pd.Index(shingles).get_indexer(pc.list_flatten(sets["shingles"]).to_numpy())
    set_idx = owners(sizes_to_offsets(sizes))[rank >= 0]
    rank = rank[rank >= 0]
    rank = rank[np.lexsort([rank, set_idx])]
    typicality = np.bincount(set_idx, frequencies[rank], len(sizes)) / sizes

    max_overlap = places(sizes_to_offsets(np.bincount(set_idx))) + 1
    min_union = sizes[set_idx] + np.maximum(min_sizes[rank], max_overlap) - max_overlap
    is_prefix = 100 * max_overlap >= threshold_pct * min_union
    set_idx = set_idx[is_prefix]
    rank = rank[is_prefix]
    _, first_idx, inverse = np.unique(rank, return_index=True, return_inverse=True)
    star_edges = build_spanning_stars(set_idx, set_idx[first_idx[inverse]])
    other_nodes = nodes.copy()
    other_nodes[star_edges["node"].to_numpy()] = nodes[star_edges["other"].to_numpy()]

    first_idx.sort()
    prefixes = to_list_array(
        shingles[rank[first_idx]],
        np.searchsorted(set_idx[first_idx], range(len(sizes) + 1)),
    )
    result = take_with_columns(
        sets,
        range(len(sizes)),
        other=other_nodes,
        typicality=typicality,
        shingles=prefixes,
    )
    return result.drop_columns(["size", "portions", "portion"]).take(np.unique(set_idx))


def _find_edges_in_groups(
    table: pa.Table, bounds: np.ndarray, threshold_pct: int
) -> pa.Table:
    nodes = table["node"].to_numpy()
    sizes = table["size"].to_numpy()
    shingles = pc.list_flatten(table["shingles"]).to_numpy()
    offsets = sizes_to_offsets(sizes)
    star_edges = []
    for start, end in iter_chunk_bounds(bounds):
        set_sizes = sizes[start:end]
        overlap = _compute_intersection_sizes(
            shingles[offsets[start] : offsets[end]], set_sizes
        )
        is_match = (100 + threshold_pct) * overlap >= threshold_pct * (
            set_sizes + set_sizes[:, None]
        )
        star_edges.append(build_spanning_stars(*nodes[start + np.argwhere(is_match).T]))
    edges = pa.concat_tables(star_edges).combine_chunks()
    group_starts = np.repeat(bounds[:-1], list(map(len, star_edges)))
    return take_with_columns(
        table.drop_columns("shingles"),
        group_starts,
        node=edges["node"],
        other=edges["other"],
    )


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets via an incidence matrix product."""
    shingle_ids = pd.factorize(shingles)[0]
    is_shared = np.bincount(shingle_ids) > 1
    rows = owners(sizes_to_offsets(sizes))[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    width = int(is_shared.sum())
    block_width = max(1, _MATRIX_CELLS // len(sizes))
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, width, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros((len(sizes), min(block_width, width - start)), np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
