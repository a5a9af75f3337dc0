"""Find near-duplicate embeddings with lattice hashing and cosine similarity verification.

Exact duplicates are merged first, then `lattice_search` generates candidates. Vectors with very
many near-duplicates form a dense cluster, whose links are counted rather than enumerated. By the
triangle inequality, vectors within half the threshold angle of the centroid are all linked to each
other, so only the remaining vectors are compared with the rest of the cluster, tile by tile.
"""

from __future__ import annotations

from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.functions.values import is_finite
from loadswing.llm.graph import (
    TILE_KEY,
    connected_components,
    build_spanning_stars,
    assign_tiles,
)
from loadswing.llm.lattice_search import (
    BLOCK_ROWS,
    LISTED_PAIRS,
    LatticeSearch,
    to_padded_matrix,
)
from loadswing.operators.joins import lookup, salted_join, union_all
from loadswing.operators.kernels import iter_chunk_bounds, map_groups
from loadswing.sources.files import checkpoint, materialize

# `node` is connected to `other`, and each exact copy of `node` has `links` additional direct links.
_LINK_RESULT_SCHEMA = "node long, other long, links long"
_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.999,
    listed_pairs: int = LISTED_PAIRS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Two `embedding` vectors are linked if their double-precision cosine similarity is at least
    `cosine`. `recall` is the fraction of pairs found at that threshold; it is higher for more
    similar pairs. `component_id` is the smallest `vec_id` in the connected component, and that
    vector is the one kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Rows with a null `vec_id` are kept and have no
    component. Rows that share a `vec_id` are represented by their smallest valid vector. Empty
    input gives empty output. `listed_pairs` and `block_rows` only control how the work is split.
    """
    if not (0.5 <= cosine <= 1 and 0 < recall < 1):
        raise ValueError("cosine must be from 0.5 to 1, and recall between 0 and 1")
    df = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    members, vectors = _deduplicate_exact_vectors(df)
    candidates = LatticeSearch(cosine, recall, listed_pairs, block_rows).run(vectors)

    clusters = connected_components(candidates.ties).toDF("node", "family")
    clustered = materialize(vectors.join(clusters, "node", "left"), "vectors")
    cluster_links = _find_links_in_clusters(
        clustered.filter(F.isnotnull("family")), cosine, block_rows
    )
    links = materialize(
        _verify_candidate_pairs(candidates.pairs, clustered, cosine).union(
            cluster_links
        ),
        "links",
    )

    duplicate_links = vectors.select("node", (F.col("copies") - 1).alias("links"))
    link_counts = (
        union_all([links, duplicate_links])
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    nodes = link_counts.join(
        connected_components(links.select("node", "other")), "node", "left"
    )
    results_by_id = salted_join(members, nodes, ["node"], "inner")
    component = F.coalesce("component", "vec_id")
    return salted_join(df.select("vec_id"), results_by_id, ["vec_id"]).select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _deduplicate_exact_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `node` of each valid `vec_id`, and each node's `unit` vector and `copies` count."""
    all_finite = F.forall("embedding", lambda x: F.coalesce(is_finite(x), F.lit(False)))
    is_valid = (
        F.isnotnull("vec_id") & all_finite & F.exists("embedding", lambda x: x != 0)
    )
    valid_df = (
        df.filter(is_valid).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    hash_cols = {
        "digest": F.xxhash64("embedding"),
        "check": F.xxhash64(F.lit(1), "embedding"),
    }
    valid_df = materialize(valid_df.withColumns(hash_cols), "embeddings")
    grouped = valid_df.groupBy(*hash_cols)
    canonical_ids = checkpoint(
        grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("count"))
    )

    members = salted_join(
        valid_df.drop("embedding"), canonical_ids, list(hash_cols), counts=canonical_ids
    )
    deduplicated = canonical_ids.join(
        valid_df.select(F.col("vec_id").alias("node"), "embedding"), "node"
    )
    unit_vector = _l2_normalize(F.col("embedding").cast("array<double>")).alias("unit")
    vectors = deduplicated.select("node", F.col("count").alias("copies"), unit_vector)
    return members.select("vec_id", "node"), materialize(vectors, "vectors")


def _verify_candidate_pairs(
    pairs: DataFrame, vectors: DataFrame, cosine: float
) -> DataFrame:
    """Return verified links in both directions. Intra-cluster pairs are counted separately."""
    endpoints = vectors.select("node", F.struct("unit", "copies", "family"))
    joined = pairs.join(endpoints.toDF("node", "one"), "node").join(
        endpoints.toDF("other", "two"), "other"
    )
    is_cross_cluster = F.coalesce(
        F.col("one.family") != F.col("two.family"), F.lit(True)
    )
    verified = joined.filter(
        is_cross_cluster & (_dot("one.unit", "two.unit") >= cosine)
    )
    return verified.selectExpr(
        "stack(2, node, other, two.copies, other, node, one.copies)"
    ).toDF("node", "other", "links")


def _find_links_in_clusters(
    members: DataFrame, cosine: float, block_rows: int
) -> DataFrame:
    elements = members.select("family", F.posexplode("unit"))
    sums = elements.groupBy("family", "pos").agg(F.sum("col").alias("sum"))
    centroid = _l2_normalize(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
    )
    centroids = checkpoint(sums.groupBy("family").agg(centroid.alias("centre")))
    is_core = _dot("unit", "centre") >= sqrt((1 + cosine) / 2) + _ROUNDING_MARGIN
    flagged = lookup(members, centroids, ["family"], "inner").select(
        *members.columns, F.coalesce(is_core, F.lit(False)).alias("is_settled")
    )
    flagged = materialize(flagged, "crowds")

    core_members = flagged.filter("is_settled").drop("unit")
    core_stats = core_members.groupBy("family").agg(F.min("node"), F.sum("copies"))
    core_links = salted_join(
        core_members, core_stats.toDF("family", "other", "core"), ["family"]
    ).select("node", "other", (F.col("core") - F.col("copies")).alias("links"))
    tiled = assign_tiles(flagged, F.lit(1 / block_rows))
    return core_links.union(
        map_groups(
            tiled, TILE_KEY, partial(_find_links_in_tiles, cosine), _LINK_RESULT_SCHEMA
        )
    )


def _find_links_in_tiles(
    cosine: float, table: pa.Table, bounds: np.ndarray
) -> pa.Table:
    results = []
    for start, end in iter_chunk_bounds(bounds):
        tile = table.slice(start, end - start)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors, dims = to_padded_matrix(tile["unit"])
        low, high = (
            np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in TILE_KEY[1:]
        )
        is_linked = (vectors[low] @ vectors[high].T >= cosine) & (
            dims[low, None] == dims[high]
        )
        if tile["low_block"][0] == tile["high_block"][0]:
            is_linked = np.triu(is_linked, 1)
        left, right = np.nonzero(is_linked)
        link_counts = np.zeros(len(nodes), np.int64)
        link_counts[low] += is_linked @ copies[high]
        link_counts[high] += copies[low] @ is_linked
        stars = build_spanning_stars(nodes[low[left]], nodes[high[right]])
        results.append(stars.append_column("links", [np.zeros(len(stars), np.int64)]))
        results.append(
            pa.table({"node": nodes, "other": nodes, "links": link_counts}).filter(
                link_counts > 0
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit length. `hypot` avoids intermediate overflow and underflow."""

    def divide_by_norm(norm: Column) -> Column:
        return F.transform(vector, lambda x: F.try_divide(x, norm))

    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x), divide_by_norm
    )
