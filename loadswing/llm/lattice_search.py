"""Find candidate pairs of similar unit vectors using lattice LSH, rehashing oversized cells.

The first index assumes uniformly distributed directions. A cell's members are compared with one
matrix product of their quantized codes, which use a byte per dimension and add no false negatives.
Real embeddings cluster, which skews cell sizes. Members of oversized cells are rehashed with new
projections and as many extra blocks as their measured density requires, while that saves comparisons.
An oversized cell that is not rehashed is split into tiles for comparison within that cell.

Hashing cannot separate near-duplicates. Vectors with many of them are connected by spanning edges
(`ties`) instead of being listed pairwise, so the output size stays linear in the input size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from math import acos
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadswing.llm.graph import TILE_KEY, build_spanning_stars, assign_tiles
from loadswing.llm.lattice import LatticeIndex, distance
from loadswing.llm.text import (
    to_list_array,
    sizes_to_offsets,
    owners,
    places,
    sum_by_group,
)
from loadswing.operators.joins import lookup, union_all
from loadswing.operators.kernels import map_groups
from loadswing.sources.files import materialize

# A cell is oversized if its members do not fit in two blocks of this size.
BLOCK_ROWS = 1024
# A vector with more candidates than this in one tile is connected to them by spanning edges.
LISTED_PAIRS = 16

# Target cell size as a fraction of a block, and its upper limit as a fraction of all vectors.
_TYPICAL_FILL_RATIO = 1 / 4
_MAX_FRACTION = 1 / 64
# A cell is tight if this fraction of it is within `_REACH` threshold distances of a random pivot.
_TIGHT_FRACTION = 1 / 4
_REACH = 1.25

_VECTORS_PER_SLICE = 512
_SINGLE_PRECISION_MARGIN = 1e-4
_CODE_COLUMNS = ("code", "slack")
_HASHED_SCHEMA = "node long, code binary, slack float, keys array<long>"
_CANDIDATE_SCHEMA = "node long, other long, is_tie boolean"


class SearchLevel(NamedTuple):
    """The index, input vector count and comparison count of one hashing pass."""

    index: LatticeIndex
    vectors: int
    comparisons: int


class Candidates(NamedTuple):
    """Search results. Similar vectors that collided appear in `pairs` or are connected by `ties`.

    Both have the columns `node` and `other`. Each pair appears once, with the smaller node first.
    """

    pairs: DataFrame
    ties: DataFrame
    levels: list[SearchLevel]


@dataclass(frozen=True)
class LatticeSearch:
    """LSH search that achieves `recall` at similarity `cosine`, and higher recall above it."""

    cosine: float
    recall: float
    listed_pairs: int = LISTED_PAIRS
    block_rows: int = BLOCK_ROWS

    def run(self, vectors: DataFrame) -> Candidates:
        """Find candidates in a materialized table of distinct `node`s and their `unit` vectors."""
        num_vectors = vectors.count()
        candidate_dfs = []
        levels = []
        index = self._index(0, 0.0, self._usual_homes / max(num_vectors, 1))
        for depth in count(1):
            hashed = materialize(_hash_vectors(vectors, index), "hashed")
            entries = _build_index_entries(hashed, index)
            oversized_cells, comparisons = self._census(entries)
            finer_index = None
            if oversized_cells is None:
                candidate_dfs.append(self._compared(_cells_to_tiles(entries)))
            else:
                members, cells = self._survey(entries, oversized_cells, hashed)
                rehash_nodes = members.filter("is_loose").select("node").distinct()
                finer_index = self._finer_index(depth, index, cells, rehash_nodes)
                should_tile = F.lit(finer_index is None) | ~F.col("is_loose")
                comparisons += (
                    cells.filter(should_tile).agg(_count_tile_comparisons()).first()[0]
                    or 0
                )
                regular_tiles = _cells_to_tiles(
                    lookup(entries, oversized_cells.select("key"), ["key"], "anti")
                )
                split_tiles = self._tiles(members.filter(should_tile), hashed)
                candidate_dfs += [
                    self._compared(regular_tiles.unionByName(split_tiles)),
                    _build_pivot_links(members),
                ]
            levels.append(SearchLevel(index, num_vectors, int(comparisons)))
            if finer_index is None:
                break
            vectors = materialize(vectors.join(rehash_nodes, "node", "semi"), "vectors")
            num_vectors, index = vectors.count(), finer_index

        candidates = union_all(candidate_dfs)
        pairs = candidates.filter("NOT is_tie").select("node", "other").distinct()
        return Candidates(
            pairs, candidates.filter("is_tie").select("node", "other"), levels
        )

    @property
    def _usual_homes(self) -> float:
        return _TYPICAL_FILL_RATIO * self.block_rows / (1 + LatticeIndex.probes)

    @property
    def _cosine_of_reach(self) -> float:
        return 1 - (_REACH * max(distance(self.cosine), 0.05)) ** 2 / 2

    def _index(
        self, depth: int, far_cosine: float, max_collision_prob: float
    ) -> LatticeIndex:
        """Tune an index for `depth`, halving the miss rate per level to preserve overall recall."""
        recall = 1 - (1 - self.recall) / 2 ** (depth + 1)
        index = LatticeIndex.tuned(
            self.cosine, recall, far_cosine, min(max_collision_prob, _MAX_FRACTION)
        )
        return replace(index, seed=depth)

    def _census(self, entries: DataFrame) -> tuple[DataFrame | None, float]:
        """Return the oversized cells (or None) and the comparison count for all other cells."""
        cells = entries.groupBy("key").agg(
            F.count("*").alias("count"),
            F.count_if("is_home").alias("homes"),
            F.min_by("node", F.xxhash64("node")).alias("pivot"),
        )
        cells = materialize(cells.filter("count > 1"), "cells")
        is_oversized = F.col("count") > 2 * self.block_rows
        pair_count = F.when(~is_oversized, F.expr("homes * (count - (homes + 1) / 2)"))
        num_oversized, comparisons = cells.agg(
            F.count_if(is_oversized), F.sum(pair_count)
        ).first()
        return cells.filter(is_oversized) if num_oversized else None, comparisons or 0

    def _survey(
        self, entries: DataFrame, oversized_cells: DataFrame, hashed: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Score members of oversized cells against their pivots. Return members and cell statistics.

        In a tight cell, members near the pivot are marked `is_settled` and need not be compared with
        each other. A cell is marked `is_loose` if it is still oversized without them.
        """
        codes = hashed.selectExpr("node AS pivot", "code AS centre")
        pivots = materialize(
            oversized_cells.filter("homes > 0").join(codes, "pivot"), "pivots"
        )
        cosine = F.arrow_udf(_cosine_similarities, "float")("code", "centre").alias(
            "cosine"
        )
        with_pivots = lookup(entries, pivots, ["key"], "inner")
        scored = materialize(
            with_pivots.select("key", "node", "is_home", "pivot", cosine), "members"
        )

        is_near = F.col("cosine") >= self._cosine_of_reach
        cells = scored.groupBy("key").agg(
            F.count("*").alias("count"),
            F.count_if(is_near).alias("near"),
            F.avg(F.when(~is_near, F.col("cosine"))).alias("far_cosine"),
        )
        is_tight = F.col("near") >= _TIGHT_FRACTION * F.col("count")
        cells = cells.withColumn(
            "open", F.col("count") - F.when(is_tight, cells.near).otherwise(0)
        )
        flags = {"is_tight": is_tight, "is_loose": F.col("open") > 2 * self.block_rows}
        cells = materialize(cells.withColumns(flags), "cells")
        members = lookup(scored, cells.select("key", *flags), ["key"], "inner")
        return members.withColumn("is_settled", F.col("is_tight") & is_near), cells

    def _finer_index(
        self, depth: int, index: LatticeIndex, cells: DataFrame, rehash_nodes: DataFrame
    ) -> LatticeIndex | None:
        """Return an index to split the `is_loose` cells if it takes fewer comparisons than tiling."""
        weight = F.col("open").cast("double")
        cell_size, far_cosine, tiling_cost = (
            cells.filter("is_loose")
            .agg(
                F.sum(weight * weight) / F.sum(weight),
                # Round so that floating-point summation order cannot change the index between runs.
                F.round(F.sum(weight * F.col("far_cosine")) / F.sum(weight), 2),
                _count_tile_comparisons(),
            )
            .first()
        )
        if cell_size is None:
            return None
        far_cosine = min(far_cosine, self._cosine_of_reach)
        shrink_factor = _TYPICAL_FILL_RATIO * self.block_rows / cell_size
        finer_index = self._index(
            depth, far_cosine, shrink_factor * index.sharing_chance(far_cosine)
        )
        rehash_cost = (
            rehash_nodes.count() * finer_index.rows_per_vector * self._usual_homes
        )
        return finer_index if rehash_cost < tiling_cost else None

    def _tiles(self, members: DataFrame, hashed: DataFrame) -> DataFrame:
        cells = members.selectExpr("key AS family", "node", "is_home", "is_settled")
        with_codes = cells.join(hashed.select("node", *_CODE_COLUMNS), "node")
        return assign_tiles(with_codes, F.lit(1 / self.block_rows)).drop("is_settled")

    def _compared(self, tiles: DataFrame) -> DataFrame:
        compare = partial(_compare_in_tiles, self.cosine, self.listed_pairs)
        return materialize(
            map_groups(tiles, TILE_KEY, compare, _CANDIDATE_SCHEMA), "candidates"
        )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as matrix rows zero-padded to the longest, and their original lengths."""
    lengths = pc.list_value_length(vectors).to_numpy()
    return _pad_rows(pc.list_flatten(vectors).to_numpy(), lengths), lengths


def _pad_rows(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    if lengths.min() == lengths.max():
        return values.reshape(len(lengths), -1)
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    bounds = sizes_to_offsets(lengths)
    matrix[owners(bounds), places(bounds)] = values
    return matrix


def _hash_vectors(vectors: DataFrame, index: LatticeIndex) -> DataFrame:
    """Compute each vector's cell `keys`, int8 `code` and angular quantization error (`slack`)."""

    def build_hashed_batch(nodes: pa.Array, unit_vectors: np.ndarray) -> pa.RecordBatch:
        keys = np.hstack(
            [index.cells(unit_vectors, table) for table in range(index.tables)]
        )
        codes = np.rint(
            127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
        )
        errors = np.linalg.norm(
            unit_vectors - codes / np.linalg.norm(codes, axis=1, keepdims=True), axis=1
        )
        return pa.record_batch(
            {
                "node": nodes,
                "code": pa.array(
                    map(np.ndarray.tobytes, codes.astype(np.int8)), pa.binary()
                ),
                "slack": (2 * np.arcsin(errors / 2)).astype(np.float32),
                "keys": to_list_array(
                    keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
                ),
            }
        )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _VECTORS_PER_SLICE):
                chunk = batch.slice(start, _VECTORS_PER_SLICE)
                lengths = pc.list_value_length(chunk["unit"])
                for length in lengths.unique():
                    same_length = chunk.filter(pc.equal(lengths, length))
                    yield build_hashed_batch(
                        same_length["node"], to_padded_matrix(same_length["unit"])[0]
                    )

    return vectors.select("node", "unit").mapInArrow(hash_batches, _HASHED_SCHEMA)


def _build_index_entries(hashed: DataFrame, index: LatticeIndex) -> DataFrame:
    """Explode each vector into one row per home or probed cell."""
    entries = hashed.select(
        "node", *_CODE_COLUMNS, F.posexplode("keys").alias("at", "key")
    )
    return entries.withColumn("is_home", F.col("at") % (1 + index.probes) == 0).drop(
        "at"
    )


def _compare_in_tiles(
    cosine: float, listed_pairs: int, table: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Compare home vectors with all others within a block, and all pairs across two blocks."""
    nodes, angle_errors, block, low_block, high_block = (
        table[name].to_numpy() for name in ("node", "slack", "block", *TILE_KEY[1:])
    )
    unit_vectors = _decode_unit_vectors(table["code"].combine_chunks())
    is_row = np.where(
        low_block == high_block, table["is_home"].to_numpy(), block == low_block
    )
    # The angle between two codes is off by at most the sum of their quantization errors.
    max_angle = acos(cosine) + 2 * np.maximum.reduceat(angle_errors, bounds[:-1])
    min_cosine = np.cos(max_angle) - _SINGLE_PRECISION_MARGIN

    pair_arrays = [np.empty((2, 0), np.int64)]
    spanning_edges = []
    for tile in np.flatnonzero(
        (sum_by_group(is_row, bounds) > 0) & (np.diff(bounds) > 1)
    ):
        members = np.arange(bounds[tile], bounds[tile + 1])
        rows = members[is_row[members]]
        columns = members[block[members] == high_block[members]]
        matches = np.flatnonzero(
            unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine[tile]
        )
        pairs = np.stack(
            [rows[matches // len(columns)], columns[matches % len(columns)]]
        )
        pairs = pairs[:, (pairs[0] < pairs[1]) | ~is_row[pairs[1]]]
        if pairs.shape[1] > listed_pairs:
            local_pairs = pairs - bounds[tile]
            is_high_degree = (
                np.bincount(local_pairs.ravel())[local_pairs] > listed_pairs
            ).any(axis=0)
            spanning_edges.append(
                build_spanning_stars(*nodes[pairs[:, is_high_degree]])
            )
            pairs = pairs[:, ~is_high_degree]
        pair_arrays.append(pairs)

    node, other = np.sort(nodes[np.concatenate(pair_arrays, axis=1)], axis=0)
    candidates = pa.concat_tables(
        [pa.table({"node": node, "other": other}), *spanning_edges]
    )
    return candidates.append_column(
        "is_tie", [np.arange(len(candidates)) >= len(node)]
    ).combine_chunks()


def _decode_unit_vectors(codes: pa.Array) -> np.ndarray:
    values = np.frombuffer(b"".join(codes.to_numpy(zero_copy_only=False)), np.int8)
    matrix = _pad_rows(values, pc.binary_length(codes).to_numpy()).astype(np.float32)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(codes: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(
        np.einsum("ij,ij->i", _decode_unit_vectors(codes), _decode_unit_vectors(others))
    )


def _cells_to_tiles(entries: DataFrame) -> DataFrame:
    """Map each cell to a single tile."""
    block_columns = dict.fromkeys(("block", *TILE_KEY[1:]), F.lit(0).cast("long"))
    return entries.withColumnRenamed("key", "family").withColumns(block_columns)


def _build_pivot_links(members: DataFrame) -> DataFrame:
    near_pivot = members.filter("is_settled")
    return near_pivot.selectExpr("node", "pivot AS other", "true AS is_tie").distinct()


def _count_tile_comparisons() -> Column:
    return F.sum(F.expr("open * (count - (open + 1) / 2)"))
