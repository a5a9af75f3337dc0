"""Locality-sensitive hashing on the E8 lattice (Jégou et al., 2008).

Each hash table randomly projects a unit vector onto eight-dimensional blocks and quantizes each
block to the nearest E8 point. These points identify the vector's home cell. The vector also probes
the neighbouring cells with the closest boundaries, each offset by one lattice root in one block.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product
from math import ceil, log, log1p, sqrt

import numpy as np

# The 240 shortest vectors of E8, which are the offsets from a cell to its neighbours.
E8_ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if sum(map(abs, point)) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)

# Candidate cell widths, as multiples of the distance between two vectors at the threshold.
_CELL_WIDTHS = (8, 11, 16)
_TRIAL_PAIRS = 4000
# Monte Carlo estimates of smaller probabilities are too noisy.
_MIN_MEASURED_PROBABILITY = 0.05


@dataclass(frozen=True)
class LatticeIndex:
    """A multi-probe LSH index: `tables` hash tables of `blocks` blocks, with cell size `width`."""

    tables: int
    blocks: int
    width: float
    probes: int = 3
    seed: int = 0

    @classmethod
    def tuned(
        cls, cosine: float, recall: float, far_cosine: float, max_collision_prob: float
    ) -> LatticeIndex:
        """Return the index with the fewest tables that achieves `recall` at similarity `cosine`.

        It uses enough blocks that a pair at `far_cosine` shares a home cell with probability at most
        `max_collision_prob`. Under Gaussian projections, collision probabilities depend only on the
        cosine, so they are estimated from simulated pairs without sampling the data.
        """

        def tune_for_width(width: float) -> LatticeIndex:
            block_prob = cls(1, 1, width).sharing_chance(far_cosine)
            single_table = cls(
                1, max(1, ceil(log(max_collision_prob) / log(block_prob))), width
            )
            table_recall = min(single_table.meeting_chance(cosine), recall)
            return replace(
                single_table, tables=ceil(log1p(-recall) / log1p(-table_recall))
            )

        candidates = (
            tune_for_width(width * max(distance(cosine), 1e-3))
            for width in _CELL_WIDTHS
        )
        return min(candidates, key=lambda index: (index.tables, index.blocks))

    @property
    def rows_per_vector(self) -> int:
        return self.tables * (1 + self.probes)

    def sharing_chance(self, cosine: float) -> float:
        """Estimate the per-table probability that two vectors at `cosine` share a home cell."""
        return replace(self, blocks=1, probes=0)._tried(cosine) ** self.blocks

    def meeting_chance(self, cosine: float) -> float:
        """Estimate the per-table collision probability at `cosine`, including probe-to-home hits.

        Blocks beyond what simulation can measure are treated as unprobed, so the estimate errs low.
        """
        block_prob = replace(self, blocks=1).sharing_chance(cosine)
        trial_blocks = min(
            self.blocks, ceil(log(_MIN_MEASURED_PROBABILITY) / log(block_prob))
        )
        return replace(self, blocks=trial_blocks)._tried(cosine) * block_prob ** (
            self.blocks - trial_blocks
        )

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's home cell key followed by its probe keys, for one table."""
        dimensions = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, table, dimensions])
        projection = rng.normal(0, 1 / self.width, (dimensions, self.blocks * 8))
        points = unit_vectors @ projection + rng.uniform(0, 2, self.blocks * 8)
        weights = rng.integers(2**63, size=(self.blocks, 8))
        return self._cells(points.reshape(-1, self.blocks, 8), weights) + rng.integers(
            2**63
        )

    def _tried(self, cosine: float) -> float:
        rng = np.random.default_rng(0)
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, self.blocks, 8))
        offsets = rng.normal(0, distance(cosine) / self.width, points.shape)
        weights = rng.integers(2**63, size=(self.blocks, 8))
        left_keys = self._cells(points, weights)
        right_keys = self._cells(points + offsets, weights)
        collisions = (
            ((left_keys == right_keys[:, :1]) | (right_keys == left_keys[:, :1]))
            .any(axis=1)
            .sum()
        )
        return float((collisions + 0.5) / (_TRIAL_PAIRS + 1))

    def _cells(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute cell keys. They are linear in doubled coordinates, so a root adds a fixed delta."""
        home = round_to_e8(points)
        keys = [((2 * home).astype(np.int64) * weights).sum(axis=(1, 2))]
        key_deltas = (weights @ (2 * E8_ROOTS.T).astype(np.int64)).ravel()
        probe_scores = ((points - home).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            len(points), -1
        )
        for _ in range(self.probes):
            best_probe = probe_scores.argmax(axis=1)
            keys.append(keys[0] + key_deltas[best_probe])
            probe_scores[np.arange(len(points)), best_probe] = -np.inf
        return np.stack(keys, axis=1)


def distance(cosine: float) -> float:
    """Return the Euclidean distance between two unit vectors with the given cosine similarity."""
    return sqrt(max(0, 2 - 2 * cosine))


def round_to_e8(points: np.ndarray) -> np.ndarray:
    """Round to the nearest E8 point along the last axis (Conway and Sloane, 1982).

    E8 consists of the points with an even sum whose coordinates are all integers or all half-integers.
    """
    integer = _round_to_even_sum(points)
    half_integer = _round_to_even_sum(points - 0.5) + 0.5
    use_integer = ((points - integer) ** 2 - (points - half_integer) ** 2).sum(
        axis=-1, keepdims=True
    ) <= 0
    return np.where(use_integer, integer, half_integer)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + (is_max_error & is_odd) * np.copysign(1, error)
