"""Brute-force sequential reference implementations for testing the distributed algorithms."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import numpy as np


def rainflow(loads: Sequence[float]) -> list[tuple[float, float, bool]]:
    """Return the rainflow cycles as (low, high, closed) tuples."""
    deduped = [load for load, _ in groupby(loads)]
    extrema = [
        load
        for i, load in enumerate(deduped)
        if i in (0, len(deduped) - 1)
        or (load > deduped[i - 1]) == (load > deduped[i + 1])
    ]
    cycles, i = [], 0
    while i + 3 < len(extrema):
        a, b, c, d = extrema[i : i + 4]
        if min(a, d) <= min(b, c) and max(b, c) <= max(a, d):
            cycles.append((min(b, c), max(b, c), True))
            del extrema[i + 1 : i + 3]
            i = 0
        else:
            i += 1
    return cycles + [
        (min(pair), max(pair), False) for pair in zip(extrema, extrema[1:])
    ]


def reversals(loads: list[float], deadband: float = 10) -> list[tuple[str, int, int]]:
    """Return the reversals as (kind, index of the extremum, index of the confirming load)."""
    result = []
    for i, load in enumerate(loads):
        last_kind, start = result[-1][:2] if result else (None, 0)
        for kind, extremum_fn in (("peak", max), ("trough", min)):
            extremum = extremum_fn(loads[start : i + 1])
            if kind != last_kind and abs(extremum - load) > deadband:
                result.append((kind, loads.index(extremum, start), i))
                break
    return result


def smooth_loads(loads: Sequence[float]) -> list[float]:
    result = [loads[0]]
    for load in loads[1:]:
        result.append(2 / 7 * load + 5 / 7 * result[-1])
    return result


def count_greedy_endpoints(
    times: np.ndarray, loads: np.ndarray, tolerance: float = 2
) -> int:
    """Count the endpoints when each linear segment extends until its error exceeds `tolerance`."""
    num_endpoints, anchor = min(2, len(times)), 0
    for end in range(1, len(times)):
        interpolated = np.interp(
            times[anchor:end], times[[anchor, end]], loads[[anchor, end]]
        )
        if np.abs(interpolated - loads[anchor:end]).max() > tolerance + 1e-9:
            num_endpoints, anchor = num_endpoints + 1, end - 1
    return num_endpoints


def min_segmentation_cost(loads: Sequence[float], penalty: float = 400) -> float:
    centred = np.concatenate([[0], np.array(loads) - np.mean(loads)])
    sums = centred.cumsum()
    sums_sq = (centred**2).cumsum()
    min_costs = np.zeros(len(centred))
    for end in range(1, len(min_costs)):
        lengths = np.arange(end, 0, -1)
        errors = sums_sq[end] - sums_sq[:end] - (sums[end] - sums[:end]) ** 2 / lengths
        min_costs[end] = (min_costs[:end] + errors).min() + penalty
    return min_costs[-1]


def shape(loads: Sequence[float]) -> np.ndarray | None:
    if len(loads) < 16:
        return None
    bin_ids = 16 * np.arange(len(loads)) // len(loads)
    means = np.bincount(bin_ids, loads) / np.bincount(bin_ids)
    return means / means.max() if means.max() > 0 else None


def min_kmeans_cost(
    points: np.ndarray, num_clusters: int = 5, num_restarts: int = 10
) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(100):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def area_under_roc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
