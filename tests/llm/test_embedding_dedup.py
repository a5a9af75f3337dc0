from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from loadswing.llm.embedding_dedup import find_near_duplicate_vectors
from loadswing.llm.lattice import E8_ROOTS, LatticeIndex, round_to_e8
from loadswing.llm.lattice_search import LatticeSearch
from loadswing.llm.queries import embedding_duplicates
from loadswing.sources.tables import read_table
from tests.helpers import make_df
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: np.ndarray | float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = units(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_rounds_to_nearest_e8_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    nearest = round_to_e8(points)
    assert E8_ROOTS.shape == (240, 8) and set((E8_ROOTS**2).sum(axis=1)) == {2}
    assert not (nearest.sum(axis=1) % 2).any() and not np.ptp(nearest % 1, axis=1).any()
    assert ((points - nearest) @ E8_ROOTS.T).max() <= 1


def test_tuned_index_meets_collision_targets_for_larger_or_denser_tables():
    targets = [(0.0, 1e-3), (0.0, 1e-6), (0.0, 1e-10), (0.5, 1e-10), (0.8, 1e-10)]
    indexes = [LatticeIndex.tuned(0.95, 0.99, *target) for target in targets]
    assert all(
        index.sharing_chance(cosine) <= max_rate
        for index, (cosine, max_rate) in zip(indexes, targets)
    )
    table_counts = [index.tables for index in indexes]
    assert table_counts == sorted(set(table_counts))


def test_dense_cluster_is_rehashed_to_avoid_oversized_buckets(spark):
    rng = np.random.default_rng(4)
    # Pairwise cosine similarity is about 0.8.
    dense_vectors = rotate_vectors(rng, np.eye(64)[[0] * 10_000], 0.8**0.5)
    vectors = np.vstack(
        [dense_vectors, rotate_vectors(rng, dense_vectors[:500], 0.9500001)]
    )
    vectors_df = make_df(
        spark, enumerate(vectors.tolist()), "node long, unit array<double>"
    )
    result = LatticeSearch(0.95, 0.99, block_rows=256).run(vectors_df)

    pairs = set(result.pairs.collect())
    assert sum((n, n + 10_000) in pairs for n in range(500)) >= 490 and len(pairs) < 600
    assert result.ties.isEmpty() and len(result.levels) > 1
    assert sum(level.comparisons for level in result.levels) < len(vectors) ** 2 / 2


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    originals = units(rng.normal(size=(2000, 384)))
    rotated = rotate_vectors(
        rng, originals, np.repeat([0.9500001, 0.9499999], 1000)[:, None]
    )
    embeddings_df = make_df(
        spark, enumerate(np.vstack([originals, 7 * rotated]).tolist()), EMBEDDING_SCHEMA
    )
    dropped = find_near_duplicate_vectors(embeddings_df).filter("NOT kept").collect()
    assert all(row.component_id == row.vec_id - 2000 < 1000 for row in dropped)
    assert len(dropped) >= 990


@pytest.mark.parametrize(
    "session_name, sizes",
    [("spark", {}), ("strained", {"listed_pairs": 4, "block_rows": 8})],
)
def test_neighbor_counts_and_components_match_brute_force(request, session_name, sizes):
    rng = np.random.default_rng(3)
    base_vectors = units(rng.normal(size=(200, 32)))
    chain = [base_vectors[:1]]
    for _ in range(30):
        chain.append(rotate_vectors(rng, chain[-1], 0.97))
    cluster = rotate_vectors(
        rng, base_vectors[[1] * 200], rng.uniform(0.96, 1, (200, 1))
    )
    near_duplicates = rotate_vectors(rng, base_vectors[2:40], 0.99)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *chain,
                cluster,
                cluster[[0, 1] * 50],
                near_duplicates,
                near_duplicates,
            ]
        )
    )
    adjacency = vectors @ vectors.T >= 0.95
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings_df = make_df(
        request.getfixturevalue(session_name),
        enumerate(vectors.tolist()),
        EMBEDDING_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings_df), **sizes
    )
    expected = [
        (n, row.sum() - 1, component_ids[n], component_ids[n] == n)
        for n, row in enumerate(adjacency)
    ]
    assert sorted(result_df.collect()) == expected


def test_drops_only_near_duplicates_injected_into_sample_data(
    spark, data_dir, tmp_path
):
    sample = (
        read_table(spark, str(data_dir / "sf0.01"), "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = units(np.array([row.embedding for row in sample]))
    augmented = np.vstack(
        [vectors, rotate_vectors(np.random.default_rng(5), vectors[:50], 0.98)]
    )
    embeddings_df = make_df(
        spark, enumerate(augmented.tolist()), "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert sorted(embedding_duplicates(spark, str(tmp_path)).collect()) == [
        (n, int(component_id < 50), component_id, n == component_id)
        for n, component_id in enumerate([*range(len(sample)), *range(50)])
    ]


def test_invalid_or_mismatched_vectors_have_no_neighbors(spark):
    unmatched = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2 + [
        [1.0, 1.0, 0.0]
    ]
    duplicates = [(20, [1e200, 1e200]), (21, [1e-200, 1e-200]), (21, [1e-200, 1e-200])]
    embeddings_df = make_df(
        spark,
        [*enumerate(unmatched), *duplicates, (None, [1.0, 1.0])],
        EMBEDDING_SCHEMA,
    )
    assert find_near_duplicate_vectors(embeddings_df).orderBy("vec_id").collect() == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(len(unmatched))),
        (20, 1, 20, True),
        *[(21, 1, 20, False)] * 2,
    ]


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, [], EMBEDDING_SCHEMA)).count() == 0
    )
