from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from loadswing.llm.queries import whitened_embeddings
from loadswing.llm.whitening import whiten
from loadswing.sources.tables import read_table
from tests.helpers import make_df
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def reference_whitening(
    train_vectors: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened vectors and explained variance ratios, using SVD on unaggregated rows."""
    _, singular_values, axes = np.linalg.svd(
        train_vectors - train_vectors.mean(axis=0), full_matrices=False
    )
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    whitened = (
        (vectors - train_vectors.mean(axis=0))
        @ axes.T
        / singular_values
        * np.sqrt(len(train_vectors))
    )
    return whitened, singular_values**2 / (singular_values**2).sum()


@pytest.mark.parametrize(
    "session_name, count_copies", [("spark", True), ("strained", False)]
)
def test_count_copies_controls_duplicate_weighting(request, session_name, count_copies):
    rng = np.random.default_rng(1)
    # Add a large offset, so computing the covariance from uncentred values would lose precision.
    distinct = rng.normal(size=(200, 12)) @ rng.normal(size=(12, 12)) + 1e7
    vectors = rng.permutation(np.vstack([distinct, distinct[[0] * 150 + [1, 2] * 5]]))
    df = make_df(
        request.getfixturevalue(session_name),
        enumerate(vectors.tolist()),
        EMBEDDING_SCHEMA,
    )
    result = whiten(
        with_conflicting_columns(df), components=5, count_copies=count_copies
    )

    expected, variance_ratios = reference_whitening(
        vectors if count_copies else distinct, vectors
    )
    actual = result.rows.orderBy("vec_id").collect()
    np.testing.assert_allclose(
        [row.whitened for row in actual], expected[:, :5], atol=1e-6
    )
    np.testing.assert_allclose(result.model.explained, variance_ratios[:5])
    assert result.model.fit.weight == (360 if count_copies else 200)
    assert result.identity_error < 1e-9
    assert {actual[0][name] for name in CONFLICTING_COLUMNS} == {"extra"}


def test_ignores_invalid_vectors_and_drops_zero_variance_components(spark):
    invalid_vectors = [
        None,
        [],
        [],
        [],
        [],
        [],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 2.0, 3.0],
    ]
    collinear_rows = [
        (None, [0.0, 0.1]),
        (20, [-0.0, 0.1]),
        (21, [6.0, 0.1]),
        (21, [6.0, 0.1]),
    ]
    result = whiten(
        make_df(spark, [*enumerate(invalid_vectors), *collinear_rows], EMBEDDING_SCHEMA)
    )
    assert result.rows.select("vec_id", "whitened").orderBy("vec_id").collect() == [
        (None, pytest.approx([-1])),
        *((n, None) for n in range(len(invalid_vectors))),
        (20, pytest.approx([-1])),
        *[(21, pytest.approx([1]))] * 2,
    ]


def test_identical_vectors_yield_no_components(spark):
    result = whiten(make_df(spark, enumerate([[0.1, 0.7]] * 3), EMBEDDING_SCHEMA))
    assert [row.whitened for row in result.rows.collect()] == [[]] * 3


def test_sums_exceeding_int64_remain_exact(spark, tmp_path):
    low = [2.0**55, -(2.0**55)]
    high = [1.5 * 2**55, -(2.0**55)]
    df = make_df(spark, enumerate([low, high] * 200), EMBEDDING_SCHEMA)
    fit_stats = whiten(
        df.withColumn("embedding", df.embedding.cast("array<long>"))
    ).model.fit
    assert fit_stats.sums.tolist() == [500 * 2**55, -400 * 2**55]

    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id")
    expected = [(None, pytest.approx(-1)), (None, pytest.approx(1))] * 200
    assert actual.select("deviation", "whitened").collect() == expected


def test_sample_with_duplicates_and_invalid_vectors_matches_reference(
    spark, data_dir, tmp_path
):
    sample = read_table(spark, str(data_dir / "sf0.01"), "embeddings").collect()
    valid_vectors = [row.embedding for row in sample + sample[:3] * 40]
    rows = enumerate([*valid_vectors, None, [nan] * 64, [None] * 64, [3e38] * 64])
    df = make_df(spark, rows, "vec_id long, embedding array<float>")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toPandas()
    )

    n = len(valid_vectors)
    quantized = np.floor(64 * np.array(valid_vectors)).astype(np.int64) + 1_000_000
    expected, variance_ratios = reference_whitening(quantized, quantized)
    assert actual.component.tolist() == [*range(1, 33)] * n and set(actual.n) == {n}
    assert (
        actual.deviation.tolist()
        == ((n * quantized - quantized.sum(0)) ** 2).sum(1).repeat(32).tolist()
    )
    np.testing.assert_allclose(actual.whitened, expected[:, :32].ravel(), atol=1e-7)
    np.testing.assert_allclose(actual.explained, np.tile(variance_ratios[:32], n))
    assert actual.identity_error.nunique() == 1 and actual.identity_error[0] < 1e-9


def test_empty_table(spark, tmp_path):
    make_df(spark, [], EMBEDDING_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
