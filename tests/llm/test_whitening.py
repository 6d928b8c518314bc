"""Tests for whitening, checked against NumPy's eigensolver and exact integer arithmetic."""

import math

import numpy as np
import pytest

from marginbook.llm.eigen import eigenpairs, pivoted_cholesky
from marginbook.llm.queries import read_corpus_table, whitened_vectors
from marginbook.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpus import collect, table

DOUBLE_EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
LONG_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def generate_correlated_vectors(seed, count, dim, rank=None):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, rank or dim)) @ rng.normal(size=(rank or dim, dim))


def reference_whitening(vectors, n_components):
    centred = vectors - vectors.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(vectors))
    top_indices = np.argsort(-eigenvalues)[:n_components]
    whitened = (
        centred @ eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
    )
    return whitened, eigenvalues[top_indices] / sum(eigenvalues)


def assert_equal_up_to_signs(actual, expected):
    signs = np.sign(np.einsum("ij,ij->j", actual, expected))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-8)


@pytest.mark.parametrize(
    ("size", "rank"), [(1, 1), (2, 2), (7, 7), (7, 3), (40, 11), (64, 64)]
)
def test_cholesky_factor_and_eigenpairs_reconstruct_matrix(size, rank):
    vectors = generate_correlated_vectors(size, 200, size, rank)
    matrix = vectors.T @ vectors
    factor, pivots = pivoted_cholesky(matrix)
    assert factor.shape == (size, rank) and not np.triu(factor, 1).any()
    assert (np.diff(factor.diagonal()) <= 0).all()
    np.testing.assert_allclose(
        factor @ factor.T, matrix[np.ix_(pivots, pivots)], atol=1e-8
    )

    eigenvalues, eigenvectors = eigenpairs(matrix)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(rank), atol=1e-13)
    np.testing.assert_allclose(
        eigenvectors * eigenvalues @ eigenvectors.T, matrix, atol=1e-8
    )


def test_repeated_eigenvalues_have_orthogonal_eigenvectors():
    eigenvalues, eigenvectors = eigenpairs(np.eye(4) * 3 + 1)
    np.testing.assert_allclose(eigenvalues, [7, 3, 3, 3])
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(4), atol=1e-14)


def test_whitens_dimensions_with_very_different_scales(spark):
    vectors = generate_correlated_vectors(1, 300, 6) * [1e-9, 1e6, 1, 1e-6, 1e9, 1e-3]
    df = table(spark, list(enumerate(vectors.tolist())), DOUBLE_EMBEDDING_SCHEMA)
    model = fit_whitening(df)
    assert len(model.variances) == 6 and model.variances[0] > 1e30 * model.variances[-1]
    assert identity_error(whiten(df, model), model) < 1e-9


def test_invalid_rows_are_kept_but_excluded_from_fit(spark):
    vectors = generate_correlated_vectors(2, 50, 5)
    vectors[10:30], vectors[0, 3:] = vectors[10], 0
    valid_rows = [(0, vectors[0, :3].tolist()), *enumerate(vectors[1:].tolist(), 1)]
    invalid_rows = [
        (50, None),
        (51, [1.0, None]),
        (52, [math.nan] * 5),
        (None, [1.0, -math.inf] * 4),
    ]
    df = table(spark, valid_rows + invalid_rows, DOUBLE_EMBEDDING_SCHEMA).selectExpr(
        "*", "'old' AS Whitened"
    )
    model = fit_whitening(df, components=3)
    result = {row.vec_id: row.whitened for row in collect(whiten(df, model))}

    expected, explained = reference_whitening(vectors, 3)
    assert_equal_up_to_signs(np.array([result[n] for n in range(50)]), expected)
    np.testing.assert_allclose(model.explained, explained)
    assert (
        model.count == 50
        and [result[vec_id] for vec_id, _ in invalid_rows] == [None] * 4
    )


def test_large_integer_offset_does_not_lose_precision(spark):
    base_vectors = (generate_correlated_vectors(3, 80, 4) * 10).astype(int)
    df = table(
        spark, list(enumerate((base_vectors + 2**61).tolist())), LONG_EMBEDDING_SCHEMA
    )
    model = fit_whitening(df)
    sums = [
        80 * origin + excess
        for origin, excess in zip(model.origin.tolist(), model.excess.tolist())
    ]
    assert sums == [80 * 2**61 + total for total in base_vectors.sum(axis=0).tolist()]
    whitened = [row.whitened for row in sorted(whiten(df, model).collect())]
    assert_equal_up_to_signs(
        np.array(whitened), reference_whitening(base_vectors, 4)[0]
    )


def test_identity_error_detects_drift_in_new_data(spark):
    vectors = generate_correlated_vectors(4, 60, 3)
    model = fit_whitening(
        table(spark, list(enumerate(vectors.tolist())), DOUBLE_EMBEDDING_SCHEMA)
    )
    doubled_df = table(
        spark, list(enumerate((2 * vectors).tolist())), DOUBLE_EMBEDDING_SCHEMA
    )
    assert identity_error(whiten(doubled_df, model), model) == pytest.approx(3)


@pytest.mark.parametrize("vectors", [[], [[]], [[0.1, 0.7]], [[0.1, 0.7]] * 7])
def test_zero_variance_yields_no_components(spark, vectors):
    df = table(spark, list(enumerate(vectors)), DOUBLE_EMBEDDING_SCHEMA)
    model = fit_whitening(df)
    whitened = whiten(df, model)
    assert [row.whitened for row in collect(whitened)] == [[]] * len(vectors)
    assert identity_error(whitened, model) == 0


def test_raises_when_scatter_matrix_overflows_double(spark):
    with pytest.raises(OverflowError):
        fit_whitening(
            table(spark, [(1, [1e200]), (2, [-1e200])], DOUBLE_EMBEDDING_SCHEMA)
        )


def test_whitened_vectors_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    input_rows = sorted(read_corpus_table(spark, data_dir, "embeddings").collect())
    vectors = (
        np.floor(1024 * np.array([row.embedding for row in input_rows])).astype(int)
        + 100_000
    )
    expected, explained = reference_whitening(vectors, 8)
    deviations = ((len(vectors) * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1)

    result = sorted(whitened_vectors(spark, data_dir).collect())
    assert [row[:4] for row in result] == [
        (row.vec_id, component, len(vectors), deviation)
        for row, deviation in zip(input_rows, deviations)
        for component in range(1, 9)
    ]
    assert_equal_up_to_signs(
        np.reshape([row.whitened for row in result], (-1, 8)), expected
    )
    np.testing.assert_allclose(
        [row.explained for row in result], np.tile(explained, len(vectors))
    )
    assert max(row.identity_error for row in result) < 1e-12


def test_whitened_vectors_returns_no_rows_without_valid_embeddings(spark, tmp_path):
    table(spark, [(1, None)], DOUBLE_EMBEDDING_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert whitened_vectors(spark, str(tmp_path)).collect() == []
