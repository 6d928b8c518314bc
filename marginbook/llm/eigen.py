"""Eigenpairs of a positive semi-definite matrix, from its Cholesky factor (Veselić and Hari 1989).

Pivoted Cholesky produces a triangular ``L`` such that ``L @ L.T`` equals the matrix, with as many
columns as the matrix's rank. One-sided Jacobi rotations then orthogonalise these columns, leaving
that product unchanged. The squared column norms are the eigenvalues, and the normalised columns are
the eigenvectors. Small eigenvalues keep their relative accuracy even if the dimensions differ
widely in scale, which matters to callers that divide by them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(float).eps
# Approximate relative rounding error of a diagonal entry, in machine epsilons per dimension.
NOISE_PER_DIMENSION = 64
MAX_SWEEPS = 60


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    factor, permutation = pivoted_cholesky(matrix)
    columns = orthogonalise_columns(factor)[np.argsort(permutation)]
    norms = np.linalg.norm(columns, axis=0)
    descending_order = np.argsort(-norms, kind="stable")
    vectors = (columns / norms)[:, descending_order]
    flip_sign = vectors.max(axis=0, initial=0) < -vectors.min(axis=0, initial=0)
    return norms[descending_order] ** 2, np.where(flip_sign, -vectors, vectors)


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower triangular Cholesky factor of the permuted matrix, and the permutation.

    Each step pivots on the largest residual diagonal entry. The factorisation stops once all
    residuals are within rounding error, so the number of columns equals the numerical rank.
    """
    size = len(matrix)
    residuals = matrix.diagonal().copy()
    tolerance = residuals * size * NOISE_PER_DIMENSION * EPSILON
    columns, pivots = np.zeros((size, size)), []
    while (active := residuals > tolerance.clip(0)).any():
        pivot = int(np.where(active, residuals, 0).argmax())
        rank = len(pivots)
        column = matrix[pivot] - columns[:rank, pivot] @ columns[:rank]
        columns[rank] = np.where(active, column, 0) / np.sqrt(residuals[pivot])
        residuals -= columns[rank] ** 2
        residuals[pivot] = 0
        pivots.append(pivot)
    permutation = np.array([*pivots, *sorted(set(range(size)) - set(pivots))], int)
    return columns[: len(pivots)].T[permutation], permutation


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Return the factor with its columns orthogonalised by one-sided Jacobi rotations."""
    columns = factor.T.copy()
    tolerance = max(len(factor), 4) * EPSILON
    for _ in range(MAX_SWEEPS):
        unconverged = [
            _apply_jacobi_rotations(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ]
        if not any(unconverged):
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {MAX_SWEEPS} sweeps")


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of column indices, grouped into rounds of disjoint pairs."""
    indices = np.arange(num_columns + num_columns % 2)
    for _ in range(len(indices) - 1):
        left = indices[: len(indices) // 2]
        right = indices[len(indices) // 2 :][::-1]
        in_bounds = np.maximum(left, right) < num_columns
        yield left[in_bounds], right[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def _apply_jacobi_rotations(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> bool:
    """Orthogonalise disjoint column pairs in place and return whether any exceeded the tolerance.

    Pairs within the tolerance are rotated too, because even a tiny component of a large-norm column
    would ruin the accuracy of a very small-norm one.
    """
    first, second = columns[left], columns[right]
    dot, first_norm_sq, second_norm_sq = (
        np.einsum("ij,ij->i", *pair)[:, None]
        for pair in ((first, second), (first, first), (second, second))
    )
    half_diff = (second_norm_sq - first_norm_sq) / 2
    # Use the smaller of the two rotation angles, in a form that avoids catastrophic cancellation.
    tangent = dot / np.where(
        dot == 0, 1, half_diff + np.copysign(np.hypot(half_diff, dot), half_diff)
    )
    cosine = 1 / np.hypot(1, tangent)
    columns[left] = cosine * (first - tangent * second)
    columns[right] = cosine * (second + tangent * first)
    return bool(
        (
            np.abs(dot) > tolerance * np.sqrt(first_norm_sq) * np.sqrt(second_norm_sq)
        ).any()
    )
