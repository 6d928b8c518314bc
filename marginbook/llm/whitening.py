"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The first pass computes the mean and the second accumulates the scatter matrix. Vectors are centered
before they are multiplied, so a large common offset causes no precision loss. Only partial sums are
shuffled, and their size depends only on the number of dimensions. The scatter matrix is decomposed
by pivoted Cholesky and one-sided Jacobi (see ``eigen``). Applying the model needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from marginbook.llm.eigen import eigenpairs
from marginbook.llm.rows import is_finite, unpack_row, pack_row
from marginbook.llm.tasks import Batches, map_arrow_batches, ship_library, step_settings


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on ``count`` vectors. The vectors themselves are not stored.

    The vectors sum to ``count * origin + excess``; for integer vectors, both terms are exact integers.
    ``components`` has one unit-length column per entry of ``variances``, the eigenvalues of the
    population covariance (divisor ``count``) in descending order. ``total_variance`` is its trace.
    """

    count: int
    origin: np.ndarray
    excess: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: pa.Array) -> pa.Array:
        """Return the whitened vectors. Null vectors stay null."""
        centered = _center_vectors(vectors, self.origin) - self.excess / max(
            self.count, 1
        )
        return _to_list_array(
            centered @ self.components / np.sqrt(self.variances), vectors.is_null()
        )


def fit_whitening(
    df: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on a vector column, keeping the top ``components`` (default: all).

    Vectors that are null or have a null or non-finite element are skipped. Shorter vectors are
    zero-padded, and duplicates are counted each time they occur. Zero-variance directions cannot be
    whitened and are dropped, so fewer than two distinct vectors yield no components. For repeated
    eigenvalues, the choice of orthogonal eigenvectors is arbitrary. Raises ``OverflowError`` if the
    sums or the scatter matrix overflow a double.
    """
    if components is not None and components < 1:
        raise ValueError("at least one component is needed")
    is_integral = isinstance(df.schema[column].dataType.elementType, IntegralType)
    vectors = df.select(F.col(column).alias("vector")).where(is_finite(F.col("vector")))
    count, sums = _count_and_sum(vectors, is_integral)
    origin = [
        (2 * total + count) // (2 * count) if is_integral else total / count
        for total in sums
    ]
    origin = np.array(origin, np.int64 if is_integral else float)
    residual_sums, scatter = _compute_scatter(vectors, origin)
    if is_integral:
        exact_residuals = [
            total - count * center for total, center in zip(sums, origin.tolist())
        ]
        residual_sums = np.array(exact_residuals, np.int64)
    if not np.isfinite(scatter).all():
        raise OverflowError(
            "the vectors are too large for their scatter to fit a double"
        )
    eigenvalues, eigenvectors = eigenpairs(scatter)
    top_k, divisor = slice(components), max(count, 1)
    total_variance = float(scatter.trace() / divisor)
    return WhiteningModel(
        count,
        origin,
        residual_sums,
        eigenvectors[:, top_k],
        eigenvalues[top_k] / divisor,
        total_variance,
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` array column with one coordinate per model component.

    The value is null if the vector is null or has a null or non-finite element. An existing column
    of that name is replaced. Vectors are zero-padded or truncated to the model's dimensions. Empty
    input returns an empty DataFrame.
    """
    ship_library(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def project(vectors: pa.Array) -> pa.Array:
        return broadcast_model.value.apply(vectors)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a downstream filter.
    project_udf = F.arrow_udf(project, "array<double>").asNondeterministic()
    vector = F.col("row")[column]
    return unpack_row(
        df.select(pack_row()), whitened=project_udf(F.when(is_finite(vector), vector))
    )


def identity_error(whitened_df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity.

    On the training data this is only rounding error. On other data it measures drift.
    """
    vectors = whitened_df.select(F.col("whitened").alias("vector")).dropna()
    num_components = len(model.variances)
    moments = _compute_moments(vectors, np.zeros(num_components))
    means = moments / max(moments[0, 0], 1)
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(num_components)).max(initial=0))


def _count_and_sum(vectors: DataFrame, is_integral: bool) -> tuple[int, list]:
    """Return the vector count and the per-dimension sums, which are exact for integers."""
    exploded = F.posexplode(F.concat(F.array(F.lit(1)), "vector")).alias(
        "place", "entry"
    )
    entry = F.col("entry").cast("decimal(28,0)" if is_integral else "double")
    totals = sorted(
        vectors.select(exploded).groupBy("place").agg(F.sum(entry)).collect()
    )
    count, *sums = [int(total) if is_integral else total for _, total in totals] or [0]
    return int(count), sums


def _compute_scatter(
    vectors: DataFrame, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual sums from an origin near the mean, and the mean-centered scatter matrix."""
    moments = _compute_moments(vectors, origin)
    residual_sums = moments[0, 1:]
    return residual_sums, moments[1:, 1:] - np.outer(
        residual_sums, residual_sums
    ) / max(moments[0, 0], 1)


def _compute_moments(vectors: DataFrame, origin: np.ndarray) -> np.ndarray:
    """Return the sum of the outer products of ``(1, *(vector - origin))``."""
    size = len(origin) + 1
    schema = "line long, sums array<double>"

    def sum_outer_products(batches: Batches) -> Batches:
        sums = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), _center_vectors(batch["vector"], origin)]
            )
            sums += augmented.T @ augmented
        yield pa.record_batch({"line": np.arange(size), "sums": _to_list_array(sums)})

    def merge_partial_sums(batches: Batches) -> Batches:
        sums_by_row = defaultdict(lambda: np.zeros(size))
        for batch in batches:
            for row_index, sums in zip(
                batch["line"].to_pylist(), _to_matrix(batch["sums"], size)
            ):
                sums_by_row[row_index] += sums
        if sums_by_row:
            sums = _to_list_array(np.array(list(sums_by_row.values())))
            yield pa.record_batch({"line": list(sums_by_row), "sums": sums})

    partial_sums = map_arrow_batches(vectors, sum_outer_products, schema).repartition(
        "line"
    )
    with step_settings(vectors.sparkSession):
        matrix_rows = (
            map_arrow_batches(partial_sums, merge_partial_sums, schema)
            .toArrow()
            .sort_by("line")
        )
    moments = np.zeros((size, size))
    moments[: len(matrix_rows)] = _to_matrix(matrix_rows["sums"].combine_chunks(), size)
    return moments


def _center_vectors(vectors: pa.Array, origin: np.ndarray) -> np.ndarray:
    """Subtract the origin from each vector, returning doubles. Integers are subtracted before casting."""
    matrix = _to_matrix(vectors, len(origin))
    float_diff = matrix.astype(float) - origin
    return np.where(np.abs(float_diff) < 2.0**62, matrix - origin, float_diff)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _to_list_array(matrix: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)
