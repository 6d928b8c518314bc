"""Exact top-k inner product search by norm-bucketed retrieval (LEMP, Teflioudi et al. 2015).

Vectors are bucketed by norm. The vectors with the largest norms give each query a lower bound on
its k-th best score. Dividing that bound by the query's norm and a bucket's maximum norm gives the
query's cosine threshold for that bucket:

* above 1, the query skips the bucket entirely;
* near 1, the query's largest coordinates restrict those of any result to narrow intervals;
* otherwise, vectors are pruned only by norm, and one matrix product with the rest tightens the
  queries' lower bounds.

The remaining candidates are scored exactly. Buckets and queries are cogrouped in tiles of bounded
size, so neither side has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from marginbook.llm.rows import is_finite
from marginbook.llm.tasks import Batches, map_arrow_batches, materialize

BUCKET_RATIO = 1.1
SEED_VECTORS = 1024
QUERIES_PER_TILE = 4096
QUERY_BATCH_SIZE = 256
FOCUS_COORDINATES = 4
# Below this cosine the intervals are so wide that checking them costs more than it saves.
COORDINATE_PRUNING_MIN_COSINE = 0.85
# Bounds are relaxed by this relative tolerance, so rounding errors never exclude a result.
SCORE_TOLERANCE = 1e-6
INT64_INFO = np.iinfo(np.int64)
MIN_NORM = 1e-150


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    exclude_own_id: bool = False,
    vectors_per_tile: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an array column ``embedding``. If both hold integers, scores are
    exact longs; otherwise they are doubles. Ties are broken by the smaller ``vec_id``. If there are
    fewer than ``k`` vectors, all are returned, and empty input gives empty output.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. All other
    vectors are included regardless of norm, and an error is raised if a top-k score overflows.
    Shorter arrays are zero-padded. Duplicate rows are preserved, both as queries and as results.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    bucket = F.floor(F.log(BUCKET_RATIO, F.col("norm")))
    vectors = materialize(
        _prepare_vectors(vectors, numeric_type).withColumn("bucket", bucket), "vectors"
    )
    queries = materialize(
        _with_lower_bounds(
            _prepare_vectors(queries, numeric_type), vectors, k, exclude_own_id
        ),
        "queries",
    )

    # The range of possible norms limits the number of buckets to a few thousand.
    shard_count = F.ceil(F.count("*") / vectors_per_tile)
    bucket_stats_df = vectors.groupBy("bucket").agg(
        F.max("norm").alias("top"), shard_count.alias("shards")
    )
    bucket_stats_array = F.from_json(
        F.lit(bucket_stats_df.agg(F.to_json(F.collect_list(F.struct("*")))).first()[0]),
        "array<struct<bucket: long, top: double, shards: long>>",
    )
    query_buckets_df = queries.select("*", F.inline(bucket_stats_array)).where(
        F.col("floor") <= F.col("norm") * F.col("top") * (1 + SCORE_TOLERANCE)
    )
    block_count = F.ceil(F.count("*") / QUERIES_PER_TILE)
    tiling_df = F.broadcast(
        query_buckets_df.groupBy("bucket", "shards").agg(block_count.alias("blocks"))
    )
    query_tiles_df = query_buckets_df.join(tiling_df, ["bucket", "shards"]).selectExpr(
        *queries.columns,
        "bucket",
        "explode(sequence(0, shards - 1)) AS shard",
        "pmod(xxhash64(query), blocks) AS block",
    )
    vector_tiles_df = vectors.join(tiling_df, "bucket").selectExpr(
        *vectors.columns,
        "pmod(xxhash64(serial), shards) AS shard",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    tile_keys = ["bucket", "shard", "block"]
    candidates_df = (
        query_tiles_df.groupBy(*tile_keys)
        .cogroup(vector_tiles_df.groupBy(*tile_keys))
        .applyInArrow(
            lambda query_tile, vector_tile: _search_tile(
                query_tile, vector_tile, k, exclude_own_id
            ),
            f"query long, query_id long, vec_id long, score {numeric_type}, fits boolean",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    overflow_message = F.format_string(
        "the score of %d for %d overflows", "vec_id", "query_id"
    )
    score = F.when(F.col("fits"), F.col("score")).otherwise(
        F.raise_error(overflow_message)
    )
    top_k_df = candidates_df.withColumn("rank", rank).where(F.col("rank") <= k)
    return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    """Drop invalid rows, and add each vector's ``norm`` and a unique ``serial`` id."""
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numeric_type}>")
    )
    return (
        typed_df.where(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
        .withColumn("norm", F.sqrt(squared_norm) + MIN_NORM)
        .withColumn("serial", F.monotonically_increasing_id())
    )


def _with_lower_bounds(
    queries: DataFrame, vectors: DataFrame, k: int, exclude_own_id: bool
) -> DataFrame:
    """Add a ``floor`` column holding a lower bound on each query's k-th best score."""
    seeds_df = vectors.orderBy(F.desc("norm"), "serial").limit(SEED_VECTORS + k)
    seeds_broadcast = queries.sparkSession.sparkContext.broadcast(seeds_df.toArrow())

    def add_lower_bounds(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), QUERY_BATCH_SIZE):
                chunk = batch.slice(start, QUERY_BATCH_SIZE)
                yield chunk.append_column(
                    "floor",
                    pa.array(compute_bounds(pa.table(chunk), seeds_broadcast.value)),
                )

    compute_bounds = partial(_compute_lower_bounds, k, exclude_own_id)
    bounded_df = map_arrow_batches(
        queries, add_lower_bounds, f"{queries.schema.toDDL()}, floor double"
    )
    return bounded_df.withColumnRenamed("serial", "query")


def _compute_lower_bounds(
    k: int, exclude_own_id: bool, queries: pa.Table, seeds: pa.Table
) -> np.ndarray:
    if len(seeds) < k:
        return np.full(len(queries), -np.inf)
    query_matrix, seed_matrix = _to_matrices(queries, seeds)
    scores = query_matrix.astype(float) @ seed_matrix.astype(float).T
    if exclude_own_id:
        scores[queries["vec_id"].to_numpy()[:, None] == seeds["vec_id"].to_numpy()] = (
            -np.inf
        )
    return _kth_highest_score(
        scores - SCORE_TOLERANCE * np.outer(queries["norm"], seeds["norm"]), k
    )


def _kth_highest_score(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th highest finite score, or ``-inf`` if it has fewer than ``k``."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(np.where(np.isfinite(scores), scores, -np.inf), -k, axis=1)[
        :, -k
    ]


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's embeddings to matrix rows, zero-padded to a common width."""
    columns = [table["embedding"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(sizes.max(initial=1) for sizes in lengths)
    matrices = []
    for column, sizes in zip(columns, lengths):
        values = column.flatten().to_numpy()
        matrices.append(np.zeros((len(sizes), width), values.dtype))
        matrices[-1][np.arange(width) < sizes[:, None]] = values
    return matrices


def prune_by_coordinates(
    query: np.ndarray, unit_vectors: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the indices of the unit vectors that may reach ``min_cosine`` with a unit query.

    A vector's angle to any axis differs from the query's by at most the angle between the two.
    """
    focus_dims = np.argsort(-np.abs(query))[:FOCUS_COORDINATES]
    axis_angles = np.arccos(query[focus_dims].clip(-1, 1))
    max_angle = math.acos(min(min_cosine, 1) - SCORE_TOLERANCE)
    low = np.cos(np.minimum(axis_angles + max_angle, np.pi))
    high = np.cos(np.maximum(axis_angles - max_angle, 0))
    values = unit_vectors[:, focus_dims]
    return np.flatnonzero(
        ((values >= low - SCORE_TOLERANCE) & (values <= high + SCORE_TOLERANCE)).all(
            axis=1
        )
    )


def _generate_candidates(
    queries: pa.Table, vectors: pa.Table, k: int, exclude_own_id: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's row index and the indices of its candidates in the norm-sorted vectors."""
    query_matrix, vector_matrix = (
        matrix.astype(float) for matrix in _to_matrices(queries, vectors)
    )
    ids = vectors["vec_id"].to_numpy()
    norms = vectors["norm"].to_numpy()
    query_ids, query_norms, lower_bounds = (
        queries[c].to_numpy() for c in ("vec_id", "norm", "floor")
    )
    min_norms = np.nan_to_num(lower_bounds / (query_norms * (1 + SCORE_TOLERANCE)))
    min_cosines = min_norms / norms.max(initial=MIN_NORM)
    prefix_lengths = (-norms).searchsorted(-min_norms, "right")
    unit_vectors = vector_matrix / norms[:, None]

    for row in np.flatnonzero(min_cosines >= COORDINATE_PRUNING_MIN_COSINE):
        unit_query = query_matrix[row] / query_norms[row]
        yield row, prune_by_coordinates(
            unit_query, unit_vectors[: prefix_lengths[row]], min_cosines[row]
        )
    remaining_rows = np.flatnonzero(min_cosines < COORDINATE_PRUNING_MIN_COSINE)
    remaining_rows = remaining_rows[np.argsort(prefix_lengths[remaining_rows])]
    for start in range(0, len(remaining_rows), QUERY_BATCH_SIZE):
        rows = remaining_rows[start : start + QUERY_BATCH_SIZE]
        max_prefix_length = prefix_lengths[rows[-1]]
        scores = query_matrix[rows] @ vector_matrix[:max_prefix_length].T
        error_margin = SCORE_TOLERANCE * np.outer(
            query_norms[rows], norms[:max_prefix_length]
        )
        if exclude_own_id:
            scores[query_ids[rows, None] == ids[:max_prefix_length]] = -np.inf
        tightened_bounds = np.maximum(
            lower_bounds[rows], _kth_highest_score(scores - error_margin, k)
        )
        yield from zip(
            rows,
            map(np.flatnonzero, ~(scores + error_margin < tightened_bounds[:, None])),
        )


def _search_tile(
    queries: pa.Table, vectors: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` within one shard of a bucket, pruned by its lower bound."""
    vectors = vectors.sort_by([("norm", "descending")])
    query_matrix, vector_matrix = _to_matrices(queries, vectors)
    ids = vectors["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    score_type = vector_matrix.dtype
    limits = INT64_INFO if score_type == INT64_INFO.dtype else np.finfo(float)
    score_upper_bound = math.prod(
        table["norm"].to_numpy().max(initial=0) for table in (queries, vectors)
    )
    if (
        limits is INT64_INFO
        and score_upper_bound * (1 + SCORE_TOLERANCE) > INT64_INFO.max
    ):
        query_matrix = query_matrix.astype(object)
        vector_matrix = vector_matrix.astype(object)

    result_rows = [np.zeros(0, int)]
    result_ids = [ids[:0]]
    result_scores = [np.zeros(0, vector_matrix.dtype)]
    for row, candidates in _generate_candidates(queries, vectors, k, exclude_own_id):
        if exclude_own_id:
            candidates = candidates[ids[candidates] != query_ids[row]]
        # Unlike a matrix product, this sums each row in the same order, so equal vectors tie exactly.
        products = np.nan_to_num(
            (vector_matrix[candidates] * query_matrix[row]).sum(axis=1), nan=limits.max
        )
        top_indices = np.lexsort((ids[candidates], -products))[:k]
        result_rows.append(np.full(len(top_indices), row))
        result_ids.append(ids[candidates[top_indices]])
        result_scores.append(products[top_indices])
    rows = np.concatenate(result_rows)
    exact_scores = np.concatenate(result_scores)
    clipped_scores = exact_scores.clip(limits.min, limits.max)
    return pa.table(
        {
            "query": queries["query"].take(rows),
            "query_id": query_ids[rows],
            "vec_id": np.concatenate(result_ids),
            "score": clipped_scores.astype(score_type),
            "fits": (
                clipped_scores == exact_scores
                if limits is INT64_INFO
                else np.abs(clipped_scores) < limits.max
            ),
        }
    )
