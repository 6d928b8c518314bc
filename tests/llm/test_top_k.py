"""Tests for norm-bucketed top-k inner product search, checked against brute force."""

import math
from importlib import resources

import duckdb
import numpy as np
import pytest

from marginbook.llm.queries import nearest_vectors
from marginbook.llm.top_k import prune_by_coordinates, top_inner_products
from tests.compare import assert_rows_equal
from tests.llm.corpus import table

INTEGERS, DOUBLES = (
    f"vec_id long, embedding array<{element_type}>"
    for element_type in ("long", "double")
)


def brute_force_top_k(queries, vectors, k, exclude_own_id=False):
    expected = []
    for query_id, query in queries:
        candidates = [
            row for row in vectors if not exclude_own_id or row[0] != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]
    return expected


def test_coordinate_pruning_is_selective_without_false_negatives():
    directions = np.random.default_rng(14).normal(size=(3000, 5))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    for query in directions[:50]:
        candidates = set(prune_by_coordinates(query, directions, 0.9))
        assert (
            set(np.flatnonzero(directions @ query >= 0.9)) <= candidates
            and len(candidates) < 600
        )


def test_matches_brute_force_with_varied_norms_and_many_ties(spark):
    rng = np.random.default_rng(15)
    points = (
        (rng.normal(size=(2000, 3)) * rng.choice([1, 3, 9], (2000, 1)))
        .round()
        .astype(int)
    )
    vectors = list(enumerate([*points.tolist(), *[[14, 14, 14]] * 1000]))
    queries = [*vectors[::40], (-1, [0, 0, 0])]
    input_dfs = table(spark, queries, INTEGERS), table(spark, vectors, INTEGERS)
    result = top_inner_products(
        *input_dfs, k=7, exclude_own_id=True, vectors_per_tile=300
    )
    assert_rows_equal(
        result, brute_force_top_k(queries, vectors, 7, exclude_own_id=True)
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3]), (4, [-(2**31), 0])]
    df = table(spark, vectors, INTEGERS)
    assert_rows_equal(
        top_inner_products(df, df, 2), brute_force_top_k(vectors, vectors, 2)
    )


@pytest.mark.parametrize(("schema", "huge"), [(INTEGERS, 2**62), (DOUBLES, 2.0**1000)])
def test_large_norm_vector_raises_only_if_top_score_overflows(spark, schema, huge):
    one, zero = huge // huge, huge - huge
    vectors = [(1, [one, zero]), (2, [huge, one]), (3, [-huge, zero]), (4, [zero, one])]
    df = table(spark, vectors, schema)
    result = top_inner_products(df, df, 2, exclude_own_id=True)
    assert_rows_equal(
        result, brute_force_top_k(vectors, vectors, 2, exclude_own_id=True)
    )
    with pytest.raises(Exception, match="overflows"):
        top_inner_products(df, df, 1).collect()


def test_nearest_vectors_includes_large_norm_vector(spark, tmp_path):
    rows = [(0, [1.0, 0.0]), (100, [3e6, 0.0]), (1, [0.5, 0.0]), (2, [math.inf, 1e30])]
    table(spark, rows, DOUBLES).write.parquet(str(tmp_path / "embeddings.parquet"))
    scaled = [(n, [int(1024 * x) for x in vector]) for n, vector in rows[:3]]
    assert_rows_equal(
        nearest_vectors(spark, str(tmp_path)),
        brute_force_top_k(scaled[:2], scaled, 10, True),
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-0.5]),
        (3, []),
        (4, [0.0, 1.0, 7.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    df = table(spark, valid_rows + invalid_rows, DOUBLES)
    assert_rows_equal(
        top_inner_products(df, df), brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_empty_input_returns_no_rows(spark):
    non_empty_df = table(spark, [(1, [1])], INTEGERS)
    empty_df = table(spark, [], INTEGERS)
    assert top_inner_products(non_empty_df, empty_df).collect() == []
    assert top_inner_products(empty_df, non_empty_df).collect() == []


def test_nearest_vectors_matches_reference_sql_on_sample_data(spark, data_root):
    sql = resources.files("marginbook.llm").joinpath("nearest_vectors.sql").read_text()
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_root / "sf0.1/embeddings.parquet")).to_view(
            "embeddings"
        )
        assert_rows_equal(
            nearest_vectors(spark, str(data_root / "sf0.1")),
            connection.sql(sql).fetchall(),
        )
