"""Test cross-polytope LSH and pivot table vector search against brute force."""

from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from fareloom.llm import cross_polytope, pivot_table
from fareloom.llm.cross_polytope import (
    CrossPolytopeHash,
    build_index,
    measure_recall,
    find_nearest_neighbours,
)
from fareloom.llm.pivot_table import (
    build_pivot_table,
    quantize,
    find_top_inner_products,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import sort_rows, read_rows, make_table

DIMENSION = 12
INVALID_VECTORS = [
    (-1, None),
    (-2, []),
    (-3, [1.0] * (DIMENSION - 1)),
    (-4, [None] + [1.0] * (DIMENSION - 1)),
    (-5, [float("nan")] * DIMENSION),
    (-6, [float("-inf")] + [0.0] * (DIMENSION - 1)),
    (None, [1.0] * DIMENSION),
]


def make_embeddings(spark, rows):
    return make_table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def make_clustered_vectors(count: int) -> list[tuple]:
    """Generate vectors of varying norm around a few centroids. Every third vector duplicates the first."""
    rng = np.random.default_rng(count)
    points = rng.normal(size=(9, DIMENSION))[rng.integers(9, size=count)] + rng.normal(
        0, 0.2, (count, DIMENSION)
    )
    points[::3] = points[0]
    return list(enumerate(points.tolist()))


def brute_force_top_k(
    rows, query_stride: int, k: int, score_fn, sign: int = 1
) -> list[tuple]:
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows])
    top_k = []
    for query_id, query in (
        (i, vector) for i, vector in zip(ids, vectors) if i % query_stride == 0
    ):
        ranked = sorted(
            (sign * score, i)
            for i, score in zip(ids, score_fn(vectors, query).tolist())
            if i != query_id
        )
        top_k += [
            (query_id, rank, i, sign * score)
            for rank, (score, i) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(top_k)


def exact_nearest_neighbours(rows, query_stride: int, k: int) -> list[tuple]:
    return brute_force_top_k(
        rows,
        query_stride,
        k,
        lambda vectors, query: np.sqrt(((vectors - query) ** 2).sum(axis=1)),
    )


def exact_top_inner_products(rows, query_stride: int, k: int) -> list[tuple]:
    quantized_rows = [
        (i, np.floor(256 * np.array(vector)).astype(np.int64)) for i, vector in rows
    ]
    return brute_force_top_k(quantized_rows, query_stride, k, np.matmul, sign=-1)


def recall(actual, expected) -> float:
    """Compute recall, counting a neighbour only if its distance also matches exactly."""
    actual, expected = (
        {(query, i, score) for query, _, i, score in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    np.testing.assert_allclose(cross_polytope.hadamard_transform(np.eye(16)), matrix)


def test_probes_start_with_query_bucket_and_cover_all_buckets():
    hasher = CrossPolytopeHash(DIMENSION, bits=8, tables=1, seed=0)
    vectors = np.array([v for _, v in make_clustered_vectors(20)])
    probed_buckets = hasher.buckets(vectors, 0, 1000)
    assert (probed_buckets[:, :1] == hasher.buckets(3 * vectors, 0)).all()
    assert (np.sort(probed_buckets) == np.arange(256)).all()


def test_neighbours_meet_recall_target_with_invalid_rows_and_small_blocks(spark):
    rows = make_clustered_vectors(900)
    input_df = make_embeddings(
        spark, [*rows, *INVALID_VECTORS, (-7, [0.0] * DIMENSION), *rows[:40]]
    )
    index = build_index(input_df, tables=6)
    assert sort_rows(index.rows.select("vec_id")) == sort_rows(zip(range(900)))
    queries_df = input_df.filter("vec_id % 4 = 0 OR vec_id < 0 OR vec_id IS NULL")
    expected = exact_nearest_neighbours(rows, 4, 10)
    actual = sort_rows(find_nearest_neighbours(index, queries_df, block_rows=64))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) == measure_recall(index, queries_df) >= 0.9
    assert [row for row in actual if row[0] == 12] == [
        row for row in expected if row[0] == 12
    ]


@pytest.mark.parametrize("count", [0, 7])
def test_query_with_too_few_candidates_falls_back_to_all_rows(spark, count):
    rows = make_clustered_vectors(7)[:count]
    index = replace(build_index(make_embeddings(spark, rows), tables=1), probes=1)
    assert sort_rows(
        find_nearest_neighbours(index, make_embeddings(spark, rows))
    ) == exact_nearest_neighbours(rows, 1, 10)


def test_recall_on_sample_embeddings(spark, large_data):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(large_data, "embeddings")
    ]
    assert (
        recall(
            sort_rows(cross_polytope.cross_polytope_neighbours(spark, large_data)),
            exact_nearest_neighbours(rows, 100, 10),
        )
        >= 0.9
    )


def test_pruning_stops_early_after_evaluating_all_ties():
    scores = np.array([5] * 50 + [1] * 950)
    ids = np.arange(1000)[::-1]
    actual = pivot_table.find_top_k_with_pruning(
        np.array([1]), ids, scores[:, None], scores.astype(float), -np.inf, 2
    )
    assert (actual[0].tolist(), actual[1].tolist(), actual[2]) == (
        [950, 951],
        [5, 5],
        50,
    )


def test_top_inner_products_are_exact_with_invalid_rows_and_small_blocks(spark):
    rows = [
        *make_clustered_vectors(700),
        (800, [0.0] * DIMENSION),
        (804, [1e6] * DIMENSION),
        (805, [1e6 - 0.004] * DIMENSION),
    ]
    vectors_df = quantize(
        make_embeddings(
            spark, [*rows, *INVALID_VECTORS, (-8, [1e300] * DIMENSION), *rows[:40]]
        ),
        256,
    )
    result_df = find_top_inner_products(
        build_pivot_table(vectors_df, pivots=8),
        vectors_df.filter("vec_id % 4 = 0"),
        5,
        block_rows=32,
    )
    assert sort_rows(result_df) == exact_top_inner_products(rows, 4, 5)


@pytest.mark.parametrize(
    "rows", [[], [(1, [0.0]), (2, [0.0]), (3, [0.001])], make_clustered_vectors(4)]
)
def test_top_inner_products_return_all_rows_when_fewer_than_k(spark, rows):
    vectors_df = quantize(make_embeddings(spark, rows), 256)
    assert sort_rows(
        find_top_inner_products(build_pivot_table(vectors_df), vectors_df, 5)
    ) == exact_top_inner_products(rows, 1, 5)


@pytest.mark.parametrize("length", [2**12 - 70, 2**12 - 30, 2**26, 2**31])
def test_top_inner_products_are_exact_with_tight_bounds_at_float_precision_limits(
    spark, length
):
    rows = [(i, [(-1) ** i * (length + i % 61) / 256]) for i in range(244)]
    vectors_df = quantize(make_embeddings(spark, rows), 256)
    result_df = find_top_inner_products(
        build_pivot_table(vectors_df, pivots=16), vectors_df, 5
    )
    assert sort_rows(result_df) == exact_top_inner_products(rows, 1, 5)


def test_rejects_unquantized_vectors(spark):
    with pytest.raises(TypeError, match="quantize"):
        build_pivot_table(make_embeddings(spark, []))


def test_top_inner_products_match_sql_on_sample_embeddings(spark, large_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_data}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(pivot_table.TOP_INNER_PRODUCTS_SQL))
    assert_same_rows(pivot_table.pivot_top_products(spark, large_data), expected)
