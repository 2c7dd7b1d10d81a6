"""Exact maximum inner product search over integer vectors using pivot-table pruning (Micó et al., 1994).

Each row stores its distances to a fixed set of pivots. By the triangle inequality, the largest difference between
a row's and a query's distance to a pivot is a lower bound on their distance d. Since 2 q.x = |q|² + |x|² - d², this
gives an upper bound on the score. Rows are evaluated in descending order of their bounds, until the next bound is below
the k-th best score.

Rows are grouped into cells by nearest pivot. Each query searches its own cell first, then uses the k-th best score as
a threshold to search the other cells that cannot be pruned by their distance ranges. Pruning effectiveness depends on
the data: clustered vectors are mostly skipped, while uniformly spread high-dimensional ones are nearly all evaluated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from fareloom.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    matrix_to_list_array,
    list_array_to_matrix,
)
from fareloom.llm.shuffling import checkpoint
from fareloom.llm.tables import read_corpus_table
from fareloom.llm.vectors import (
    select_top_k_matches,
    prune_duplicate_vectors,
    deduplicate_by_id,
    rows_per_block,
    search_in_blocks,
    filter_valid_vectors,
    get_most_common_dimension,
)

# Below this squared norm, the inner product of two vectors cannot overflow int64.
MAX_SQUARED_NORM = 0.999 * 2**63

# Comparing distances in float32 can lower a bound by 4e-7 relative to its terms, so widen it by this fraction.
_BOUND_TOLERANCE = 2e-6
_INITIAL_EVALUATIONS = 32


@dataclass(frozen=True)
class PivotTable:
    """Index of valid rows, each with its squared norm (``square``), ``distances`` to the pivots and ``cell``."""

    rows: DataFrame
    pivots: np.ndarray


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Return the valid vectors with each component x quantized to floor(scale * x), clamped to fit in int64."""

    def quantize_component(x):
        return floor(
            greatest(
                least(x.cast("double") * scale, lit(MAX_SQUARED_NORM)),
                lit(-MAX_SQUARED_NORM),
            )
        )

    return filter_valid_vectors(vectors).withColumn(
        "embedding", transform("embedding", quantize_component)
    )


def _with_squared_norms(vectors: DataFrame) -> DataFrame:
    if not isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError("exact scores need vectors of integers; quantize them first")
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        filter_valid_vectors(vectors)
        .withColumn("square", squared_norm)
        .filter(col("square") <= MAX_SQUARED_NORM)
    )


def _select_farthest_first_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to ``num_pivots`` pivots by farthest-first traversal, starting with the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < num_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``distances`` and ``cell``. The origin is close to all vectors, so it gets a cell only as the sole pivot."""

    @arrow_udf("array<double>")
    def compute_distances(embeddings: pa.Array) -> pa.Array:
        matrix = list_array_to_matrix(embeddings)
        return matrix_to_list_array(
            np.column_stack(
                [np.linalg.norm(matrix - pivot, axis=1) for pivot in pivots]
            )
        )

    cell_distances = F.slice("distances", min(2, len(pivots)), len(pivots))
    with_distances = vectors.withColumn("distances", compute_distances("embedding"))
    return with_distances.withColumn(
        "cell", array_position(cell_distances, array_min(cell_distances))
    )


def build_pivot_table(
    vectors: DataFrame, pivots: int = 32, sample_rows: int = 1024
) -> PivotTable:
    """Index all valid rows by their distances to ``pivots`` vectors selected from a sample of ``sample_rows`` rows.

    Rows are excluded if the id or vector is null, or if the vector is empty, contains a null, does not have the most
    common dimension, or has a norm large enough to overflow a score. Rows are deduplicated by id, keeping the vector
    that sorts first.
    """
    valid_vectors = checkpoint(_with_squared_norms(vectors), "integer-vectors")
    dimension, _ = get_most_common_dimension(valid_vectors)
    same_dim_vectors = valid_vectors.filter(size("embedding") == dimension)
    sample = (
        same_dim_vectors.orderBy(xxhash64("vec_id"), "embedding")
        .select("embedding")
        .limit(sample_rows)
        .collect()
    )
    pivot_vectors = _select_farthest_first_pivots(
        np.array([row.embedding for row in sample], np.float64).reshape(-1, dimension),
        pivots,
    )
    return PivotTable(
        checkpoint(
            _with_pivot_distances(
                deduplicate_by_id(valid_vectors, dimension), pivot_vectors
            ),
            "pivot-table",
        ),
        pivot_vectors,
    )


def _score_upper_bound(
    squared_norm_sum: np.ndarray,
    min_distance: np.ndarray,
    max_pivot_distance: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on two vectors' inner product, given their summed squared norms and minimum distance."""
    return (squared_norm_sum - min_distance**2) / 2 + _BOUND_TOLERANCE * (
        squared_norm_sum + max_pivot_distance**2
    )


def find_top_k_with_pruning(
    query: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    upper_bounds: np.ndarray,
    threshold: float,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of the top ``k`` rows scoring at least ``threshold``, and the evaluated row count."""
    candidates = np.flatnonzero(upper_bounds >= threshold)
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    top_ids = ids[:0]
    top_scores = ids[:0]
    num_evaluated = 0
    while (
        num_evaluated < len(candidates)
        and upper_bounds[candidates[num_evaluated]] >= threshold
    ):
        batch_indices = candidates[
            num_evaluated : 3 * num_evaluated + _INITIAL_EVALUATIONS
        ]
        batch_indices = batch_indices[upper_bounds[batch_indices] >= threshold]
        num_evaluated += len(batch_indices)
        scores = (vectors.take(batch_indices, axis=0) @ query).astype(np.int64)
        if (meets_threshold := scores >= threshold).any():
            top_ids = np.append(top_ids, ids[batch_indices[meets_threshold]])
            top_scores = np.append(top_scores, scores[meets_threshold])
            top_indices = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
            threshold = top_scores[-1] if len(top_indices) == k else threshold
    return top_ids, top_scores, num_evaluated


def _select_exact_dtype(max_squared_norm: float) -> type:
    """Return the fastest dtype that keeps inner products exact. No partial sum exceeds the largest squared norm."""
    return (
        np.float32
        if max_squared_norm < 2**24
        else np.float64 if max_squared_norm < 2**53 else np.int64
    )


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> Iterator[tuple]:
    ids = block["vec_id"].to_numpy()
    squared_norms = block["square"].to_numpy()
    exact_dtype = _select_exact_dtype(
        max(squared_norms.max(), queries["square"].to_numpy().max())
    )
    vectors = list_array_to_matrix(block["embedding"], exact_dtype)
    distances_by_pivot = np.ascontiguousarray(
        list_array_to_matrix(block["distances"], np.float32).T
    )
    diffs = np.empty_like(distances_by_pivot)
    for query_id, query_squared_norm, threshold, query, query_distances in zip(
        *(queries[name].to_numpy() for name in ("vec_id", "square", "to_beat")),
        list_array_to_matrix(queries["embedding"], exact_dtype),
        list_array_to_matrix(queries["distances"], np.float32),
    ):
        min_distance = np.abs(
            np.subtract(distances_by_pivot, query_distances[:, None], out=diffs),
            out=diffs,
        ).max(axis=0)
        upper_bounds = _score_upper_bound(
            query_squared_norm + squared_norms,
            min_distance.astype(np.float64),
            float(query_distances.max()),
        )
        upper_bounds[ids == query_id] = -np.inf
        yield query_id, *find_top_k_with_pruning(
            query, ids, vectors, upper_bounds, threshold, k
        )[:2]


def _build_candidate_cell_finder(rows: DataFrame, pivots: int):
    """Build a UDF that lists the cells in which a query could reach its score threshold (``to_beat``)."""
    distance_ranges = (
        array(*(agg_func(col("distances")[pivot]) for pivot in range(pivots)))
        for agg_func in (F.min, F.max)
    )
    cell_stats = [
        tuple(row)
        for row in rows.groupBy("cell").agg(F.max("square"), *distance_ranges).collect()
    ]

    @arrow_udf("array<bigint>")
    def find_candidate_cells(
        distances: pa.Array, squared_norms: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        query_distances = list_array_to_matrix(distances)
        is_candidate = np.zeros((len(distances), pivots + 1), bool)
        for cell, max_squared_norm, range_min, range_max in cell_stats:
            min_distance = np.maximum(
                np.array(range_min) - query_distances,
                query_distances - np.array(range_max),
            ).max(axis=1, initial=0)
            upper_bounds = _score_upper_bound(
                squared_norms.to_numpy() + max_squared_norm,
                min_distance,
                query_distances.max(axis=1),
            )
            is_candidate[:, cell] = upper_bounds >= thresholds.to_numpy()
        return to_list_array(
            np.nonzero(is_candidate)[1], lengths_to_offsets(is_candidate.sum(axis=1))
        )

    return find_candidate_cells


def find_top_inner_products(
    table: PivotTable, queries: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Return the top ``k`` rows by inner product for each query, or all candidates if there are fewer.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending id,
    and rows with the query's own id are excluded. Zero vectors are included and score 0. Invalid queries (see
    :func:`build_pivot_table`) produce no rows.
    """
    num_pivots, dimension = table.pivots.shape
    rows = checkpoint(prune_duplicate_vectors(table.rows, k), "contenders")
    queries = checkpoint(
        _with_pivot_distances(
            deduplicate_by_id(_with_squared_norms(queries), dimension), table.pivots
        ),
        "queries",
    )
    no_threshold = lit(np.iinfo(np.int64).min)

    def search(probes: DataFrame) -> DataFrame:
        block_size = block_rows or rows_per_block(dimension + num_pivots)
        return search_in_blocks(
            probes, rows, partial(_search_block, k=k), np.int64, block_size
        )

    same_cell_matches = checkpoint(
        select_top_k_matches(
            search(queries.withColumn("to_beat", no_threshold)), k, desc("score")
        ),
        "at-home",
    )
    thresholds = same_cell_matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("to_beat")
    )
    probes = (
        queries.join(thresholds, "vec_id", "left")
        .withColumn("to_beat", coalesce("to_beat", no_threshold))
        .withColumn(
            "open",
            _build_candidate_cell_finder(rows, num_pivots)(
                "distances", "square", "to_beat"
            ),
        )
        .withColumn("open", array_remove("open", col("cell")))
    )
    other_cell_matches = search(
        checkpoint(probes, "visits").withColumn("cell", explode("open")).drop("open")
    )
    return select_top_k_matches(
        other_cell_matches.unionByName(same_cell_matches.drop("rank")), k, desc("score")
    )


def pivot_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner products for each embedding whose id is divisible by 50, quantizing in 1/256 steps."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return find_top_inner_products(
        build_pivot_table(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


TOP_INNER_PRODUCTS_SQL = """
WITH integers AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS embedding
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query.vec_id AS query_id,
       row_number() OVER (PARTITION BY query.vec_id ORDER BY score DESC, other.vec_id)::INTEGER AS rank,
       other.vec_id,
       score
FROM integers query
JOIN integers other ON query.vec_id <> other.vec_id,
     LATERAL (SELECT list_dot_product(query.embedding, other.embedding)::BIGINT AS score)
WHERE query.vec_id % 50 = 0
QUALIFY rank <= 5
"""
