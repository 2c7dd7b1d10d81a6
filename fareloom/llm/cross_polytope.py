"""Approximate nearest neighbour search using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each hash table applies pseudo-random rotations (sign flips and fast Hadamard transforms) to a unit vector and buckets
it by the nearest signed axes. A query probes its own bucket and the next most likely ones in every table, and the
candidates are ranked by exact Euclidean distance. The number of buckets grows with the row count, and the number of
probes is tuned by measuring recall against brute force on a bounded sample.

Adjacent buckets are grouped into cells. Rows and probes are shuffled by cell, and each task returns only the top
matches per query, so candidate pairs are never materialized as DataFrame rows.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    broadcast,
    col,
    exists,
    lit,
    posexplode,
    shiftright,
    xxhash64,
)

from fareloom.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    matrix_to_list_array,
    list_array_to_matrix,
    concat_ranges,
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

logger = logging.getLogger(__name__)

ROWS_PER_BUCKET = 32
# Cap the bucket count to bound the memory used to rank probes. Beyond this limit, buckets get larger instead.
MAX_HASH_BITS = 24

_MIN_AXES = 16
_FLIPS_PER_ROTATION = 3
_COSTS_PER_BATCH = 1 << 21


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n). Length n must be a power of two."""
    size, num_columns = columns.shape
    for level in range(size.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(size, num_columns) / size**0.5


def _argsort_smallest(costs: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` smallest costs in each row, in ascending order of cost."""
    if count == 1:
        return costs.argmin(axis=1, keepdims=True)
    indices = np.argpartition(costs, min(count, costs.shape[1]) - 1, axis=1)[:, :count]
    return np.take_along_axis(
        indices, np.take_along_axis(costs, indices, axis=1).argsort(axis=1), axis=1
    )


@dataclass(frozen=True)
class CrossPolytopeHash:
    """``tables`` hash functions of ``bits`` bits. Each concatenates polytope hashes; the last may use fewer axes."""

    dimension: int
    bits: int
    tables: int
    seed: int

    @property
    def axes(self) -> int:
        return max(_MIN_AXES, 1 << (self.dimension - 1).bit_length())

    def _vertex_costs(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield, per polytope, each rotated unit vector's largest projection minus that on each signed axis."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.axes, len(vectors)), np.float32)
        unit_vectors[: self.dimension] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        rng = np.random.default_rng([self.seed, table])
        for remaining_bits in range(self.bits, 0, -self.axes.bit_length()):
            rotated = unit_vectors
            for signs in rng.choice(
                np.float32([-1, 1]), (_FLIPS_PER_ROTATION, self.axes, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << remaining_bits - 1].T
            yield np.abs(projections).max(axis=1, keepdims=True) - np.hstack(
                [projections, -projections]
            )

    def buckets(self, vectors: np.ndarray, table: int, count: int = 1) -> np.ndarray:
        """Return each vector's ``count`` most likely buckets in a hash table, starting with its own bucket."""
        batch_size = max(
            1, _COSTS_PER_BATCH // min(2 * self.axes * count, 1 << self.bits)
        )
        batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
        return np.vstack(
            [self._likeliest_buckets(batch, table, count) for batch in batches]
        )

    def _likeliest_buckets(
        self, vectors: np.ndarray, table: int, count: int
    ) -> np.ndarray:
        buckets = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1), np.float32)
        for vertex_costs in self._vertex_costs(vectors, table):
            num_vertices = vertex_costs.shape[1]
            combined_costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                len(vectors), -1
            )
            top_indices = _argsort_smallest(combined_costs, count)
            buckets = (
                np.take_along_axis(buckets, top_indices // num_vertices, axis=1)
                * num_vertices
                + top_indices % num_vertices
            )
            costs = np.take_along_axis(combined_costs, top_indices, axis=1)
        return buckets


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index of valid rows with their ``buckets`` (one per hash table) and the number of probes per table."""

    rows: DataFrame
    hashes: CrossPolytopeHash
    probes: int


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(vectors).filter(exists("embedding", lambda x: x != 0))


def _find_k_nearest(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple:
    diffs = vectors - query
    distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
    candidates = np.flatnonzero(ids != query_id)
    if len(candidates) > k:
        candidates = candidates[
            distances[candidates] <= np.partition(distances[candidates], k - 1)[k - 1]
        ]
    top_indices = candidates[np.lexsort((ids[candidates], distances[candidates]))[:k]]
    return query_id, ids[top_indices], distances[top_indices]


def _scan_block(queries: pa.Table, block: pa.Table, k: int) -> Iterator[tuple]:
    ids = block["vec_id"].to_numpy()
    vectors = list_array_to_matrix(block["embedding"])
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), list_array_to_matrix(queries["embedding"])
    ):
        yield _find_k_nearest(query_id, query, ids, vectors, k)


def _probe_block(queries: pa.Table, block: pa.Table, k: int) -> Iterator[tuple]:
    block = block.sort_by("bucket")
    ids = block["vec_id"].to_numpy()
    vectors = list_array_to_matrix(block["embedding"])
    buckets = block["bucket"].to_numpy()
    probed_buckets = pc.list_flatten(queries["probed"]).to_numpy()
    starts = np.searchsorted(buckets, probed_buckets)
    stops = np.searchsorted(buckets, probed_buckets, side="right")
    offsets = lengths_to_offsets(pc.list_value_length(queries["probed"]).to_numpy())
    for i, (query_id, query) in enumerate(
        zip(queries["vec_id"].to_numpy(), list_array_to_matrix(queries["embedding"]))
    ):
        probe_slice = slice(offsets[i], offsets[i + 1])
        candidates = concat_ranges(
            starts[probe_slice], stops[probe_slice] - starts[probe_slice]
        )
        yield _find_k_nearest(query_id, query, ids[candidates], vectors[candidates], k)


def _brute_force_search(
    queries: DataFrame, rows: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Compare every query with every row. All vectors share one dimension, so keying on it gives a single cell."""
    queries, rows = (
        df.select("vec_id", "embedding", F.size("embedding").alias("cell"))
        for df in (queries, rows)
    )
    matches = search_in_blocks(
        queries, rows, partial(_scan_block, k=k), np.float64, block_rows
    )
    return select_top_k_matches(matches, k, asc("score"))


def _estimate_probes_for_recall(
    hashes: CrossPolytopeHash, pairs: pa.Table, recall: float
) -> int:
    """Return the minimum probe count that reaches the target recall on the (``query``, ``neighbour``) pairs."""
    if not len(pairs):
        return 1
    queries, query_indices = np.unique(
        list_array_to_matrix(pairs["query"]), axis=0, return_inverse=True
    )
    neighbour_buckets = [
        hashes.buckets(list_array_to_matrix(pairs["neighbour"]), table)
        for table in range(hashes.tables)
    ]
    probe_limit = 16
    while True:
        min_probes = np.full(len(pairs), probe_limit + 1)
        for table in range(hashes.tables):
            probed_buckets = hashes.buckets(queries, table, probe_limit)
            for i, query_index in enumerate(query_indices):
                min_probes[i] = (
                    np.flatnonzero(
                        probed_buckets[query_index] == neighbour_buckets[table][i]
                    )
                    + 1
                ).min(initial=min_probes[i])
        if (
            probes := int(np.quantile(min_probes, recall, method="higher"))
        ) <= probe_limit:
            logger.info(
                "%d probes find %.3f of the sample's neighbours",
                probes,
                np.mean(min_probes <= probes),
            )
            return probes
        probe_limit *= 8


def build_index(
    vectors: DataFrame,
    tables: int = 16,
    k: int = 10,
    recall: float = 0.98,
    sample_rows: int = 128,
    seed: int = 0,
) -> CrossPolytopeIndex:
    """Index all valid rows and tune the probe count to reach ``recall`` at ``k`` on ``sample_rows`` sampled rows.

    Rows are excluded if the id or vector is null, or if the vector is zero, has a null or non-finite component, or does
    not have the most common dimension. Rows are deduplicated by id, keeping the vector that sorts first. The hash
    depends only on direction, so vectors with widely varying norms need more probes.
    """
    valid_vectors = _filter_nonzero_vectors(vectors)
    dimension, row_count = get_most_common_dimension(valid_vectors)
    bits = min(max(1, (row_count // ROWS_PER_BUCKET).bit_length()), MAX_HASH_BITS)
    hashes = CrossPolytopeHash(dimension, bits, tables, seed)

    @arrow_udf("array<bigint>")
    def assign_buckets(embeddings: pa.Array) -> pa.Array:
        matrix = list_array_to_matrix(embeddings)
        return matrix_to_list_array(
            np.hstack([hashes.buckets(matrix, table) for table in range(tables)])
        )

    rows = checkpoint(
        deduplicate_by_id(valid_vectors, dimension).withColumn(
            "buckets", assign_buckets("embedding")
        ),
        "index",
    )
    sample = checkpoint(
        rows.drop("buckets").orderBy(xxhash64("vec_id"), "vec_id").limit(sample_rows),
        "sample",
    )
    ground_truth = _brute_force_search(sample, rows, k, rows_per_block(dimension)).join(
        sample.toDF("query_id", "query"), "query_id"
    )
    pairs = rows.join(broadcast(ground_truth), "vec_id").select(
        "query", col("embedding").alias("neighbour")
    )
    return CrossPolytopeIndex(
        rows, hashes, _estimate_probes_for_recall(hashes, pairs.toArrow(), recall)
    )


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    hashes: CrossPolytopeHash,
    probes: int,
    bucket_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per query and probed cell, listing the ``probed`` buckets in that cell."""
    batch_size = max(1, _COSTS_PER_BATCH // (probes * hashes.dimension))
    for batch in (
        input_batch.slice(start, batch_size)
        for input_batch in batches
        for start in range(0, len(input_batch), batch_size)
    ):
        for table in range(hashes.tables):
            probed_buckets = np.sort(
                hashes.buckets(list_array_to_matrix(batch["embedding"]), table, probes),
                axis=1,
            )
            cells = (probed_buckets >> bucket_bits) * hashes.tables + table
            cell_starts = np.flatnonzero(np.diff(cells, axis=1, prepend=-1))
            probe_batch = batch.take(
                cell_starts // probed_buckets.shape[1]
            ).append_column("cell", pa.array(cells.ravel()[cell_starts]))
            yield probe_batch.append_column(
                "probed",
                to_list_array(
                    probed_buckets.ravel(), np.append(cell_starts, probed_buckets.size)
                ),
            )


def find_nearest_neighbours(
    index: CrossPolytopeIndex,
    queries: DataFrame,
    k: int = 10,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the distance). Ties are broken by
    ascending id, and rows with the query's own id are excluded. Queries with fewer than ``k`` candidates fall back to
    brute force. Invalid queries (see :func:`build_index`) produce no rows.
    """
    hashes = index.hashes
    block_rows = block_rows or rows_per_block(hashes.dimension)
    bucket_bits = max(0, (block_rows // ROWS_PER_BUCKET).bit_length() - 1)
    queries = checkpoint(
        deduplicate_by_id(_filter_nonzero_vectors(queries), hashes.dimension), "queries"
    )
    rows = checkpoint(prune_duplicate_vectors(index.rows, k), "contenders")

    generate_probes = partial(
        _generate_probes, hashes=hashes, probes=index.probes, bucket_bits=bucket_bits
    )
    probes = queries.mapInArrow(
        generate_probes, f"{queries.schema.toDDL()}, cell bigint, probed array<bigint>"
    )
    bucketed_rows = rows.select(
        "vec_id", "embedding", posexplode("buckets").alias("table", "bucket")
    )
    bucketed_rows = bucketed_rows.withColumn(
        "cell", shiftright("bucket", bucket_bits) * hashes.tables + col("table")
    ).drop("table")
    matches = search_in_blocks(
        checkpoint(probes, "probes"),
        bucketed_rows,
        partial(_probe_block, k=k),
        np.float64,
        block_rows,
    )
    top_k = checkpoint(
        select_top_k_matches(matches.distinct(), k, asc("score")), "neighbours"
    )

    complete_ids = top_k.filter(col("rank") == k).select("query_id")
    fallback_queries = queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
    return (
        top_k
        if fallback_queries.isEmpty()
        else top_k.join(complete_ids, "query_id", "semi").union(
            _brute_force_search(fallback_queries, rows, k, block_rows)
        )
    )


def measure_recall(index: CrossPolytopeIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the index's recall at ``k`` against brute-force search, or 1 if there are no true neighbours."""
    dimension = index.hashes.dimension
    ground_truth = _brute_force_search(
        deduplicate_by_id(_filter_nonzero_vectors(queries), dimension),
        index.rows,
        k,
        rows_per_block(dimension),
    )
    matches = find_nearest_neighbours(index, queries, k).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    hits, total = (
        ground_truth.join(matches, ["query_id", "vec_id"], "left")
        .agg(F.count("hit"), F.count("*"))
        .first()
    )
    return hits / total if total else 1.0


def cross_polytope_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0), k=10
    )
