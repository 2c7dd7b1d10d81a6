"""Helpers shared by both vector searches: validation, blocked search and top-k ranking.

Vector DataFrames have the columns ``vec_id`` and ``embedding``; other columns are ignored.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from fareloom.llm.shuffling import checkpoint
from fareloom.operators.joins import broadcast_if_small

BLOCK_BYTES = 16 << 20


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return rows with a non-null id and a non-empty embedding whose components are all finite."""
    is_finite = forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & (size("embedding") > 0) & is_finite
    )
    return valid_vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"), "embedding"
    )


def get_most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common embedding dimension and its row count. Ties go to the larger dimension."""
    dimension_counts = vectors.groupBy(size("embedding").alias("dimension")).count()
    return tuple(
        dimension_counts.orderBy(desc("count"), desc("dimension")).first() or (1, 0)
    )


def deduplicate_by_id(vectors: DataFrame, dimension: int) -> DataFrame:
    """Filter to the given dimension and deduplicate by id, keeping the lexicographically smallest embedding."""
    return top_n_per_key(
        vectors.filter(size("embedding") == dimension), "vec_id", ["embedding"], 1
    ).drop("rank")


def prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Identical vectors tie, and ties go to the smaller id. A query excludes one id, so ``k + 1`` copies are enough.
    """
    return top_n_per_key(vectors, "embedding", ["vec_id"], k + 1).drop("rank")


def top_n_per_key(
    df: DataFrame, key: str, order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``. Spark limits each partition before the shuffle."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= n)


def select_top_k_matches(matches: DataFrame, k: int, order_by: Column) -> DataFrame:
    return top_n_per_key(matches, "query_id", [order_by, "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def rows_per_block(dimension: int) -> int:
    return max(1, BLOCK_BYTES // (8 * dimension))


def build_match_table(
    matches: Iterable[tuple[int, np.ndarray, np.ndarray]], score_type: type
) -> pa.Table:
    """Flatten ``(query_id, ids, scores)`` tuples into a table of ``query_id``, ``vec_id`` and ``score``."""
    columns = [
        [np.zeros(0, np.int64)],
        [np.zeros(0, np.int64)],
        [np.zeros(0, score_type)],
    ]
    for query_id, ids, scores in matches:
        for column, values in zip(columns, (np.full(len(ids), query_id), ids, scores)):
            column.append(values)
    return pa.table(
        [np.concatenate(column) for column in columns],
        names=["query_id", "vec_id", "score"],
    )


def search_in_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    search: Callable[[pa.Table, pa.Table], Iterable],
    score_type: type,
    block_rows: int,
) -> DataFrame:
    """Compare each query once with every corpus row in its ``cell`` by calling ``search`` on bounded blocks.

    A cell with more than ``block_rows`` queries or corpus rows is split into a grid of blocks distributed across tasks.
    ``search(queries, corpus)`` must yield the tuples that :func:`build_match_table` expects.
    """
    tagged_cells = queries.select("cell", lit(True).alias("asks")).union(
        corpus.select("cell", lit(False))
    )
    grids = tagged_cells.groupBy("cell").agg(
        ceil(count_if("asks") / block_rows).alias("query_slices"),
        ceil(count_if(~col("asks")) / block_rows).alias("row_slices"),
    )
    grids = broadcast_if_small(
        checkpoint(grids.filter(least("query_slices", "row_slices") > 0), "block-grids")
    )

    def group_by_block(df: DataFrame, side: str, other_side: str) -> GroupedData:
        slice_id = pmod(xxhash64("vec_id"), col(f"{side}_slices"))
        other_slices = explode(sequence(lit(0), col(f"{other_side}_slices") - 1))
        assigned = df.join(grids, "cell").withColumns(
            {f"{side}_slice": slice_id, f"{other_side}_slice": other_slices}
        )
        return assigned.select(*df.columns, "query_slice", "row_slice").groupBy(
            "cell", "query_slice", "row_slice"
        )

    def search_block(block_queries: pa.Table, block: pa.Table) -> pa.Table:
        return build_match_table(
            search(block_queries, block) if len(block_queries) and len(block) else [],
            score_type,
        )

    schema = f"query_id bigint, vec_id bigint, score {'double' if score_type is np.float64 else 'bigint'}"
    blocks = group_by_block(queries, "query", "row").cogroup(
        group_by_block(corpus, "row", "query")
    )
    return blocks.applyInArrow(search_block, schema)
