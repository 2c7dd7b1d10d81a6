"""Exact row positions within groups of any size.

A window over a whole group would sort it in a single task. Instead, each group is split into ordered buckets: a small
window over the bucket sizes gives each bucket's offset, and rows are sorted only within their bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, when

from fareloom.functions.numbers import sum_preceding

_COPIES_PER_CHUNK = 10_000


def with_group_positions(
    row_counts: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    predicate: Column | None = None,
) -> DataFrame:
    """Add ``rows_before`` and ``group_size`` to deduplicated rows whose occurrence count is in ``copies``.

    ``bucket`` must be non-decreasing in the ``order_by`` columns. ``predicate`` selects position ranges using
    ``rows_before``, ``copies`` and ``group_size``. It is applied first to whole buckets, pruning them before
    the sort, and then to individual rows.
    """
    predicate = lit(True) if predicate is None else predicate
    group_window = Window.partitionBy(*keys)
    bucket_window = Window.partitionBy("_cell").orderBy(*order_by)
    bucketed = row_counts.withColumn("_bucket", bucket)
    # Joining on a struct lets null keys match, and the window below can reuse the join's partitioning.
    join_key = struct(*keys, "_bucket").alias("_cell")
    bucket_offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum("copies").alias("copies"))
        .withColumn(
            "rows_before", sum_preceding("copies", group_window.orderBy("_bucket"))
        )
        .withColumn("group_size", F.sum("copies").over(group_window))
        .filter(predicate)
        .select(join_key, col("rows_before").alias("_bucket_start"), "group_size")
    )
    return (
        bucketed.select(join_key, *row_counts.columns)
        .join(bucket_offsets, "_cell")
        .withColumn(
            "rows_before", col("_bucket_start") + sum_preceding("copies", bucket_window)
        )
        .filter(predicate)
        .drop("_cell", "_bucket_start")
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its ``count_column``, adding a 0-based ``copy_number``. Large counts are split across tasks."""
    chunk_starts = when(
        col(count_column) > 0,
        sequence(lit(0), col(count_column) - 1, lit(_COPIES_PER_CHUNK)),
    )
    chunks = df.withColumn("_done", explode(chunk_starts)).hint("rebalance")
    copy_numbers = sequence(
        "_done", least(col(count_column), col("_done") + _COPIES_PER_CHUNK) - 1
    )
    return chunks.withColumn("copy_number", explode(copy_numbers)).drop("_done")
