"""Exact-size stratified sampling, determined by row values and a seed regardless of row order or partitioning.

Conceptually, a stratum's n rows are ordered by a hash of their values. Systematic sampling with k evenly spaced
sample points and a random start gives every row an inclusion probability of k / n, and samples duplicated rows in
proportion to their frequency. However, locating the rows at those points would require sorting the whole table.

Instead, each stratum is split into shards, and a shard's sample points are compressed into a short range at a random
offset, which preserves every row's inclusion probability. The first pass counts rows per hash bucket to locate those
ranges, and the second shuffles only the few percent of rows that fall in them. Duplicates are adjacent and would be
sampled together, so the more skewed a shard's bucket sizes are, the wider the spacing between its sample points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fareloom.functions.numbers import sum_preceding, integer_divide
from fareloom.operators.joins import broadcast_if_small
from fareloom.operators.positions import with_group_positions, repeat_rows
from fareloom.sources.scratch import materialize

_NUM_SHARDS = 32
_BUCKETS_PER_SHARD = 128
# Each shuffled bucket is sorted in 2**12 independent chunks.
_CHUNK_BITS = 12


def sample_strata(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int,
    seed: int = 0,
    scatter_by: Sequence[str] = (),
) -> DataFrame:
    """Sample exactly k = ceil(n / one_in) of each stratum's n rows, and add a ``sample_weight`` of n / k.

    ``scatter_by`` optionally names a few high-cardinality columns to bucket by, so the first pass can prune the rest.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    bucket = pmod(
        _salted_hash(scatter_by or df.columns, f"{seed} bucket"),
        lit(_NUM_SHARDS * _BUCKETS_PER_SHARD),
    )
    bucketed = df.withColumn("_bucket", bucket)
    bucket_counts = bucketed.groupBy(*strata, "_bucket").agg(count("*").alias("copies"))

    # A struct join key makes the join null-safe for the strata columns.
    join_key = struct(*strata, "_bucket").alias("_marked_bucket")
    selected_buckets = (
        _with_sampling_metadata(bucket_counts, strata, one_in, seed)
        .filter(_sample_count(lit(0)) > 0)
        .select(join_key, "_marks")
    )
    selected_buckets = broadcast_if_small(materialize(selected_buckets, "sample-marks"))
    candidates = (
        bucketed.select(join_key, *df.columns)
        .join(selected_buckets, "_marked_bucket", "left_semi")
        .groupBy("_marked_bucket", *df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("_order", _salted_hash(df.columns, f"{seed} order"))
    )
    chunk = shiftright("_order", 64 - _CHUNK_BITS)
    sampled = (
        with_group_positions(
            candidates, ["_marked_bucket"], ["_order", *df.columns], chunk
        )
        .join(selected_buckets, "_marked_bucket")
        .withColumn("sample_weight", col("_marks.size") / col("_marks.quota"))
        .select(
            *df.columns,
            "sample_weight",
            _sample_count(col("rows_before")).alias("_draws"),
        )
    )
    return repeat_rows(sampled, "_draws").drop("_draws", "copy_number")


def _salted_hash(columns: Sequence[str], salt: str) -> Column:
    # xxhash64 skips nulls, so hash each column's null indicator too.
    return xxhash64(lit(salt), *columns, *map(isnull, columns))


def _with_sampling_metadata(
    bucket_counts: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Add ``_marks``, a struct of the bucket, shard and stratum metadata that :func:`_sample_count` needs."""
    stratum_window = Window.partitionBy(*strata)
    shard_window = Window.partitionBy(*strata, "_lane")
    stratum_size = F.sum("copies").over(stratum_window)
    shard_size = F.sum("copies").over(shard_window)
    sample_size = integer_divide(stratum_size + one_in - 1, one_in)
    # Variance-to-mean ratio of the bucket sizes: about 1 if all rows are distinct, and about c if each occurs c times.
    dispersion = (
        F.sum(F.pow("copies", 2)).over(shard_window) / shard_size
        - shard_size / _BUCKETS_PER_SHARD
    )
    compression_factor = greatest(
        floor(
            integer_divide(stratum_size, sample_size) / greatest(2 * dispersion, lit(1))
        ),
        lit(1),
    )
    random_offset = when(
        compression_factor > 1,
        pmod(_salted_hash([*strata, "_lane"], f"{seed} turn"), shard_size),
    ).otherwise(0)
    offset_in_shard = sum_preceding("copies", shard_window.orderBy("_bucket"))
    metadata = {
        "size": stratum_size,
        "quota": sample_size,
        "start": pmod(_salted_hash(strata, f"{seed} start"), stratum_size),
        "rows_before_lane": sum_preceding("copies", stratum_window.orderBy("_bucket"))
        - offset_in_shard,
        "lane_size": shard_size,
        "squeeze": compression_factor,
        "bucket_offset": offset_in_shard + random_offset,
    }
    sharded = bucket_counts.withColumn(
        "_lane", integer_divide(col("_bucket"), _BUCKETS_PER_SHARD)
    )
    return sharded.withColumn(
        "_marks", struct(*(value.alias(name) for name, value in metadata.items()))
    )


def _sample_count(rows_before: Column) -> Column:
    """Count the sample points that fall on the ``copies`` rows starting at offset ``rows_before`` in their bucket."""
    metadata = col("_marks")

    def count_systematic_points_before(position_in_shard: Column) -> Column:
        position = (metadata.rows_before_lane + position_in_shard).cast("decimal(19,0)")
        return integer_divide(
            position * metadata.quota.cast("decimal(18,0)") + metadata.start,
            metadata.size,
        )

    def count_points_before(offset: Column) -> Column:
        # Shards are circular: a range that runs past the end wraps around to the beginning.
        points_per_cycle = count_systematic_points_before(
            metadata.lane_size
        ) - count_systematic_points_before(lit(0))
        scaled_offset = least(
            offset % metadata.lane_size * metadata.squeeze, metadata.lane_size
        )
        return integer_divide(
            offset, metadata.lane_size
        ) * points_per_cycle + count_systematic_points_before(scaled_offset)

    start_offset = metadata.bucket_offset + rows_before
    return count_points_before(start_offset + col("copies")) - count_points_before(
        start_offset
    )
