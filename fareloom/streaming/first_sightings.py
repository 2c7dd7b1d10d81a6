"""Streaming deduplication and refund matching on raw trips. Each trip or charge-refund pair is emitted once.

``dropDuplicates`` and stream-stream joins shuffle every row, so a heavily duplicated row overloads one task. These
jobs use aggregations instead, which combine duplicates before the shuffle. For each key they track the minimum and
maximum timestamp of the batches that contained it: the key is new if and only if both equal the current batch's.
Spark logs a batch's timestamp before running it, so a replayed batch produces the same result.

Duplicates may arrive months apart, so state is never evicted: the RocksDB state store holds one entry per key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from fareloom.layout import GREEN, YELLOW, Fleet, build_schema
from fareloom.sources.parts import MultipartTable
from fareloom.sources.tables import fleet_path
from fareloom.streaming.feeds import stream_raw_trips
from fareloom.streaming.sinks import (
    StreamConfig,
    run_to_completion,
    write_part_per_batch,
)


def _seen_at_range(condition: Column) -> Column:
    seen_at = when(condition, col("batch_time"))
    return struct(F.min(seen_at).alias("least"), F.max(seen_at).alias("greatest"))


def _is_first_seen(range_col: str) -> Column:
    batch_time = current_timestamp()
    return (col(f"{range_col}.least") == batch_time) & (
        col(f"{range_col}.greatest") == batch_time
    )


def _distinct_trips_table(
    spark: SparkSession, output_path: str, fleet: Fleet
) -> MultipartTable:
    return MultipartTable(
        spark,
        output_path,
        build_schema(*(field for field in fleet.schema if field.name != "file_month")),
    )


def start_deduplication(
    raw: DataFrame, fleet: Fleet, output_path: str, run: StreamConfig
) -> StreamingQuery:
    """Append each trip when it is first seen. Rows that differ only in ``file_month`` are duplicates."""
    table = _distinct_trips_table(raw.sparkSession, output_path, fleet)
    distinct_df = (
        raw.withColumn("batch_time", current_timestamp())
        .groupBy(*table.schema.names)
        .agg(_seen_at_range(lit(True)).alias("seen"))
    )
    return write_part_per_batch(
        distinct_df.filter(_is_first_seen("seen")), table, run, "update"
    )


def read_distinct_trips(
    spark: SparkSession, output_path: str, fleet: Fleet
) -> DataFrame:
    return _distinct_trips_table(spark, output_path, fleet).read_all()


def _refund_matches_table(
    spark: SparkSession, output_path: str, fleet: Fleet
) -> MultipartTable:
    key_fields = [fleet.schema[name] for name in fleet.trip_key]
    return MultipartTable(
        spark, output_path, build_schema(*key_fields, refunded_amount=DoubleType())
    )


def start_refund_matching(
    raw: DataFrame, fleet: Fleet, output_path: str, run: StreamConfig
) -> StreamingQuery:
    """Append a trip key and amount once both a charge and its matching refund have arrived, in either order."""
    amount = col("total_amount")
    transactions_df = (
        raw.dropna(subset=[*fleet.trip_key, "total_amount"])
        .filter(amount != 0)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*fleet.trip_key, F.abs(amount).alias("refunded_amount"))
        .agg(
            _seen_at_range(amount > 0).alias("charged"),
            _seen_at_range(amount < 0).alias("refunded"),
        )
    )
    is_matched = isnotnull("charged.least") & isnotnull("refunded.least")
    new_matches_df = transactions_df.filter(
        is_matched & (_is_first_seen("charged") | _is_first_seen("refunded"))
    )
    return write_part_per_batch(
        new_matches_df,
        _refund_matches_table(raw.sparkSession, output_path, fleet),
        run,
        "update",
    )


def read_refund_matches(
    spark: SparkSession, output_path: str, fleet: Fleet
) -> DataFrame:
    return _refund_matches_table(spark, output_path, fleet).read_all()


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw green trips and return them deduplicated, regardless of how late duplicates arrive."""
    raw = stream_raw_trips(spark, fleet_path(data_dir, GREEN), GREEN)
    return read_distinct_trips(
        spark, run_to_completion(start_deduplication, raw, GREEN), GREEN
    )


def stream_refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw yellow trips and return those with both a charge and a matching refund."""
    raw = stream_raw_trips(spark, fleet_path(data_dir, YELLOW), YELLOW)
    return read_refund_matches(
        spark, run_to_completion(start_refund_matching, raw, YELLOW), YELLOW
    )


DISTINCT_GREEN_SQL = "SELECT DISTINCT * EXCLUDE (file_month) FROM green_trips"

YELLOW_REFUND_MATCHES_SQL = """
SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       charge.total_amount AS refunded_amount
FROM yellow_trips charge
JOIN yellow_trips refund USING (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID)
WHERE refund.total_amount < 0 AND charge.total_amount = -refund.total_amount
"""
