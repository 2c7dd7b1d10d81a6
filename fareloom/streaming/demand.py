"""Streaming demand per pickup location, aggregated over sliding windows and session windows.

Late trips are always included, so there is no watermark. Each micro-batch writes only its own partial aggregates,
which are merged on read. Periodically, a batch compacts them into a snapshot that later reads start from, so neither
batch time nor read time grows with the number of previous batches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from fareloom.functions.times import MINUTE
from fareloom.layout import build_schema
from fareloom.operators.timeline import merge_intervals, aggregate_bucket_intervals
from fareloom.plans.preparation import PREPARED_TRIPS_SQL
from fareloom.sources.parts import MultipartTable
from fareloom.streaming.feeds import load_prepared_stream
from fareloom.streaming.sinks import (
    StreamConfig,
    run_to_completion,
    write_part_per_batch,
)

_METRIC_TYPES = {"num_trips": LongType(), "revenue": DoubleType()}
_WINDOWS_SCHEMA = build_schema(
    PULocationID=LongType(), period_start=TimestampNTZType(), **_METRIC_TYPES
)
_SESSIONS_SCHEMA = build_schema(
    PULocationID=LongType(),
    first=TimestampNTZType(),
    last=TimestampNTZType(),
    **_METRIC_TYPES,
)

_BATCHES_PER_SNAPSHOT = 50


def _metric_agg_exprs() -> list[Column]:
    return [count("*").alias("num_trips"), F.sum("total_amount").alias("revenue")]


def _metric_merge_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _METRIC_TYPES]


def _start_incremental_aggregation(
    trips: DataFrame,
    table: MultipartTable,
    run: StreamConfig,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[..., DataFrame],
    **settings: int,
) -> StreamingQuery:
    """Write each batch's partial aggregates, storing ``settings`` so that readers call ``merge_fn`` the same way."""

    def process_batch(part_number: int, batch_df: DataFrame) -> None:
        agg_df = aggregate_fn(batch_df)
        if part_number and part_number % _BATCHES_PER_SNAPSHOT == 0:
            agg_df = agg_df.unionByName(
                table.read_parts(
                    range(part_number - _BATCHES_PER_SNAPSHOT, part_number)
                ).drop("part")
            )
        table.write(part_number, merge_fn(agg_df, **settings), settings)

    pickups_df = trips.select("PULocationID", "pickup_datetime", "total_amount")
    return write_part_per_batch(pickups_df, table, run, write=process_batch)


def _read_merged(
    table: MultipartTable, merge_fn: Callable[..., DataFrame]
) -> DataFrame:
    latest_part = table.latest()
    if latest_part is None or latest_part % _BATCHES_PER_SNAPSHOT == 0:
        return table.read_version(latest_part)
    parts_since_snapshot = range(
        latest_part - latest_part % _BATCHES_PER_SNAPSHOT, latest_part + 1
    )
    return merge_fn(
        table.read_parts(parts_since_snapshot), **table.note_of(latest_part)
    )


def _merge_windows(windows_df: DataFrame) -> DataFrame:
    return windows_df.groupBy("PULocationID", "period_start").agg(
        *_metric_merge_exprs()
    )


def start_sliding_demand(
    trips: DataFrame,
    output_path: str,
    run: StreamConfig,
    slide_minutes: int = 15,
    slides_per_window: int = 4,
) -> StreamingQuery:
    """Maintain pickup counts and revenue per location and sliding window, pre-aggregating by slide interval."""
    slide = f"{slide_minutes} minutes"
    duration = f"{slide_minutes * slides_per_window} minutes"

    def expand_to_windows(batch_df: DataFrame) -> DataFrame:
        by_bucket = batch_df.groupBy(
            "PULocationID", window("pickup_datetime", slide).alias("step")
        )
        buckets_df = by_bucket.agg(*_metric_agg_exprs())
        return buckets_df.select(
            "PULocationID",
            window("step.start", duration, slide).start.alias("period_start"),
            *_METRIC_TYPES,
        )

    table = MultipartTable(trips.sparkSession, output_path, _WINDOWS_SCHEMA)
    return _start_incremental_aggregation(
        trips, table, run, expand_to_windows, _merge_windows
    )


def read_sliding_demand(spark: SparkSession, output_path: str) -> DataFrame:
    return _read_merged(
        MultipartTable(spark, output_path, _WINDOWS_SCHEMA), _merge_windows
    )


def _merge_sessions(intervals_df: DataFrame, max_gap_seconds: int) -> DataFrame:
    return merge_intervals(
        intervals_df, ["PULocationID"], max_gap_seconds, *_metric_merge_exprs()
    )


def start_busy_spells(
    trips: DataFrame,
    output_path: str,
    run: StreamConfig,
    max_gap_seconds: int = 30 * MINUTE,
) -> StreamingQuery:
    """Sessionize pickups per location, starting a new session after a gap of more than ``max_gap_seconds``.

    ``session_window`` would shuffle all pickups of the busiest location to one task. To avoid that skew, each batch
    is pre-aggregated to one interval per location and time bucket before the shuffle. Intervals are then merged into
    sessions, and a late trip may join two existing sessions.
    """

    def aggregate_intervals(batch_df: DataFrame) -> DataFrame:
        return aggregate_bucket_intervals(
            batch_df,
            ["PULocationID"],
            "pickup_datetime",
            max_gap_seconds,
            *_metric_agg_exprs(),
        )

    table = MultipartTable(trips.sparkSession, output_path, _SESSIONS_SCHEMA)
    return _start_incremental_aggregation(
        trips,
        table,
        run,
        aggregate_intervals,
        _merge_sessions,
        max_gap_seconds=max_gap_seconds,
    )


def read_busy_spells(spark: SparkSession, output_path: str) -> DataFrame:
    sessions_df = _read_merged(
        MultipartTable(spark, output_path, _SESSIONS_SCHEMA), _merge_sessions
    )
    return sessions_df.withColumnsRenamed(
        {"first": "first_pickup", "last": "last_pickup"}
    )


def stream_sliding_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the 2022 trips and return pickups and revenue per location in one-hour windows sliding by 15 minutes."""
    return read_sliding_demand(
        spark,
        run_to_completion(start_sliding_demand, load_prepared_stream(spark, data_dir)),
    )


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the 2022 trips and return pickup sessions per location, using a maximum gap of 30 minutes."""
    return read_busy_spells(
        spark,
        run_to_completion(start_busy_spells, load_prepared_stream(spark, data_dir)),
    )


SLIDING_DEMAND_SQL = f"""
SELECT PULocationID, time_bucket(INTERVAL 15 MINUTES, pickup_datetime) - to_minutes(back) AS period_start,
       count(*) AS num_trips, sum(total_amount) AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({PREPARED_TRIPS_SQL})) GROUP BY ALL
"""

DEMAND_SESSIONS_SQL = f"""
SELECT PULocationID, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       count(*) AS num_trips, sum(total_amount) AS revenue
FROM (
    SELECT *, count(*) FILTER (after_lull) OVER (PARTITION BY PULocationID ORDER BY pickup_datetime) AS spell
    FROM (
        SELECT *, pickup_datetime - INTERVAL 1800 SECONDS
                  > lag(pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY pickup_datetime) AS after_lull
        FROM ({PREPARED_TRIPS_SQL})
    )
)
GROUP BY PULocationID, spell
"""
