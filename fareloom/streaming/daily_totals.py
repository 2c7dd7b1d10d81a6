"""Daily totals that are finalized after a grace period, with late trips stored separately.

A trip is late if either fleet's files for an earlier month contain a pickup more than ``grace_days`` after its date.
Spark's built-in watermark would drop such trips silently and would depend on micro-batch boundaries. Instead, totals
are stored by ``file_month`` along with each month's cutoff date (its first open day), which is applied at read time.

Each fleet's months must arrive in ascending order, but one fleet may be ahead of the other. A month's cutoff is final
once both fleets have reached that month. From then on, trip counts and revenue before the cutoff never change.
"""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from fareloom.functions.logic import any_of
from fareloom.functions.numbers import sum_or_zero
from fareloom.functions.times import day_of, timestamp_ntz_literal
from fareloom.layout import FLEETS, PREPARED_SCHEMA, build_schema
from fareloom.plans.preparation import PREPARED_TRIPS_SQL
from fareloom.sources.folders import join_path
from fareloom.sources.parts import MultipartTable
from fareloom.sources.scratch import cached
from fareloom.streaming.sinks import StreamConfig, write_part_per_batch

_KEYS = {"file_month": StringType(), "taxi_type": StringType(), "trip_date": DateType()}
_TOTALS_SCHEMA = build_schema(**_KEYS, rows=LongType(), amount=DoubleType())


def _totals_table(spark: SparkSession, output_path: str) -> MultipartTable:
    return MultipartTable(spark, join_path(output_path, "totals"), _TOTALS_SCHEMA)


def _deferred_trips_table(spark: SparkSession, output_path: str) -> MultipartTable:
    """Return the table of late trips, plus trips that may prove late once the lagging fleet catches up."""
    return MultipartTable(spark, join_path(output_path, "late"), PREPARED_SCHEMA)


def _advance_watermarks(state: dict, max_dates: list[Row], grace_days: int) -> dict:
    """Update each fleet's latest month (``reached``) and each month's ``last_pickup`` and cutoff (``first_open``)."""
    latest_month = dict(state.get("reached", {}))
    last_pickup = dict(state.get("last_pickup", {}))
    if any(row.file_month is None for row in max_dates):
        raise ValueError(
            "every trip needs a file_month, in a column, a folder or at the end of its file's name"
        )
    for month, fleet, day in sorted(max_dates):
        if month < latest_month.get(fleet, month):
            raise ValueError(
                f"{fleet} trips of {month} arrived out of order, after those of {latest_month[fleet]}"
            )
        latest_month[fleet], last_pickup[month] = month, max(
            day.isoformat(), last_pickup.get(month, "")
        )
    months = sorted(last_pickup)
    running_max = accumulate(
        (date.fromisoformat(last_pickup[month]) for month in months), max
    )
    cutoffs = {
        month: str(day - timedelta(days=grace_days))
        for month, day in zip(months[1:], running_max)
    }
    return {"reached": latest_month, "last_pickup": last_pickup, "first_open": cutoffs}


def _is_late(state: dict, pickup: Column) -> Column:
    cutoffs = state.get("first_open", {}).items()
    return any_of(
        (col("file_month") == month) & (pickup < timestamp_ntz_literal(day))
        for month, day in cutoffs
    )


def start_daily_totals(
    trips: DataFrame, output_path: str, run: StreamConfig, grace_days: int = 7
) -> StreamingQuery:
    """Maintain trip counts and revenue per fleet and pickup date. Once a day is final, only its late count grows."""
    totals_table = _totals_table(trips.sparkSession, output_path)
    deferred_table = _deferred_trips_table(trips.sparkSession, output_path)

    def process_batch(part_number: int, batch_df: DataFrame) -> None:
        daily_df = batch_df.groupBy(*_KEYS).agg(
            count("*").alias("rows"), F.sum("total_amount").alias("amount")
        )
        with cached(daily_df):
            max_dates = (
                daily_df.groupBy("file_month", "taxi_type")
                .agg(F.max("trip_date"))
                .collect()
            )
            state = _advance_watermarks(
                totals_table.latest_note(), max_dates, grace_days
            )
            is_ahead = col("file_month") > min(
                state["reached"].get(fleet.name, "") for fleet in FLEETS
            )
            if not deferred_table.is_finished(part_number):
                is_late = _is_late(state, col("pickup_datetime"))
                deferred_table.write(
                    part_number, batch_df.filter(is_late | is_ahead).hint("rebalance")
                )
            merged_df = (
                totals_table.read_latest()
                .unionByName(daily_df)
                .groupBy(*_KEYS)
                .sum("rows", "amount")
            )
            totals_table.write(part_number, merged_df.toDF(*daily_df.columns), state)

    return write_part_per_batch(
        trips.withColumn("trip_date", day_of("pickup_datetime")),
        totals_table,
        run,
        write=process_batch,
    )


def read_daily_totals(spark: SparkSession, output_path: str) -> DataFrame:
    totals_table = _totals_table(spark, output_path)
    latest_part = totals_table.latest()
    is_late = _is_late(
        totals_table.note_of(latest_part), col("trip_date").cast("timestamp_ntz")
    )
    by_day = totals_table.read_version(latest_part).groupBy("taxi_type", "trip_date")
    return by_day.agg(
        sum_or_zero(when(~is_late, col("rows"))).alias("num_trips"),
        sum_or_zero(when(~is_late, col("amount"))).alias("revenue"),
        sum_or_zero(when(is_late, col("rows"))).alias("num_late"),
    )


def read_late_trips(spark: SparkSession, output_path: str) -> DataFrame:
    is_late = _is_late(
        _totals_table(spark, output_path).latest_note(), col("pickup_datetime")
    )
    return _deferred_trips_table(spark, output_path).read_all().filter(is_late)


DAILY_TOTALS_WITH_CUTOFF_SQL = f"""
WITH trips AS (SELECT *, pickup_datetime::DATE AS trip_date FROM ({PREPARED_TRIPS_SQL})), months AS (
    SELECT file_month, max(trip_date) AS last_date FROM trips GROUP BY ALL
)
SELECT taxi_type, trip_date, count(*) FILTER (NOT late) AS num_trips,
       coalesce(sum(total_amount) FILTER (NOT late), 0) AS revenue, count(*) FILTER (late) AS num_late
FROM (
    SELECT *, EXISTS (FROM months m WHERE m.file_month < t.file_month AND m.last_date - t.trip_date > 7) AS late
    FROM trips t
)
GROUP BY ALL
"""
