"""Plausibility checks on the times, distances and amounts of prepared trips that have passed cleaning."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from fareloom.functions.logic import first_matching_condition
from fareloom.functions.numbers import sum_columns, sum_or_zero
from fareloom.functions.times import HOUR
from fareloom.functions.trips import (
    MAX_TRIP_MILES,
    MAX_TRIP_SECONDS,
    duration_seconds,
    is_distance_missing,
)
from fareloom.layout import CHARGE_COLUMNS, ROUTE_KEY, TRIP_KEY
from fareloom.operators.joins import broadcast_if_small
from fareloom.operators.quantiles import nearest_rank_quantiles
from fareloom.operators.totals import aggregate_by_pickup_month
from fareloom.plans.preparation import (
    PREPARED_TRIPS_SQL,
    TIMED_TRIPS_SQL,
    prepared_trips,
)
from fareloom.sources.scratch import materialize

MAX_SPEED_MPH = 100

# Tolerances that prevent floating-point error from affecting comparisons.
_AMOUNT_TOLERANCE = 0.005
_DURATION_TOLERANCE_SECONDS = 0.0001


def impossible_trips(trips: DataFrame) -> DataFrame:
    """Return trips with an impossible duration, distance or speed, each with the first matching ``reason``."""
    seconds = col("seconds")
    miles = col("trip_distance")
    reason = first_matching_condition(
        no_duration=seconds <= 0,
        too_long=seconds > MAX_TRIP_SECONDS,
        no_distance=is_distance_missing(),
        too_far=miles > MAX_TRIP_MILES,
        too_fast=miles * (HOUR / MAX_SPEED_MPH) - seconds > _DURATION_TOLERANCE_SECONDS,
    )
    return (
        trips.withColumn("seconds", duration_seconds())
        .select(*TRIP_KEY, "trip_distance", "total_amount", reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def reconcile_bills(trips: DataFrame) -> DataFrame:
    """Count and sum discrepancies between ``total_amount`` and the itemized charges, per fleet, vendor and month."""
    discrepancy = F.abs(col("total_amount") - sum_columns(map(col, CHARGE_COLUMNS)))
    return aggregate_by_pickup_month(
        trips.withColumn("gap", when(discrepancy > _AMOUNT_TOLERANCE, discrepancy)),
        ["taxi_type", "VendorID"],
        count("*").alias("num_trips"),
        count("gap").alias("num_mismatched"),
        sum_or_zero("gap").alias("gap_amount"),
    )


def overpriced_trips(
    trips: DataFrame, trip_count_threshold: int = 10, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return trips billed more than ``iqr_multiplier`` interquartile ranges above their route's exact upper quartile.

    The first pass computes quartiles for routes with enough trips; the second compares each trip against them.
    """
    quartiles = nearest_rank_quantiles(
        trips,
        ROUTE_KEY,
        col("total_amount"),
        lower_quartile=Fraction(1, 4),
        upper_quartile=Fraction(3, 4),
    )
    route_quartiles = materialize(
        quartiles.filter(col("group_size") > trip_count_threshold), "route-quartiles"
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    return (
        trips.join(broadcast_if_small(route_quartiles), list(ROUTE_KEY))
        .filter(
            col("total_amount") > q3 + iqr_multiplier * (q3 - q1) + _AMOUNT_TOLERANCE
        )
        .select(*TRIP_KEY, "total_amount", q1, q3)
    )


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impossible 2022 trips that pass cleaning and are therefore included in averages."""
    return impossible_trips(prepared_trips(spark, data_dir))


def total_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total amounts against itemized charges for 2022."""
    return reconcile_bills(prepared_trips(spark, data_dir))


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2022 trips whose total amount is a high outlier for their route."""
    return overpriced_trips(prepared_trips(spark, data_dir))


IMPOSSIBLE_TRIPS_SQL = f"""
SELECT taxi_type, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_distance, total_amount,
       CASE WHEN duration <= 0 THEN 'no_duration' WHEN duration > 10800 THEN 'too_long'
            WHEN coalesce(trip_distance, 0) <= 0 OR isnan(trip_distance) THEN 'no_distance'
            WHEN trip_distance > 100 THEN 'too_far' WHEN 36 * trip_distance - duration > 0.0001 THEN 'too_fast'
       END AS reason
FROM ({TIMED_TRIPS_SQL}) WHERE reason IS NOT NULL
"""

RECONCILED_BILLS_SQL = f"""
SELECT taxi_type, VendorID, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS num_trips,
       count(*) FILTER (gap > 0.005) AS num_mismatched, coalesce(sum(gap) FILTER (gap > 0.005), 0) AS gap_amount
FROM (
    SELECT *, abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
                                  + congestion_surcharge + airport_fee + ehail_fee)) AS gap
    FROM ({PREPARED_TRIPS_SQL})
)
GROUP BY ALL
"""

OVERPRICED_TRIPS_SQL = f"""
WITH trips AS ({PREPARED_TRIPS_SQL}), routes AS (
    SELECT PULocationID, DOLocationID, list(total_amount ORDER BY total_amount) AS bills,
           bills[ceil(count(*) / 4)::INT] AS lower_quartile, bills[ceil(3 * count(*) / 4)::INT] AS upper_quartile
    FROM trips GROUP BY PULocationID, DOLocationID HAVING count(*) > 10
)
SELECT taxi_type, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, total_amount,
       lower_quartile, upper_quartile
FROM trips JOIN routes USING (PULocationID, DOLocationID)
WHERE total_amount > upper_quartile + 3 * (upper_quartile - lower_quartile) + 0.005
"""
