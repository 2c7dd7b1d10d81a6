"""Trip duration and speed reports."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour

from fareloom.functions.times import HOUR, is_weekend
from fareloom.functions.trips import (
    duration_seconds,
    has_plausible_distance,
    has_plausible_duration,
)
from fareloom.layout import ROUTE_KEY
from fareloom.operators.quantiles import interpolated_quantiles
from fareloom.plans.preparation import TIMED_TRIPS_SQL, prepared_trips


def travel_time_quantiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and p90 duration per route, for trips with a positive duration."""
    return interpolated_quantiles(
        trips.filter(col("dropoff_datetime") > col("pickup_datetime")),
        ROUTE_KEY,
        duration_seconds(),
        median_seconds=Fraction(1, 2),
        p90_seconds=Fraction(9, 10),
    ).withColumnRenamed("group_size", "num_trips")


def hourly_speeds(trips: DataFrame) -> DataFrame:
    """Compute average speed by pickup borough, weekend flag and hour, in mph and relative to the borough's maximum.

    Trips with an implausible duration or distance are excluded.
    """
    avg_mph = F.sum("trip_distance") / (F.sum(duration_seconds()) / HOUR)
    return (
        trips.filter(has_plausible_duration() & has_plausible_distance())
        .groupBy(
            "pickup_borough",
            is_weekend("pickup_datetime").alias("is_weekend"),
            hour("pickup_datetime").alias("hour_of_day"),
        )
        .agg(count("*").alias("num_trips"), avg_mph.alias("avg_mph"))
        .withColumn(
            "relative_speed",
            col("avg_mph")
            / F.max("avg_mph").over(Window.partitionBy("pickup_borough")),
        )
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median and p90 travel time per route in 2022."""
    return travel_time_quantiles(prepared_trips(spark, data_dir))


def speed_by_borough_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2022 weekday and weekend speeds by borough and hour, as a measure of congestion."""
    return hourly_speeds(prepared_trips(spark, data_dir))


TRAVEL_TIME_QUANTILES_SQL = f"""
SELECT PULocationID, DOLocationID, count(*) AS num_trips, quantile_cont(duration, 0.5) AS median_seconds,
       quantile_cont(duration, 0.9) AS p90_seconds
FROM ({TIMED_TRIPS_SQL}) WHERE duration > 0 GROUP BY ALL
"""

HOURLY_SPEEDS_SQL = f"""
SELECT *, avg_mph / max(avg_mph) OVER (PARTITION BY pickup_borough) AS relative_speed
FROM (
    SELECT pickup_borough, isodow(pickup_datetime) >= 6 AS is_weekend, hour(pickup_datetime)::INT AS hour_of_day,
           count(*) AS num_trips, sum(trip_distance) / sum(duration / 3600) AS avg_mph
    FROM ({TIMED_TRIPS_SQL})
    WHERE duration BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100 GROUP BY ALL
)
"""
