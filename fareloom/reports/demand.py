"""Taxi demand by time and location. Window functions run over hourly or daily aggregates, never individual trips."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    hour,
    inline,
    lit,
    struct,
    unix_date,
    weekday,
    when,
)

from fareloom.functions.numbers import share_of_group
from fareloom.functions.times import at_hour, day_of
from fareloom.layout import FLEETS, ORIGIN_COLUMNS, LOCATION_ID_COLUMNS
from fareloom.operators.totals import count_trips
from fareloom.period import Period
from fareloom.plans.preparation import PREPARED_TRIPS_SQL, prepared_trips
from fareloom.sources.tables import YEAR_2022


def weekly_profile(trips: DataFrame) -> DataFrame:
    """Compute the pickup count and average total amount per location, day of week (1 is Monday) and hour."""
    day_of_week = (weekday("pickup_datetime") + 1).alias("day_of_week")
    return (
        trips.groupBy(
            "PULocationID", day_of_week, hour("pickup_datetime").alias("hour_of_day")
        )
        .agg(count("*").alias("num_trips"), avg("total_amount").alias("avg_fare"))
        .withColumn("share_of_location", share_of_group("num_trips", "PULocationID"))
    )


def fleet_shares(trips: DataFrame) -> DataFrame:
    """Compute the trip count and average total amount per pickup zone, pivoted by fleet."""
    fleet_filters = {fleet.name: col("taxi_type") == fleet.name for fleet in FLEETS}
    total_amount = col("total_amount")
    return trips.groupBy(*ORIGIN_COLUMNS).agg(
        *(
            count_if(in_fleet).alias(f"num_{name}")
            for name, in_fleet in fleet_filters.items()
        ),
        (count_if(fleet_filters["green"]) / count("*")).alias("green_share"),
        *(
            avg(when(in_fleet, total_amount)).alias(f"{name}_avg_fare")
            for name, in_fleet in fleet_filters.items()
        ),
    )


def hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) per location and clock hour, with a running total since midnight."""
    trip_ends = [
        struct(
            lit(end).alias("end"),
            col(id_col).alias("location_id"),
            col(f"{end}_datetime").alias("time"),
        )
        for end, id_col in LOCATION_ID_COLUMNS.items()
    ]
    hourly_counts = (
        trips.select(inline(array(*trip_ends)))
        .groupBy("location_id", day_of("time").alias("day"), hour("time").alias("hour"))
        .agg(
            *(
                count_if(col("end") == end).alias(f"num_{end}s")
                for end in LOCATION_ID_COLUMNS
            )
        )
    )
    net_inflow = col("num_dropoffs") - col("num_pickups")
    return hourly_counts.select(
        "location_id",
        at_hour(col("day"), col("hour")).alias("hour_start"),
        "num_pickups",
        "num_dropoffs",
        net_inflow.alias("net_inflow"),
        F.sum(net_inflow)
        .over(Window.partitionBy("location_id", "day").orderBy("hour"))
        .alias("net_since_midnight"),
    )


def demand_spikes(
    trips: DataFrame,
    period: Period,
    baseline_days: int = 28,
    spike_factor: int = 3,
    min_trips: int = 3,
) -> DataFrame:
    """Find days when a location's pickups reached ``spike_factor`` times its mean over the prior ``baseline_days``.

    Days without trips count as 0. Days at the start of the period with an incomplete baseline are excluded.
    """
    lookback = (
        Window.partitionBy("PULocationID")
        .orderBy(unix_date("trip_date"))
        .rangeBetween(-baseline_days, -1)
    )
    num_trips = col("num_trips")
    prior_trips = col("prior_trips")
    return (
        count_trips(trips, "PULocationID", day_of("pickup_datetime").alias("trip_date"))
        .withColumn("prior_trips", coalesce(F.sum(num_trips).over(lookback), lit(0)))
        .filter(col("trip_date") >= period.first_day + timedelta(days=baseline_days))
        .filter(
            (num_trips >= min_trips)
            & (num_trips * baseline_days >= prior_trips * spike_factor)
        )
        .withColumn("baseline", prior_trips / baseline_days)
    )


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand by location, day of week and hour for 2022."""
    return weekly_profile(prepared_trips(spark, data_dir))


def fleet_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet market share by pickup zone for 2022."""
    return fleet_shares(prepared_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly net inflow per location for 2022, indicating a surplus or shortage of vacant taxis."""
    return hourly_net_flow(prepared_trips(spark, data_dir))


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days in 2022 when a location's pickups reached three times its daily mean over the prior four weeks."""
    return demand_spikes(prepared_trips(spark, data_dir), YEAR_2022)


WEEKLY_PROFILE_SQL = f"""
SELECT *, num_trips / sum(num_trips) OVER (PARTITION BY PULocationID) AS share_of_location
FROM (
    SELECT PULocationID, isodow(pickup_datetime)::INT AS day_of_week, hour(pickup_datetime)::INT AS hour_of_day,
           count(*) AS num_trips, avg(total_amount) AS avg_fare
    FROM ({PREPARED_TRIPS_SQL}) GROUP BY ALL
)
"""

FLEET_SHARES_SQL = f"""
SELECT pickup_service_zone, pickup_borough, pickup_zone, count(*) FILTER (taxi_type = 'yellow') AS num_yellow,
       count(*) FILTER (taxi_type = 'green') AS num_green, avg((taxi_type = 'green')::INT) AS green_share,
       avg(total_amount) FILTER (taxi_type = 'yellow') AS yellow_avg_fare,
       avg(total_amount) FILTER (taxi_type = 'green') AS green_avg_fare
FROM ({PREPARED_TRIPS_SQL}) GROUP BY ALL
"""

HOURLY_NET_FLOW_SQL = f"""
WITH trips AS ({PREPARED_TRIPS_SQL}), hours AS (
    SELECT location_id, date_trunc('hour', moment) AS hour_start, count(*) FILTER (inflow < 0) AS num_pickups,
           count(*) FILTER (inflow > 0) AS num_dropoffs, sum(inflow)::BIGINT AS net_inflow
    FROM (
        SELECT PULocationID AS location_id, pickup_datetime AS moment, -1 AS inflow FROM trips
        UNION ALL SELECT DOLocationID, dropoff_datetime, 1 FROM trips
    )
    GROUP BY ALL
)
SELECT *, sum(net_inflow) OVER same_day::BIGINT AS net_since_midnight
FROM hours WINDOW same_day AS (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start)
"""

DEMAND_SPIKES_SQL = f"""
WITH days AS (
    SELECT PULocationID, pickup_datetime::DATE AS trip_date, count(*) AS num_trips
    FROM ({PREPARED_TRIPS_SQL}) GROUP BY ALL
)
SELECT *, prior_trips / 28 AS baseline
FROM (
    SELECT d.*, coalesce(sum(p.num_trips), 0)::BIGINT AS prior_trips
    FROM days d LEFT JOIN days p ON p.PULocationID = d.PULocationID AND d.trip_date - p.trip_date BETWEEN 1 AND 28
    GROUP BY ALL
)
WHERE trip_date >= DATE '2022-01-29' AND num_trips >= 3 AND 28 * num_trips >= 3 * prior_trips
"""
