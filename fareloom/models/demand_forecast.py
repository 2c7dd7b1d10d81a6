"""Forecast hourly pickups per location from historical counts.

A forecast is the expected citywide pickups for that day of the week, multiplied by the share of that total for the
location and hour. Trips are scanned once and aggregated into counts per location and hour.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    hour,
    lit,
    posexplode,
    sequence,
    try_divide,
    weekday,
    when,
)

from fareloom.functions.times import at_hour, day_of
from fareloom.models.features import collect_day_slot_counts, day_slot
from fareloom.operators.totals import count_trips
from fareloom.period import Period
from fareloom.plans.preparation import prepared_trips
from fareloom.sources.scratch import materialize
from fareloom.sources.tables import YEAR_2022

# Prior strength: at this many expected pickups in an hour, the local and citywide profiles are weighted equally.
_PRIOR_TRIPS = 5.0
_HALF_LIFE_DAYS = 90


def forecast_pickups(
    trips: DataFrame, period: Period, first_forecast_day: date
) -> DataFrame:
    """Return hourly ``predicted_trips`` and ``actual_trips`` from ``first_forecast_day`` to the end of the period.

    Only the period's earlier days are used for training, and only locations with pickups on those days are forecast.
    """
    train_period = Period(period.first_day, first_forecast_day - timedelta(days=1))
    horizon = Period(first_forecast_day, period.last_day)
    counts = count_trips(
        trips,
        "PULocationID",
        day_of("pickup_datetime").alias("day"),
        hour("pickup_datetime").alias("hour"),
    )
    hourly = materialize(counts, "hourly-pickups").withColumn(
        "hour_start", at_hour(col("day"), col("hour"))
    )
    history = hourly.filter(
        col("day").between(train_period.first_day, train_period.last_day)
    )
    actuals = hourly.filter(col("day") >= horizon.first_day).select(
        "PULocationID", "hour_start", "num_trips"
    )

    forecast_days = explode(sequence(lit(horizon.first_day), lit(horizon.last_day)))
    return (
        _compute_hourly_shares(history)
        .withColumn("day", forecast_days)
        .withColumns(
            {
                "hour_start": at_hour(col("day"), col("slot") % 24),
                "weekday": weekday("day"),
            }
        )
        .filter(day_slot("hour_start") == col("slot"))
        .join(_average_city_trips_by_weekday(history, train_period), "weekday", "left")
        .join(actuals, ["PULocationID", "hour_start"], "left")
        .select(
            "PULocationID",
            "hour_start",
            coalesce("num_trips", lit(0)).alias("actual_trips"),
            coalesce(col("city_trips") * col("share_of_day"), lit(0.0)).alias(
                "predicted_trips"
            ),
        )
    )


def _compute_hourly_shares(history: DataFrame) -> DataFrame:
    """Compute the share of daily citywide pickups per location and hour, separately for weekdays and weekends.

    Low-volume locations have too few pickups for a reliable hourly profile. Observed counts are therefore shrunk toward
    the counts implied by the citywide profile, more strongly where data is sparse (a gamma-Poisson estimate).
    """
    by_location = Window.partitionBy("PULocationID")
    observed, city = col("observed"), col("city")
    expected = F.sum(observed).over(by_location) * (
        city / F.sum(city).over(by_location)
    )
    estimate = expected * (observed + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
    weekend_total = F.sum(when(col("slot") >= 24, city)).over(by_location)
    day_type_total = when(col("slot") >= 24, weekend_total).otherwise(
        F.sum(city).over(by_location) - weekend_total
    )
    return (
        history.groupBy("PULocationID", day_slot("hour_start").alias("slot"))
        .agg(F.sum("num_trips").alias("observed"))
        .groupBy("PULocationID")
        .agg(collect_day_slot_counts("observed").alias("by_slot"))
        .select("PULocationID", posexplode("by_slot").alias("slot", "observed"))
        .withColumn("city", F.sum(observed).over(Window.partitionBy("slot")))
        .select(
            "PULocationID",
            "slot",
            try_divide(estimate, day_type_total).alias("share_of_day"),
        )
    )


def _average_city_trips_by_weekday(
    history: DataFrame, train_period: Period
) -> DataFrame:
    """Compute the recency-weighted mean of citywide pickups per day of the week. Days without trips count as 0."""
    calendar = history.sparkSession.range(
        train_period.num_days, numPartitions=1
    ).select(
        date_sub(lit(train_period.last_day), col("id").cast("int")).alias("day"),
        F.pow(0.5, col("id") / _HALF_LIFE_DAYS).alias("weight"),
    )
    daily_counts = calendar.join(
        history.groupBy("day").agg(F.sum("num_trips").alias("num_trips")), "day", "left"
    )
    weighted_mean = F.sum(col("weight") * col("num_trips")) / F.sum("weight")
    return daily_counts.groupBy(weekday("day").alias("weekday")).agg(
        weighted_mean.alias("city_trips")
    )


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pickups per location for the last two weeks of 2022, training on the rest of the year."""
    return forecast_pickups(
        prepared_trips(spark, data_dir),
        YEAR_2022,
        first_forecast_day=date(2022, 12, 18),
    )
