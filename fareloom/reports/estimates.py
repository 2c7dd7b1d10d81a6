"""Approximate aggregations that trade a stated error for lower cost, and stratified sampling for exploration."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nanvl,
    percentile_approx,
    transform,
    when,
    xxhash64,
)

from fareloom.functions.times import day_of
from fareloom.layout import (
    DESTINATION_COLUMNS,
    ROUTE_KEY,
    TRIP_TIME_COLUMNS,
    ZONE_PAIR_COLUMNS,
)
from fareloom.operators.sampling import sample_strata
from fareloom.operators.totals import aggregate_by_pickup_month, count_trips
from fareloom.plans.preparation import PREPARED_TRIPS_SQL, prepared_trips

_FARE_PERCENTILES = (50, 90, 99)
_PERIOD_FORMATS = ("yyyy-MM-dd", "yyyy-MM", "yyyy")


def fare_percentiles(trips: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the p50, p90 and p99 total fare per destination, with relative rank error at most ``1 / accuracy``.

    Tasks fall back to sort-based aggregation unless ``spark.sql.objectHashAggregate.sortBased.fallbackThreshold``
    exceeds the number of destinations. ``build_session`` raises this threshold.
    """
    # Spark sorts NaN above all other values, but the sketch cannot order it, so temporarily substitute infinity.
    total_amount = nanvl("total_amount", lit(math.inf))
    quantiles = [percentile / 100 for percentile in _FARE_PERCENTILES]
    fares = transform(
        percentile_approx(total_amount, quantiles, accuracy),
        lambda fare: when(fare < math.inf, fare).otherwise(F.max("total_amount")),
    )
    return trips.groupBy(*DESTINATION_COLUMNS).agg(
        count("*").alias("num_trips"),
        *(
            fares[index].alias(f"p{percentile}_fare")
            for index, percentile in enumerate(_FARE_PERCENTILES)
        ),
    )


def distinct_routes(trips: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Compute trip counts and approximate distinct route counts per fleet by day, month and year.

    Trips are pre-aggregated by day and route, which avoids a sort. Routes are then added to daily HyperLogLog sketches,
    which are merged into months and years. An ``lg_config_k`` of 14 gives a standard error of 0.8%.
    """
    route_counts = count_trips(
        trips, "taxi_type", day_of("pickup_datetime").alias("day"), *ROUTE_KEY
    )
    daily_sketches = route_counts.groupBy("taxi_type", "day").agg(
        F.sum("num_trips").alias("num_trips"),
        hll_sketch_agg(xxhash64(*ROUTE_KEY), lg_config_k).alias("routes"),
    )
    period_labels = array(*(date_format("day", pattern) for pattern in _PERIOD_FORMATS))
    num_routes = hll_sketch_estimate(hll_union_agg("routes"))
    return (
        daily_sketches.withColumn("period_label", explode(period_labels))
        .groupBy("taxi_type", "period_label")
        .agg(F.sum("num_trips").alias("num_trips"), num_routes.alias("num_routes"))
    )


def dominant_pairs(trips: DataFrame, min_share_denominator: int = 500) -> DataFrame:
    """Find heavy hitters: zone pairs with at least ``1 / min_share_denominator`` of a month's trips.

    Pair cardinality is low enough for partial aggregation before the shuffle, so a sketch would save nothing and the
    counts are exact.
    """
    return (
        aggregate_by_pickup_month(
            trips, ZONE_PAIR_COLUMNS, count("*").alias("num_trips")
        )
        .withColumn(
            "month_trips", F.sum("num_trips").over(Window.partitionBy("pickup_month"))
        )
        .filter(col("num_trips") * min_share_denominator >= col("month_trips"))
        .select("pickup_month", *ZONE_PAIR_COLUMNS, "num_trips", "month_trips")
    )


def sample_trips(
    trips: DataFrame, sample_rate_denominator: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a deterministic, weighted sample stratified by fleet and pickup borough, covering every stratum."""
    return sample_strata(
        trips,
        ["taxi_type", "pickup_borough"],
        sample_rate_denominator,
        seed,
        scatter_by=[*TRIP_TIME_COLUMNS, *ROUTE_KEY],
    )


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each destination's median and upper-tail total fares in 2022, which the mean does not capture."""
    return fare_percentiles(prepared_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fleet's distinct route count in 2022 by day, month and year."""
    return distinct_routes(prepared_trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the zone pairs with at least 0.2% of a month's trips in 2022."""
    return dominant_pairs(prepared_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 1% sample of 2022 trips that covers every fleet and pickup borough."""
    return sample_trips(prepared_trips(spark, data_dir))


DOMINANT_PAIRS_SQL = f"""
SELECT *, sum(num_trips) OVER (PARTITION BY pickup_month)::BIGINT AS month_trips
FROM (
    SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, pickup_zone, dropoff_zone, count(*) AS num_trips
    FROM ({PREPARED_TRIPS_SQL}) GROUP BY ALL
)
QUALIFY num_trips >= 0.002 * month_trips
"""
