"""Trip flows between boroughs, zones and locations. Window functions run on per-pair counts, never on trip rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    row_number,
)

from fareloom.functions.numbers import share_of_group
from fareloom.layout import ROUTE_KEY, ZONE_PAIR_COLUMNS
from fareloom.operators.totals import count_trips
from fareloom.plans.preparation import PREPARED_TRIPS_SQL, prepared_trips


def borough_flows(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue per borough pair, with its share of the origin's and destination's trips."""
    return (
        trips.groupBy("pickup_borough", "dropoff_borough")
        .agg(count("*").alias("num_trips"), F.sum("total_amount").alias("revenue"))
        .withColumn("share_of_origin", share_of_group("num_trips", "pickup_borough"))
        .withColumn(
            "share_of_destination", share_of_group("num_trips", "dropoff_borough")
        )
    )


def top_destinations(trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` destinations per pickup zone by trip count. Ties are broken by zone name, nulls last."""
    rank_window = Window.partitionBy("pickup_zone").orderBy(
        desc("num_trips"), asc_nulls_last("dropoff_zone")
    )
    ranked = count_trips(trips, *ZONE_PAIR_COLUMNS).select(
        "pickup_zone",
        row_number().over(rank_window).alias("place"),
        "dropoff_zone",
        "num_trips",
        share_of_group("num_trips", "pickup_zone").alias("share_of_origin"),
    )
    return ranked.filter(col("place") <= top_n)


def direction_imbalance(trips: DataFrame) -> DataFrame:
    """Count trips in each direction for each pair of distinct locations, and compute their imbalance in [-1, 1]."""
    origin, destination = map(col, ROUTE_KEY)
    from_low = col("trips_from_low")
    from_high = col("trips_from_high")
    return (
        trips.filter(origin != destination)
        .groupBy(
            least(*ROUTE_KEY).alias("low_id"), greatest(*ROUTE_KEY).alias("high_id")
        )
        .agg(
            count_if(origin < destination).alias("trips_from_low"),
            count_if(origin > destination).alias("trips_from_high"),
        )
        .withColumn("imbalance", (from_low - from_high) / (from_low + from_high))
    )


def borough_flow_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2022 trip flows between and within boroughs."""
    return borough_flows(prepared_trips(spark, data_dir))


def top_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most frequent destinations per pickup zone in 2022."""
    return top_destinations(prepared_trips(spark, data_dir))


def route_direction_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the directional imbalance per location pair in 2022, an indicator of empty return trips."""
    return direction_imbalance(prepared_trips(spark, data_dir))


BOROUGH_FLOWS_SQL = f"""
SELECT pickup_borough, dropoff_borough, count(*) AS num_trips, sum(total_amount) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share_of_origin,
       count(*) / sum(count(*)) OVER (PARTITION BY dropoff_borough) AS share_of_destination
FROM ({PREPARED_TRIPS_SQL}) GROUP BY pickup_borough, dropoff_borough
"""

TOP_DESTINATIONS_SQL = f"""
SELECT pickup_zone,
       row_number() OVER (PARTITION BY pickup_zone ORDER BY count(*) DESC, dropoff_zone NULLS LAST)::INT AS place,
       dropoff_zone, count(*) AS num_trips, count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS share_of_origin
FROM ({PREPARED_TRIPS_SQL}) GROUP BY pickup_zone, dropoff_zone QUALIFY place <= 5
"""

DIRECTION_IMBALANCE_SQL = f"""
SELECT least(PULocationID, DOLocationID) AS low_id, greatest(PULocationID, DOLocationID) AS high_id,
       count(*) FILTER (PULocationID < DOLocationID) AS trips_from_low,
       count(*) FILTER (PULocationID > DOLocationID) AS trips_from_high,
       avg(CASE WHEN PULocationID < DOLocationID THEN 1 ELSE -1 END) AS imbalance
FROM ({PREPARED_TRIPS_SQL}) WHERE PULocationID <> DOLocationID GROUP BY ALL
"""
