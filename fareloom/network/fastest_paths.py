"""Build the travel-time matrix from all-pairs shortest paths over observed routes."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when

from fareloom.functions.trips import duration_seconds, has_plausible_duration
from fareloom.layout import ROUTE_KEY
from fareloom.operators.joins import broadcast_if_small
from fareloom.operators.quantiles import interpolated_quantiles
from fareloom.plans.preparation import prepared_trips
from fareloom.sources.scratch import materialize

_HOPS_PER_CONVERGENCE_CHECK = 4


def build_median_duration_edges(trips: DataFrame) -> DataFrame:
    """Build directed edges between distinct locations, with the exact median plausible duration as ``leg_seconds``."""
    valid_trips = trips.filter(
        (col("PULocationID") != col("DOLocationID")) & has_plausible_duration()
    )
    medians = interpolated_quantiles(
        valid_trips, ROUTE_KEY, duration_seconds(), leg_seconds=Fraction(1, 2)
    )
    return medians.select(
        col("PULocationID").alias("leg_from"),
        col("DOLocationID").alias("leg_to"),
        "leg_seconds",
    )


def compute_fastest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``travel_seconds`` and single-edge ``direct_seconds`` for each connected pair of locations.

    Runs Bellman-Ford from all origins at once, extending newly improved paths by one edge until none improves.
    Paths are partitioned by origin, so several iterations run without a shuffle when the edges are broadcast.
    """
    edges = materialize(edges, "legs")
    hinted_edges = broadcast_if_small(edges)
    paths = edges.select(
        col("leg_from").alias("from_id"),
        col("leg_to").alias("to_id"),
        col("leg_seconds").alias("travel_seconds"),
        col("leg_seconds").alias("direct_seconds"),
        lit(True).alias("improved"),
    )
    # The join fans out rows, so adaptive execution must not coalesce partitions based on their small input size.
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while not paths.filter("improved").isEmpty():
        paths = paths.repartition(num_partitions, "from_id")
        for _ in range(_HOPS_PER_CONVERGENCE_CHECK):
            paths = _extend_paths(paths, hinted_edges)
        paths = materialize(paths, "paths")
    return paths.drop("improved")


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    # A null join key matches no edge, keeping each existing path as a candidate. Improved paths also join on to_id.
    null_key = lit(None).cast("bigint")
    join_key = explode(
        when(col("improved"), array(null_key, "to_id")).otherwise(array(null_key))
    )
    is_existing_path = isnull("leg_to")
    min_seconds = F.min(col("travel_seconds") + coalesce("leg_seconds", lit(0.0)))
    previous_min_seconds = F.min(when(is_existing_path, col("travel_seconds")))
    return (
        paths.withColumn("leg_from", join_key)
        .join(edges, "leg_from", "left")
        .withColumn("to_id", coalesce("leg_to", "to_id"))
        .filter(col("to_id") != col("from_id"))
        .groupBy("from_id", "to_id")
        .agg(
            min_seconds.alias("travel_seconds"),
            F.min(when(is_existing_path, col("direct_seconds"))).alias(
                "direct_seconds"
            ),
            (~min_seconds.eqNullSafe(previous_min_seconds)).alias("improved"),
        )
    )


def travel_time_matrix(trips: DataFrame) -> DataFrame:
    return compute_fastest_paths(build_median_duration_edges(trips))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel times between locations in 2022, including pairs with no direct trips."""
    return travel_time_matrix(prepared_trips(spark, data_dir))
