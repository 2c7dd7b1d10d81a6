"""Cluster locations by hourly demand profile, for example into commuter, office and nightlife areas."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, lit, sqrt, transform, zip_with

from fareloom.models.features import collect_day_slot_counts, day_slot
from fareloom.operators.totals import count_trips
from fareloom.plans.preparation import prepared_trips
from fareloom.sources.scratch import materialize

_MAX_INIT_ATTEMPTS = 20
_MAX_ITERATIONS = 1_000


def build_demand_profiles(trips: DataFrame) -> DataFrame:
    """Return each location's ``num_trips`` and ``profile`` of pickup shares over 24 weekday and 24 weekend hours."""
    shares = transform("by_slot", lambda pickups: pickups / col("num_trips"))
    return (
        count_trips(trips, "PULocationID", day_slot("pickup_datetime").alias("slot"))
        .groupBy("PULocationID")
        .agg(
            collect_day_slot_counts("num_trips").alias("by_slot"),
            F.sum("num_trips").alias("num_trips"),
        )
        .select("PULocationID", "num_trips", shares.alias("profile"))
    )


def cluster_locations(
    trips: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster locations by running weighted k-means on their demand profiles until convergence.

    The cluster ID is the smallest location ID in the cluster. Fewer than ``num_clusters`` clusters are returned only
    if there are fewer distinct profiles.
    """
    profiles = materialize(build_demand_profiles(trips), "demand-profiles")
    if profiles.select("profile").distinct().count() <= num_clusters:
        clustered = profiles.withColumns(
            {"cluster": col("profile"), "centre_distance": lit(0.0)}
        )
    else:
        clustered = _run_kmeans(profiles, num_clusters, seed)
    cluster_id = F.min("PULocationID").over(Window.partitionBy("cluster"))
    return clustered.select(
        "PULocationID", "num_trips", cluster_id.alias("cluster_id"), "centre_distance"
    )


def _run_kmeans(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    k_means = KMeans(
        k=num_clusters,
        weightCol="num_trips",
        predictionCol="cluster",
        initSteps=3,
        maxIter=_MAX_ITERATIONS,
        tol=1e-12,
    )
    # An initialization can leave a cluster empty; if so, retry with the next seed.
    for attempt in range(_MAX_INIT_ATTEMPTS):
        model = k_means.setSeed(seed + attempt).fit(points)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"the clusters had not settled after {_MAX_ITERATIONS} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            centroid = array(*map(lit, model.clusterCenters()))[col("cluster")]
            squared_diffs = zip_with(
                "profile", centroid, lambda x, mean: (x - mean) * (x - mean)
            )
            distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
            return model.transform(points).withColumn("centre_distance", distance)
    raise RuntimeError(
        f"none of {_MAX_INIT_ATTEMPTS} starts gave {num_clusters} non-empty clusters"
    )


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the 2022 pickup locations into five clusters by demand profile."""
    return cluster_locations(prepared_trips(spark, data_dir))
