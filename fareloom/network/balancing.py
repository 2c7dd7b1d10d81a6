"""Scale a base origin-destination matrix to a target period's totals with iterative proportional fitting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from fareloom.functions.numbers import share_of_group
from fareloom.layout import ROUTE_KEY
from fareloom.plans.preparation import load_prepared_yellow_all_years
from fareloom.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def balance_routes(
    trips: DataFrame, base_year: int, target_year: int, sweeps: int = 20
) -> DataFrame:
    """Return the ``base_year`` routes with ``base_trips`` and ``balanced_trips`` fitted to the ``target_year`` totals.

    Each of the ``sweeps`` iterations scales routes to the target year's pickups per origin, then its dropoffs per
    destination. Routes that sum to 0 stay 0. Trips are scanned once; each window partition holds one row per route
    of a location.
    """
    year = F.year("pickup_datetime")
    matrix = (
        trips.groupBy(*ROUTE_KEY)
        .agg(
            count_if(year == base_year).alias("base_trips"),
            count_if(year == target_year).alias("new_trips"),
        )
        .withColumns(
            {
                f"{key}_target": F.sum("new_trips").over(Window.partitionBy(key))
                for key in ROUTE_KEY
            }
        )
        .filter(col("base_trips") > 0)
        .withColumn("balanced_trips", col("base_trips").cast("double"))
        .drop("new_trips")
    )
    scaling_exprs = [
        coalesce(share_of_group("balanced_trips", key) * col(f"{key}_target"), lit(0.0))
        for key in ROUTE_KEY
    ]
    for iteration in range(sweeps):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            matrix = materialize(matrix, "route-matrix")
        for scaling_expr in scaling_exprs:
            matrix = matrix.withColumn("balanced_trips", scaling_expr)
    return matrix.select(*ROUTE_KEY, "base_trips", "balanced_trips")


def balance_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 2022 yellow taxi route matrix to the pickup and dropoff totals of Q1 2023."""
    return balance_routes(
        load_prepared_yellow_all_years(spark, data_dir),
        base_year=2022,
        target_year=2023,
    )
