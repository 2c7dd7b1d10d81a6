"""Additive trip aggregates.

Averages are stored as a sum and a count, so totals can be reaggregated or merged incrementally and still give the
per-trip average. Partial aggregation runs before the shuffle, so high-volume zones do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc, try_divide
from pyspark.sql.types import DoubleType, LongType

from fareloom.functions.times import day_of, month_label
from fareloom.functions.trips import is_tipped
from fareloom.layout import build_schema

# Source column for each measure. Note that "fare" is the total charged, not fare_amount.
_MEASURES = {"fare": "total_amount", "tip": "tip_amount", "distance": "trip_distance"}

TOTALS_SCHEMA = build_schema(
    num_trips=LongType(),
    total_tippers=LongType(),
    **{f"{measure}_sum": DoubleType() for measure in _MEASURES},
    **{f"{measure}_count": LongType() for measure in _MEASURES},
)


def aggregate_trip_totals(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate trips into totals by ``keys``. Also supports streaming DataFrames."""
    return trips.groupBy(*keys).agg(
        count("*").alias("num_trips"),
        count_if(is_tipped()).alias("total_tippers"),
        *(
            F.sum(column).alias(f"{measure}_sum")
            for measure, column in _MEASURES.items()
        ),
        *(
            count(column).alias(f"{measure}_count")
            for measure, column in _MEASURES.items()
        ),
    )


def totals_merge_exprs() -> list[Column]:
    """Return the aggregate expressions that merge rows of totals."""
    return [F.sum(name).alias(name) for name in TOTALS_SCHEMA.names]


def reaggregate_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(*totals_merge_exprs())


def avg_from_totals(measure: str) -> Column:
    """Compute ``avg_fare``, ``avg_tip`` or ``avg_distance`` from a row of totals; null if no trip had a value."""
    return try_divide(f"{measure}_sum", f"{measure}_count").alias(f"avg_{measure}")


def proportion_tipped() -> Column:
    return (col("total_tippers") / col("num_trips")).alias("proportion_tipped")


def count_trips(trips: DataFrame, *keys: Column | str) -> DataFrame:
    return trips.groupBy(*keys).agg(count("*").alias("num_trips"))


def aggregate_by_pickup_month(
    trips: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and ``pickup_month``, formatting the month as ``YYYY-MM`` per group rather than per trip."""
    month = trunc(day_of("pickup_datetime"), "month").alias("pickup_month")
    return (
        trips.groupBy(*keys, month)
        .agg(*aggregates)
        .withColumn("pickup_month", month_label("pickup_month"))
    )
