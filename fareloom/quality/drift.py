"""Detect distribution drift between consecutive monthly files, such as after a change of units or tariff.

Row-level validation cannot catch this, since each row is valid on its own.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dense_rank,
    floor,
    greatest,
    hour,
    isnan,
    isnotnull,
    lag,
    least,
    lit,
    posexplode,
    when,
)

from fareloom.functions.numbers import share_of_group, sum_or_zero
from fareloom.functions.trips import duration_seconds
from fareloom.operators.cleaning import union_raw_trips
from fareloom.plans.preparation import RAW_TRIPS_SQL
from fareloom.sources.tables import read_fleets

_LAST_BIN = 24


def _bin(value: Column, width: int) -> Column:
    """Return the equal-width bin index from 0, clamped to [-1, ``_LAST_BIN``]. Null and NaN map to null."""
    clamped = least(greatest(value / width, lit(-1)), lit(_LAST_BIN))
    return when(value.isNotNull() & ~isnan(value), floor(clamped))


def _binned_measures() -> dict[str, Column]:
    return {
        "total_amount": _bin(col("total_amount"), width=4),
        "tip_amount": _bin(col("tip_amount"), width=1),
        "trip_distance": _bin(col("trip_distance"), width=1),
        "passenger_count": _bin(col("passenger_count"), width=1),
        "duration_seconds": _bin(duration_seconds(), width=180),
        "pickup_hour": _bin(hour("pickup_datetime"), width=1),
    }


def compute_file_drift(raw_trips: DataFrame) -> DataFrame:
    """Compute ``drift`` from ``previous_month`` per fleet, file and measure. Drift is null for a fleet's first file.

    Drift is the total variation distance between the two histograms, from 0 to 1: the fraction of rows that would
    have to change bins for them to match. Trips are scanned once and aggregated into counts per bin.
    """
    measures = _binned_measures()
    series_keys = ["taxi_type", "measure"]
    file_window = Window.partitionBy(*series_keys).orderBy("file_month")
    bin_window = Window.partitionBy(*series_keys, "bin").orderBy("file_month")
    in_previous_file = lag("file_number").over(bin_window) == col("file_number") - 1
    histograms = (
        raw_trips.select(
            "taxi_type",
            "file_month",
            posexplode(array(*measures.values())).alias("measure", "bin"),
        )
        .groupBy(*series_keys, "file_month", "bin")
        .count()
        .withColumn("file_number", dense_rank().over(file_window))
        .withColumn("share", share_of_group("count", *series_keys, "file_month"))
        .withColumn(
            "overlap",
            when(in_previous_file, least("share", lag("share").over(bin_window))),
        )
    )
    return (
        histograms.groupBy(*series_keys, "file_month")
        .agg(F.sum("count").alias("num_rows"), sum_or_zero("overlap").alias("overlap"))
        .withColumn("previous_month", lag("file_month").over(file_window))
        .select(
            "taxi_type",
            "file_month",
            "previous_month",
            lit(list(measures))[col("measure")].alias("measure"),
            "num_rows",
            when(
                isnotnull("previous_month"), greatest(1 - col("overlap"), lit(0.0))
            ).alias("drift"),
        )
    )


def monthly_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between 2022 files in totals, tips, distances, passenger counts, durations and pickup hours."""
    return compute_file_drift(union_raw_trips(read_fleets(spark, data_dir)))


FILE_DRIFT_SQL = f"""
WITH scaled AS (
    SELECT taxi_type, file_month, total_amount / 4 AS total_amount, tip_amount, trip_distance, passenger_count,
           (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 180e6 AS duration_seconds,
           hour(pickup_datetime)::DOUBLE AS pickup_hour
    FROM ({RAW_TRIPS_SQL})
), binned AS (
    SELECT taxi_type, file_month, measure, CASE WHEN NOT isnan(x) THEN floor(least(greatest(x, -1), 24)) END AS bin
    FROM scaled UNPIVOT INCLUDE NULLS (
        x FOR measure IN (total_amount, tip_amount, trip_distance, passenger_count, duration_seconds, pickup_hour)
    )
), files AS (
    SELECT *, lag(file_month) OVER fleet AS previous_month, lag(num_rows) OVER fleet AS previous_rows
    FROM (SELECT taxi_type, file_month, count(*) AS num_rows FROM scaled GROUP BY ALL)
    WINDOW fleet AS (PARTITION BY taxi_type ORDER BY file_month)
), changes AS (
    SELECT f.taxi_type, f.file_month, previous_month, measure, num_rows, bin,
           sum(CASE WHEN b.file_month = f.file_month THEN 1 / num_rows ELSE -1 / previous_rows END) AS change
    FROM files f JOIN binned b ON b.taxi_type = f.taxi_type AND b.file_month IN (f.file_month, f.previous_month)
    GROUP BY ALL
)
SELECT taxi_type, file_month, previous_month, measure, num_rows,
       sum(abs(change)) FILTER (previous_month IS NOT NULL) / 2 AS drift
FROM changes GROUP BY ALL
"""
