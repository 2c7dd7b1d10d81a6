"""Prepared trips in one folder per fleet and pickup month, so that a month can be read alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fareloom.functions.times import day_of, month_label
from fareloom.plans.preparation import PREPARED_TRIPS_SQL, prepared_trips
from fareloom.sources.filed_trips import PARTITION_COLUMNS
from fareloom.sources.folders import overwrite_and_read
from fareloom.sources.scratch import new_scratch_path

# Up to this many partitions (the default of spark.shuffle.sort.bypassMergeThreshold), a task writes its rows directly
# to the shuffle files. With more, it first buffers and sorts them in memory.
_LATE_PARTITIONS = 200


def write_monthly_partitions(trips: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the output with the trips, partitioned by fleet and pickup month, and read them back.

    Nearly all trips arrive in the file for their pickup month and are written without a shuffle. Late-arriving trips
    would create a small file per task and month, so a second scan selects them and only they are shuffled.
    Rebalancing colocates each output partition's late trips and splits skewed partitions across tasks as needed. A
    fixed shuffle partition count therefore suits any input, and keeps task memory flat however many trips are late.
    """
    trips_with_month = trips.withColumn(
        "pickup_month", month_label(day_of("pickup_datetime"))
    )
    is_on_time = (
        col("pickup_month").eqNullSafe(col("file_month"))
        if "file_month" in trips.columns
        else lit(False)
    )
    late_trips = trips_with_month.filter(~is_on_time).hint(
        "rebalance", _LATE_PARTITIONS, *PARTITION_COLUMNS
    )
    return overwrite_and_read(
        trips_with_month.filter(is_on_time).unionByName(late_trips),
        output_path,
        partition_by=PARTITION_COLUMNS,
    )


def summarize_partitions(trips: DataFrame) -> DataFrame:
    """Return the trip count, revenue and pickup time range for each partition."""
    return trips.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("num_trips"),
        F.sum("total_amount").alias("revenue"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def write_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared trips for 2022 partitioned by fleet and month, and summarize the partitions."""
    return summarize_partitions(
        write_monthly_partitions(
            prepared_trips(spark, data_dir), new_scratch_path(spark, "by-month")
        )
    )


MONTHLY_PARTITIONS_SQL = f"""
SELECT taxi_type, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS num_trips,
       sum(total_amount) AS revenue, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM ({PREPARED_TRIPS_SQL}) GROUP BY ALL
"""
