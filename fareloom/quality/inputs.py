"""Pre-run data quality checks on the raw inputs: columns, monthly files, vendor feeds and lookup IDs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    nanvl,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from fareloom.functions.logic import first_matching_condition
from fareloom.functions.numbers import parse_integer, share_of_group, sum_or_zero
from fareloom.functions.times import HOUR, to_month_index
from fareloom.layout import LOCATION_ID_COLUMNS, Fleet
from fareloom.operators.cleaning import (
    union_fleets,
    filter_by_pickup_period,
    union_raw_trips,
)
from fareloom.operators.timeline import aggregate_bucket_intervals, with_gap_before
from fareloom.operators.totals import aggregate_by_pickup_month
from fareloom.operators.zones import explode_trip_ends
from fareloom.plans.preparation import NUMBERED_LOOKUP_SQL, RAW_TRIPS_SQL
from fareloom.sources.tables import YEAR_2022, read_fleets, read_table


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute each numeric column's missing count (null or NaN), exact distinct count, min, max and mean in one scan.

    All statistics derive from counts per column and value, which are partially aggregated before the shuffle.
    """
    fields = [field for field in df.schema if isinstance(field.dataType, NumericType)]
    value_structs = [
        struct(
            nanvl(col(field.name).cast("double"), lit(None)).alias("value"),
            # Keep the exact value too, since distinct large integers can cast to the same double.
            (col(field.name) if isinstance(field.dataType, IntegralType) else lit(0))
            .cast("bigint")
            .alias("exact"),
        )
        for field in fields
    ]
    value, frequency = col("value"), col("count")
    value_counts = (
        df.select(posexplode(array(*value_structs)))
        .groupBy("pos", "col.value", "col.exact")
        .count()
    )
    stats = value_counts.groupBy("pos").agg(
        F.sum(frequency).alias("num_rows"),
        sum_or_zero(when(value.isNull(), frequency)).alias("num_missing"),
        count(value).alias("num_distinct"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.sum(value * frequency) / F.sum(when(value.isNotNull(), frequency))).alias(
            "mean_value"
        ),
    )
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit([field.name for field in fields])).alias("pos", "column_name")
    )
    return (
        column_names.join(stats, "pos", "left")
        .drop("pos")
        .fillna(0, ["num_rows", "num_missing", "num_distinct"])
    )


def profile_fleets(raw: Mapping[Fleet, DataFrame]) -> DataFrame:
    return union_fleets(
        profile_numeric_columns(df).select(lit(fleet.name).alias("taxi_type"), "*")
        for fleet, df in raw.items()
    )


def count_pickup_months_per_file(raw_trips: DataFrame) -> DataFrame:
    """Count each monthly file's rows by pickup month, and report how many months late each group arrived."""
    return aggregate_by_pickup_month(
        raw_trips, ["taxi_type", "file_month"], count("*").alias("num_trips")
    ).select(
        "taxi_type",
        "file_month",
        "pickup_month",
        (to_month_index("file_month") - to_month_index("pickup_month")).alias(
            "months_late"
        ),
        "num_trips",
        share_of_group("num_trips", "taxi_type", "file_month").alias("share_of_file"),
    )


def find_feed_gaps(raw_trips: DataFrame, threshold_hours: int = 6) -> DataFrame:
    """Find gaps longer than ``threshold_hours`` between consecutive pickups for each fleet and meter vendor."""
    keys = ["taxi_type", "VendorID"]
    threshold = threshold_hours * HOUR
    intervals = aggregate_bucket_intervals(
        raw_trips.filter(isnotnull("VendorID")), keys, "pickup_datetime", threshold
    )
    return (
        with_gap_before(intervals, keys)
        .filter(col("gap_seconds") > threshold)
        .select(
            *keys,
            col("quiet_since").alias("gap_start"),
            col("first").alias("gap_end"),
            (col("gap_seconds") / HOUR).alias("gap_hours"),
        )
    )


def audit_lookup(lookup: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Count raw trips for each ID string in the lookup, and classify the ID as malformed, repeated, unused or ok."""
    id_number = col("id_number")
    count_cols = [f"num_{end}s" for end in LOCATION_ID_COLUMNS]
    id_window = Window.partitionBy(
        id_number, when(id_number.isNull(), col("LocationID"))
    )
    lookup_ids = (
        lookup.groupBy("LocationID")
        .count()
        .withColumn("id_number", parse_integer(col("LocationID")))
        .withColumn("lookup_rows", F.sum("count").over(id_window))
    )
    trip_counts = (
        raw_trips.select(explode_trip_ends())
        .groupBy(col("location_id").alias("id_number"))
        .agg(
            *(
                count_if(col("trip_end") == end).alias(name)
                for end, name in zip(LOCATION_ID_COLUMNS, count_cols)
            )
        )
    )
    finding = first_matching_condition(
        malformed=id_number.isNull(),
        repeated=col("lookup_rows") > 1,
        unused=greatest(*count_cols) == 0,
        ok=lit(True),
    )
    ids_with_counts = lookup_ids.join(trip_counts, "id_number", "left").fillna(
        0, count_cols
    )
    return ids_with_counts.select(
        "LocationID", "id_number", "lookup_rows", *count_cols, finding.alias("finding")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column in both fleets' raw trips."""
    return profile_fleets(read_fleets(spark, data_dir))


def late_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's trips by pickup month to expose late-arriving rows and incorrect timestamps."""
    return count_pickup_months_per_file(union_raw_trips(read_fleets(spark, data_dir)))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of over six hours in each vendor's 2022 pickups, which may indicate missing data."""
    return find_feed_gaps(
        filter_by_pickup_period(read_fleets(spark, data_dir), YEAR_2022)
    )


def zone_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the zone lookup IDs against both fleets' raw trips."""
    return audit_lookup(
        read_table(spark, data_dir, "zone_lookup"),
        union_raw_trips(read_fleets(spark, data_dir)),
    )


_PROFILE_SQL_TEMPLATE = """
SELECT '{fleet}' AS taxi_type, '{column}' AS column_name, count(*) AS num_rows, count(*) - count(x) AS num_missing,
       count(DISTINCT x) AS num_distinct, min(x)::DOUBLE AS min_value, max(x)::DOUBLE AS max_value, avg(x) AS mean_value
FROM (SELECT CASE WHEN NOT isnan({column}) THEN {column} END AS x FROM {fleet}_trips)
"""

_SHARED_NUMERIC_COLUMNS = """
VendorID passenger_count trip_distance RatecodeID PULocationID DOLocationID payment_type fare_amount extra mta_tax
tip_amount tolls_amount improvement_surcharge total_amount congestion_surcharge
""".split()

COLUMN_PROFILE_SQL = "UNION ALL".join(
    _PROFILE_SQL_TEMPLATE.format(fleet=fleet, column=column)
    for fleet, fleet_columns in {
        "yellow": ["airport_fee"],
        "green": ["ehail_fee", "trip_type"],
    }.items()
    for column in _SHARED_NUMERIC_COLUMNS + fleet_columns
)

PICKUP_MONTHS_PER_FILE_SQL = f"""
SELECT taxi_type, file_month, pickup_month,
       CASE WHEN file_month GLOB '[0-9][0-9][0-9][0-9]-[0-9][0-9]'
            THEN date_diff('month', try_strptime(pickup_month, '%Y-%m'), try_strptime(file_month, '%Y-%m'))::INT
       END AS months_late,
       num_trips, num_trips / sum(num_trips) OVER (PARTITION BY taxi_type, file_month) AS share_of_file
FROM (
    SELECT taxi_type, file_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS num_trips
    FROM ({RAW_TRIPS_SQL}) GROUP BY ALL
)
"""

FEED_GAPS_SQL = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM (
    SELECT taxi_type, VendorID,
           lag(pickup_datetime) OVER (PARTITION BY taxi_type, VendorID ORDER BY pickup_datetime) AS gap_start,
           pickup_datetime AS gap_end
    FROM ({RAW_TRIPS_SQL}) WHERE VendorID IS NOT NULL AND year(pickup_datetime) = 2022
)
WHERE gap_hours > 6
"""

LOOKUP_AUDIT_SQL = f"""
WITH trips AS ({RAW_TRIPS_SQL}), lookup AS ({NUMBERED_LOOKUP_SQL}), counted AS (
    SELECT *,
           (SELECT count(*) FROM lookup l
            WHERE l.location_id = id_number OR l.LocationID IS NOT DISTINCT FROM ids.LocationID) AS lookup_rows,
           (SELECT count(*) FROM trips WHERE PULocationID = id_number) AS num_pickups,
           (SELECT count(*) FROM trips WHERE DOLocationID = id_number) AS num_dropoffs
    FROM (SELECT DISTINCT LocationID, location_id AS id_number FROM lookup) ids
)
SELECT *, CASE WHEN id_number IS NULL THEN 'malformed' WHEN lookup_rows > 1 THEN 'repeated'
               WHEN num_pickups + num_dropoffs = 0 THEN 'unused' ELSE 'ok' END AS finding
FROM counted
"""
