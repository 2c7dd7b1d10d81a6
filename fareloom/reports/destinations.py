"""Tip and fare reports by dropoff zone, and origin-destination pair rankings.

Rows are grouped by exact zone name, with null as a distinct key, so location IDs with the same names share a group.
The main reports take pre-aggregated totals so that batch, merged and streaming totals use the same reporting code.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping_id,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from fareloom.functions.logic import any_of
from fareloom.functions.trips import is_tipped
from fareloom.layout import DESTINATION_COLUMNS, ZONE_PAIR_COLUMNS
from fareloom.operators.totals import (
    avg_from_totals,
    proportion_tipped,
    reaggregate_totals,
    totals_merge_exprs,
)
from fareloom.period import Period
from fareloom.plans.preparation import (
    LENIENTLY_PREPARED_TRIPS_SQL,
    PREPARED_ACROSS_YEARS_SQL,
    PREPARED_TRIPS_SQL,
    PREPARED_WITH_PAYMENT_SQL,
    load_route_totals,
    prepared_trips,
    load_prepared_yellow_all_years,
)


def build_tip_report(
    destination_totals: DataFrame, trip_count_threshold: int = 10
) -> DataFrame:
    """Return average tip and tip rate for destinations above ``trip_count_threshold``, highest rate first."""
    return (
        destination_totals.filter(col("num_trips") > trip_count_threshold)
        .select(
            *DESTINATION_COLUMNS,
            avg_from_totals("tip"),
            "total_tippers",
            "num_trips",
            proportion_tipped(),
        )
        .withColumnRenamed("num_trips", "num_rows")
        .orderBy(desc("proportion_tipped"), *DESTINATION_COLUMNS)
    )


def compute_tip_rate_intervals(
    destination_totals: DataFrame, z_score: float = 1.96
) -> DataFrame:
    """Compute each destination's tip rate and Wilson score interval (95% by default), highest lower bound first.

    A destination with only eleven trips can top the tip report by chance. Here, small samples get wide intervals.
    """
    num_trips = col("num_trips")
    tip_rate = col("proportion_tipped")
    z_squared = z_score**2
    center = (col("total_tippers") + z_squared / 2) / (num_trips + z_squared)
    margin = (
        z_score
        * sqrt(num_trips * tip_rate * (1 - tip_rate) + z_squared / 4)
        / (num_trips + z_squared)
    )
    bounds = {
        "lower_bound": greatest(center - margin, lit(0)),
        "upper_bound": least(center + margin, lit(1)),
    }
    tip_rates = destination_totals.select(
        *DESTINATION_COLUMNS, "num_trips", "total_tippers", proportion_tipped()
    )
    return tip_rates.withColumns(bounds).orderBy(
        desc("lower_bound"), *DESTINATION_COLUMNS
    )


def build_fare_report(destination_totals: DataFrame) -> DataFrame:
    """Return the average total fare per destination, in descending order."""
    fares = destination_totals.select(
        *DESTINATION_COLUMNS, avg_from_totals("fare"), "num_trips"
    )
    return fares.orderBy(desc("avg_fare"), *DESTINATION_COLUMNS)


def build_pair_report(pair_totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Return average total fare, tip, distance and any ``extra_columns`` per zone pair, highest trip count first."""
    pairs = pair_totals.select(
        *ZONE_PAIR_COLUMNS,
        avg_from_totals("fare"),
        avg_from_totals("tip"),
        avg_from_totals("distance"),
        "num_trips",
        *extra_columns,
    )
    return pairs.orderBy(desc("num_trips"), *ZONE_PAIR_COLUMNS)


def build_subtotal_report(destination_totals: DataFrame) -> DataFrame:
    """Roll up fare and tip metrics by zone (depth 3), borough (2), service zone (1) and citywide (0)."""
    depth = (len(DESTINATION_COLUMNS) - bit_count(grouping_id())).alias("depth")
    subtotals = destination_totals.rollup(*DESTINATION_COLUMNS).agg(
        depth, *totals_merge_exprs()
    )
    return subtotals.select(
        "depth",
        *DESTINATION_COLUMNS,
        "num_trips",
        avg_from_totals("fare"),
        avg_from_totals("tip"),
        proportion_tipped(),
    )


def payment_report(trips: DataFrame) -> DataFrame:
    """Aggregate tip metrics by dropoff borough and payment type. ``trips`` must include ``payment_type``."""
    group_keys = ["dropoff_borough", "payment_type"]
    totals = (
        trips.withColumn("payment_type", col("payment_type").cast("double"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("num_trips"),
            count_if(is_tipped()).alias("total_tippers"),
            try_divide(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_to_fare"),
        )
    )
    return totals.select(
        *group_keys, "num_trips", "total_tippers", proportion_tipped(), "tip_to_fare"
    )


def compare_quarters(
    trips: DataFrame, quarter: int, earlier_year: int, later_year: int
) -> DataFrame:
    """Compare trip count and average total fare per destination for the same quarter of two years, by pickup date."""
    years = (earlier_year, later_year)
    pickup_year = F.year("pickup_datetime")
    earlier_count, later_count = (col(f"trips_{year}") for year in years)
    return (
        trips.filter(
            any_of(
                Period.of_quarter(year, quarter).has_day_of("pickup_datetime")
                for year in years
            )
        )
        .groupBy(*DESTINATION_COLUMNS)
        .agg(
            *(count_if(pickup_year == year).alias(f"trips_{year}") for year in years),
            *(
                avg(when(pickup_year == year, col("total_amount"))).alias(
                    f"avg_fare_{year}"
                )
                for year in years
            ),
        )
        .withColumn(
            "trip_growth", try_divide(later_count - earlier_count, earlier_count)
        )
    )


def tips_by_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2022 tip metrics by dropoff zone."""
    return build_tip_report(
        reaggregate_totals(load_route_totals(spark, data_dir), DESTINATION_COLUMNS)
    )


def tips_keeping_null_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2022 tip report with lenient cleaning, which keeps trips with null amounts."""
    return build_tip_report(
        reaggregate_totals(
            load_route_totals(spark, data_dir, keep_null_amounts=True),
            DESTINATION_COLUMNS,
        )
    )


def tip_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a confidence interval for each destination's 2022 tip rate."""
    return compute_tip_rate_intervals(
        reaggregate_totals(load_route_totals(spark, data_dir), DESTINATION_COLUMNS)
    )


def average_fare_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destinations by average total fare in 2022."""
    return build_fare_report(
        reaggregate_totals(load_route_totals(spark, data_dir), DESTINATION_COLUMNS)
    )


def popular_origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all origin-destination pairs by trip count in 2022."""
    return build_pair_report(
        reaggregate_totals(load_route_totals(spark, data_dir), ZONE_PAIR_COLUMNS)
    )


def destination_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2022 fare and tip metrics at every rollup level from zone to city."""
    return build_subtotal_report(load_route_totals(spark, data_dir))


def tips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each borough's 2022 tip rate by payment type, since cash tips are not recorded."""
    return payment_report(
        prepared_trips(spark, data_dir, keep_columns=["payment_type"])
    )


def year_over_year_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow taxi trips per destination between Q1 2022 and Q1 2023."""
    return compare_quarters(
        load_prepared_yellow_all_years(spark, data_dir),
        1,
        earlier_year=2022,
        later_year=2023,
    )


_TIP_REPORT_SQL_TEMPLATE = """
SELECT dropoff_service_zone, dropoff_borough, dropoff_zone, avg(tip_amount) AS avg_tip,
       count(*) FILTER (tip_amount > 0) AS total_tippers, count(*) AS num_rows,
       count(*) FILTER (tip_amount > 0) / count(*) AS proportion_tipped
FROM ({trips}) GROUP BY ALL HAVING count(*) > 10
"""

TIP_REPORT_SQL = _TIP_REPORT_SQL_TEMPLATE.format(trips=PREPARED_TRIPS_SQL)

LENIENT_TIP_REPORT_SQL = _TIP_REPORT_SQL_TEMPLATE.format(
    trips=LENIENTLY_PREPARED_TRIPS_SQL
)

TIP_RATE_INTERVALS_SQL = f"""
SELECT * EXCLUDE (a, b, c), (b - sqrt(b * b - 4 * a * c)) / (2 * a) AS lower_bound,
       (b + sqrt(b * b - 4 * a * c)) / (2 * a) AS upper_bound
FROM (
    SELECT *, 1 + 1.96 ** 2 / num_trips AS a, 2 * proportion_tipped + 1.96 ** 2 / num_trips AS b,
           proportion_tipped ** 2 AS c
    FROM (
        SELECT dropoff_service_zone, dropoff_borough, dropoff_zone, count(*) AS num_trips,
               count(*) FILTER (tip_amount > 0) AS total_tippers, avg((tip_amount > 0)::INT) AS proportion_tipped
        FROM ({PREPARED_TRIPS_SQL}) GROUP BY ALL
    )
)
"""

FARE_REPORT_SQL = f"""
SELECT dropoff_service_zone, dropoff_borough, dropoff_zone, avg(total_amount) AS avg_fare, count(*) AS num_trips
FROM ({PREPARED_TRIPS_SQL}) GROUP BY ALL
"""

PAIR_REPORT_SQL = f"""
SELECT pickup_zone, dropoff_zone, avg(total_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
       avg(trip_distance) AS avg_distance, count(*) AS num_trips
FROM ({PREPARED_TRIPS_SQL}) GROUP BY ALL
"""

DESTINATION_SUBTOTALS_SQL = f"""
SELECT (3 - grouping(dropoff_service_zone) - grouping(dropoff_borough) - grouping(dropoff_zone))::INT AS depth,
       dropoff_service_zone, dropoff_borough, dropoff_zone, count(*) AS num_trips, avg(total_amount) AS avg_fare,
       avg(tip_amount) AS avg_tip, count(*) FILTER (tip_amount > 0) / count(*) AS proportion_tipped
FROM ({PREPARED_TRIPS_SQL})
GROUP BY ROLLUP (dropoff_service_zone, dropoff_borough, dropoff_zone) HAVING count(*) > 0
"""

TIPS_BY_PAYMENT_TYPE_SQL = f"""
SELECT dropoff_borough, payment_type, count(*) AS num_trips, count(*) FILTER (tip_amount > 0) AS total_tippers,
       count(*) FILTER (tip_amount > 0) / count(*) AS proportion_tipped,
       sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_to_fare
FROM ({PREPARED_WITH_PAYMENT_SQL}) GROUP BY ALL
"""

FIRST_QUARTER_COMPARISON_SQL = f"""
SELECT *, (trips_2023 - trips_2022) / nullif(trips_2022, 0) AS trip_growth
FROM (
    SELECT dropoff_service_zone, dropoff_borough, dropoff_zone,
           count(*) FILTER (year(pickup_datetime) = 2022) AS trips_2022,
           count(*) FILTER (year(pickup_datetime) = 2023) AS trips_2023,
           avg(total_amount) FILTER (year(pickup_datetime) = 2022) AS avg_fare_2022,
           avg(total_amount) FILTER (year(pickup_datetime) = 2023) AS avg_fare_2023
    FROM ({PREPARED_ACROSS_YEARS_SQL}) WHERE taxi_type = 'yellow' AND month(pickup_datetime) <= 3 GROUP BY ALL
)
"""
