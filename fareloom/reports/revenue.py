"""Fleet revenue reports: by day, charge type, distance band and airport, and net of refunds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    isnan,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from fareloom.functions.numbers import share_of_group, sum_or_zero
from fareloom.functions.times import day_of
from fareloom.functions.trips import is_distance_missing
from fareloom.layout import AIRFIELD_SERVICE_ZONE, CHARGE_COLUMNS, FLEETS, TRIP_KEY
from fareloom.operators.cleaning import filter_by_pickup_period
from fareloom.operators.totals import (
    aggregate_by_pickup_month,
    avg_from_totals,
    aggregate_trip_totals,
)
from fareloom.period import Period
from fareloom.plans.preparation import PREPARED_TRIPS_SQL, RAW_TRIPS_SQL, prepared_trips
from fareloom.sources.tables import YEAR_2022, read_fleets

DISTANCE_BAND_STARTS = (0, 1, 2, 5, 10, 20, 100)


def daily_trend(trips: DataFrame, period: Period) -> DataFrame:
    """Compute trips, revenue, 7-day average trips and cumulative revenue per fleet for every day of the period."""
    date_spine = trips.sparkSession.range(period.num_days, numPartitions=1).select(
        explode(lit([fleet.name for fleet in FLEETS])).alias("taxi_type"),
        date_add(lit(period.first_day), col("id").cast("int")).alias("trip_date"),
    )
    daily_totals = trips.groupBy(
        "taxi_type", day_of("pickup_datetime").alias("trip_date")
    ).agg(count("*").alias("num_trips"), F.sum("total_amount").alias("revenue"))
    date_window = Window.partitionBy("taxi_type").orderBy("trip_date")
    return (
        date_spine.join(daily_totals, ["taxi_type", "trip_date"], "left")
        .withColumns(
            {name: coalesce(name, lit(0)) for name in ("num_trips", "revenue")}
        )
        .withColumn(
            "avg_trips_7d",
            avg("num_trips").over(date_window.rowsBetween(-6, Window.currentRow)),
        )
        .withColumn("revenue_to_date", F.sum("revenue").over(date_window))
    )


def charges_by_month(trips: DataFrame) -> DataFrame:
    """Aggregate the amount, charged trip count and share of the monthly total per fleet, month and charge type."""
    amount_exprs = [F.sum(charge).alias(charge) for charge in CHARGE_COLUMNS]
    count_exprs = [
        count_if(col(charge) > 0).alias(f"{charge}_payers") for charge in CHARGE_COLUMNS
    ]
    charge_structs = [
        struct(
            lit(charge).alias("charge"),
            col(charge).alias("amount"),
            col(f"{charge}_payers").alias("num_charged"),
        )
        for charge in CHARGE_COLUMNS
    ]
    return (
        aggregate_by_pickup_month(trips, ["taxi_type"], *amount_exprs, *count_exprs)
        .select("taxi_type", "pickup_month", inline(array(*charge_structs)))
        .withColumn(
            "share_of_month", share_of_group("amount", "taxi_type", "pickup_month")
        )
    )


def fares_by_distance(
    trips: DataFrame, band_starts: Sequence[int] = DISTANCE_BAND_STARTS
) -> DataFrame:
    """Compute trip count, average total fare and tip, and fare per mile by fleet and distance band.

    Trips with a missing distance are grouped in a null band.
    """
    band_start = coalesce(
        *(
            when(col("trip_distance") >= start, start)
            for start in sorted(band_starts, reverse=True)
        )
    )
    banded_trips = trips.withColumn(
        "band_start", when(~is_distance_missing(), band_start)
    )
    fare_per_mile = when(
        col("band_start").isNotNull(), try_divide("fare_sum", "distance_sum")
    )
    return aggregate_trip_totals(banded_trips, ["taxi_type", "band_start"]).select(
        "taxi_type",
        "band_start",
        "num_trips",
        avg_from_totals("fare"),
        avg_from_totals("tip"),
        fare_per_mile.alias("fare_per_mile"),
    )


def airfield_months(trips: DataFrame) -> DataFrame:
    """Aggregate monthly trips from and to each airport. A trip between two airports is counted for both."""
    endpoint_by_direction = {"from": "pickup", "to": "dropoff"}
    is_airport = {
        endpoint: col(f"{endpoint}_service_zone") == AIRFIELD_SERVICE_ZONE
        for endpoint in endpoint_by_direction.values()
    }
    event_structs = [
        struct(
            col(f"{endpoint}_zone").alias("airfield"),
            when(is_airport[endpoint], direction).alias("direction"),
        )
        for direction, endpoint in endpoint_by_direction.items()
    ]
    airport_events = (
        trips.filter(is_airport["pickup"] | is_airport["dropoff"])
        .select("*", inline(array(*event_structs)))
        .filter(col("direction").isNotNull())
    )
    return aggregate_by_pickup_month(
        airport_events,
        ["airfield", "direction"],
        count("*").alias("num_trips"),
        avg("total_amount").alias("avg_fare"),
        F.sum("airport_fee").alias("airport_fees"),
    )


def compute_net_revenue(raw_trips: DataFrame) -> DataFrame:
    """Compute monthly gross and net revenue. Each refund cancels one charge with the same trip key and opposite amount.

    Matching rows are interchangeable, so charges and refunds are counted per group instead of paired individually.
    """
    total_amount = col("total_amount")
    num_charges = col("charges")
    num_refunds = col("refunds")
    transaction_counts = (
        raw_trips.filter(total_amount.isNotNull() & ~isnan(total_amount))
        .groupBy(*TRIP_KEY, F.abs(total_amount).alias("amount"))
        .agg(
            count_if(total_amount >= 0).alias("charges"),
            count_if(total_amount < 0).alias("refunds"),
        )
    )
    return aggregate_by_pickup_month(
        transaction_counts,
        ["taxi_type"],
        F.sum(num_charges).alias("num_charges"),
        F.sum(num_refunds).alias("num_refunds"),
        F.sum(least(num_charges, num_refunds)).alias("num_cancelled"),
        sum_or_zero(when(num_charges > 0, col("amount") * num_charges)).alias(
            "gross_revenue"
        ),
        sum_or_zero(
            when(num_charges > num_refunds, col("amount") * (num_charges - num_refunds))
        ).alias("net_revenue"),
    )


def daily_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trip count and revenue per fleet in 2022."""
    return daily_trend(prepared_trips(spark, data_dir), YEAR_2022)


def monthly_revenue_by_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down 2022 monthly revenue into fares, tips, tolls, taxes and surcharges."""
    return charges_by_month(prepared_trips(spark, data_dir))


def fare_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2022 trip counts and fares by distance band."""
    return fares_by_distance(prepared_trips(spark, data_dir))


def airfield_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trip counts, fares and fees per airport in 2022."""
    return airfield_months(prepared_trips(spark, data_dir))


def net_revenue_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2022 revenue net of refunds. Cleaning drops refunds but keeps their charges, which overstates revenue."""
    return compute_net_revenue(
        filter_by_pickup_period(read_fleets(spark, data_dir), YEAR_2022)
    )


DAILY_TREND_SQL = f"""
WITH calendar AS (
    SELECT unnest(['yellow', 'green']) AS taxi_type, day::DATE AS trip_date
    FROM generate_series(DATE '2022-01-01', DATE '2022-12-31', INTERVAL 1 DAY) days(day)
), days AS (
    SELECT c.taxi_type, c.trip_date, count(t.taxi_type) AS num_trips, coalesce(sum(total_amount), 0) AS revenue
    FROM calendar c
    LEFT JOIN ({PREPARED_TRIPS_SQL}) t ON t.taxi_type = c.taxi_type AND t.pickup_datetime::DATE = c.trip_date
    GROUP BY ALL
)
SELECT *, avg(num_trips) OVER (PARTITION BY taxi_type ORDER BY trip_date ROWS 6 PRECEDING) AS avg_trips_7d,
       sum(revenue) OVER (PARTITION BY taxi_type ORDER BY trip_date) AS revenue_to_date
FROM days
"""

CHARGES_BY_MONTH_SQL = f"""
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY taxi_type, pickup_month), 0) AS share_of_month
FROM (
    SELECT taxi_type, strftime(pickup_datetime, '%Y-%m') AS pickup_month, charge, sum(paid) AS amount,
           count(*) FILTER (paid > 0) AS num_charged
    FROM ({PREPARED_TRIPS_SQL}) UNPIVOT (paid FOR charge IN (
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
        airport_fee, ehail_fee
    ))
    GROUP BY ALL
)
"""

FARES_BY_DISTANCE_SQL = f"""
SELECT taxi_type, band_start, count(*) AS num_trips, avg(total_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
       CASE WHEN band_start IS NOT NULL THEN sum(total_amount) / sum(trip_distance) END AS fare_per_mile
FROM (
    SELECT *, CASE WHEN trip_distance > 0 AND NOT isnan(trip_distance)
                   THEN list_max([band FOR band IN [0, 1, 2, 5, 10, 20, 100] IF band <= trip_distance])
              END AS band_start
    FROM ({PREPARED_TRIPS_SQL})
)
GROUP BY taxi_type, band_start
"""

AIRFIELD_MONTHS_SQL = f"""
WITH trips AS ({PREPARED_TRIPS_SQL})
SELECT airfield, direction, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS num_trips,
       avg(total_amount) AS avg_fare, sum(airport_fee) AS airport_fees
FROM (
    SELECT pickup_zone AS airfield, 'from' AS direction, * FROM trips WHERE pickup_service_zone = 'Airfields'
    UNION ALL SELECT dropoff_zone, 'to', * FROM trips WHERE dropoff_service_zone = 'Airfields'
)
GROUP BY ALL
"""

NET_REVENUE_SQL = f"""
WITH bills AS (
    SELECT *, total_amount < 0 AS is_refund,
           total_amount >= 0 AND row_number() OVER (same_bill ORDER BY total_amount DESC)
               <= count(*) FILTER (total_amount < 0) OVER same_bill AS is_cancelled
    FROM ({RAW_TRIPS_SQL}) WHERE year(pickup_datetime) = 2022 AND NOT isnan(total_amount)
    WINDOW same_bill AS (
        PARTITION BY taxi_type, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
                     abs(total_amount)
    )
)
SELECT taxi_type, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) FILTER (NOT is_refund) AS num_charges,
       count(*) FILTER (is_refund) AS num_refunds, count(*) FILTER (is_cancelled) AS num_cancelled,
       coalesce(sum(total_amount) FILTER (NOT is_refund), 0) AS gross_revenue,
       coalesce(sum(total_amount) FILTER (NOT is_refund AND NOT is_cancelled), 0) AS net_revenue
FROM bills GROUP BY ALL
"""
