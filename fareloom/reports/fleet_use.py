"""Fleet utilization reports: peak concurrency, idle time, ride pooling potential and optimal dispatch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from fareloom.functions.numbers import sum_or_zero, integer_divide
from fareloom.functions.times import HOUR, MINUTE, day_of, to_epoch_micros
from fareloom.layout import ROUTE_KEY, LOCATION_ID_COLUMNS, TRIP_TIME_COLUMNS
from fareloom.operators.matching import count_handovers
from fareloom.operators.overlap import compute_daily_peak_concurrency
from fareloom.operators.timeline import sum_over_time_window, asof_join_next_departure
from fareloom.operators.totals import count_trips
from fareloom.plans.preparation import PREPARED_TRIPS_SQL, prepared_trips


def _to_cab_events(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each trip into a departure event at its pickup location and an arrival event at its dropoff location."""
    event_structs = [
        struct(
            col(location_column).alias("location_id"),
            to_epoch_micros(f"{endpoint}_datetime").alias("instant"),
            lit(endpoint == "dropoff").alias("is_arrival"),
        )
        for endpoint, location_column in LOCATION_ID_COLUMNS.items()
    ]
    return trips.select(*extra_columns, inline(array(*event_structs)))


def peak_load(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per fleet and date, and when it was first reached."""
    peaks = compute_daily_peak_concurrency(trips, ["taxi_type"], *TRIP_TIME_COLUMNS)
    return peaks.withColumnsRenamed({"date": "trip_date", "peak": "peak_trips"})


def waits_after_dropoff(trips: DataFrame, max_wait_seconds: int = HOUR) -> DataFrame:
    """Count each location's dropoffs followed by a pickup within ``max_wait_seconds``, and average their wait times."""
    waits = asof_join_next_departure(
        _to_cab_events(trips), ["location_id"], max_wait_seconds
    )
    num_served = sum_or_zero(when(col("wait_seconds").isNotNull(), col("arrivals")))
    return waits.groupBy(col("location_id").alias("DOLocationID")).agg(
        F.sum("arrivals").alias("num_dropoffs"),
        num_served.alias("num_served"),
        try_divide(F.sum(col("wait_seconds") * col("arrivals")), num_served).alias(
            "avg_wait_seconds"
        ),
    )


def pooling_potential(trips: DataFrame, max_gap_seconds: int = 5 * MINUTE) -> DataFrame:
    """Count trips and pairs per route that start at most ``max_gap_seconds`` apart, without materializing the pairs."""
    pickup_counts = count_trips(
        trips, *ROUTE_KEY, to_epoch_micros("pickup_datetime").alias("instant")
    )
    matches_per_trip = col("nearby") - 1
    return (
        sum_over_time_window(
            pickup_counts, ROUTE_KEY, "num_trips", max_gap_seconds, max_gap_seconds
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("num_trips").alias("num_trips"),
            sum_or_zero(when(matches_per_trip > 0, col("num_trips"))).alias(
                "num_shareable"
            ),
            integer_divide(F.sum(col("num_trips") * matches_per_trip), 2).alias(
                "num_pairs"
            ),
        )
    )


def fewest_runs(trips: DataFrame, max_idle_seconds: int = 15 * MINUTE) -> DataFrame:
    """Compute the exact minimum number of cab runs (chains of consecutive trips) per fleet and pickup date.

    A cab can start its next trip at its dropoff location within ``max_idle_seconds``. Each dropoff-pickup match saves
    one run. Matches at different locations are independent, so each location is solved separately.
    """
    group_keys = ["taxi_type", "trip_date"]
    valid_trips = trips.filter(col("dropoff_datetime") > col("pickup_datetime"))
    events = _to_cab_events(
        valid_trips.withColumn("trip_date", day_of("pickup_datetime")), *group_keys
    )
    return (
        count_handovers(events, [*group_keys, "location_id"], max_idle_seconds)
        .groupBy(*group_keys)
        .agg(
            F.sum("arrivals").alias("num_trips"),
            F.sum(col("arrivals") - col("handovers")).alias("min_runs"),
        )
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fleet's daily peak of concurrent trips in 2022."""
    return peak_load(prepared_trips(spark, data_dir))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average wait from dropoff to next pickup per location in 2022, excluding waits over an hour."""
    return waits_after_dropoff(prepared_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 2022 trips that started within five minutes of another trip on the same route."""
    return pooling_potential(prepared_trips(spark, data_dir))


def minimum_cab_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum number of cab runs needed per day in 2022, with at most 15 idle minutes between trips."""
    return fewest_runs(prepared_trips(spark, data_dir))


PEAK_LOAD_SQL = f"""
WITH trip_days AS (
    SELECT taxi_type, day::DATE AS trip_date, greatest(day, pickup_datetime) AS since, dropoff_datetime AS until
    FROM (
        SELECT *, unnest(range(date_trunc('day', pickup_datetime), dropoff_datetime, INTERVAL 1 DAY)) AS day
        FROM ({PREPARED_TRIPS_SQL}) WHERE dropoff_datetime > pickup_datetime
    )
)
SELECT m.taxi_type, m.trip_date, count(*) AS peak_trips, m.since AS peak_at
FROM (SELECT DISTINCT taxi_type, trip_date, since FROM trip_days) m
JOIN trip_days t ON t.taxi_type = m.taxi_type AND t.trip_date = m.trip_date AND t.since <= m.since AND m.since < t.until
GROUP BY m.taxi_type, m.trip_date, m.since
QUALIFY row_number() OVER (PARTITION BY m.taxi_type, m.trip_date ORDER BY peak_trips DESC, peak_at) = 1
"""

WAITS_AFTER_DROPOFF_SQL = f"""
WITH trips AS ({PREPARED_TRIPS_SQL})
SELECT DOLocationID, count(*) AS num_dropoffs, count(*) FILTER (wait <= 3600) AS num_served,
       avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM (
    SELECT d.DOLocationID, (epoch_us(p.pickup_datetime) - epoch_us(d.dropoff_datetime)) / 1e6 AS wait
    FROM trips d ASOF LEFT JOIN trips p ON p.PULocationID = d.DOLocationID AND d.dropoff_datetime < p.pickup_datetime
)
GROUP BY ALL
"""

POOLING_POTENTIAL_SQL = f"""
SELECT PULocationID, DOLocationID, count(*) AS num_trips, count(*) FILTER (partners > 0) AS num_shareable,
       (sum(partners) // 2)::BIGINT AS num_pairs
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime
        RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING
    ) - 1 AS partners
    FROM ({PREPARED_TRIPS_SQL})
)
GROUP BY ALL
"""
