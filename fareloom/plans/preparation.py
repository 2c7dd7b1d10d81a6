"""Transformations from raw trips to prepared trips, used by the cleanup job and most reports.

Filters are pushed down to the scan and the small lookup is broadcast, so trips are never shuffled. Streaming
DataFrames are also supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fareloom.layout import GREEN, ROUTE_KEY, YELLOW, Fleet
from fareloom.operators.cleaning import (
    union_fleets,
    keep_non_negative,
    keep_within,
    to_common_layout,
)
from fareloom.operators.totals import aggregate_trip_totals
from fareloom.operators.zones import join_zones, build_zone_dimension
from fareloom.period import Period
from fareloom.sources.tables import (
    THROUGH_MARCH_2023,
    YEAR_2022,
    read_fleets,
    read_table,
    all_yellow_paths,
)
from fareloom.sources.trip_files import read_trip_files


def normalize_trips(
    raw_by_fleet: Mapping[Fleet, DataFrame],
    period: Period,
    keep_null_amounts: bool = False,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Union the fleets' trips in a common schema, dropping those with invalid amounts or times outside the period."""
    return union_fleets(
        df.transform(to_common_layout, fleet, keep_columns)
        .transform(keep_non_negative, keep_nulls=keep_null_amounts)
        .transform(keep_within, period)
        for fleet, df in raw_by_fleet.items()
    )


def prepare_trips(
    raw_by_fleet: Mapping[Fleet, DataFrame],
    lookup: DataFrame,
    period: Period,
    keep_null_amounts: bool = False,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Normalize trips and add pickup and dropoff zone names. Trips with an unmatched location are dropped."""
    return join_zones(
        normalize_trips(raw_by_fleet, period, keep_null_amounts, keep_columns),
        build_zone_dimension(lookup),
    )


def prepare_route_totals(
    raw_by_fleet: Mapping[Fleet, DataFrame],
    lookup: DataFrame,
    period: Period,
    keep_null_amounts: bool = False,
) -> DataFrame:
    """Return prepared trip totals per route with zone names, for reaggregation by any route or zone column.

    Trips are pre-aggregated by their two location ids, so the lookup is joined and names are hashed once per route.
    """
    route_totals = aggregate_trip_totals(
        normalize_trips(raw_by_fleet, period, keep_null_amounts), ROUTE_KEY
    )
    return join_zones(route_totals, build_zone_dimension(lookup))


def prepared_trips(
    spark: SparkSession, data_dir: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Build both fleets' prepared trips for 2022 from the raw tables."""
    lookup = read_table(spark, data_dir, "zone_lookup")
    return prepare_trips(
        read_fleets(spark, data_dir), lookup, YEAR_2022, keep_columns=keep_columns
    )


def load_route_totals(
    spark: SparkSession, data_dir: str, keep_null_amounts: bool = False
) -> DataFrame:
    """Compute per-route totals of both fleets' prepared trips for 2022 from the raw tables."""
    lookup = read_table(spark, data_dir, "zone_lookup")
    return prepare_route_totals(
        read_fleets(spark, data_dir), lookup, YEAR_2022, keep_null_amounts
    )


def load_prepared_yellow_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow fleet's prepared trips from January 2022 through March 2023."""
    yellow_trips = read_trip_files(spark, all_yellow_paths(data_dir), YELLOW)
    return prepare_trips(
        {YELLOW: yellow_trips},
        read_table(spark, data_dir, "zone_lookup"),
        THROUGH_MARCH_2023,
    )


def normalize_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow fleet's cleaned trips for 2022 in the common schema."""
    return normalize_trips(
        {YELLOW: read_table(spark, data_dir, "yellow_trips")}, YEAR_2022
    )


def normalize_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green fleet's cleaned trips for 2022 in the common schema."""
    return normalize_trips(
        {GREEN: read_table(spark, data_dir, "green_trips")}, YEAR_2022
    )


def combine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both fleets' cleaned trips for 2022, including those whose locations are missing from the lookup."""
    return normalize_trips(read_fleets(spark, data_dir), YEAR_2022)


def clean_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw green trips with no negative or null amounts. Green trips have no airport fee to check."""
    return keep_non_negative(read_table(spark, data_dir, "green_trips"))


def clean_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw yellow trips that start and end in the second quarter of 2022."""
    second_quarter = Period.parse("2022-04-01", "2022-06-30")
    return keep_within(
        read_table(spark, data_dir, "yellow_trips"), second_quarter, YELLOW.time_columns
    )


def attach_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pickup and dropoff zone names to the raw, unvalidated yellow trips."""
    zones = build_zone_dimension(read_table(spark, data_dir, "zone_lookup"))
    return join_zones(read_table(spark, data_dir, "yellow_trips"), zones)


NUMBERED_LOOKUP_SQL = """
SELECT LocationID,
       CASE WHEN regexp_full_match(LocationID, ' *[+-]?[0-9]+ *') THEN try_cast(trim(LocationID) AS BIGINT) END
           AS location_id,
       nullif(Borough, '') AS Borough, nullif(Zone, '') AS Zone, nullif(service_zone, '') AS service_zone
FROM zone_lookup
"""


def _raw_yellow_sql(table: str = "yellow_trips", more_columns: str = "") -> str:
    return f"""
    SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           passenger_count::DOUBLE AS passenger_count, trip_distance, PULocationID, DOLocationID, fare_amount, extra,
           mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           airport_fee AS airport_fee, file_month, 'yellow' AS taxi_type, 0.0::DOUBLE AS ehail_fee, {more_columns}
    FROM {table}
    """


def _raw_green_sql(more_columns: str = "") -> str:
    return f"""
    SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
           passenger_count, trip_distance, PULocationID, DOLocationID, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, 0.0::DOUBLE AS airport_fee,
           file_month, 'green' AS taxi_type, coalesce(ehail_fee, 0) AS ehail_fee, {more_columns}
    FROM green_trips
    """


RAW_TRIPS_SQL = f"{_raw_yellow_sql()} UNION ALL {_raw_green_sql()}"

VALID_AMOUNTS_SQL = """(
    fare_amount >= 0 AND extra >= 0 AND mta_tax >= 0 AND tip_amount >= 0 AND tolls_amount >= 0
    AND improvement_surcharge >= 0 AND total_amount >= 0 AND congestion_surcharge >= 0 AND airport_fee >= 0
)"""

_VALID_TIMES_SQL_TEMPLATE = """(
    pickup_datetime BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '{last_day} 23:59:59'
    AND dropoff_datetime BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '{last_day} 23:59:59'
)"""

VALID_TIMES_SQL = _VALID_TIMES_SQL_TEMPLATE.format(last_day="2022-12-31")


def _join_zones_sql(trips_sql: str) -> str:
    return f"""
    SELECT t.*, p.Borough AS pickup_borough, p.Zone AS pickup_zone, p.service_zone AS pickup_service_zone,
           d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
    FROM ({trips_sql}) t
    JOIN ({NUMBERED_LOOKUP_SQL}) p ON p.location_id = t.PULocationID
    JOIN ({NUMBERED_LOOKUP_SQL}) d ON d.location_id = t.DOLocationID
    """


NORMALIZED_YELLOW_SQL = f"SELECT * FROM ({_raw_yellow_sql()}) WHERE {VALID_AMOUNTS_SQL} AND {VALID_TIMES_SQL}"

NORMALIZED_GREEN_SQL = f"SELECT * FROM ({_raw_green_sql()}) WHERE {VALID_AMOUNTS_SQL} AND {VALID_TIMES_SQL}"

NORMALIZED_TRIPS_SQL = f"{NORMALIZED_YELLOW_SQL} UNION ALL {NORMALIZED_GREEN_SQL}"

PREPARED_TRIPS_SQL = _join_zones_sql(NORMALIZED_TRIPS_SQL)

TIMED_TRIPS_SQL = f"""
SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS duration FROM ({PREPARED_TRIPS_SQL})
"""

PREPARED_WITH_PAYMENT_SQL = _join_zones_sql(f"""
SELECT * FROM ({_raw_yellow_sql(more_columns="payment_type")} UNION ALL {_raw_green_sql("payment_type")})
WHERE {VALID_AMOUNTS_SQL} AND {VALID_TIMES_SQL}
""")

LENIENTLY_PREPARED_TRIPS_SQL = _join_zones_sql(
    f"SELECT * FROM ({RAW_TRIPS_SQL}) WHERE {VALID_AMOUNTS_SQL} IS NOT FALSE AND {VALID_TIMES_SQL}"
)

PREPARED_ACROSS_YEARS_SQL = _join_zones_sql(f"""
SELECT * FROM ({RAW_TRIPS_SQL} UNION ALL {_raw_yellow_sql("yellow_trips_2023")})
WHERE {VALID_AMOUNTS_SQL} AND {_VALID_TIMES_SQL_TEMPLATE.format(last_day="2023-03-31")}
""")

_LATEST_REISSUES_SQL = "(FROM yellow_reissues QUALIFY revision = max(revision) OVER (PARTITION BY file_month))"

PREPARED_REISSUES_SQL = _join_zones_sql(
    f"SELECT * FROM ({_raw_yellow_sql(_LATEST_REISSUES_SQL, 'revision')}) WHERE {VALID_AMOUNTS_SQL} AND {VALID_TIMES_SQL}"
)

NON_NEGATIVE_GREEN_SQL = """
SELECT * FROM green_trips
WHERE fare_amount >= 0 AND extra >= 0 AND mta_tax >= 0 AND tip_amount >= 0 AND tolls_amount >= 0
  AND improvement_surcharge >= 0 AND total_amount >= 0 AND congestion_surcharge >= 0
"""

SECOND_QUARTER_YELLOW_SQL = """
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2022-04-01' AND TIMESTAMP '2022-06-30 23:59:59'
  AND tpep_dropoff_datetime BETWEEN TIMESTAMP '2022-04-01' AND TIMESTAMP '2022-06-30 23:59:59'
"""

RAW_YELLOW_WITH_ZONES_SQL = _join_zones_sql("SELECT * FROM yellow_trips")
