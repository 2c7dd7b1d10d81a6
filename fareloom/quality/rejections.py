"""Reports on rows rejected during cleaning and their rejection reasons."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fareloom.functions.logic import all_of, any_of, first_matching_condition
from fareloom.functions.numbers import sum_columns, sum_or_zero
from fareloom.functions.trips import is_tipped
from fareloom.layout import VALIDATED_AMOUNT_COLUMNS, TRIP_TIME_COLUMNS, Fleet
from fareloom.operators.cleaning import (
    union_fleets,
    is_non_negative,
    split_present_and_missing_columns,
    union_raw_trips,
)
from fareloom.operators.zones import (
    with_match_counts,
    explode_trip_ends,
    filter_valid_lookup_rows,
)
from fareloom.period import Period
from fareloom.plans.preparation import (
    VALID_AMOUNTS_SQL,
    NORMALIZED_TRIPS_SQL,
    NUMBERED_LOOKUP_SQL,
    PREPARED_TRIPS_SQL,
    RAW_TRIPS_SQL,
    VALID_TIMES_SQL,
    combine_trips,
)
from fareloom.sources.folders import overwrite_and_read
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.tables import YEAR_2022, read_fleets, read_table


def _with_rejection_reason(
    raw: Mapping[Fleet, DataFrame], lookup: DataFrame, period: Period
) -> DataFrame:
    """Return all raw rows in the common schema, with the first matching rejection ``reason`` (null if valid)."""
    trips = union_raw_trips(raw)
    amount_cols, _ = split_present_and_missing_columns(trips, VALIDATED_AMOUNT_COLUMNS)
    reason = first_matching_condition(
        null_amount=any_of(map(isnull, amount_cols)),
        negative_amount=~all_of(map(is_non_negative, amount_cols)),
        null_time=any_of(map(isnull, TRIP_TIME_COLUMNS)),
        out_of_range=~period.holds(*TRIP_TIME_COLUMNS),
        unknown_pickup=col("pickup_matches") == 0,
        unknown_dropoff=col("dropoff_matches") == 0,
    )
    return with_match_counts(trips, lookup).select(
        *trips.columns, reason.alias("reason")
    )


def find_rejected_trips(
    raw: Mapping[Fleet, DataFrame], lookup: DataFrame, period: Period
) -> DataFrame:
    """Return the raw rows rejected during cleaning, in the common schema, with the first matching ``reason``."""
    return _with_rejection_reason(raw, lookup, period).filter(isnotnull("reason"))


def losses_by_destination(
    raw: Mapping[Fleet, DataFrame], lookup: DataFrame, period: Period
) -> DataFrame:
    """Compute the rejection rate per dropoff location, and compare tips and totals between kept and dropped rows.

    Reports are biased where many rows are dropped and their tips or totals differ from those of the kept rows.
    Negative totals are excluded from the averages so that refunds do not mask the difference.
    """
    groups = {"kept": isnull("reason"), "dropped": isnotnull("reason")}
    tipped = when(is_tipped(), 1).otherwise(0)
    total = when(is_non_negative("total_amount"), col("total_amount"))
    return (
        _with_rejection_reason(raw, lookup, period)
        .groupBy("DOLocationID")
        .agg(
            *(
                count_if(in_group).alias(f"num_{name}")
                for name, in_group in groups.items()
            ),
            (count("reason") / count("*")).alias("share_dropped"),
            *(
                avg(when(in_group, tipped)).alias(f"{name}_proportion_tipped")
                for name, in_group in groups.items()
            ),
            *(
                avg(when(in_group, total)).alias(f"{name}_avg_fare")
                for name, in_group in groups.items()
            ),
        )
    )


def rows_by_stage(
    raw: Mapping[Fleet, DataFrame], lookup: DataFrame, period: Period
) -> DataFrame:
    """Count the rows remaining per fleet after each cleaning stage, in a single scan.

    The last two stages count a trip once per matching lookup row, mirroring the fan-out of the cleaning joins.
    """
    trips = with_match_counts(union_raw_trips(raw), lookup)
    amounts_ok = all_of(
        map(
            is_non_negative,
            split_present_and_missing_columns(trips, VALIDATED_AMOUNT_COLUMNS)[0],
        )
    )
    dates_ok = amounts_ok & period.holds(*TRIP_TIME_COLUMNS)
    stage_counts = {
        "raw": lit(1),
        "amounts_ok": when(amounts_ok, 1),
        "dates_ok": when(dates_ok, 1),
        "pickup_matched": when(dates_ok, col("pickup_matches")),
        "prepared": when(dates_ok, col("pickup_matches") * col("dropoff_matches")),
    }
    # Add a placeholder row per fleet so that fleets with no trips still report zero counts.
    fleets = trips.sparkSession.range(1, numPartitions=1).select(
        explode(lit([fleet.name for fleet in raw])).alias("taxi_type")
    )
    return (
        trips.select(
            "taxi_type",
            *(row_count.alias(stage) for stage, row_count in stage_counts.items()),
        )
        .unionByName(fleets, allowMissingColumns=True)
        .groupBy("taxi_type")
        .agg(*(sum_or_zero(stage).alias(stage) for stage in stage_counts))
        .unpivot("taxi_type", list(stage_counts), "stage", "num_rows")
    )


def count_amount_violations(raw: Mapping[Fleet, DataFrame]) -> DataFrame:
    """Count rows where each amount is null, negative or the only invalid amount, per fleet and monthly file."""
    return union_fleets(_count_fleet_violations(df, fleet) for fleet, df in raw.items())


def _count_fleet_violations(df: DataFrame, fleet: Fleet) -> DataFrame:
    amount_cols, _ = split_present_and_missing_columns(df, VALIDATED_AMOUNT_COLUMNS)
    violations = {name: isnull(name) | (col(name) < 0) for name in amount_cols}
    sole_failure = (
        sum_columns(failed.cast("int") for failed in violations.values()) == 1
    )
    checks = {
        name: {
            "num_null": isnull(name),
            "num_negative": col(name) < 0,
            "num_sole_cause": failed & sole_failure,
        }
        for name, failed in violations.items()
    }
    counts = [
        count_if(check).alias(f"{name}_{kind}")
        for name in amount_cols
        for kind, check in checks[name].items()
    ]
    amount_structs = [
        struct(
            lit(name).alias("column_name"),
            "num_rows",
            *(col(f"{name}_{kind}").alias(kind) for kind in checks[name]),
        )
        for name in amount_cols
    ]
    file_counts = df.groupBy("file_month").agg(count("*").alias("num_rows"), *counts)
    return file_counts.select(
        lit(fleet.name).alias("taxi_type"), "file_month", inline(array(*amount_structs))
    )


def find_unmatched_ids(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find pickup and dropoff IDs (including null) missing from the lookup, with the trips and revenue affected."""
    location_stats = (
        trips.select("total_amount", "pickup_datetime", explode_trip_ends())
        .groupBy("trip_end", "location_id")
        .agg(
            count("*").alias("num_trips"),
            F.sum("total_amount").alias("revenue"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    # Use an outer join: Spark would push an anti join below the aggregate and evaluate it for every trip.
    known_ids = filter_valid_lookup_rows(lookup).select(
        col("location_id").alias("known_id")
    )
    joined = location_stats.join(
        known_ids, col("location_id") == col("known_id"), "left"
    )
    return joined.filter(isnull("known_id")).drop("known_id")


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows rejected from the 2022 data to a quarantine directory so that none are dropped silently."""
    rejected = find_rejected_trips(
        read_fleets(spark, data_dir),
        read_table(spark, data_dir, "zone_lookup"),
        YEAR_2022,
    )
    return overwrite_and_read(rejected, new_scratch_path(spark, "quarantine"))


def cleanup_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per fleet after each cleaning stage for 2022."""
    return rows_by_stage(
        read_fleets(spark, data_dir),
        read_table(spark, data_dir, "zone_lookup"),
        YEAR_2022,
    )


def cleanup_losses_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare kept and dropped 2022 rows per dropoff location to show where cleaning could bias the reports."""
    return losses_by_destination(
        read_fleets(spark, data_dir),
        read_table(spark, data_dir, "zone_lookup"),
        YEAR_2022,
    )


def amount_violations_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which amount columns cause rejections in each monthly file of 2022."""
    return count_amount_violations(read_fleets(spark, data_dir))


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched location IDs that cause otherwise valid 2022 trips to be rejected."""
    return find_unmatched_ids(
        combine_trips(spark, data_dir), read_table(spark, data_dir, "zone_lookup")
    )


REJECTED_TRIPS_SQL = f"""
WITH known AS (SELECT location_id FROM ({NUMBERED_LOOKUP_SQL}))
SELECT *, CASE
    WHEN fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge + total_amount
         + congestion_surcharge + airport_fee IS NULL THEN 'null_amount'
    WHEN NOT {VALID_AMOUNTS_SQL} THEN 'negative_amount'
    WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'null_time'
    WHEN NOT {VALID_TIMES_SQL} THEN 'out_of_range'
    WHEN NOT EXISTS (FROM known WHERE location_id = PULocationID) THEN 'unknown_pickup'
    WHEN NOT EXISTS (FROM known WHERE location_id = DOLocationID) THEN 'unknown_dropoff'
END AS reason
FROM ({RAW_TRIPS_SQL}) WHERE reason IS NOT NULL
"""

LOSSES_BY_DESTINATION_SQL = f"""
WITH dropped AS (SELECT * EXCLUDE (reason) FROM ({REJECTED_TRIPS_SQL})), judged AS (
    SELECT *, false AS kept FROM dropped
    UNION ALL SELECT *, true FROM (SELECT * FROM ({RAW_TRIPS_SQL}) EXCEPT ALL SELECT * FROM dropped)
)
SELECT DOLocationID, count(*) FILTER (kept) AS num_kept, count(*) FILTER (NOT kept) AS num_dropped,
       avg((NOT kept)::INT) AS share_dropped,
       avg(coalesce(tip_amount > 0, false)::INT) FILTER (kept) AS kept_proportion_tipped,
       avg(coalesce(tip_amount > 0, false)::INT) FILTER (NOT kept) AS dropped_proportion_tipped,
       avg(total_amount) FILTER (kept) AS kept_avg_fare,
       avg(total_amount) FILTER (NOT kept AND total_amount >= 0) AS dropped_avg_fare
FROM judged GROUP BY ALL
"""

ROWS_BY_STAGE_SQL = f"""
WITH staged AS (
    SELECT taxi_type, 'raw' AS stage FROM ({RAW_TRIPS_SQL})
    UNION ALL SELECT taxi_type, 'amounts_ok' FROM ({RAW_TRIPS_SQL}) WHERE {VALID_AMOUNTS_SQL}
    UNION ALL SELECT taxi_type, 'dates_ok' FROM ({NORMALIZED_TRIPS_SQL})
    UNION ALL SELECT taxi_type, 'pickup_matched'
              FROM ({NORMALIZED_TRIPS_SQL}) JOIN ({NUMBERED_LOOKUP_SQL}) ON location_id = PULocationID
    UNION ALL SELECT taxi_type, 'prepared' FROM ({PREPARED_TRIPS_SQL})
), expected AS (
    SELECT taxi_type, unnest(['raw', 'amounts_ok', 'dates_ok', 'pickup_matched', 'prepared']) AS stage
    FROM (VALUES ('yellow'), ('green')) fleets(taxi_type)
)
SELECT e.taxi_type, e.stage, count(s.stage) AS num_rows
FROM expected e LEFT JOIN staged s ON s.taxi_type = e.taxi_type AND s.stage = e.stage GROUP BY ALL
"""

_VIOLATIONS_SQL_TEMPLATE = """
SELECT '{fleet}' AS taxi_type, file_month, column_name, count(*) AS num_rows, count(*) - count(amount) AS num_null,
       count(*) FILTER (amount < 0) AS num_negative,
       count(*) FILTER (coalesce(amount, -1) < 0 AND failures = 1) AS num_sole_cause
FROM (SELECT *, len([1 FOR x IN [{amounts}] IF coalesce(x, -1) < 0]) AS failures FROM {fleet}_trips)
UNPIVOT INCLUDE NULLS (amount FOR column_name IN ({amounts}))
GROUP BY ALL
"""

_SHARED_AMOUNTS = "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"

AMOUNT_VIOLATIONS_SQL = f"""
{_VIOLATIONS_SQL_TEMPLATE.format(fleet="yellow", amounts=_SHARED_AMOUNTS + ", airport_fee")}
UNION ALL {_VIOLATIONS_SQL_TEMPLATE.format(fleet="green", amounts=_SHARED_AMOUNTS)}
"""

UNMATCHED_IDS_SQL = f"""
SELECT trip_end, location_id, count(*) AS num_trips, sum(total_amount) AS revenue,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (
    SELECT *, unnest(['pickup', 'dropoff']) AS trip_end, unnest([PULocationID, DOLocationID]) AS location_id
    FROM ({NORMALIZED_TRIPS_SQL})
) ANTI JOIN ({NUMBERED_LOOKUP_SQL}) USING (location_id)
GROUP BY ALL
"""
