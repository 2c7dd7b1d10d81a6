import logging
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from fareloom import GREEN, YELLOW, Period
from fareloom.layout import PREPARED_SCHEMA, TRIP_SCHEMA
from fareloom.operators.cleaning import (
    union_fleets,
    keep_non_negative,
    keep_within,
    to_common_layout,
)
from fareloom.operators.zones import (
    join_zones,
    with_match_counts,
    validate_unique_ids,
    build_zone_dimension,
)
from fareloom.plans.preparation import prepare_trips
from tests.builders import (
    NAN,
    ZONES,
    collect_column,
    make_df,
    make_lookup_df,
    make_raw_fleets,
    collect_rows,
    make_trip,
    write_parquet,
)

MARCH = Period.parse("2022-03-01", "2022-03-31")
FARES = [1.0, 0.0, -0.0, NAN, -0.01, None]


def trips_with_fares(spark):
    return make_df(
        spark, [make_trip(VendorID=i, fare_amount=fare) for i, fare in enumerate(FARES)]
    )


def test_drops_negative_and_null_amounts(spark):
    assert collect_column(keep_non_negative(trips_with_fares(spark)), "VendorID") == [
        0,
        1,
        2,
        3,
    ]


def test_keep_nulls_retains_null_amounts(spark):
    assert collect_column(
        keep_non_negative(trips_with_fares(spark), keep_nulls=True), "VendorID"
    ) == [0, 1, 2, 3, 5]


def test_parquet_filter_pushdown_keeps_negative_zero(spark, tmp_path):
    path = write_parquet(
        tmp_path / "trips.parquet",
        [make_trip(extra=-0.0), make_trip(extra=-1.0)],
        TRIP_SCHEMA,
    )
    assert keep_non_negative(spark.read.parquet(path)).count() == 1


def test_logs_missing_amount_columns_and_matches_names_case_insensitively(
    spark, caplog
):
    fees_df = make_df(spark, [make_trip(airport_fee=-1.0), make_trip()]).select(
        col("airport_fee").alias("Airport_fee")
    )
    with caplog.at_level(logging.INFO, logger="fareloom"):
        assert collect_rows(keep_non_negative(fees_df)) == [(0.0,)]
    assert "checked: airport_fee; absent: fare_amount, extra" in caplog.text


def test_pickup_and_dropoff_must_be_within_period(spark):
    period_start = datetime(2022, 3, 1)
    period_end = datetime(2022, 3, 31, 23, 59, 59)
    valid_trips = [
        make_trip(period_start, 0),
        make_trip(period_end, 0),
        make_trip(period_end, -60),
    ]
    invalid_trips = [
        make_trip(period_end, 0.5),
        make_trip(period_start, -0.000001),
        make_trip(None),
        make_trip(period_start, None),
    ]
    trips_df = make_df(
        spark,
        [row | {"VendorID": i} for i, row in enumerate(valid_trips + invalid_trips)],
    )
    assert collect_column(keep_within(trips_df, MARCH), "VendorID") == [0, 1, 2]


def test_rejects_date_type_for_timestamp_column(spark):
    trips_df = make_df(spark, [make_trip()]).withColumn(
        "pickup_datetime", lit(date(2022, 3, 1))
    )
    with pytest.raises(TypeError, match="pickup_datetime"):
        keep_within(trips_df, MARCH)


@pytest.mark.parametrize(
    "day", ["2022-13-99", "2022-02-30", "20220301", "2022-3-1", "2022-03-01 10:00", ""]
)
def test_rejects_malformed_dates(day):
    with pytest.raises(ValueError, match="not a day"):
        Period.parse(day, "2022-12-31")


def test_rejects_period_with_end_before_start():
    with pytest.raises(ValueError, match="after the last day"):
        Period.parse("2022-03-02", "2022-03-01")


def test_missing_fleet_fee_defaults_to_zero(spark):
    green = [make_trip(ehail_fee=fee) for fee in (None, -1.0, 2.0)]
    raw_by_fleet = make_raw_fleets(spark, [make_trip(airport_fee=1.5)], green)
    raw_by_fleet[YELLOW] = raw_by_fleet[YELLOW].withColumn("ehail_fee", lit(9.0))
    prepared_df = prepare_trips(raw_by_fleet, make_lookup_df(spark), MARCH)
    assert prepared_df.columns == PREPARED_SCHEMA.names
    assert collect_rows(prepared_df, "taxi_type", "ehail_fee", "airport_fee") == [
        ("green", -1.0, 0.0),
        ("green", 0.0, 0.0),
        ("green", 2.0, 0.0),
        ("yellow", 0.0, 1.5),
    ]


def test_to_common_layout_is_idempotent(spark):
    normalized_df = to_common_layout(make_df(spark, [make_trip()], GREEN.schema), GREEN)
    assert collect_rows(to_common_layout(normalized_df, GREEN)) == collect_rows(
        normalized_df
    )


def test_union_fleets_matches_columns_by_name_and_keeps_duplicates(spark):
    left_df = make_df(spark, [make_trip()]).select("VendorID", "total_amount")
    right_df = left_df.select(col("total_amount").alias("TOTAL_amount"), "VendorID")
    assert collect_rows(union_fleets([left_df, right_df])) == [(1, 10.0), (1, 10.0)]


def test_union_fleets_rejects_mismatched_columns(spark):
    trips_df = make_df(spark, [make_trip()])
    with pytest.raises(ValueError, match="extra, surprise"):
        union_fleets([trips_df.drop("extra"), trips_df.withColumn("surprise", lit(1))])


def test_lookup_ids_match_as_integers_only(spark):
    ids = ["01", " 2 ", "-3", "4.0", "x5", "", None, "6 6", "9" * 30]
    lookup_df = make_lookup_df(
        spark, [(raw_id, "North", "Mill", "Core") for raw_id in ids]
    )
    trips_df = make_df(
        spark,
        [
            make_trip(PULocationID=location_id)
            for location_id in (1, 2, -3, 4, 5, 6, 0, None)
        ],
        TRIP_SCHEMA,
    )
    assert collect_column(
        join_zones(trips_df, build_zone_dimension(lookup_df)), "PULocationID"
    ) == [-3, 1, 2]


def test_empty_labels_become_null_and_others_are_unchanged(spark):
    lookup_df = make_lookup_df(
        spark, [("1", "", "Mill ", "N/A"), ("2", "North", None, "Outer")]
    )
    joined_df = join_zones(
        make_df(spark, [make_trip()], TRIP_SCHEMA), build_zone_dimension(lookup_df)
    )
    assert collect_rows(joined_df, *PREPARED_SCHEMA.names[-6:]) == [
        (None, "Mill ", "N/A", "North", None, "Outer")
    ]


def test_duplicate_lookup_ids_cause_join_fanout_and_fail_validation(spark):
    lookup_df = make_lookup_df(spark, [*ZONES, ("001", "North", "Mill", "Core")])
    trips_df = make_df(
        spark, [make_trip(DOLocationID=1), make_trip(DOLocationID=99)], TRIP_SCHEMA
    )
    assert join_zones(trips_df, build_zone_dimension(lookup_df)).count() == 4
    assert collect_rows(
        with_match_counts(trips_df, lookup_df), "pickup_matches", "dropoff_matches"
    ) == [(2, 0), (2, 2)]
    with pytest.raises(ValueError, match="such as 1"):
        validate_unique_ids(lookup_df)
