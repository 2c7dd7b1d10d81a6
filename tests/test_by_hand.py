"""Test reports and data quality checks on synthetic boundary cases against hand-computed results."""

from datetime import date, datetime

import pytest

from fareloom.layout import GREEN, LOOKUP_SCHEMA, YELLOW
from fareloom.quality import drift, inputs, plausibility, rejections
from fareloom.reports import (
    demand,
    destinations,
    estimates,
    flows,
    revenue,
    travel_times,
)
from tests.builders import (
    NAN,
    NOON,
    ZONES,
    seconds_later,
    make_lookup_rows,
    collect_rows,
    make_trip,
    write_parquet,
)

SECONDS_PER_HOUR = 3_600
MARCH = "2022-03"
PIER = ("Outer", "North", "Pier")
FIELD = ("Airfields", "South", "Field")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given rows to a data directory and runs a job on it."""

    def run_job(job, yellow, green=(), zones=ZONES, yellow_2023=()):
        write_parquet(tmp_path / "yellow_trips.parquet", yellow, YELLOW.schema)
        write_parquet(tmp_path / "green_trips.parquet", green, GREEN.schema)
        write_parquet(
            tmp_path / "yellow_trips_2023.parquet", yellow_2023, YELLOW.schema
        )
        write_parquet(
            tmp_path / "zone_lookup.parquet", make_lookup_rows(zones), LOOKUP_SCHEMA
        )
        return job(spark, str(tmp_path))

    return run_job


def approx_rows(*rows: tuple) -> list[tuple]:
    return [
        tuple(
            pytest.approx(cell, abs=1e-4) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in rows
    ]


def test_row_counts_after_each_cleanup_stage(run):
    invalid_trips = [
        make_trip(extra=None),
        make_trip(datetime(2021, 12, 31)),
        make_trip(PULocationID=9),
        make_trip(DOLocationID=9),
    ]
    counts_df = run(
        rejections.cleanup_row_counts,
        [make_trip(), make_trip(), *invalid_trips],
        zones=[*ZONES, ZONES[0]],
    )
    expected = {
        "raw": 6,
        "amounts_ok": 5,
        "dates_ok": 4,
        "pickup_matched": 6,
        "prepared": 4,
    }
    assert (
        dict(
            collect_rows(counts_df.filter("taxi_type = 'yellow'"), "stage", "num_rows")
        )
        == expected
    )
    assert dict(
        collect_rows(counts_df.filter("taxi_type = 'green'"), "stage", "num_rows")
    ) == dict.fromkeys(expected, 0)


def test_amount_is_sole_cause_only_if_no_other_amount_is_invalid(run):
    yellow = [make_trip(extra=-1.0), make_trip(extra=None, mta_tax=-1.0)]
    violations_df = run(
        rejections.amount_violations_by_file, yellow, [make_trip(extra=NAN)]
    )
    assert violations_df.count() == 9 + 8
    assert collect_rows(
        violations_df.filter("num_null + num_negative + num_sole_cause > 0")
    ) == [
        ("yellow", MARCH, "extra", 2, 1, 1, 1),
        ("yellow", MARCH, "mta_tax", 2, 0, 1, 0),
    ]


def test_unmatched_pickup_and_dropoff_are_counted_separately(run):
    trips = [
        make_trip(PULocationID=9, DOLocationID=None),
        make_trip(seconds_later(5), PULocationID=9),
        make_trip(PULocationID=9, extra=-1.0),
    ]
    assert collect_rows(
        run(rejections.unmatched_location_ids, trips, [make_trip()])
    ) == [
        ("dropoff", None, 1, 10.0, NOON, NOON),
        ("pickup", 9, 2, 20.0, NOON, seconds_later(5)),
    ]


def test_cleanup_losses_compare_dropped_and_kept_rows_excluding_refunds(run):
    trips = [
        make_trip(),
        make_trip(extra=None, tip_amount=1, total_amount=30),
        make_trip(total_amount=-10),
        make_trip(tip_amount=2),
    ]
    assert collect_rows(
        run(rejections.cleanup_losses_by_destination, trips, [make_trip()])
    ) == approx_rows((2, 3, 2, 0.4, 1 / 3, 0.5, 10.0, 30.0))


def test_lookup_audit_reports_first_finding_per_id(run):
    zones = [
        *ZONES,
        ("01", "North", "Mill", "Core"),
        ("x", None, None, None),
        ("x", None, None, None),
    ]
    assert collect_rows(
        run(
            inputs.zone_lookup_audit,
            [make_trip(), make_trip(extra=-1.0)],
            [make_trip(DOLocationID=1)],
            zones,
        )
    ) == [
        ("01", 1, 2, 3, 1, "repeated"),
        ("1", 1, 2, 3, 1, "repeated"),
        ("2", 2, 1, 0, 2, "ok"),
        ("3", 3, 1, 0, 0, "unused"),
        ("x", None, 2, 0, 0, "malformed"),
    ]


def test_column_profile_skips_nan_and_treats_signed_zeros_as_equal(run):
    profile_df = run(
        inputs.raw_column_profile,
        [make_trip(extra=value) for value in (None, NAN, 0.0, -0.0, -2.0, 8.0)],
    )
    assert collect_rows(profile_df.filter("column_name = 'extra'")) == [
        ("green", "extra", 0, 0, 0, None, None, None),
        ("yellow", "extra", 6, 2, 3, -2.0, 8.0, 1.5),
    ]


def test_months_late_spans_year_boundary_and_can_be_negative(run):
    trips = [
        make_trip(),
        make_trip(),
        make_trip(None),
        make_trip(datetime(2021, 12, 31)),
        make_trip(datetime(2022, 4, 1)),
    ]
    assert collect_rows(
        run(inputs.late_trips_by_file, trips).drop("taxi_type", "file_month")
    ) == [
        (None, None, 1, 0.2),
        ("2021-12", 3, 1, 0.2),
        (MARCH, 0, 2, 0.4),
        ("2022-04", -1, 1, 0.2),
    ]


def test_feed_gap_must_exceed_six_hours(run):
    trips = [
        make_trip(seconds_later(seconds))
        for seconds in (0, 6 * SECONDS_PER_HOUR, 12 * SECONDS_PER_HOUR + 0.000001)
    ]
    trips.append(make_trip(seconds_later(9 * SECONDS_PER_HOUR), VendorID=2))
    assert collect_rows(
        run(
            inputs.vendor_feed_gaps,
            trips,
            [make_trip(seconds_later(9 * SECONDS_PER_HOUR))],
        )
    ) == approx_rows(
        (
            "yellow",
            1,
            seconds_later(6 * SECONDS_PER_HOUR),
            seconds_later(12 * SECONDS_PER_HOUR + 0.000001),
            6.0,
        )
    )


def test_drift_is_share_of_rows_that_changed_bins(run):
    april_trips = [
        make_trip(file_month="2022-04", total_amount=amount)
        for amount in (8.0, 11.99, 10.0, 12.0)
    ]
    assert collect_rows(
        run(drift.monthly_file_drift, [make_trip(), *april_trips]).filter(
            "measure = 'total_amount' OR drift > 0"
        )
    ) == [
        ("yellow", MARCH, None, "total_amount", 1, None),
        ("yellow", "2022-04", MARCH, "total_amount", 4, 0.25),
    ]


def test_total_amount_mismatch_uses_half_cent_absolute_tolerance(run):
    trips = [make_trip(total_amount=amount) for amount in (10.004, 10.006, 7.5)]
    assert collect_rows(
        run(
            plausibility.total_amount_mismatches,
            trips,
            [make_trip(ehail_fee=1.0, total_amount=11.0)],
        )
    ) == approx_rows(("green", 1, MARCH, 1, 0, 0.0), ("yellow", 1, MARCH, 3, 2, 2.506))


def test_trips_at_plausibility_thresholds_are_not_flagged(run):
    cases = [
        (0, None),
        (10_800, 100.0),
        (10_800.5, 0.0),
        (600, NAN),
        (10_800, 100.5),
        (360, 10.0),
        (359, 10.0),
    ]
    trips = [
        make_trip(seconds=seconds, trip_distance=miles, VendorID=n)
        for n, (seconds, miles) in enumerate(cases)
    ]
    reasons = dict(
        collect_rows(run(plausibility.implausible_trips, trips), "VendorID", "reason")
    )
    assert reasons == {
        0: "no_duration",
        2: "too_long",
        3: "no_distance",
        4: "too_far",
        6: "too_fast",
    }


def test_fare_outliers_require_at_least_eleven_trips_per_route(run):
    trips_at_threshold = [
        make_trip(total_amount=amount)
        for amount in (1, 2, 3, 4, 5, 6, 7, 8, 9, 27, 27.01)
    ]
    trips_below_threshold = [
        make_trip(DOLocationID=3, total_amount=amount) for amount in [1] * 9 + [500]
    ]
    outliers_df = run(
        plausibility.fare_outliers_by_route, trips_at_threshold + trips_below_threshold
    )
    assert collect_rows(
        outliers_df, "total_amount", "lower_quartile", "upper_quartile"
    ) == [(27.01, 3.0, 9.0)]


def test_duplicate_refunds_cancel_charge_once_within_same_fleet(run):
    refund = make_trip(total_amount=-10.0)
    yellow = [make_trip(), refund, refund, make_trip(total_amount=7.0)]
    net_revenue_df = run(
        revenue.net_revenue_after_refunds, yellow, [make_trip(), make_trip(), refund]
    )
    assert collect_rows(net_revenue_df) == [
        ("green", MARCH, 2, 1, 1, 20.0, 10.0),
        ("yellow", MARCH, 2, 2, 1, 17.0, 7.0),
    ]


def test_weekly_moving_average_includes_empty_days_and_excludes_prior_year(run):
    trend_df = run(
        revenue.daily_trip_trend,
        [make_trip(datetime(2022, 1, day)) for day in (1, 1, 7)],
    )
    assert trend_df.count() == 730
    selected_days_df = trend_df.filter(
        "taxi_type = 'yellow' AND dayofyear(trip_date) IN (1, 2, 7, 8)"
    )
    assert collect_rows(selected_days_df.drop("taxi_type")) == approx_rows(
        (date(2022, 1, 1), 2, 20.0, 2.0, 20.0),
        (date(2022, 1, 2), 0, 0.0, 1.0, 20.0),
        (date(2022, 1, 7), 1, 10.0, 3 / 7, 30.0),
        (date(2022, 1, 8), 0, 0.0, 1 / 7, 30.0),
    )


def test_charge_share_uses_sum_of_charges_not_total_amount(run):
    charges_df = run(
        revenue.monthly_revenue_by_charge,
        [make_trip(fare_amount=0)],
        [make_trip(ehail_fee=-2), make_trip(tip_amount=7)],
    )
    assert (
        collect_rows(
            charges_df.filter("taxi_type = 'yellow'"), "amount", "share_of_month"
        )
        == [(0.0, None)] * 9
    )
    assert collect_rows(
        charges_df.filter("amount <> 0").drop("taxi_type", "pickup_month")
    ) == approx_rows(
        ("ehail_fee", -2.0, 0, -0.08),
        ("fare_amount", 20.0, 2, 0.8),
        ("tip_amount", 7.0, 1, 0.28),
    )


def test_distance_band_includes_lower_bound(run):
    bands_df = run(
        revenue.fare_by_distance_band,
        [make_trip(trip_distance=miles) for miles in (0, NAN, 0.5, 1, 1.5, 2, 100)],
    )
    assert collect_rows(
        bands_df, "band_start", "num_trips", "fare_per_mile"
    ) == approx_rows(
        (None, 2, None), (0, 1, 20.0), (1, 2, 8.0), (2, 1, 5.0), (100, 1, 0.1)
    )


def test_trip_between_airfields_counts_in_both_directions(run):
    trips = [
        make_trip(),
        make_trip(DOLocationID=3),
        make_trip(PULocationID=3, DOLocationID=3, total_amount=30.0, airport_fee=1.25),
    ]
    assert collect_rows(run(revenue.airfield_traffic, trips)) == [
        ("Field", "from", MARCH, 1, 30.0, 1.25),
        ("Field", "to", MARCH, 2, 20.0, 1.25),
    ]


def test_week_runs_from_monday_to_sunday(run):
    monday = datetime(2022, 3, 7)
    trips = [
        make_trip(seconds_later(-0.5, monday)),
        *(make_trip(monday, total_amount=amount) for amount in (1, 2, 6)),
    ]
    assert collect_rows(run(demand.weekly_demand_profile, trips)) == [
        (1, 1, 0, 3, 3.0, 0.75),
        (1, 7, 23, 1, 10.0, 0.25),
    ]


def test_mean_fare_is_null_for_fleet_without_trips_in_zone(run):
    shares_df = run(
        demand.fleet_share_by_zone,
        [make_trip()] * 3,
        [make_trip(total_amount=4.0), make_trip(PULocationID=2)],
    )
    assert collect_rows(shares_df) == [
        ("Core", "North", "Mill", 3, 1, 0.25, 10.0, 4.0),
        (*PIER, 0, 1, 1.0, None, 10.0),
    ]


def test_cumulative_net_flow_resets_at_midnight(run):
    trips = [
        make_trip(),
        make_trip(seconds_later(11.9 * SECONDS_PER_HOUR)),
        make_trip(seconds_later(12 * SECONDS_PER_HOUR), PULocationID=2, DOLocationID=1),
    ]
    assert collect_rows(run(demand.zone_net_flow, trips)) == [
        (1, NOON, 1, 0, -1, -1),
        (1, seconds_later(11 * SECONDS_PER_HOUR), 1, 0, -1, -2),
        (1, seconds_later(12 * SECONDS_PER_HOUR), 0, 1, 1, 1),
        (2, NOON, 0, 1, 1, 1),
        (2, seconds_later(12 * SECONDS_PER_HOUR), 1, 1, 0, 0),
    ]


def test_spike_detection_starts_on_january_29(run):
    pickup_counts = {
        (1, 28): 3,
        (2, 1): 28,
        (2, 29): 3,
        (3, 1): 29,
        (3, 29): 3,
        (3, 30): 3,
        (1, 31): 2,
    }
    trips = [
        make_trip(datetime(2022, 1, day), PULocationID=location_id)
        for (location_id, day), n in pickup_counts.items()
        for _ in range(n)
    ]
    assert collect_rows(run(demand.zone_demand_spikes, trips)) == approx_rows(
        (2, date(2022, 1, 29), 3, 28, 1.0), (3, date(2022, 1, 30), 3, 3, 3 / 28)
    )


def test_subtotals_average_over_trips_and_distinguish_null_names_from_rollups(run):
    trips = [make_trip()] * 3 + [
        make_trip(DOLocationID=4, total_amount=30.0, tip_amount=2.0)
    ]
    assert collect_rows(
        run(
            destinations.destination_subtotals,
            trips,
            zones=[*ZONES, ("4", "North", None, "Outer")],
        )
    ) == [
        (0, None, None, None, 4, 15.0, 0.5, 0.25),
        (1, "Outer", None, None, 4, 15.0, 0.5, 0.25),
        (2, "Outer", "North", None, 4, 15.0, 0.5, 0.25),
        (3, "Outer", "North", None, 1, 30.0, 2.0, 1.0),
        (3, *PIER, 3, 10.0, 0.0, 0.0),
    ]


def test_pickup_time_determines_quarter_with_microsecond_precision(run):
    april = datetime(2022, 4, 1)
    trips_2022 = [
        make_trip(seconds_later(-0.000001, april)),
        make_trip(april),
        make_trip(datetime(2023, 1, 1), total_amount=4.0),
    ]
    trips_2023 = [
        make_trip(total_amount=20.0),
        make_trip(datetime(2023, 3, 31), DOLocationID=3),
        make_trip(datetime(2022, 12, 31)),
    ]
    assert collect_rows(
        run(
            destinations.year_over_year_by_destination,
            trips_2022,
            yellow_2023=trips_2023,
        )
    ) == [
        (*FIELD, 0, 1, None, 10.0, None),
        (*PIER, 2, 1, 15.0, 4.0, -0.5),
    ]


def test_wilson_intervals_for_five_of_ten_and_zero_of_one(run):
    trips = [make_trip(tip_amount=n % 2) for n in range(10)] + [
        make_trip(DOLocationID=3)
    ]
    assert collect_rows(run(destinations.tip_rate_intervals, trips)) == approx_rows(
        (*FIELD, 1, 0, 0.0, 0.0, 0.7935), (*PIER, 10, 5, 0.5, 0.2366, 0.7634)
    )


def test_top_destinations_break_ties_by_name_with_nulls_last(run):
    zones = [
        (str(location_id), "North", name, "Core")
        for location_id, name in enumerate(["Mill", None, "é", "b", "a", "Z"], 1)
    ]
    trips = [
        make_trip(DOLocationID=dropoff_id) for dropoff_id in (1, 2, 3, 4, 4, 4, 5, 6)
    ]
    result_df = run(flows.top_destinations_per_origin, trips, zones=zones)
    expected = [
        (1, "b", 3, 0.375),
        (2, "Mill", 1, 0.125),
        (3, "Z", 1, 0.125),
        (4, "a", 1, 0.125),
        (5, "é", 1, 0.125),
    ]
    assert collect_rows(result_df.drop("pickup_zone")) == expected


def test_route_imbalance_is_relative_to_lower_location_id(run):
    trips = [
        make_trip(PULocationID=pickup_id, DOLocationID=dropoff_id)
        for pickup_id, dropoff_id in [(1, 2)] * 3 + [(2, 1), (3, 1), (2, 2)]
    ]
    assert collect_rows(run(flows.route_direction_imbalance, trips)) == [
        (1, 2, 3, 1, 0.5),
        (1, 3, 0, 1, -1.0),
    ]


def test_speed_is_total_distance_over_total_duration(run):
    cases = [(60, 1), (3_540, 5), (59.5, 1), (600, 0)]
    weekday_trips = [
        make_trip(seconds=seconds, trip_distance=miles) for seconds, miles in cases
    ]
    assert collect_rows(
        run(
            travel_times.speed_by_borough_and_hour,
            [*weekday_trips, make_trip(datetime(2022, 3, 5, 7))],
        )
    ) == approx_rows(
        ("North", False, 12, 2, 6.0, 0.5), ("North", True, 7, 1, 12.0, 1.0)
    )


def test_heavy_routes_require_at_least_one_in_500_trips(run):
    april = datetime(2022, 4, 1)
    trips = (
        [make_trip()] * 499
        + [make_trip(DOLocationID=3)]
        + [make_trip(april)] * 1_000
        + [make_trip(april, DOLocationID=3)]
    )
    assert collect_rows(run(estimates.approx_heavy_routes, trips)) == [
        (MARCH, "Mill", "Field", 1, 500),
        (MARCH, "Mill", "Pier", 499, 500),
        ("2022-04", "Mill", "Pier", 1_000, 1_001),
    ]
