"""Test approximate aggregates and samples against exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from fareloom.layout import DESTINATION_COLUMNS
from fareloom.plans.preparation import PREPARED_TRIPS_SQL
from fareloom.reports.estimates import (
    approx_distinct_routes,
    approx_fare_percentiles,
    fare_percentiles,
    stratified_trip_sample,
)
from tests.builders import NAN, make_df, make_trip
from tests.comparing import run_sql


@pytest.fixture(scope="module", params=["large_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trips(data_dir) -> list[dict]:
    return run_sql(PREPARED_TRIPS_SQL, data_dir).to_pylist()


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def count_row_occurrences(rows: list[dict]) -> Counter:
    """Count the occurrences of each row, treating NaN values as equal."""
    return Counter(
        tuple(value if value == value else "NaN" for value in row.values())
        for row in rows
    )


def test_fare_percentile_rank_error_is_within_half_a_percent(spark, data_dir, trips):
    groups = group_rows(trips, *DESTINATION_COLUMNS)
    report = approx_fare_percentiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in report) == Counter(groups.keys())
    for row in report:
        amounts = np.sort([trip["total_amount"] for trip in groups[row[:3]]])
        assert row.num_trips == len(amounts)
        for q, estimate in (
            (0.5, row.p50_fare),
            (0.9, row.p90_fare),
            (0.99, row.p99_fare),
        ):
            assert (
                np.searchsorted(amounts, estimate, "left")
                <= (q + 0.005) * len(amounts) + 1
            )
            assert (
                np.searchsorted(amounts, estimate, "right")
                >= (q - 0.005) * len(amounts) - 1
            )


def test_fare_percentiles_treat_nan_as_largest_value(spark):
    amounts = [NAN if i % 20 == 0 else float(i) for i in range(1_000)]
    (row,) = fare_percentiles(
        make_df(
            spark, [make_trip(total_amount=amount) for amount in amounts]
        ).repartition(7)
    ).collect()
    assert (row.p50_fare, row.p90_fare) == pytest.approx((526, 947), abs=5)
    assert math.isnan(row.p99_fare)


def test_distinct_route_counts_are_within_five_percent(spark, data_dir, trips):
    routes = defaultdict(list)
    for trip in trips:
        day = trip["pickup_datetime"].date().isoformat()
        for period in (day, day[:7], day[:4]):
            routes[trip["taxi_type"], period].append(
                (trip["PULocationID"], trip["DOLocationID"])
            )
    report = approx_distinct_routes(spark, data_dir).collect()
    assert Counter(row[:2] for row in report) == Counter(routes.keys())
    for row in report:
        exact_count = len(set(routes[row[:2]]))
        assert row.num_trips == len(routes[row[:2]])
        assert abs(row.num_routes - exact_count) <= max(0.05 * exact_count, 2)


def test_stratified_sample_has_exact_sizes_and_matches_stratum_distributions(
    spark, data_dir, trips
):
    samples = group_rows(
        stratified_trip_sample(spark, data_dir).toArrow().to_pylist(),
        "taxi_type",
        "pickup_borough",
    )
    strata = group_rows(trips, "taxi_type", "pickup_borough")
    assert samples.keys() == strata.keys()
    for key, stratum in strata.items():
        sampled_rows = samples[key]
        assert len(sampled_rows) == math.ceil(len(stratum) / 100)
        assert {row.pop("sample_weight") for row in sampled_rows} == {
            len(stratum) / len(sampled_rows)
        }
        assert count_row_occurrences(sampled_rows) <= count_row_occurrences(stratum)
        for column in ("total_amount", "pickup_datetime"):
            population, sample = (
                np.array(sorted(row[column] for row in rows))
                for rows in (stratum, sampled_rows)
            )
            for side in ("left", "right"):
                cdf_diffs = np.searchsorted(population, sample, side) / len(
                    population
                ) - np.searchsorted(sample, sample, side) / len(sample)
                assert np.abs(cdf_diffs).max() <= 3 / math.sqrt(len(sample))
