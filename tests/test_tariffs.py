"""Test tariff fits against a search of planes through three trips, one of which minimizes the absolute error."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.types import DoubleType

from fareloom.layout import PREPARED_SCHEMA, build_schema
from fareloom.models.tariffs import fit_meter_tariffs, fit_tariffs
from fareloom.plans.preparation import PREPARED_WITH_PAYMENT_SQL
from tests.builders import NAN, make_df, collect_rows, make_trip
from tests.comparing import run_sql

METERED_SQL = f"""
SELECT taxi_type, VendorID, strftime(pickup_datetime, '%Y-%m'), list([1, trip_distance, minutes, fare_amount])
FROM (
    SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS minutes
    FROM ({PREPARED_WITH_PAYMENT_SQL.replace("payment_type", "RatecodeID")})
)
WHERE RatecodeID = 1 AND isfinite(fare_amount) AND trip_distance > 0 AND trip_distance <= 100
  AND minutes BETWEEN 1 AND 180
GROUP BY ALL HAVING count(*) > 10
"""


def assert_near_optimal_fit(
    trips: np.ndarray, coefficients: tuple, mean_error: float
) -> None:
    """Assert a near-optimal mean absolute error, searching only planes through the 30 best-fitting trips."""
    abs_errors = np.abs(trips[:, :3] @ coefficients - trips[:, 3])
    triples = trips[np.array(list(combinations(abs_errors.argsort()[:30], 3)))]
    planes = (np.linalg.pinv(triples[:, :, :3]) @ triples[:, :, 3:])[:, :, 0]
    assert mean_error == pytest.approx(abs_errors.mean(), abs=1e-9)
    assert (
        mean_error
        <= 1.01 * np.abs(planes @ trips[:, :3].T - trips[:, 3]).mean(axis=1).min()
        + 0.001
    )


def test_tariff_error_on_sample_data_is_within_one_percent_of_optimum(
    spark, small_data
):
    groups = {
        tuple(row.values())[:3]: tuple(row.values())[3]
        for row in run_sql(METERED_SQL, small_data).to_pylist()
    }
    tariffs = fit_meter_tariffs(spark, small_data).collect()
    assert {row[:3]: row.num_trips for row in tariffs} == {
        key: len(trips) for key, trips in groups.items()
    }
    for row in tariffs:
        assert_near_optimal_fit(np.array(groups[row[:3]]), row[4:7], row.mean_error)


def test_tariff_fit_handles_outliers_and_identical_trips(spark):
    rng = random.Random(1)

    def make_metered_trip(fare_multiplier: int) -> dict:
        miles = rng.uniform(0.5, 20)
        minutes = rng.uniform(1, 60)
        fare = fare_multiplier * (3 + 2 * miles + minutes / 2)
        return make_trip(
            seconds=60 * minutes, trip_distance=miles, fare_amount=fare, RatecodeID=1
        )

    trips = [
        make_metered_trip(fare_multiplier) for fare_multiplier in [1] * 54 + [10] * 6
    ]
    trips += [make_trip(VendorID=None, RatecodeID=1)] * 11 + [
        make_trip(VendorID=2, RatecodeID=1)
    ] * 10
    trips += [
        make_trip(RatecodeID=2),
        make_trip(),
        make_trip(RatecodeID=1, fare_amount=NAN),
        make_trip(RatecodeID=1, seconds=59.5),
    ]
    identical_fit, outlier_fit = collect_rows(
        fit_tariffs(
            make_df(
                spark, trips, build_schema(*PREPARED_SCHEMA, RatecodeID=DoubleType())
            )
        )
    )
    assert (*identical_fit[:4], identical_fit[-1]) == (
        "yellow",
        None,
        "2022-03",
        11,
        pytest.approx(0, abs=1e-6),
    )
    assert outlier_fit[3:7] == pytest.approx((60, 3, 2, 0.5), abs=0.1)
