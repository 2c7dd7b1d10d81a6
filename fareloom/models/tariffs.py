"""Estimate each vendor's effective meter tariff per month: a base fare plus per-mile and per-minute rates.

The fit minimizes mean absolute error, since a few extreme fares would skew ordinary least squares. It uses iteratively
reweighted least squares (IRLS). Each iteration scans the trips and aggregates a few cross products for every group that
has not converged, so trips are never shuffled and a high-volume vendor costs no more than its scan.
"""

import json

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    from_json,
    greatest,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from fareloom.functions.numbers import sum_columns
from fareloom.functions.times import MINUTE, day_of, month_label
from fareloom.functions.trips import (
    duration_seconds,
    has_plausible_distance,
    has_plausible_duration,
)
from fareloom.layout import build_schema
from fareloom.plans.preparation import prepared_trips
from fareloom.sources.literals import create_literal_df
from fareloom.sources.scratch import materialize

METERED_RATE_CODE = 1

_GROUP_KEY_TYPES = {
    "taxi_type": StringType(),
    "VendorID": LongType(),
    "pickup_month": StringType(),
}
_PRICE_COLUMNS = ("base_fare", "per_mile", "per_minute")
_TARIFF_SCHEMA = build_schema(
    **_GROUP_KEY_TYPES,
    num_trips=LongType(),
    **dict.fromkeys([*_PRICE_COLUMNS, "mean_error"], DoubleType())
)

# A fit has converged once an iteration reduces its error by less than this fraction.
_MIN_IMPROVEMENT = 1e-4
# Residuals below this fraction of the mean error get equal weight, so a few exact matches cannot dominate the fit.
_NEGLIGIBLE_SHARE = 0.005
_NEGLIGIBLE_ERROR = 1e-4
# Any step size below 2 still reduces the error, and a large one halves the number of iterations.
_STEP_SIZE = 1.8


def _aggregate_weighted_sums(
    trips: DataFrame, candidates: dict[str, list[float]] | None
) -> list[Row]:
    """Collect each ``group``'s mean absolute error and the weighted normal equations for its next IRLS step.

    Each candidate is a list of prices followed by the residual floor. Without candidates, all trips have equal weight.
    """
    features, residual, weight = (
        [lit(1.0), col("miles"), col("minutes")],
        col("fare"),
        lit(1.0),
    )
    if candidates is not None:
        candidate = col("trial")
        by_group = from_json(lit(json.dumps(candidates)), "map<string,array<double>>")
        trips = trips.filter(col("group").isin(*candidates)).withColumn(
            "trial", by_group[col("group")]
        )
        residual -= sum_columns(
            candidate[i] * feature for i, feature in enumerate(features)
        )
        weight /= greatest(F.abs(residual), candidate[len(features)])
    products = array(
        *(
            array(*(F.sum(weight * a * b) for b in [*features, residual]))
            for a in features
        )
    )
    aggregates = (
        count("*").alias("num_trips"),
        avg(F.abs(residual)).alias("error"),
        products.alias("products"),
    )
    return trips.groupBy("group").agg(*aggregates).collect()


def _solve_least_squares(sums: Row) -> np.ndarray:
    products = np.array(sums.products)
    return np.linalg.lstsq(products[:, :-1], products[:, -1], rcond=1e-12)[0]


def fit_tariffs(trips: DataFrame, trip_threshold: int = 10) -> DataFrame:
    """Fit a tariff and report its ``mean_error`` for each fleet, vendor and pickup month.

    Only groups with more than ``trip_threshold`` metered trips are fitted. ``trips`` must include ``RatecodeID``.
    Trips with an implausible distance or duration are excluded.
    """
    is_metered = (col("RatecodeID") == METERED_RATE_CODE) & (
        F.abs("fare_amount") < float("inf")
    )
    group = to_json(
        struct(
            "taxi_type",
            "VendorID",
            month_label(day_of("pickup_datetime")).alias("pickup_month"),
        )
    )
    metered_df = trips.filter(
        is_metered & has_plausible_distance() & has_plausible_duration()
    )
    metered_df = metered_df.select(
        group, "trip_distance", duration_seconds() / MINUTE, "fare_amount"
    )
    metered_df = materialize(
        metered_df.toDF("group", "miles", "minutes", "fare"), "metered-rides"
    )

    groups = {
        sums.group: sums
        for sums in _aggregate_weighted_sums(metered_df, None)
        if sums.num_trips > trip_threshold
    }
    candidates = {
        key: [
            *_solve_least_squares(sums),
            _NEGLIGIBLE_SHARE * sums.error + _NEGLIGIBLE_ERROR,
        ]
        for key, sums in groups.items()
    }
    best_fits = dict.fromkeys(groups, (np.inf,))
    while candidates:
        for sums in _aggregate_weighted_sums(metered_df, candidates):
            prices = candidates.pop(sums.group)[: len(_PRICE_COLUMNS)]
            best_error = best_fits[sums.group][-1]
            if sums.error < best_error:
                best_fits[sums.group] = (*prices, sums.error)
            if _NEGLIGIBLE_ERROR < sums.error < best_error * (1 - _MIN_IMPROVEMENT):
                candidates[sums.group] = [
                    *(prices + _STEP_SIZE * _solve_least_squares(sums)),
                    _NEGLIGIBLE_SHARE * sums.error,
                ]
    tariffs = [
        (*map(json.loads(key).get, _GROUP_KEY_TYPES), sums.num_trips, *best_fits[key])
        for key, sums in groups.items()
    ]
    return create_literal_df(trips.sparkSession, tariffs, _TARIFF_SCHEMA)


def fit_meter_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's meter tariff for every month of 2022."""
    return fit_tariffs(prepared_trips(spark, data_dir, keep_columns=["RatecodeID"]))
