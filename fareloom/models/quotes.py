"""Predict a trip's total fare or duration from the features known at pickup: fleet, time, route and distance.

Both models regress ``log1p`` of the target, which makes effects multiplicative, limits the influence of outliers and
supports zero-fare trips. Training trips are first averaged into cells by categorical features and distance bin. The
number of cells does not grow with the number of trips, so neither does the solver's work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expm1, floor, greatest, lit, log1p

from fareloom.functions.trips import (
    MIN_TRIP_SECONDS,
    duration_seconds,
    has_plausible_duration,
)
from fareloom.layout import TRIP_KEY
from fareloom.models.features import (
    FIRST_TEST_DAY,
    RouteDistances,
    day_slot,
    split_by_date,
)
from fareloom.models.linear import LinearModel
from fareloom.plans.preparation import prepared_trips
from fareloom.sources.folders import (
    mark_finished,
    require_uncommitted,
    require_committed,
    write_output,
)
from fareloom.sources.scratch import materialize

_CATEGORICAL_FEATURES = {
    "fleet": ["taxi_type"],
    "time_of_day": ["day_slot"],
    "boroughs": ["pickup_borough", "dropoff_borough"],
    "service_zones": ["pickup_service_zone", "dropoff_service_zone"],
}
_NUMERIC_FEATURES = ("log_miles", "log_miles_squared")
_BINS_PER_LOG_MILE = 4
_RIDGE_PENALTY = 1e-4


def _with_features(trips: DataFrame, route_distances: RouteDistances) -> DataFrame:
    features = {
        "day_slot": day_slot("pickup_datetime"),
        "log_miles_squared": col("log_miles") * col("log_miles"),
    }
    return route_distances.attach(trips).withColumns(features)


@dataclass(frozen=True)
class QuoteModel:
    """Predicts a target per trip, with ``least`` as the lower bound. Without training data, it predicts ``least``."""

    lengths: RouteDistances
    log_quantity: LinearModel
    least: float

    @classmethod
    def learn(cls, trips: DataFrame, target: Column, least: float = 0.0) -> QuoteModel:
        """Train on the trips whose ``target`` is finite and non-negative."""
        route_distances = RouteDistances.learn(trips)
        cells = (
            _with_features(
                trips.filter((target >= 0) & (target < float("inf"))), route_distances
            )
            .groupBy(
                *(
                    column
                    for columns in _CATEGORICAL_FEATURES.values()
                    for column in columns
                ),
                floor(col("log_miles") * _BINS_PER_LOG_MILE).alias("length_band"),
            )
            .agg(
                count("*").alias("trips"),
                avg(log1p(target)).alias("label"),
                *(avg(name).alias(name) for name in _NUMERIC_FEATURES),
            )
        )
        estimator = LinearRegression(
            weightCol="trips",
            solver="normal",
            regParam=_RIDGE_PENALTY,
            standardization=False,
        )
        # A separate distance slope per service zone pair lets the model fit flat-rate airport fares.
        interactions = [("service_zones", "log_miles")]
        model = LinearModel.fit(
            materialize(cells, "quote-cells"),
            estimator,
            _CATEGORICAL_FEATURES,
            _NUMERIC_FEATURES,
            interactions,
        )
        return cls(route_distances, model, least)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QuoteModel:
        metadata = require_committed(spark, folder)
        route_distances = RouteDistances.of(spark.read.parquet(folder))
        return cls(
            route_distances,
            LinearModel.from_note(metadata["log_quantity"]),
            metadata["least"],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model. An existing model is never overwritten, since a running job may be using it."""
        require_uncommitted(spark, folder)
        write_output(self.lengths.by_route, folder)
        mark_finished(
            spark,
            folder,
            {"log_quantity": self.log_quantity.as_note(), "least": self.least},
        )

    def quote(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. It is finite for any distance or route."""
        prediction = greatest(expm1(self.log_quantity.value()), lit(self.least))
        return _with_features(trips, self.lengths).select(
            *trips.columns, prediction.alias(output_col)
        )


def learn_fares(trips: DataFrame) -> QuoteModel:
    """Train a model that predicts ``total_amount``."""
    return QuoteModel.learn(trips, col("total_amount"))


def learn_durations(trips: DataFrame) -> QuoteModel:
    """Train a model that predicts duration in seconds, using only trips with a plausible duration."""
    return QuoteModel.learn(
        trips.filter(has_plausible_duration()),
        duration_seconds(),
        least=MIN_TRIP_SECONDS,
    )


def predict_total_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict total fares for November and December 2022 with a model trained on the preceding months."""
    train_df, test_df = split_by_date(prepared_trips(spark, data_dir), FIRST_TEST_DAY)
    predictions = learn_fares(train_df).quote(test_df, "predicted_amount")
    return predictions.select(
        *TRIP_KEY, "trip_distance", "total_amount", "predicted_amount"
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations for November and December 2022 with a model trained on the preceding months.

    Trips with an implausible duration are excluded.
    """
    valid_trips = prepared_trips(spark, data_dir).filter(has_plausible_duration())
    train_df, test_df = split_by_date(
        valid_trips.withColumn("duration_seconds", duration_seconds()), FIRST_TEST_DAY
    )
    predictions = learn_durations(train_df).quote(test_df, "predicted_seconds")
    return predictions.select(
        *TRIP_KEY, "trip_distance", "duration_seconds", "predicted_seconds"
    )
