"""Predict tip probability from the fleet, pickup and dropoff locations, time of day and a zero-fare flag.

Fits a logistic regression on trip counts grouped by features and label. The counts are sufficient statistics, so trips
are scanned once regardless of the number of solver iterations. A fixed L2 penalty shrinks locations with few trips
towards their borough and service zone, and has less effect as the trip count grows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, hour, when

from fareloom.functions.numbers import sum_or_zero, integer_divide
from fareloom.functions.trips import is_tipped
from fareloom.layout import TRIP_KEY
from fareloom.models.features import FIRST_TEST_DAY, split_by_date
from fareloom.models.linear import LinearModel
from fareloom.operators.totals import count_trips
from fareloom.plans.preparation import prepared_trips
from fareloom.sources.folders import (
    mark_finished,
    require_uncommitted,
    require_committed,
)
from fareloom.sources.scratch import materialize

_CATEGORICAL_FEATURES = {
    "fleet": ["taxi_type"],
    "time_of_day": ["day_part"],
    "price": ["is_free"],
    "origin": ["PULocationID"],
    "destination": ["DOLocationID"],
    "origin_area": ["pickup_borough", "pickup_service_zone"],
    "destination_area": ["dropoff_borough", "dropoff_service_zone"],
}

_HOURS_PER_DAY_PART = 3

# Standard deviation of the Gaussian prior on each coefficient, in log-odds.
_PRIOR_STDDEV = 0.3
_MAX_ITERATIONS = 2**31 - 1


def with_tip_flag(trips: DataFrame) -> DataFrame:
    return trips.withColumn("has_tipped", when(is_tipped(), 1).otherwise(0))


def _with_features(trips: DataFrame) -> DataFrame:
    day_part = integer_divide(hour("pickup_datetime"), _HOURS_PER_DAY_PART)
    return trips.withColumns({"day_part": day_part, "is_free": col("fare_amount") == 0})


def _build_estimator(trip_counts: DataFrame) -> LogisticRegression:
    """Build the estimator, dividing the fixed L2 penalty by the trip count because MLlib uses the mean loss."""
    num_trips = trip_counts.agg(sum_or_zero("num_trips")).first()[0]
    return LogisticRegression(
        labelCol="has_tipped",
        weightCol="num_trips",
        family="binomial",
        regParam=1 / (max(num_trips, 1) * _PRIOR_STDDEV**2),
        standardization=False,
        tol=1e-5,
        maxIter=_MAX_ITERATIONS,
    )


@dataclass(frozen=True)
class TippingModel:
    """Predicts ``tip_probability``. A model trained on empty input always predicts 0.5."""

    log_odds: LinearModel

    @classmethod
    def learn(cls, trips: DataFrame) -> TippingModel:
        feature_columns = [
            column for columns in _CATEGORICAL_FEATURES.values() for column in columns
        ]
        trip_counts = materialize(
            count_trips(
                with_tip_flag(_with_features(trips)), *feature_columns, "has_tipped"
            ),
            "tipping-cells",
        )
        return cls(
            LinearModel.fit(
                trip_counts, _build_estimator(trip_counts), _CATEGORICAL_FEATURES
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TippingModel:
        return cls(LinearModel.from_note(require_committed(spark, folder)["log_odds"]))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model. An existing model is never overwritten, since a scoring job may be using it."""
        require_uncommitted(spark, folder)
        mark_finished(spark, folder, {"log_odds": self.log_odds.as_note()})

    def estimate(self, trips: DataFrame) -> DataFrame:
        probability = 1 / (1 + exp(-self.log_odds.value()))
        return _with_features(trips).select(
            *trips.columns, probability.alias("tip_probability")
        )


def predict_tipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tip probabilities for November and December 2022 using a model trained on the preceding months."""
    train_trips, test_trips = split_by_date(
        prepared_trips(spark, data_dir), FIRST_TEST_DAY
    )
    predictions = TippingModel.learn(train_trips).estimate(with_tip_flag(test_trips))
    return predictions.select(*TRIP_KEY, "fare_amount", "has_tipped", "tip_probability")
