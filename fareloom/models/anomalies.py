"""Rank trips for fraud review by how inconsistent their distance, duration and charges are.

Detection is unsupervised. A linear model estimates a trip's expected duration and cost from its length, location and
time, along with the covariance of the residuals. A trip's score is the Mahalanobis distance of its residuals: a high
fare is normal on a slow trip but anomalous on a fast one. The model is refitted without the outliers from the first
fit, so that they do not inflate the variance they are scored against.

An impossible duration or distance, or an empty bill, indicates a meter fault rather than fraud. Such a reading is
treated as missing: the trip is flagged and scored on its remaining readings.

Training aggregates a fixed-size matrix and scoring is a column expression. Only the ranking shuffles trips.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    from_json,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from fareloom.functions.logic import all_of, first_matching_condition
from fareloom.functions.numbers import sum_columns, weighted_sum
from fareloom.functions.times import HOUR, is_weekend
from fareloom.functions.trips import (
    duration_seconds,
    has_plausible_distance,
    has_plausible_duration,
)
from fareloom.layout import AIRFIELD_SERVICE_ZONE, TRIP_KEY
from fareloom.models.features import RouteDistances, clipped_log, log_miles
from fareloom.operators.moments import compute_gram_matrix
from fareloom.operators.positions import with_group_positions
from fareloom.plans.preparation import prepared_trips
from fareloom.sources.scratch import materialize

_NORMAL_SCORE = 4.0
_MAX_SPEED_MPH = 100
_BUCKETS_PER_LOG_UNIT = 2**14
# Lower bound on each signal's standard deviation, so that a one-cent difference never looks anomalous.
_MIN_STDDEV = 0.02


def _context_features() -> dict[str, Column]:
    """Return features that explain a trip's duration and price but do not indicate fraud themselves."""
    hour = F.hour("pickup_datetime")
    length = col("log_miles")
    flags = {
        "at_airfield": lit(AIRFIELD_SERVICE_ZONE).isin(
            col("pickup_service_zone"), col("dropoff_service_zone")
        ),
        "between_boroughs": col("pickup_borough") != col("dropoff_borough"),
        "at_night": ~hour.between(6, 19),
        "in_rush_hour": ~is_weekend("pickup_datetime")
        & (hour.between(8, 9) | hour.between(15, 18)),
    }
    numeric_features = {
        "constant": lit(1.0),
        "length": length,
        "length_squared": length * length,
    }
    return numeric_features | {
        name: when(flag, 1.0).otherwise(0.0) for name, flag in flags.items()
    }


def _meter_fault_conditions() -> dict[str, Column]:
    valid_duration = has_plausible_duration().eqNullSafe(True)
    valid_distance = has_plausible_distance().eqNullSafe(True)
    valid_bill = all_of(
        (col(name) > 0) & (col(name) < float("inf"))
        for name in ("fare_amount", "total_amount")
    )
    return {
        "bill": ~valid_bill.eqNullSafe(True),
        "duration": ~valid_duration,
        "distance": ~valid_distance,
        "speed": valid_duration
        & valid_distance
        & (col("trip_distance") * HOUR > _MAX_SPEED_MPH * duration_seconds()),
    }


def _anomaly_signals(faults: dict[str, Column]) -> dict[str, Column]:
    """Return the signals to score against the context features. Each is finite, or null if a reading is missing."""
    fare = col("fare_amount")
    tip = col("tip_amount")
    valid_bill = ~faults["bill"]
    valid_distance = ~faults["distance"] & ~faults["speed"]
    has_length = valid_distance | (faults["distance"] & isnotnull("route_log_miles"))
    return {
        "distance": when(
            valid_distance, log_miles() - coalesce("route_log_miles", "log_miles")
        ),
        "duration": when(has_length & ~faults["duration"], log(duration_seconds())),
        "fare": when(has_length & valid_bill, clipped_log(fare, 1.0, 1e6)),
        "tip": when(valid_bill, clipped_log(1 + try_divide(tip, 1 + fare), 1.0, 1e3)),
        "other_charges": when(
            valid_bill, clipped_log(1 + col("total_amount") - fare - tip, 1.0, 1e6)
        ),
    }


@dataclass(frozen=True)
class _BaselineModel:
    """A linear regression of the signals on the context features, with precision matrices for the residuals.

    There is one precision matrix for each subset of non-null signals, indexed by a bitmask with one bit per signal.
    """

    circumstances: list[str]
    signals: list[str]
    effects: np.ndarray
    precisions: np.ndarray

    @classmethod
    def learn(
        cls, df: DataFrame, features: list[str], signals: list[str]
    ) -> _BaselineModel:
        """Fit on rows with ``weight`` 1 rather than 0. A filter would push the whole score expression into the scan."""
        n_features = len(features)
        gram = compute_gram_matrix(
            df, [col(name) * col("weight") for name in features + signals]
        )
        # The first feature is the constant 1, so its sum of squares is the row count.
        moments = gram / max(gram[0, 0], 1)
        coefs = np.linalg.lstsq(
            moments[:n_features, :n_features],
            moments[:n_features, n_features:],
            rcond=1e-10,
        )[0]
        covariance = (
            moments[n_features:, n_features:]
            - moments[n_features:, :n_features] @ coefs
        )
        covariance += _MIN_STDDEV**2 * np.eye(len(signals))

        # A missing distance is imputed from the route, and that error propagates to every length-dependent signal.
        length_idx, squared_idx, dist_idx = *map(
            features.index, ("length", "length_squared")
        ), signals.index("distance")
        slopes = coefs[length_idx] + 2 * moments[0, length_idx] * coefs[squared_idx]
        imputed_covariance = covariance + covariance[dist_idx, dist_idx] * np.outer(
            slopes, slopes
        )
        precisions = [
            np.linalg.pinv(
                (covariance if observed[dist_idx] else imputed_covariance)
                * np.outer(observed, observed)
            )
            for observed in product((0, 1), repeat=len(signals))
        ]
        return cls(features, signals, coefs, np.array(precisions))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``oddest``, the signal with the most extreme z-score conditional on the others."""
        predictions = (
            weighted_sum(coefs, map(col, self.circumstances))
            for coefs in self.effects.T
        )
        residuals = {
            f"{signal}_deviation": coalesce(col(signal) - prediction, lit(0.0))
            for signal, prediction in zip(self.signals, predictions)
        }
        mask = sum_columns(
            isnotnull(signal).cast("int") * 2**bit
            for bit, signal in enumerate(self.signals[::-1])
        )
        lookup = from_json(
            lit(json.dumps(self.precisions.tolist())), "array<array<array<double>>>"
        )
        precision = col("precision")
        gradients = {
            f"{signal}_pull": sum_columns(
                precision[i][j] * col(name) for j, name in enumerate(residuals)
            )
            for i, signal in enumerate(self.signals)
        }
        squared_distance = sum_columns(
            col(residual) * col(grad) for residual, grad in zip(residuals, gradients)
        )
        z_scores = [
            when(
                isnotnull(signal),
                struct(
                    (F.abs(grad) / sqrt(precision[i][i])).alias("size"),
                    when(col(grad) > 0, f"high_{signal}")
                    .otherwise(f"low_{signal}")
                    .alias("name"),
                ),
            )
            for i, (signal, grad) in enumerate(zip(self.signals, gradients))
        ]
        score_cols = {
            "anomaly_score": sqrt(F.abs(squared_distance)),
            "oddest": greatest(*z_scores)["name"],
        }
        scored = (
            df.withColumns(residuals | {"precision": lookup[mask]})
            .withColumns(gradients)
            .withColumns(score_cols)
        )
        return scored.drop("precision", *residuals, *gradients)


def score_anomalies(
    trips: DataFrame, keep_cols: Sequence[str] | None = None
) -> DataFrame:
    """Add ``anomaly_score``, ``oddest`` (the most anomalous signal), ``meter_fault`` and ``anomaly_rank`` to each trip.

    Rank 1 is the most anomalous, and only equal scores share a rank. ``keep_cols`` lists the input columns to keep.
    """
    features = _context_features()
    faults = _meter_fault_conditions()
    signals = _anomaly_signals(faults)
    fault_col = {"meter_fault": first_matching_condition(**faults)}
    features_df = (
        RouteDistances.learn(trips)
        .attach(trips)
        .withColumns(features | signals | fault_col)
    )

    def fit_baseline(df: DataFrame, condition: Column) -> _BaselineModel:
        weighted = df.withColumn(
            "weight", (isnull("meter_fault") & condition).cast("int")
        )
        return _BaselineModel.learn(weighted, list(features), list(signals))

    model = fit_baseline(
        fit_baseline(features_df, lit(True)).score(features_df),
        col("anomaly_score") <= _NORMAL_SCORE,
    )
    output_cols = [
        *(keep_cols or trips.columns),
        "anomaly_score",
        "oddest",
        "meter_fault",
    ]
    scored = materialize(model.score(features_df).select(*output_cols), "scored-trips")
    ranks = materialize(_rank_scores(scored), "score-ranks").hint("merge")
    return scored.join(ranks, "anomaly_score", "left").select(
        *scored.columns, "anomaly_rank"
    )


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Rank scores in descending order, sorting only within narrow buckets to avoid a global sort."""
    counts = scored.groupBy("anomaly_score").agg(count("*").alias("copies"))
    bucket = floor(-log1p("anomaly_score") * _BUCKETS_PER_LOG_UNIT)
    positions = with_group_positions(
        counts.withColumn("order", -col("anomaly_score")), [], ["order"], bucket
    )
    return positions.select(
        "anomaly_score", (col("rows_before") + 1).alias("anomaly_rank")
    )


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all prepared 2022 trips by how anomalous their combination of route, time, distance and charges is."""
    keep_cols = [
        *TRIP_KEY,
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    ]
    return score_anomalies(prepared_trips(spark, data_dir), keep_cols)
