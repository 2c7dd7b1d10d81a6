"""Test model accuracy on held-out months and model behaviour on edge cases."""

import random
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from fareloom import YELLOW, Period
from fareloom.layout import VALIDATED_AMOUNT_COLUMNS
from fareloom.models.anomalies import score_anomalies, score_trip_anomalies
from fareloom.models.demand_forecast import forecast_pickups, forecast_zone_demand
from fareloom.models.quotes import (
    QuoteModel,
    learn_fares,
    predict_total_fare,
    predict_trip_duration,
)
from fareloom.models.tipping import TippingModel, predict_tipping
from fareloom.models.zone_clusters import cluster_locations, cluster_zone_profiles
from fareloom.plans.preparation import TIMED_TRIPS_SQL
from fareloom.sources.tables import fleet_path
from tests.awkward_tables import write_tables_without_trips
from tests.builders import (
    NAN,
    NOON,
    seconds_later,
    collect_column,
    make_df,
    collect_rows,
    make_trip,
    write_parquet,
)
from tests.comparing import assert_same_rows, run_sql


def query_trips(data_dir: str, where: str = "true"):
    return run_sql(
        f"SELECT * FROM ({TIMED_TRIPS_SQL}) WHERE {where}", data_dir
    ).to_pandas()


def relative_mae(actual, predicted, train_targets) -> float:
    return (actual - predicted).abs().mean() / (
        actual - train_targets.median()
    ).abs().mean()


def test_fare_predictions_halve_median_baseline_error(spark, medium_data):
    trips = query_trips(medium_data)
    predictions = predict_total_fare(spark, medium_data).toArrow().to_pandas()
    train_mask = trips.pickup_datetime < "2022-11-01"
    assert sorted(predictions.total_amount) == sorted(trips.total_amount[~train_mask])
    assert (
        relative_mae(
            predictions.total_amount,
            predictions.predicted_amount,
            trips.total_amount[train_mask],
        )
        <= 0.5
    )


def test_duration_predictions_beat_median_baseline(spark, medium_data):
    trips = query_trips(medium_data, "duration BETWEEN 60 AND 10800")
    predictions = predict_trip_duration(spark, medium_data).toArrow().to_pandas()
    train_mask = trips.pickup_datetime < "2022-11-01"
    assert sorted(predictions.duration_seconds) == sorted(trips.duration[~train_mask])
    assert (
        relative_mae(
            predictions.duration_seconds,
            predictions.predicted_seconds,
            trips.duration[train_mask],
        )
        <= 0.6
    )


def test_quotes_fall_back_to_route_for_invalid_distances(spark):
    short_trip = make_trip(trip_distance=2.0, total_amount=10.0)
    long_trip = make_trip(DOLocationID=3, trip_distance=8.0, total_amount=40.0)
    invalid_amount_trips = [
        make_trip(total_amount=amount) for amount in (-1.0, NAN, float("inf"))
    ]
    model = QuoteModel.learn(
        make_df(spark, [short_trip, long_trip] * 20 + invalid_amount_trips),
        col("total_amount"),
    )

    invalid_distance_trips = [
        long_trip | {"trip_distance": miles} for miles in (None, NAN, -3.0, 0.0, 1e9)
    ]
    assert collect_column(
        model.quote(make_df(spark, invalid_distance_trips), "quote"), "quote"
    ) == pytest.approx([40.0] * 5, rel=0.01)
    unseen_trips = [
        make_trip(
            PULocationID=77, trip_distance=None, taxi_type="blue", pickup_borough="West"
        )
    ]
    assert (
        10
        < collect_column(model.quote(make_df(spark, unseen_trips), "quote"), "quote")[0]
        < 40
    )


def test_training_includes_zero_fare_trips(spark):
    trips_df = make_df(
        spark, [make_trip(total_amount=0.0), make_trip(total_amount=15.0)]
    )
    assert collect_column(
        learn_fares(trips_df).quote(trips_df, "quote"), "quote"
    ) == pytest.approx([3.0, 3.0])


@pytest.mark.parametrize(
    ("predict", "estimate", "unknown"),
    [
        (predict_total_fare, "predicted_amount", VALIDATED_AMOUNT_COLUMNS),
        (
            predict_trip_duration,
            "predicted_seconds",
            (*VALIDATED_AMOUNT_COLUMNS, "seconds"),
        ),
        (
            predict_tipping,
            "tip_probability",
            ("tip_amount", "total_amount", "payment_type"),
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, tmp_path, predict, estimate, unknown
):
    trip_specs = [
        {
            "DOLocationID": n % 3 + 1,
            "trip_distance": n,
            "seconds": 200 * n,
            "total_amount": 4 * n,
            "tip_amount": n % 3,
        }
        for n in range(1, 13)
    ]
    predictions = []
    for overrides in ({}, dict.fromkeys(unknown, 999)):
        data_dir = write_tables_without_trips(tmp_path / str(len(overrides)))
        holdout_trips = [
            make_trip(datetime(2022, 11, 1), **spec | overrides) for spec in trip_specs
        ]
        write_parquet(
            Path(fleet_path(data_dir, YELLOW)),
            [make_trip(**spec) for spec in trip_specs] + holdout_trips,
            YELLOW.schema,
        )
        predictions.append(
            [
                value
                for _, value in collect_rows(
                    predict(spark, data_dir), "DOLocationID", estimate
                )
            ]
        )
    assert len(set(predictions[0])) > 1
    assert predictions[1] == pytest.approx(predictions[0], rel=1e-9)


def test_save_and_load_preserve_predictions(spark, tmp_path):
    long_trip = make_trip(
        DOLocationID=3,
        dropoff_borough="Pré",
        trip_distance=8.0,
        total_amount=40.0,
        tip_amount=5.0,
    )
    trips_df = make_df(
        spark,
        [
            make_trip(),
            make_trip(tip_amount=1.0),
            long_trip,
            long_trip | {"trip_distance": None},
        ],
    )
    fare_model = QuoteModel.learn(trips_df, col("total_amount"))
    tipping_model = TippingModel.learn(trips_df)
    fare_model.save(spark, f"{tmp_path}/fares")
    tipping_model.save(spark, f"{tmp_path}/tipping")

    assert_same_rows(
        QuoteModel.load(spark, f"{tmp_path}/fares").quote(trips_df, "quote"),
        fare_model.quote(trips_df, "quote"),
    )
    assert_same_rows(
        TippingModel.load(spark, f"{tmp_path}/tipping").estimate(trips_df),
        tipping_model.estimate(trips_df),
    )
    with pytest.raises(FileExistsError):
        fare_model.save(spark, f"{tmp_path}/fares")


def test_tip_probabilities_meet_auc_and_calibration_thresholds(spark, medium_data):
    scored = predict_tipping(spark, medium_data).toArrow().to_pandas()
    holdout_trips = query_trips(medium_data, "pickup_datetime >= '2022-11-01'")
    num_tipped = (holdout_trips.tip_amount > 0).sum()
    num_untipped = (holdout_trips.tip_amount == 0).sum()
    assert (len(scored), scored.has_tipped.sum()) == (len(holdout_trips), num_tipped)
    rank_sum = scored.tip_probability.rank()[scored.has_tipped == 1].sum()
    assert (rank_sum - num_tipped * (num_tipped + 1) / 2) / (
        num_tipped * num_untipped
    ) >= 0.6
    assert abs(scored.tip_probability.mean() - scored.has_tipped.mean()) <= 0.08
    assert scored.tip_probability.between(0, 1).all()


@pytest.mark.parametrize(
    ("tips", "chance"), [([], 0.5), ([0.0, 0.0], 0.0), ([1.0, 2.0], 1.0)]
)
def test_tipping_model_handles_single_class_or_empty_training_data(spark, tips, chance):
    model = TippingModel.learn(
        make_df(spark, [make_trip(tip_amount=tip) for tip in tips])
    )
    assert collect_column(
        model.estimate(make_df(spark, [make_trip(PULocationID=77)])), "tip_probability"
    ) == [chance]


def test_tipping_model_maximises_penalised_likelihood(spark):
    trips = [
        make_trip(DOLocationID=location_id, tip_amount=float(n < 10 * location_id))
        for location_id in (1, 2, 5)
        for n in range(80)
    ]
    trips_df = make_df(spark, trips)
    probabilities = collect_rows(
        TippingModel.learn(trips_df)
        .estimate(trips_df)
        .select("DOLocationID", "tip_probability")
        .distinct()
    )
    location_ids, probabilities = np.array(probabilities).T
    log_odds = np.log(probabilities / (1 - probabilities))
    assert 10 * location_ids - 80 * probabilities == pytest.approx(
        (log_odds - log_odds.mean()) / 0.3**2, abs=0.1
    )


@pytest.mark.parametrize(
    ("data", "allowed"), [("small_data", 1.05), ("large_data", 0.75)]
)
def test_forecast_error_relative_to_hourly_mean_baseline(spark, request, data, allowed):
    assert_forecast_error(spark, request.getfixturevalue(data), allowed)


def assert_forecast_error(spark, data_dir: str, max_error_ratio: float) -> None:
    trips = query_trips(data_dir)
    forecast = forecast_zone_demand(spark, data_dir).toArrow().to_pandas()
    train_mask = trips.pickup_datetime < "2022-12-18"
    hourly_mean = trips.PULocationID[train_mask].value_counts() / 8_424
    holdout_trips = trips[~train_mask & trips.PULocationID.isin(hourly_mean.index)]
    actual = (
        forecast[forecast.actual_trips > 0]
        .set_index(["PULocationID", "hour_start"])
        .actual_trips
    )

    assert forecast.groupby(
        "PULocationID"
    ).hour_start.nunique().to_dict() == dict.fromkeys(hourly_mean.index, 336)
    assert (
        actual.to_dict()
        == holdout_trips.groupby(
            ["PULocationID", holdout_trips.pickup_datetime.dt.floor("h")]
        )
        .size()
        .to_dict()
    )
    assert (
        np.isfinite(forecast.predicted_trips).all()
        and (forecast.predicted_trips >= 0).all()
    )
    baseline_error = (
        (forecast.actual_trips - forecast.PULocationID.map(hourly_mean)) ** 2
    ).sum()
    assert (
        (forecast.actual_trips - forecast.predicted_trips) ** 2
    ).sum() <= max_error_ratio * baseline_error


def test_forecast_reproduces_steady_history_regardless_of_holdout_data(spark):
    train_trips = [make_trip(datetime(2022, 3, day, 8)) for day in range(1, 15)] * 2
    holdout_trips = [make_trip(datetime(2022, 3, 15, 20))] * 50 + [
        make_trip(datetime(2022, 3, 15, 8), PULocationID=77)
    ]
    period = Period.parse("2022-03-01", "2022-03-15")
    forecast = collect_rows(
        forecast_pickups(
            make_df(spark, train_trips + holdout_trips), period, date(2022, 3, 15)
        )
    )
    assert [row[3] for row in forecast] == pytest.approx(
        [2.0 if hour == 8 else 0.0 for hour in range(24)]
    )
    assert [row[2] for row in forecast] == [
        50 if hour == 20 else 0 for hour in range(24)
    ]


def test_every_location_is_assigned_to_nearest_centroid(spark, medium_data):
    trips = query_trips(medium_data)
    hour_buckets = trips.pickup_datetime.dt.hour + 24 * (
        trips.pickup_datetime.dt.weekday >= 5
    )
    counts = trips.groupby(["PULocationID", hour_buckets]).size().unstack(fill_value=0)

    ids, num_trips, labels, distances = map(
        np.array, zip(*collect_rows(cluster_zone_profiles(spark, medium_data)))
    )

    assert (ids.tolist(), num_trips.tolist()) == (
        counts.index.tolist(),
        counts.sum(axis=1).tolist(),
    )
    assert len(set(labels)) == 5 and all(
        label == ids[labels == label].min() for label in labels
    )
    profiles = counts.to_numpy() / num_trips[:, None]
    clusters = np.unique(labels)
    centroids = np.array(
        [
            np.average(profiles, axis=0, weights=num_trips * (labels == label))
            for label in clusters
        ]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[labels[:, None] == clusters], abs=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 0.001).all()


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    trips = [
        make_trip(PULocationID=1),
        make_trip(PULocationID=2),
        make_trip(PULocationID=2),
        make_trip(seconds_later(3_600), PULocationID=3),
    ]
    assert collect_rows(cluster_locations(make_df(spark, trips))) == [
        (1, 1, 1, 0.0),
        (2, 2, 1, 0.0),
        (3, 1, 3, 0.0),
    ]


def test_clustering_raises_when_not_converged(spark, small_data, monkeypatch):
    monkeypatch.setattr("fareloom.models.zone_clusters._MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_zone_profiles(spark, small_data)


def test_injected_fraud_ranks_above_meter_faults_and_is_explained(spark):
    rng = random.Random(4)

    def make_random_trip(
        destination: int, detour: float = 1.0, markup: float = 1.0, **overrides
    ) -> dict:
        miles = destination * detour * rng.uniform(0.9, 1.1)
        fare = (3 + 2.5 * miles) * markup * rng.uniform(0.95, 1.05)
        tip = fare * rng.choice([0, 0.15, 0.2])
        amounts = {
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": fare + tip + 1,
        }
        seconds = 200 * miles * rng.uniform(0.8, 1.2)
        pickup = seconds_later(rng.randrange(10**6))
        return (
            make_trip(
                pickup,
                seconds,
                DOLocationID=destination,
                trip_distance=miles,
                **amounts,
            )
            | overrides
        )

    # Synthetic fraudulent trips, distinguished from legitimate trips by VendorID.
    fraud_trips = [
        make_random_trip(4, markup=5, VendorID=7),
        make_random_trip(2, detour=4, VendorID=8),
    ]
    zero_amounts = dict.fromkeys(("fare_amount", "tip_amount", "total_amount"), 0.0)
    faulty_trips = [
        make_random_trip(5, trip_distance=miles) for miles in (None, 0.0, 9_000.0, 90.0)
    ] + [make_random_trip(9, **zero_amounts)]
    faulty_trips += [
        make_random_trip(
            9, pickup_datetime=NOON, dropoff_datetime=seconds_later(seconds)
        )
        for seconds in (0, 3, 200_000)
    ]
    scored_df = score_anomalies(
        make_df(
            spark,
            [make_random_trip(rng.randint(1, 9)) for _ in range(600)]
            + fraud_trips
            + faulty_trips,
        )
    )
    top_two_df = scored_df.where(col("anomaly_rank") <= 2)
    assert collect_rows(top_two_df, "VendorID", "oddest") == [
        (7, "high_fare"),
        (8, "high_distance"),
    ]
    assert collect_column(scored_df, "meter_fault")[602:] == [
        "bill",
        *["distance"] * 3,
        *["duration"] * 3,
        "speed",
    ]
    assert collect_column(scored_df, "anomaly_rank") == list(range(1, 611))


def test_edge_case_trips_get_finite_scores_and_consistent_ranks(spark, awkward_data):
    scored = score_trip_anomalies(spark, awkward_data).toArrow().to_pandas()
    assert len(scored) == len(query_trips(awkward_data))
    assert np.isfinite(scored.anomaly_score).all()
    assert (
        scored.anomaly_rank == scored.anomaly_score.rank(method="min", ascending=False)
    ).all()
