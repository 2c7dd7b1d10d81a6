"""Test skew-handling operators against brute-force reference implementations on data with hot keys."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, when

from fareloom.functions.times import from_epoch_micros, to_epoch_micros
from fareloom.functions.trips import duration_seconds
from fareloom.operators import matching, sampling
from fareloom.operators.quantiles import interpolated_quantiles, nearest_rank_quantiles
from fareloom.plans.preparation import PREPARED_TRIPS_SQL
from fareloom.reports.fleet_use import (
    fewest_runs,
    minimum_cab_runs,
    peak_load,
    pooling_potential,
    waits_after_dropoff,
)
from tests.builders import (
    NAN,
    NOON,
    seconds_later,
    collect_column,
    make_df,
    collect_rows,
    make_trip,
)
from tests.comparing import assert_same_rows, run_sql


def random_overlapping_trips(seed: int, num_trips: int = 400) -> list[dict]:
    rng = random.Random(seed)
    start_time = datetime(2022, 3, 1, 19)
    return [
        make_trip(
            seconds_later(
                150 * rng.randrange(200) + rng.choice([0, 0, 0.000001, 7]), start_time
            ),
            rng.choice([-10, 0, 0.5, 150, 300, 450, 900, 4_000]),
            PULocationID=rng.choice([1, 1, 1, 2, 3]),
            DOLocationID=rng.choice([1, 1, 1, 2, 4]),
        )
        for _ in range(num_trips)
    ]


def test_time_functions_ignore_dst_in_session_time_zone(spark, set_setting):
    set_setting("spark.sql.session.timeZone", "America/New_York")
    time_in_dst_gap = datetime(2022, 3, 13, 2, 30, 0, 250_000)
    trips_df = make_df(spark, [make_trip(time_in_dst_gap, 2_400.5)])
    round_tripped = from_epoch_micros(to_epoch_micros("pickup_datetime"))
    assert collect_rows(
        trips_df.select(duration_seconds().alias("a"), round_tripped.alias("b"))
    ) == [(2_400.5, time_in_dst_gap)]


def test_quantiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "spread out": [
            rng.uniform(-1, 1) * 10 ** rng.randint(-3, 9) for _ in range(500)
        ],
        "one bucket": [100 + rng.random() for _ in range(300)] + [100.5] * 300,
        "two": [1.0, 4.0],
        None: [7.0],
    }
    rows = [
        make_trip(dropoff_zone=name, total_amount=value)
        for name, values in groups.items()
        for value in [*values, None]
    ]
    args = make_df(spark, rows), ["dropoff_zone"], col("total_amount")
    quantiles = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }

    for name, size, *actual in interpolated_quantiles(*args, **quantiles).collect():
        assert size == len(groups[name])
        assert actual == pytest.approx(
            np.quantile(groups[name], [float(q) for q in quantiles.values()]), rel=1e-12
        )
    assert {
        name: actual
        for name, _, *actual in nearest_rank_quantiles(*args, **quantiles).collect()
    } == {
        name: [
            sorted(values)[math.ceil(q * len(values)) - 1] for q in quantiles.values()
        ]
        for name, values in groups.items()
    }


def test_quantiles_sort_infinities_at_extremes_and_nan_last(spark):
    trips_df = make_df(
        spark,
        [make_trip(total_amount=value) for value in (NAN, math.inf, 0.0, -math.inf)],
    )
    quartiles = {f"q{i}": Fraction(i, 4) for i in range(1, 5)}
    (actual,) = nearest_rank_quantiles(
        trips_df, ["VendorID"], col("total_amount"), **quartiles
    ).collect()
    assert (actual.q1, actual.q2, actual.q3) == (
        -math.inf,
        0.0,
        math.inf,
    ) and math.isnan(actual.q4)


def test_pooling_matches_pairwise_comparison(spark):
    trips = random_overlapping_trips(2)
    pickups_by_route = defaultdict(list)
    for row in trips:
        pickups_by_route[row["PULocationID"], row["DOLocationID"]].append(
            row["pickup_datetime"]
        )
    expected = []
    for route, times in sorted(pickups_by_route.items()):
        match_counts = [
            sum(abs(time - other) <= timedelta(seconds=300) for other in times) - 1
            for time in times
        ]
        expected.append(
            (
                *route,
                len(times),
                sum(count > 0 for count in match_counts),
                sum(match_counts) // 2,
            )
        )
    assert collect_rows(pooling_potential(make_df(spark, trips))) == expected


def test_next_pickup_is_strictly_later_and_within_one_hour(spark):
    def make_dropoff_and_pickups(location_id: int, *waits: float) -> list[dict]:
        pickups = [
            make_trip(
                seconds_later(600 + wait), PULocationID=location_id, DOLocationID=9
            )
            for wait in waits
        ]
        return [make_trip(PULocationID=8, DOLocationID=location_id), *pickups]

    trips = (
        make_dropoff_and_pickups(1, 0, 0.5, 9)
        + make_dropoff_and_pickups(2, 3_600)
        + make_dropoff_and_pickups(3, 3_600.000001)
    )
    assert collect_rows(waits_after_dropoff(make_df(spark, trips))) == [
        (1, 1, 1, 0.5),
        (2, 1, 1, 3_600.0),
        (3, 1, 0, None),
        (9, 5, 0, None),
    ]


def test_peak_load_includes_days_without_events_and_excludes_dropoff_instant(spark):
    ends_at_midnight = make_trip(NOON, 12 * 3_600)
    multi_day_trip = make_trip(seconds_later(60), 60 * 3_600 - 60)
    back_to_back = [
        make_trip(seconds_later(-600), 600),
        make_trip(seconds_later(-1_200), 600),
        make_trip(NOON, 0),
    ]
    assert collect_rows(
        peak_load(make_df(spark, [ends_at_midnight, multi_day_trip, *back_to_back])),
        "peak_at",
        "peak_trips",
    ) == [
        (seconds_later(60), 2),
        (datetime(2022, 3, 2), 1),
        (datetime(2022, 3, 3), 1),
    ]


def minimum_path_cover(trips: list[dict]) -> list[tuple]:
    """Compute the minimum path cover size per fleet and day from a maximum matching of trips to their successors."""
    groups = defaultdict(list)
    for row in trips:
        if row["dropoff_datetime"] > row["pickup_datetime"]:
            groups[row["taxi_type"], row["pickup_datetime"].date()].append(row)
    return sorted(
        (*key, len(group), len(group) - maximum_matching_size(group))
        for key, group in groups.items()
    )


def maximum_matching_size(trips: list[dict]) -> int:
    def can_follow(first: dict, second: dict) -> bool:
        idle_seconds = (
            second["pickup_datetime"] - first["dropoff_datetime"]
        ).total_seconds()
        return (
            first["DOLocationID"] == second["PULocationID"] and 0 <= idle_seconds <= 900
        )

    successors = [
        [index for index, second in enumerate(trips) if can_follow(first, second)]
        for first in trips
    ]
    predecessor = {}

    def augment(first: int, visited: set[int]) -> bool:
        for second in sorted(successors[first], key=predecessor.__contains__):
            if second not in visited:
                visited.add(second)
                if second not in predecessor or augment(predecessor[second], visited):
                    predecessor[second] = first
                    return True
        return False

    return sum(augment(first, set()) for first in range(len(trips)))


@pytest.mark.parametrize("steps_per_run", [3, 4_096])
def test_fewest_runs_matches_minimum_path_cover(spark, monkeypatch, steps_per_run):
    monkeypatch.setattr(matching, "_STEPS_PER_RUN", steps_per_run)
    trips = [
        row | {"taxi_type": f"fleet {seed}"}
        for seed in range(6)
        for row in random_overlapping_trips(seed, 40 + 120 * seed)
    ]
    assert collect_rows(fewest_runs(make_df(spark, trips))) == minimum_path_cover(trips)


def assert_minimum_cab_runs(spark, data_dir: str) -> None:
    expected = minimum_path_cover(run_sql(PREPARED_TRIPS_SQL, data_dir).to_pylist())
    assert collect_rows(minimum_cab_runs(spark, data_dir)) == expected


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_minimum_cab_runs_matches_reference_on_datasets(spark, request, data):
    assert_minimum_cab_runs(spark, request.getfixturevalue(data))


def test_sampling_depends_on_seed_but_not_row_order(spark):
    trips = random_overlapping_trips(3)

    def draw_sample(rows: list[dict], num_partitions: int, seed: int):
        return sampling.sample_strata(
            make_df(spark, rows).repartition(num_partitions), ["PULocationID"], 10, seed
        )

    baseline_df = draw_sample(trips, 1, seed=1)
    assert_same_rows(baseline_df, draw_sample(trips[::-1], 5, seed=1))
    assert collect_rows(baseline_df) != collect_rows(draw_sample(trips, 1, seed=2))


def test_duplicate_rows_are_sampled_proportionally(spark, monkeypatch):
    monkeypatch.setattr("fareloom.operators.positions._COPIES_PER_CHUNK", 7)
    # These two rows differ only in which of two adjacent columns is null.
    null_extra = make_trip(extra=None, mta_tax=1.0)
    null_tax = make_trip(extra=1.0, mta_tax=None)
    trips = (
        [null_extra] * 300
        + [null_tax] * 100
        + [make_trip(seconds_later(second), extra=2.0) for second in range(600)]
    )
    sample_df = sampling.sample_strata(
        make_df(spark, trips), ["pickup_borough"], one_in=10
    )
    assert Counter(collect_column(sample_df, "extra")) == {None: 30, 1.0: 10, 2.0: 60}


def test_sampling_is_uniform_and_without_replacement(spark):
    # 3,000 strata of 101 rows: one row repeated 50 times, one repeated 10 times, and 41 unique rows.
    position = col("id") % 101
    value = when(position < 50, -1).when(position < 60, -2).otherwise(position)
    df = spark.range(3_000 * 101).select(
        floor(col("id") / 101).alias("stratum"), value.alias("value")
    )

    sampled_rows = collect_rows(
        sampling.sample_strata(df, ["stratum"], one_in=100), "stratum", "value"
    )

    assert Counter(stratum for stratum, _ in sampled_rows) == dict.fromkeys(
        range(3_000), 2
    )
    assert all(
        count == 1 for (_, value), count in Counter(sampled_rows).items() if value >= 0
    )
    value_counts = Counter(value for _, value in sampled_rows)
    for value, frequency in {
        -1: 50,
        -2: 10,
        **dict.fromkeys(range(60, 101), 1),
    }.items():
        expected = len(sampled_rows) * frequency / 101
        assert abs(value_counts[value] - expected) <= 4 * math.sqrt(expected)


def test_sampling_preserves_distribution_regardless_of_duplicates(spark):
    row_id, size = col("id"), 300_000
    distributions = {
        "all different": row_id,
        "ten of each": row_id % (size // 10),
        "a thousand of each": row_id % (size // 1_000),
        "a third alike": when(row_id % 3 == 0, size // 2).otherwise(row_id),
    }
    df = (
        spark.range(size)
        .withColumns(distributions)
        .unpivot([], list(distributions), "stratum", "value")
    )
    population_pdf, sample_pdf = (
        table.toArrow().to_pandas()
        for table in (df, sampling.sample_strata(df, ["stratum"], 100))
    )
    for stratum in distributions:
        population, sample = (
            np.sort(pdf.value[pdf.stratum == stratum])
            for pdf in (population_pdf, sample_pdf)
        )
        cdf_diffs = np.searchsorted(population, population) / size - np.searchsorted(
            sample, population
        ) / len(sample)
        assert len(sample) == size // 100
        assert np.abs(cdf_diffs).max() <= 2 / math.sqrt(len(sample)), stratum
