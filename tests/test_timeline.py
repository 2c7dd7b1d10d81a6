"""Test the timeline operators' shuffles and their results at time bucket boundaries. All data is synthetic."""

import random
from collections import Counter

from pyspark.sql.types import BooleanType, LongType

from fareloom.functions.times import MICROS_PER_SECOND
from fareloom.layout import build_schema
from fareloom.operators.timeline import sum_over_time_window, asof_join_next_departure
from fareloom.reports.fleet_use import fewest_runs, waits_after_dropoff
from tests.builders import NOON, seconds_later, make_df, collect_rows, make_trip
from tests.memory import count_shuffled_rows, replicate_rows
from tests.plans import shuffled_columns

# Each whole second in a range around the Unix epoch, and one microsecond on either side.
BOUNDARY_MICROS = [
    second * MICROS_PER_SECOND + micros
    for second in range(-20, 20)
    for micros in (-1, 0, 1)
]


def make_timestamped_df(spark, rows: list[tuple]):
    schema = build_schema(key=LongType(), instant=LongType(), value=LongType())
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def test_window_sum_uses_single_shuffle_without_bucket_column(spark):
    sums_df = sum_over_time_window(
        make_timestamped_df(spark, [(1, 0, 1)]), ["key"], "value", 1, 1
    )
    assert shuffled_columns(sums_df) == [{"key", "instant", "value", "shift"}]


def test_zero_and_null_values_are_not_replicated_to_next_bucket(spark):
    bucket_end_rows = [(1, -1, 0), (1, -2, None), (1, -3, 5)]
    assert (
        count_shuffled_rows(
            sum_over_time_window(
                make_timestamped_df(spark, bucket_end_rows), ["key"], "value", 1, 0
            )
        )
        == 4
    )


def test_window_sum_spans_buckets_with_null_zero_and_negative_values(spark):
    rows = [
        (key, ts, [0, 3, None, -2, 1][index % 5])
        for key in (None, 1)
        for index, ts in enumerate(BOUNDARY_MICROS)
    ]
    before = 2 * MICROS_PER_SECOND
    after = MICROS_PER_SECOND
    expected = [
        (
            key,
            ts,
            sum(
                value or 0
                for other_key, other_ts, value in rows
                if other_key == key and ts - before <= other_ts <= ts + after
            ),
        )
        for key, ts, _ in rows
    ]
    sums_df = sum_over_time_window(
        make_timestamped_df(spark, [*rows, (1, None, 0), (2, None, 4)]),
        ["key"],
        "value",
        2,
        1,
    )
    assert collect_rows(sums_df, "key", "instant", "nearby") == expected


def edge_case_trips() -> list[dict]:
    duplicates = [make_trip()] * 3 + [
        make_trip(seconds_later(660), PULocationID=2, DOLocationID=3)
    ] * 2
    null_location_trips = [
        make_trip(DOLocationID=None),
        make_trip(seconds_later(630), PULocationID=None, DOLocationID=3),
    ]
    return [
        *duplicates,
        *null_location_trips,
        make_trip(taxi_type=None),
        make_trip(None),
        make_trip(NOON, None),
        make_trip(NOON, -60),
    ]


def test_fewest_runs_handles_duplicates_nulls_and_empty_input(spark):
    assert collect_rows(fewest_runs(make_df(spark, edge_case_trips()))) == [
        (None, NOON.date(), 1, 1),
        ("yellow", NOON.date(), 7, 4),
    ]
    assert collect_rows(fewest_runs(make_df(spark, []))) == []


def test_fewest_runs_aggregates_duplicates_before_shuffle(spark):
    assert (
        count_shuffled_rows(fewest_runs(replicate_rows(make_df(spark, [make_trip()]))))
        < 10
    )


def test_waits_shuffle_single_timestamp_per_row(spark):
    count_shuffle_columns, collect_shuffle_columns, _ = shuffled_columns(
        waits_after_dropoff(make_df(spark, [make_trip()]))
    )
    assert not count_shuffle_columns & {"slot", "instant"}
    assert collect_shuffle_columns == {
        "location_id",
        "place",
        "slots_back",
        "arrivals",
        "delay",
    }


def test_asof_join_across_buckets_matches_brute_force(spark):
    rng, keys = random.Random(1), [None, *range(40)]
    events = [
        (
            rng.choice(keys),
            rng.choice(BOUNDARY_MICROS),
            rng.choice([True, True, False, None]),
        )
        for _ in range(4_000)
    ]

    def compute_wait(key: int | None, arrival_ts: int) -> float | None:
        gaps = [
            (ts - arrival_ts) / MICROS_PER_SECOND
            for other_key, ts, is_arrival in events
            if other_key == key and is_arrival is False
        ]
        return min((gap for gap in gaps if 0 < gap <= 2), default=None)

    arrival_counts = Counter((key, ts) for key, ts, is_arrival in events if is_arrival)
    schema = build_schema(key=LongType(), instant=LongType(), is_arrival=BooleanType())
    waits_df = asof_join_next_departure(
        make_df(spark, [dict(zip(schema.names, row)) for row in events], schema),
        ["key"],
        2,
    )
    assert Counter(collect_rows(waits_df)) == Counter(
        (*arrival, count, compute_wait(*arrival))
        for arrival, count in arrival_counts.items()
    )


def test_waits_handle_duplicates_nulls_and_empty_input(spark):
    waits_df = waits_after_dropoff(make_df(spark, edge_case_trips()))
    assert collect_rows(waits_df) == [
        (None, 1, 1, 30.0),
        (2, 7, 6, 170.0),
        (3, 3, 0, None),
    ]
    assert collect_rows(waits_after_dropoff(make_df(spark, []))) == []


def test_waits_aggregate_duplicates_before_shuffle(spark):
    assert (
        count_shuffled_rows(
            waits_after_dropoff(replicate_rows(make_df(spark, [make_trip()])))
        )
        < 10
    )
