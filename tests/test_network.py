"""Test the graph algorithms against dense-matrix reference implementations."""

from datetime import datetime

import numpy as np
import pytest

from fareloom.network.balancing import balance_route_matrix, balance_routes
from fareloom.network.communities import find_communities, zone_communities
from fareloom.network.fastest_paths import fastest_zone_paths, travel_time_matrix
from fareloom.network.flow_rank import rank_locations, zone_flow_rank
from fareloom.plans.preparation import (
    PREPARED_ACROSS_YEARS_SQL,
    PREPARED_TRIPS_SQL,
    TIMED_TRIPS_SQL,
)
from tests.builders import make_df, collect_rows, make_trip
from tests.comparing import run_sql


def route_trip(origin: int, destination: int, **overrides) -> dict:
    return make_trip(PULocationID=origin, DOLocationID=destination, **overrides)


def query_routes(
    data_dir: str, trips_sql: str, agg_expr: str = "count(*)", where: str = "true"
) -> dict[tuple, float]:
    sql = f"SELECT PULocationID AS a, DOLocationID AS b, {agg_expr} AS value FROM ({trips_sql}) WHERE {where} GROUP BY ALL"
    return {
        (row["a"], row["b"]): row["value"] for row in run_sql(sql, data_dir).to_pylist()
    }


def to_adjacency_matrix(
    routes: dict[tuple, float], absent: float = 0.0, more_ids=()
) -> tuple[list[int], np.ndarray]:
    ids = sorted({node for route in routes for node in route} | set(more_ids))
    return ids, np.array(
        [[routes.get((a, b), absent) for b in ids] for a in ids], dtype=float
    )


def assert_page_rank(ranks_df, routes: dict[tuple, float]) -> None:
    ids, adjacency = to_adjacency_matrix(routes)
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(ids)
    )
    expected_scores = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix.T,
        np.full(len(ids), 0.15 / len(ids)),
    )
    actual_ids, dropoffs, actual_scores = zip(*collect_rows(ranks_df))
    assert (list(actual_ids), list(dropoffs)) == (ids, adjacency.sum(axis=0).tolist())
    assert actual_scores == pytest.approx(expected_scores, rel=1e-8)


def test_flow_rank_matches_exact_page_rank(spark, medium_data):
    assert_page_rank(
        zone_flow_rank(spark, medium_data),
        query_routes(medium_data, PREPARED_TRIPS_SQL),
    )


def test_flow_rank_handles_dangling_nodes_self_loops_and_source_nodes(spark):
    routes = {(1, 2): 3, (2, 2): 1, (2, 3): 1, (2, 4): 2, (5, 6): 1, (5, 7): 1}
    trips = [
        route_trip(*route) for route, count in routes.items() for _ in range(count)
    ]
    assert_page_rank(rank_locations(make_df(spark, trips)), routes)


def test_flow_rank_handles_directed_path_graph(spark):
    routes = {(node, node + 1): 1 for node in range(20)}
    assert_page_rank(
        rank_locations(make_df(spark, [route_trip(*route) for route in routes])), routes
    )


def test_fastest_paths_match_floyd_warshall(spark, small_data):
    edges = query_routes(
        small_data,
        TIMED_TRIPS_SQL,
        "median(duration)",
        "a <> b AND duration BETWEEN 60 AND 10800",
    )
    ids, min_seconds = to_adjacency_matrix(edges, absent=np.inf)
    for via in range(len(ids)):
        min_seconds = np.minimum(
            min_seconds, min_seconds[:, [via]] + min_seconds[[via], :]
        )
    expected = {
        (ids[a], ids[b]): min_seconds[a, b]
        for a, b in zip(*np.nonzero(np.isfinite(min_seconds)))
        if a != b
    }

    paths = fastest_zone_paths(spark, small_data).collect()

    assert sorted(row[:2] for row in paths) == sorted(expected)
    np.testing.assert_allclose(
        [row.travel_seconds for row in paths], [expected[row[:2]] for row in paths]
    )
    assert {
        row[:2]: row.direct_seconds for row in paths if row.direct_seconds
    } == pytest.approx(edges)


def test_multi_hop_path_can_be_faster_than_direct_edge(spark):
    hop_trips = [route_trip(node, node + 1, seconds=60) for node in range(11)]
    direct_trips = [
        route_trip(0, 11, seconds=seconds) for seconds in (700, 800, 59.9, 10_801)
    ]
    paths = collect_rows(
        travel_time_matrix(
            make_df(spark, [*hop_trips, *direct_trips, route_trip(3, 3)])
        )
    )
    assert len(paths) == 12 * 11 // 2
    assert (0, 11, 660.0, 750.0) in paths


def test_no_node_move_or_community_merge_improves_modularity(spark, medium_data):
    ids, directed_adjacency = to_adjacency_matrix(
        query_routes(medium_data, PREPARED_TRIPS_SQL, where="a <> b")
    )
    adjacency = directed_adjacency + directed_adjacency.T
    degrees = adjacency.sum(axis=1)
    total_degree = adjacency.sum()
    modularity_matrix = (
        adjacency / total_degree - np.outer(degrees, degrees) / total_degree**2
    )

    actual_ids, num_trips, labels = map(
        np.array, zip(*collect_rows(zone_communities(spark, medium_data)))
    )

    assert (actual_ids.tolist(), num_trips.tolist()) == (ids, degrees.tolist())
    assert all(label == actual_ids[labels == label].min() for label in labels)
    membership = (labels[:, None] == np.unique(labels)).astype(float)
    node_modularity = modularity_matrix @ membership
    community_modularity = membership.T @ modularity_matrix @ membership
    current_contribution = (node_modularity * membership).sum(axis=1) - np.diag(
        modularity_matrix
    )
    assert np.trace(community_modularity) >= 0.3
    assert (
        2 * (node_modularity - current_contribution[:, None]) * (1 - membership)
    ).max() <= 0.002
    assert 2 * np.triu(community_modularity, 1).max() <= 0.002


def test_community_detection_does_not_oscillate_on_symmetric_pairs(spark):
    trips = (
        [route_trip(1, 2)] * 5
        + [route_trip(4, 3)] * 5
        + [route_trip(2, 3), route_trip(9, 9)]
    )
    assert collect_rows(find_communities(make_df(spark, trips))) == [
        (1, 5, 1),
        (2, 6, 1),
        (3, 6, 3),
        (4, 5, 3),
    ]


def test_balancing_matches_dense_iterative_proportional_fitting(spark, small_data):
    year_filters = (
        f"taxi_type = 'yellow' AND year(pickup_datetime) = {year}"
        for year in (2022, 2023)
    )
    base_routes, target_routes = (
        query_routes(small_data, PREPARED_ACROSS_YEARS_SQL, where=year_filter)
        for year_filter in year_filters
    )
    ids, _ = to_adjacency_matrix(base_routes | target_routes)
    (_, matrix), (_, targets) = to_adjacency_matrix(
        base_routes, more_ids=ids
    ), to_adjacency_matrix(target_routes, more_ids=ids)
    for axis in (1, 0) * 20:
        marginals = matrix.sum(axis, keepdims=True)
        matrix = (
            matrix
            * targets.sum(axis, keepdims=True)
            / np.where(marginals > 0, marginals, 1)
        )

    balanced_rows = collect_rows(balance_route_matrix(spark, small_data))

    assert [row[:3] for row in balanced_rows] == sorted(
        (*route, count) for route, count in base_routes.items()
    )
    assert [row[3] for row in balanced_rows] == pytest.approx(
        [matrix[ids.index(a), ids.index(b)] for a, b, *_ in balanced_rows]
    )


def test_routes_without_a_target_are_balanced_to_zero(spark):
    target_year_trips = [route_trip(1, 2, pickup=datetime(2023, 1, 5))] * 4
    balanced_df = balance_routes(
        make_df(spark, [route_trip(1, 2), route_trip(3, 4), *target_year_trips]),
        2022,
        2023,
        sweeps=2,
    )
    assert collect_rows(balanced_df) == [(1, 2, 1, 4.0), (3, 4, 1, 0.0)]
