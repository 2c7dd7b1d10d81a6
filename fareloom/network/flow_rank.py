"""PageRank of locations, based on a random walk over the observed trips.

Start one walk at every location and terminate it wherever it would teleport. The expected visit count of each location
is then proportional to its PageRank. It is the sum of a decaying series whose terms (the ``wave_*`` columns) hold the
mass remaining after zero steps, one step, two steps and so on.

Each term costs a shuffle, and direct summation needs dozens of terms to converge. Instead, a few terms at a time are
combined with weights that minimize the residual (restarted GMRES). Only those weights are computed outside Spark.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from fareloom.functions.numbers import share_of_group, sum_or_zero, weighted_sum
from fareloom.layout import ROUTE_KEY
from fareloom.operators.joins import broadcast_if_small
from fareloom.operators.moments import compute_gram_matrix
from fareloom.operators.totals import count_trips
from fareloom.plans.preparation import prepared_trips
from fareloom.sources.scratch import materialize

_WAVE_COLUMNS = [f"wave_{index}" for index in range(9)]


def rank_locations(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each location's ``num_dropoffs`` and PageRank ``score``, its stationary probability in a random walk.

    With probability ``damping`` the walk follows an outgoing trip; otherwise, or at a location with no pickups, it
    teleports to a random location. Trips are scanned once. Iteration stops when the maximum absolute residual, which
    bounds the relative error of each location's visit count, is at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialize(_build_transitions(trips, damping), "moves")
    hinted_transitions = broadcast_if_small(transitions)
    ranks = transitions.groupBy(col("to_id").alias("location_id")).agg(
        F.sum("num_trips").alias("num_dropoffs"),
        lit(0.0).alias("visits"),
        lit(1.0).alias(_WAVE_COLUMNS[0]),
    )
    while True:
        for term, next_term in pairwise(_WAVE_COLUMNS):
            ranks = _propagate_ranks(ranks, hinted_transitions, term, next_term)
        ranks = _accumulate_visits(materialize(ranks, "waves"))
        max_residual, total_visits = ranks.agg(
            F.max(F.abs(_WAVE_COLUMNS[0])), F.sum("visits")
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return ranks.select(
                "location_id",
                "num_dropoffs",
                (col("visits") / total_visits).alias("score"),
            )


def _build_transitions(trips: DataFrame, damping: float) -> DataFrame:
    """Build edges with their damped transition probability ``chance``, which is null for dangling nodes.

    Every location also gets a self-loop, with zero trips if necessary, to carry its row into the next iteration.
    """
    origin, destination = map(col, ROUTE_KEY)
    trip_count = col("num_trips")
    zero_count = lit(0).cast("bigint").alias("num_trips")
    edges = [
        (origin, destination, trip_count),
        (origin, origin, zero_count),
        (destination, destination, zero_count),
    ]
    edge_structs = [
        struct(src.alias("from_id"), dst.alias("to_id"), num_trips)
        for src, dst, num_trips in edges
    ]
    return (
        count_trips(trips, *ROUTE_KEY)
        .select(inline(array(*edge_structs)))
        .groupBy("from_id", "to_id")
        .agg(F.sum("num_trips").alias("num_trips"))
        .withColumn("chance", damping * share_of_group("num_trips", "from_id"))
    )


def _propagate_ranks(
    ranks: DataFrame, transitions: DataFrame, term: str, next_term: str
) -> DataFrame:
    is_self_loop = col("from_id") == col("to_id")
    passthrough = [
        F.max(when(is_self_loop, col(name))).alias(name)
        for name in ranks.columns
        if name != "location_id"
    ]
    return (
        ranks.join(transitions, col("location_id") == col("from_id"))
        .groupBy(col("to_id").alias("location_id"))
        .agg(*passthrough, sum_or_zero(col(term) * col("chance")).alias(next_term))
    )


def _accumulate_visits(ranks: DataFrame) -> DataFrame:
    """Add a weighted sum of all terms but the last to ``visits``. The residual becomes the new first term."""
    term_diffs = [
        col(term) - col(next_term) for term, next_term in pairwise(_WAVE_COLUMNS)
    ]

    def residual(weights: np.ndarray) -> Column:
        return col(_WAVE_COLUMNS[0]) - weighted_sum(weights, term_diffs)

    gram_matrix = compute_gram_matrix(ranks, [col(_WAVE_COLUMNS[0]), *term_diffs])
    fitted_weights = np.linalg.lstsq(
        gram_matrix[1:, 1:], gram_matrix[1:, 0], rcond=None
    )[0]
    # Fitted weights can stall but unit weights always reduce the residual, so taking the better ensures convergence.
    candidates = [fitted_weights, np.ones_like(fitted_weights)]
    weights = candidates[
        np.argmin(
            ranks.agg(
                *(sum_or_zero(F.abs(residual(candidate))) for candidate in candidates)
            ).first()
        )
    ]
    visits = col("visits") + weighted_sum(weights, map(col, _WAVE_COLUMNS[:-1]))
    return ranks.select(
        "location_id",
        "num_dropoffs",
        visits.alias("visits"),
        residual(weights).alias(_WAVE_COLUMNS[0]),
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each location in the 2022 trip graph."""
    return rank_locations(prepared_trips(spark, data_dir))
