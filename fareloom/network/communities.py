"""Modularity-based community detection of service areas: groups of locations whose trips are mostly internal."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fareloom.functions.numbers import sum_or_zero
from fareloom.layout import ROUTE_KEY
from fareloom.operators.joins import fits_broadcast
from fareloom.operators.totals import count_trips
from fareloom.plans.preparation import prepared_trips
from fareloom.sources.scratch import materialize


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each location's ``community``, its best ``target`` community and the modularity ``gain`` of moving there."""

    members: DataFrame
    modularity: float
    best_gain: float


class _LocationGraph:
    """Undirected weighted graph of locations for computing modularity. Edges are stored in both directions."""

    def __init__(self, trips: DataFrame) -> None:
        routes = count_trips(
            trips.filter(col(ROUTE_KEY[0]) != col(ROUTE_KEY[1])), *ROUTE_KEY
        )
        edge_structs = [
            struct(col(src).alias("location_id"), col(dst).alias("neighbour"))
            for src, dst in (ROUTE_KEY, ROUTE_KEY[::-1])
        ]
        edges = routes.select("num_trips", inline(array(*edge_structs))).groupBy(
            "location_id", "neighbour"
        )
        self._links = materialize(
            edges.agg(F.sum("num_trips").alias("weight")), "links"
        )
        self._total = float(self._links.agg(sum_or_zero("weight")).first()[0])
        degrees = self._links.groupBy("location_id").agg(
            F.sum("weight").alias("num_trips")
        )
        self.singletons = degrees.withColumn("community", col("location_id"))
        # Every assignment has one fixed-width row per location, so a single broadcast size check covers them all.
        self._members_fit = fits_broadcast(self._with_volume(self.singletons))

    @staticmethod
    def _with_volume(members: DataFrame) -> DataFrame:
        volume = F.sum("num_trips").over(Window.partitionBy("community"))
        return members.select(
            "location_id", "num_trips", "community", volume.alias("volume")
        )

    def _links_between(self, members: DataFrame) -> DataFrame:
        """Join each edge to its source's ``community`` and ``volume`` and its destination's ``target`` community."""
        nodes = (
            broadcast(self._with_volume(members))
            if self._members_fit
            else self._with_volume(members)
        )
        neighbours = nodes.toDF(
            "neighbour", "neighbour_trips", "target", "target_volume"
        )
        return self._links.join(nodes, "location_id").join(neighbours, "neighbour")

    def _gain(self, weight: Column, volume: Column, other_volume: Column) -> Column:
        """Return the modularity gain from merging two sets of locations connected by ``weight`` trips."""
        return 2 * (
            weight / self._total - (volume / self._total) * (other_volume / self._total)
        )

    def appraise(self, members: DataFrame) -> _CommunityAssignment:
        """Compute an assignment's modularity and each location's best move."""
        node_columns = ["location_id", "num_trips", "community", "volume"]
        weight = col("weight")
        degree = col("num_trips")
        volume = col("volume")
        is_internal = col("target") == col("community")
        candidate = struct(
            self._gain(weight, degree, col("target_volume")).alias("gain"),
            "target",
            "target_volume",
        )
        moves = (
            self._links_between(members)
            .groupBy(*node_columns, "target", "target_volume")
            .agg(F.sum(weight).alias("weight"))
            .groupBy(*node_columns)
            .agg(
                sum_or_zero(when(is_internal, weight)).alias("weight"),
                F.max(when(~is_internal, candidate)).alias("best"),
            )
            .select(
                *node_columns,
                "best.target",
                "best.target_volume",
                (col("best.gain") - self._gain(weight, degree, volume - degree)).alias(
                    "gain"
                ),
                (self._gain(weight, degree, volume) / 2).alias("modularity"),
            )
        )
        moves = materialize(moves, "communities")
        return _CommunityAssignment(
            moves,
            *moves.agg(
                sum_or_zero("modularity"), coalesce(F.max("gain"), lit(0.0))
            ).first(),
        )

    def mergers(self, members: DataFrame, tolerance: float) -> DataFrame:
        """Return mutual best merge candidates as (``community``, ``merged``) pairs. Their gains are additive."""
        gain = self._gain(F.sum("weight"), col("volume"), col("target_volume"))
        pair = [
            greatest("community", "target").alias("community"),
            least("community", "target").alias("merged"),
        ]
        candidates = (
            self._links_between(members)
            .filter(col("community") != col("target"))
            .groupBy("community", "volume", "target", "target_volume")
            .agg(gain.alias("gain"))
            .filter(col("gain") > tolerance)
            .groupBy("community")
            .agg(F.max(struct("gain", *pair)).alias("best"))
        )
        mutual_pairs = (
            candidates.groupBy("best.community", "best.merged")
            .count()
            .filter(col("count") == 2)
        )
        return materialize(mutual_pairs.drop("count"), "mergers")


def find_communities(trips: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Assign locations to communities until no single move or merge improves modularity by more than ``tolerance``.

    Returns each connected location's ``num_trips`` to and from other locations, and its ``community``, identified by
    the smallest member ID. Trips are scanned once. Every accepted step increases modularity, so the search terminates.
    """
    graph = _LocationGraph(trips)
    assignment = graph.appraise(graph.singletons)
    while True:
        while assignment.best_gain > tolerance:
            assignment = _move_locations(graph, assignment)
        merge_pairs = graph.mergers(assignment.members, tolerance)
        if merge_pairs.isEmpty():
            community_id = F.min("location_id").over(Window.partitionBy("community"))
            return assignment.members.select(
                "location_id", "num_trips", community_id.alias("community")
            )
        joined = assignment.members.join(merge_pairs, "community", "left")
        assignment = graph.appraise(
            joined.withColumn("community", coalesce("merged", "community"))
        )


def _move_locations(
    graph: _LocationGraph, assignment: _CommunityAssignment
) -> _CommunityAssignment:
    """Apply a batch of location moves that improves modularity.

    Simultaneous moves can cancel out, for example when two locations swap communities. If the combined gain is too
    small, retry with half the sampling rate, down to the single best move, whose gain is guaranteed.
    """
    gain = col("gain")
    best_location_id = assignment.members.agg(
        F.max(struct(gain, "location_id"))["location_id"]
    ).scalar()
    for attempt in count():
        is_sampled = (
            pmod(xxhash64("location_id", "target", lit(attempt)), lit(2**attempt)) == 0
        )
        should_move = (
            (gain > 0) & (is_sampled | (col("location_id") == best_location_id))
            if attempt
            else gain > 0
        )
        candidate = graph.appraise(
            assignment.members.withColumn(
                "community",
                when(should_move, col("target")).otherwise(col("community")),
            )
        )
        if candidate.modularity - assignment.modularity >= assignment.best_gain / 2:
            return candidate


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas in the 2022 trip graph."""
    return find_communities(prepared_trips(spark, data_dir))
