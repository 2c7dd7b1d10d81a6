"""Feature engineering shared by the trip models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    hour,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from fareloom.functions.times import is_weekend, timestamp_ntz_literal
from fareloom.functions.trips import has_plausible_distance
from fareloom.layout import ROUTE_KEY
from fareloom.operators.joins import broadcast_if_small
from fareloom.sources.scratch import materialize

# The 2022 models are trained on the months before this date and tested on the rest.
FIRST_TEST_DAY = date(2022, 11, 1)

DAY_SLOTS = 48


def split_by_date(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before ``cutoff`` and those picked up on or after it."""
    before_cutoff = col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    return trips.filter(before_cutoff), trips.filter(~before_cutoff)


def day_slot(timestamp_col: str) -> Column:
    """Return the hour-of-day slot: 0 to 23 from Monday to Friday, 24 to 47 on weekends."""
    return hour(timestamp_col) + 24 * is_weekend(timestamp_col).cast("int")


def collect_day_slot_counts(count_col: str) -> Column:
    """Aggregate rows with distinct ``slot`` values into an array of counts per slot, filling missing slots with 0."""
    counts_by_slot = map_from_entries(collect_list(struct("slot", count_col)))
    slots = sequence(lit(0), lit(DAY_SLOTS - 1))
    return transform(
        slots, lambda slot: coalesce(try_element_at(counts_by_slot, slot), lit(0))
    )


@dataclass(frozen=True)
class RouteDistances:
    """Mean log distance per route and overall, computed from trips with a plausible distance."""

    by_route: DataFrame
    overall: float

    @classmethod
    def learn(cls, trips: DataFrame) -> RouteDistances:
        route_stats = (
            trips.filter(has_plausible_distance())
            .groupBy(*ROUTE_KEY)
            .agg(
                count("*").alias("route_trips"),
                avg(log_miles()).alias("route_log_miles"),
            )
        )
        return cls.of(materialize(route_stats, "route-lengths"))

    @classmethod
    def of(cls, route_stats: DataFrame) -> RouteDistances:
        """Build an instance from a materialized ``by_route`` table."""
        overall_mean = F.sum(col("route_trips") * col("route_log_miles")) / F.sum(
            "route_trips"
        )
        return cls(
            broadcast_if_small(route_stats),
            route_stats.agg(overall_mean).first()[0] or 0.0,
        )

    def attach(self, trips: DataFrame) -> DataFrame:
        """Join route statistics and add ``log_miles``, imputing implausible values with the route or overall mean."""
        imputed = coalesce(
            when(has_plausible_distance(), log_miles()),
            "route_log_miles",
            lit(self.overall),
        )
        return trips.join(self.by_route, list(ROUTE_KEY), "left").withColumn(
            "log_miles", imputed
        )


def clipped_log(value: Column, low: float, high: float) -> Column:
    """Return the log of a value clipped to ``[low, high]``. Null is treated as ``low`` and NaN as ``high``."""
    return log(least(greatest(value, lit(low)), lit(high)))


def log_miles() -> Column:
    return clipped_log(col("trip_distance"), 0.05, 1_000.0)
