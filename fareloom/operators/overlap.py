"""Compute the peak number of concurrent intervals per key and date.

Each interval contributes +1 at its start and -1 at its end, so peak concurrency is the maximum of a running sum. A time
segment is summarized by its net change and its peak relative to its starting level. Events are aggregated into
minutes and then days, so no task sorts more than a minute of one key's events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from fareloom.functions.numbers import sum_preceding
from fareloom.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    from_epoch_micros,
    floor_to_slot,
    to_epoch_micros,
)


def compute_daily_peak_concurrency(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the ``peak`` concurrency and its earliest time ``peak_at`` per key and ``date`` with an active interval.

    Intervals are half-open, ``[start, end)``, and count on every date they span.
    """
    boundary_events = array(
        struct(to_epoch_micros(start).alias("instant"), lit(1).alias("net")),
        struct(to_epoch_micros(end).alias("instant"), lit(-1).alias("net")),
    )
    net_changes = (
        intervals.filter(col(end) > col(start))
        .select(*keys, inline(boundary_events))
        .groupBy(*keys, "instant")
        .agg(F.sum("net").alias("net"))
        .withColumns({"peak": col("net"), "peak_at": col("instant")})
    )
    daily_segments = _merge_segments_by_slot(
        _merge_segments_by_slot(net_changes, keys, MINUTE), keys, DAY
    )
    candidates = _build_peak_candidates(daily_segments, keys).filter(col("peak") > 0)
    date = from_epoch_micros(col("peak_at")).cast("date").alias("date")
    peaks = candidates.groupBy(*keys, date).agg(*_earliest_peak_aggregates())
    return peaks.withColumn("peak_at", from_epoch_micros(col("peak_at")))


def _earliest_peak_aggregates() -> list[Column]:
    earliest_peak = F.max(struct("peak", (-col("peak_at")).alias("earliness")))
    return [
        earliest_peak["peak"].alias("peak"),
        (-earliest_peak["earliness"]).alias("peak_at"),
    ]


def _merge_segments_by_slot(
    segments: DataFrame, keys: Sequence[str], slot_seconds: int
) -> DataFrame:
    """Merge the segments in each time slot into one. ``instant`` is the time of a segment's first event."""
    slot_window = Window.partitionBy(*keys, "slot").orderBy("instant")
    return (
        segments.withColumn("slot", floor_to_slot(col("instant"), slot_seconds))
        .withColumn("peak", sum_preceding("net", slot_window) + col("peak"))
        .groupBy(*keys, "slot")
        .agg(
            F.min("instant").alias("instant"),
            F.sum("net").alias("net"),
            *_earliest_peak_aggregates()
        )
    )


def _build_peak_candidates(daily_segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return daily peak candidates: each day's peak event, and the carried-over level at midnights with no event."""
    key_window = Window.partitionBy(*keys).orderBy("instant")
    day_micros = lit(DAY * MICROS_PER_SECOND)
    next_midnight = col("slot") + day_micros
    next_change = col("next_change")
    opening_level = col("opening")
    gap_midnights = when(
        next_change > next_midnight,
        sequence(next_midnight, next_change - 1, day_micros),
    )
    candidate_times = concat(array("peak_at"), coalesce(gap_midnights, array()))
    concurrency = opening_level + when(
        col("moment") == col("peak_at"), col("peak")
    ).otherwise(col("net"))
    return (
        daily_segments.withColumns(
            {
                "opening": sum_preceding("net", key_window),
                "next_change": lead("instant").over(key_window),
            }
        )
        .withColumn("moment", explode(candidate_times))
        .select(*keys, concurrency.alias("peak"), col("moment").alias("peak_at"))
    )
