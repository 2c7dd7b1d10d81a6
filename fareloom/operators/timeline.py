"""Rolling sums, as-of joins and interval operations that avoid self-joins and sorting all of a key's rows.

Each key's rows are split into time buckets (the ``slot`` column) that are processed independently. Data needed from
other buckets is supplied as a small margin of replicated rows or as one summary row. A skewed key with a third of
all rows is therefore spread over as many tasks as it has buckets. ``instant`` values are epoch microseconds, as
returned by :func:`fareloom.functions.times.to_epoch_micros`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from fareloom.functions.times import (
    MICROS_PER_SECOND,
    seconds_between,
    floor_to_slot,
    to_epoch_micros,
)

# Bucket length relative to its combined margins. This keeps the replication overhead to an eighth of the rows.
_BUCKET_TO_MARGIN_RATIO = 8


def _repartition_by_time_bucket(
    rows: DataFrame, keys: Sequence[str], slot: Column
) -> DataFrame:
    """Repartition by key and ``slot``. The ``slot`` column is added afterwards to keep it out of the shuffle."""
    return rows.repartition(*keys, slot).withColumn("slot", slot)


def sum_over_time_window(
    events: DataFrame,
    keys: Sequence[str],
    value_column: str,
    seconds_before: int,
    seconds_after: int,
) -> DataFrame:
    """Add ``nearby``, the rolling sum of ``value_column`` per key, including both window bounds and the current row.

    ``events`` must have one row per key and ``instant``. The result is partitioned by the keys and its ``slot`` column.
    """
    micros_before = seconds_before * MICROS_PER_SECOND
    micros_after = seconds_after * MICROS_PER_SECOND
    bucket_seconds = max(seconds_before + seconds_after, 1) * _BUCKET_TO_MARGIN_RATIO
    event_time = col("instant")
    event_bucket = floor_to_slot(col("instant"), bucket_seconds)
    replica_offsets = sequence(
        floor_to_slot(event_time - micros_after, bucket_seconds) - event_bucket,
        floor_to_slot(event_time + micros_before, bucket_seconds) - event_bucket,
        lit(bucket_seconds * MICROS_PER_SECOND),
    )
    # Zero and null values do not affect the sum, so those rows are not replicated to adjacent buckets.
    bucket_offsets = when(col(value_column) != 0, replica_offsets).otherwise(
        array(lit(0))
    )
    bucket_window = Window.partitionBy(*keys, "slot").orderBy("instant")

    # Spark recomputes a sliding frame for every row; subtracting two cumulative sums takes linear time.
    def cumulative_sum(offset: int) -> Column:
        return coalesce(
            F.sum(value_column).over(
                bucket_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            lit(0),
        )

    return (
        events.withColumn("shift", explode(bucket_offsets))
        .transform(_repartition_by_time_bucket, keys, event_bucket + col("shift"))
        .drop("shift")
        .withColumn(
            "nearby", cumulative_sum(micros_after) - cumulative_sum(-micros_before - 1)
        )
        .filter(col("slot") == event_bucket)
    )


def asof_join_next_departure(
    events: DataFrame, keys: Sequence[str], max_wait_seconds: int
) -> DataFrame:
    """Match each arrival to the first strictly later departure with the same key (a forward as-of join).

    ``events`` must have ``instant`` and ``is_arrival`` columns. The result has one row per key and arrival time,
    with the number of ``arrivals`` and their ``wait_seconds``, null if nothing departs within ``max_wait_seconds``.
    """
    event_time = col("instant")
    anchor_time = col("place")
    bucket_micros = max_wait_seconds * MICROS_PER_SECOND
    current_bucket_anchor = struct(
        event_time.alias("place"), lit(0).alias("slots_back")
    )
    # A match is at most one bucket ahead, so each bucket's departures collapse to one row ending the previous bucket.
    previous_bucket_anchor = struct(
        floor_to_slot(event_time, max_wait_seconds).alias("place"),
        lit(1).alias("slots_back"),
    )
    anchors = when(col("is_arrival"), array(current_bucket_anchor)).otherwise(
        array(current_bucket_anchor, previous_bucket_anchor)
    )
    # Delta-encode departures against the anchor time: the delay is mostly 0 and compresses better than a timestamp.
    # An anchor with no departure gets a full bucket's delay, which is out of range for every earlier arrival.
    delay = when(~col("is_arrival"), event_time - anchor_time).otherwise(bucket_micros)
    lookahead_window = (
        Window.partitionBy(*keys, "slot")
        .orderBy(desc("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wait_micros = F.min(anchor_time + col("delay")).over(lookahead_window) - anchor_time
    return (
        events.select(*keys, "is_arrival", "instant", inline(anchors))
        .groupBy(*keys, "place", "slots_back")
        .agg(count_if("is_arrival").alias("arrivals"), F.min(delay).alias("delay"))
        .transform(
            _repartition_by_time_bucket,
            keys,
            floor_to_slot(anchor_time, max_wait_seconds)
            - col("slots_back") * bucket_micros,
        )
        .withColumn("wait", wait_micros)
        .filter(col("arrivals") > 0)
        .select(
            *keys,
            anchor_time.alias("instant"),
            "arrivals",
            when(col("wait") <= bucket_micros, col("wait") / MICROS_PER_SECOND).alias(
                "wait_seconds"
            ),
        )
    )


def aggregate_bucket_intervals(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    bucket_seconds: int,
    *aggregates: Column
) -> DataFrame:
    """Aggregate rows into one interval per key and time bucket, bounded by its ``first`` and ``last`` timestamps.

    Timestamps in a bucket are less than ``bucket_seconds`` apart, so every longer gap is preserved between intervals.
    """
    bucket = floor_to_slot(to_epoch_micros(time_column), bucket_seconds).alias("slot")
    grouped = rows.filter(col(time_column).isNotNull()).groupBy(*keys, bucket)
    return grouped.agg(
        F.min(time_column).alias("first"), F.max(time_column).alias("last"), *aggregates
    ).drop("slot")


def with_gap_before(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``quiet_since``, the latest end of the key's preceding intervals, and ``gap_seconds`` from it to ``first``.

    Intervals may overlap. Each window partition holds a key's intervals rather than its raw rows, so its size is
    bounded by the time range.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_end = intervals.withColumn(
        "quiet_since", F.max("last").over(preceding_window)
    )
    return with_previous_end.withColumn(
        "gap_seconds", seconds_between("quiet_since", "first")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_seconds`` apart."""
    is_new_session = coalesce(col("gap_seconds") > max_gap_seconds, lit(True))
    session_id = count_if(is_new_session).over(
        Window.partitionBy(*keys).orderBy("first", "last")
    )
    return (
        with_gap_before(intervals, keys)
        .withColumn("run", session_id)
        .groupBy(*keys, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *aggregates)
        .drop("run")
    )
