"""Compute the size of a maximum matching between departures and recently arrived cabs.

All cabs have the same maximum wait, so greedy FIFO matching is optimal. It needs two counters: ``used`` (matched cabs)
and ``offered`` (matched cabs plus those still waiting). At each timestamp,

    offered' = min(used + recent arrivals, offered + arrivals now)
    used'    = min(used + departures now, offered')

Each new counter is a minimum over the old counters plus constants, so a step is a 2x2 matrix in the (min, +) algebra.
Multiplication is associative, so steps are composed in parallel within short runs, then per time slot, then per key.
The count is exact, no candidate pairs are generated, and no single task processes all of a key's events.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    least,
    lit,
    row_number,
    sort_array,
    struct,
)

from fareloom.functions.numbers import integer_divide
from fareloom.operators.timeline import sum_over_time_window

_COUNTERS = ("used", "offered")
_UNBOUNDED = 2**60
_STEPS_PER_RUN = 4_096


def count_handovers(
    events: DataFrame, keys: Sequence[str], max_wait_seconds: int
) -> DataFrame:
    """Count each key's ``arrivals`` and maximum ``handovers`` to departures 0 to ``max_wait_seconds`` later.

    ``events`` must have an ``instant`` column and an ``is_arrival`` flag.
    """
    event_counts = events.groupBy(*keys, "instant").agg(
        count_if("is_arrival").alias("arrivals"),
        count_if(~col("is_arrival")).alias("departures"),
    )
    recent_arrivals = col("nearby")
    arrivals = col("arrivals")
    step = _build_matrix_struct(
        least(recent_arrivals, "departures"), recent_arrivals, arrivals, arrivals
    )
    slot_row_number = row_number().over(
        Window.partitionBy(*keys, "slot").orderBy("instant")
    )
    composed_steps = (
        sum_over_time_window(
            event_counts,
            keys,
            "arrivals",
            seconds_before=max_wait_seconds,
            seconds_after=0,
        )
        .filter(recent_arrivals > 0)
        .withColumns(
            {"step": step, "run": integer_divide(slot_row_number, _STEPS_PER_RUN)}
        )
        .transform(_compose_steps, [*keys, "slot", "run"])
        .transform(_compose_steps, [*keys, "slot"])
        .transform(_compose_steps, keys)
    )
    # Both counters start at 0.
    return composed_steps.select(
        *keys,
        "arrivals",
        least("step.used_to_used", "step.offered_to_used").alias("handovers"),
    )


def _build_matrix_struct(*entries: Column) -> Column:
    names = [f"{old}_to_{new}" for old, new in product(_COUNTERS, repeat=2)]
    return struct(
        *(
            entry.cast("bigint").alias(name)
            for entry, name in zip(entries, names, strict=True)
        )
    )


def _min_plus_multiply(first: Column, second: Column) -> Column:
    return _build_matrix_struct(
        *(
            least(
                *(
                    first[f"{old}_to_{via}"] + second[f"{via}_to_{new}"]
                    for via in _COUNTERS
                )
            )
            for old, new in product(_COUNTERS, repeat=2)
        )
    )


def _compose_steps(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce each group's step matrices to their min-plus product, ordered by ``instant``."""
    sorted_steps = sort_array(collect_list(struct("instant", "step")))
    identity = _build_matrix_struct(lit(0), lit(_UNBOUNDED), lit(_UNBOUNDED), lit(0))
    return steps.groupBy(*keys).agg(
        F.min("instant").alias("instant"),
        F.sum("arrivals").alias("arrivals"),
        aggregate(
            sorted_steps, identity, lambda acc, x: _min_plus_multiply(acc, x["step"])
        ).alias("step"),
    )
