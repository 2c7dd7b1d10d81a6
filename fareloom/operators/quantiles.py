"""Exact quantiles per group.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. These operators pre-aggregate value
counts before the shuffle and sort only the few buckets that contain a requested position. Null values are ignored.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    when,
)

from fareloom.functions.logic import any_of
from fareloom.functions.numbers import integer_divide
from fareloom.operators.positions import with_group_positions

_BUCKETS_PER_LOG_UNIT = 16
_LOG_UPPER_BOUND = 710.0


def _magnitude_bucket(value: Column) -> Column:
    """Assign log-scale buckets about 6% wide, keeping the bucket count small for any value range. NaN sorts last."""
    signed_log = signum(value) * log1p(F.abs(value))
    clamped_log = least(
        greatest(signed_log, lit(-_LOG_UPPER_BOUND)), lit(_LOG_UPPER_BOUND)
    )
    return floor(clamped_log * _BUCKETS_PER_LOG_UNIT)


def compute_order_statistics(
    rows: DataFrame, keys: Sequence[str], value: Column, positions: Mapping[str, Column]
) -> DataFrame:
    """Return each group's ``group_size`` and the values at the named positions when sorted in ascending order.

    Positions are 1-based expressions over ``group_size``.
    """
    values = rows.select(*keys, value.alias("_value")).filter(col("_value").isNotNull())
    value_counts = values.groupBy(*keys, "_value").agg(count("*").alias("copies"))
    offset = col("rows_before")
    predicates = {
        name: position.between(offset + 1, offset + col("copies"))
        for name, position in positions.items()
    }
    matches = with_group_positions(
        value_counts,
        keys,
        ["_value"],
        _magnitude_bucket(col("_value")),
        any_of(predicates.values()),
    )
    return matches.groupBy(*keys, "group_size").agg(
        *(
            F.max(when(predicate, col("_value"))).alias(name)
            for name, predicate in predicates.items()
        )
    )


def nearest_rank_quantiles(
    rows: DataFrame, keys: Sequence[str], value: Column, **quantiles: Fraction
) -> DataFrame:
    """For each named quantile q > 0, return the value at position ceil(qn) among a group's n values."""
    size = col("group_size")
    positions = {
        name: integer_divide(size * q.numerator + q.denominator - 1, q.denominator)
        for name, q in quantiles.items()
    }
    return compute_order_statistics(rows, keys, value, positions)


def interpolated_quantiles(
    rows: DataFrame, keys: Sequence[str], value: Column, **quantiles: Fraction
) -> DataFrame:
    """For each named quantile q, return the linearly interpolated value at position 1 + q(n - 1)."""
    positions, quantile_columns = {}, []
    for name, q in quantiles.items():
        index_numerator = (col("group_size") - 1) * q.numerator
        positions[f"{name}_below"] = integer_divide(index_numerator, q.denominator) + 1
        positions[f"{name}_above"] = (
            integer_divide(index_numerator + q.denominator - 1, q.denominator) + 1
        )
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        interpolated = lower + (upper - lower) * (
            index_numerator % q.denominator / q.denominator
        )
        quantile_columns.append(
            when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    return compute_order_statistics(rows, keys, value, positions).select(
        *keys, "group_size", *quantile_columns
    )
