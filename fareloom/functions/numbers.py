"""Arithmetic and aggregates that give the same result with ANSI mode on or off."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    trim,
    try_divide,
    when,
)


def parse_integer(text: Column) -> Column:
    """Parse a string as a bigint, ignoring leading zeros and surrounding spaces. Return null for invalid input."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), trim(text).try_cast("bigint"))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def weighted_sum(weights: Iterable[float], columns: Iterable[Column]) -> Column:
    return sum_columns(
        column * float(weight) for weight, column in zip(weights, columns, strict=True)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_preceding(value_col: str, window: WindowSpec) -> Column:
    """Return the running total over an ordered window, excluding the current row (0 for the first row)."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(value_col)


def share_of_group(value_col: str, *group_cols: str) -> Column:
    """Return each row's share of its group total, or null if the total is 0. Intended for pre-aggregated rows."""
    return try_divide(value_col, F.sum(value_col).over(Window.partitionBy(*group_cols)))
