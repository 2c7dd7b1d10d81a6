"""Helpers for combining any number of boolean columns, with SQL null semantics."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_matching_condition(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))
