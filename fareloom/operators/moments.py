"""Sufficient statistics for least-squares fitting on DataFrames of any size."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fareloom.functions.numbers import sum_or_zero


def compute_gram_matrix(df: DataFrame, values: Sequence[Column]) -> np.ndarray:
    """Return the symmetric matrix whose entry (i, j) is the sum of ``values[i] * values[j]`` over all rows."""
    values_df = df.select(
        *(value.alias(f"value_{index}") for index, value in enumerate(values))
    )
    products = [
        sum_or_zero(col(a) * col(b))
        for a, b in combinations_with_replacement(values_df.columns, 2)
    ]
    upper = np.zeros((len(values), len(values)))
    upper[np.triu_indices(len(values))] = values_df.agg(*products).first()
    return upper + np.triu(upper, 1).T
