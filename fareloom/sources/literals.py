"""Small DataFrames built from literal rows."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Embed rows of strings and numbers in the query plan. Unlike ``createDataFrame``, this starts no Python worker."""
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )
