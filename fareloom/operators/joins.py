"""Size-aware broadcast join hints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from fareloom.functions.numbers import sum_columns, sum_or_zero

BROADCAST_LIMIT_CONF_KEY = "spark.fareloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)).cast("bigint") + _FIELD_BYTES
    if isinstance(data_type, AtomicType):
        return lit(_FIELD_BYTES)
    if isinstance(data_type, StructType):
        return (
            sum_columns(
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            )
            + _ROW_OVERHEAD_BYTES
        )
    raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")


def fits_broadcast(df: DataFrame) -> bool:
    """Check the estimated in-memory size, which compressed file sizes can understate, against the broadcast limit.

    This triggers a Spark job, so materialize the DataFrame first if it is expensive to compute.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = (
        sum_columns(
            _estimate_size_bytes(col(field.name), field.dataType) for field in df.schema
        )
        + _ROW_OVERHEAD_BYTES
    )
    return df.agg(sum_or_zero(row_bytes)).first()[0] <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits within the broadcast limit.

    Otherwise, hint a sort-merge join so that adaptive execution can split skewed partitions.
    """
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")
