"""Checkpointing and salted joins for tables with skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

from fareloom.session import changed_settings
from fareloom.sources.scratch import materialize

_WRITE_SPARK_CONF = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the Arrow batch size, since both the JVM and Python hold several copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 256


def checkpoint(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, limiting executor disk and memory use during the write."""
    with changed_settings(df.sparkSession, _WRITE_SPARK_CONF):
        return materialize(df, name)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table, salting hot keys to reduce skew.

    ``lookup_df`` must be checkpointed and have one row per key, with that key's row count in ``count_col``. The
    ``MAX_SALTED_KEYS`` most frequent keys are spread across tasks, so no unsalted key holds more than
    1 / ``MAX_SALTED_KEYS`` of the rows. Only that bounded list of keys is broadcast.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = (
        lookup_df.filter(col(count_col) > ROWS_PER_SALT)
        .orderBy(desc(count_col), join_key)
        .limit(MAX_SALTED_KEYS)
    )
    salts_per_key = least(
        ceil(col(count_col) / ROWS_PER_SALT), lit(4 * num_partitions)
    ).cast("int")
    salt_counts_df = broadcast(
        hot_keys_df.select(join_key, salts_per_key.alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.join(salt_counts_df, join_key, "left").withColumn(
        "_salt", pmod(F.hash(*df.columns), num_salts)
    )
    replicated_df = lookup_df.join(salt_counts_df, join_key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )
