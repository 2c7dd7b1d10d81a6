"""Streaming sources for the Parquet files that arrive in a fleet's directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fareloom.layout import FLEETS, Fleet
from fareloom.period import Period
from fareloom.plans.preparation import prepare_trips
from fareloom.sources.tables import YEAR_2022, fleet_path, read_table
from fareloom.sources.trip_files import (
    RECURSIVE_READ_OPTIONS,
    get_partition_columns,
    list_trip_files,
    with_file_month,
    with_partition_values,
)


def stream_raw_trips(
    spark: SparkSession, path: str, fleet: Fleet, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a fleet's raw trips with its declared schema. Without ``files_per_batch``, a batch reads all new files."""
    reader = spark.readStream.schema(fleet.schema).options(**RECURSIVE_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    partition_cols = {
        "file_month",
        *get_partition_columns(list_trip_files(spark, [path]).inputFiles()),
    } - {"revision"}
    return with_file_month(
        with_partition_values(reader.parquet(path), partition_cols, fleet)
    )


def stream_prepared_trips(
    paths: Mapping[Fleet, str],
    lookup_df: DataFrame,
    period: Period,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the fleets' trips through the same transformations as the batch cleanup. Late rows are not dropped."""
    spark = lookup_df.sparkSession
    raw_streams = {
        fleet: stream_raw_trips(spark, path, fleet, files_per_batch)
        for fleet, path in paths.items()
    }
    return prepare_trips(raw_streams, lookup_df, period)


def load_prepared_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stream of prepared 2022 trips from a data directory."""
    paths = {fleet: fleet_path(data_dir, fleet) for fleet in FLEETS}
    return stream_prepared_trips(
        paths, read_table(spark, data_dir, "zone_lookup"), YEAR_2022
    )
