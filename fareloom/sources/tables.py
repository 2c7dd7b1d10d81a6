"""Readers for a data directory: one Parquet file or directory per table, with a fixed name and a known schema.

Throughout the library, functions with the signature ``name(spark, data_dir)`` run a job on such a directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType

from fareloom.layout import FLEETS, GREEN, LOOKUP_SCHEMA, YELLOW, Fleet, build_schema
from fareloom.period import Period
from fareloom.sources.folders import join_path

# The period covered by yellow_trips and green_trips, and the extended period that includes yellow_trips_2023.
YEAR_2022 = Period.parse("2022-01-01", "2022-12-31")
THROUGH_MARCH_2023 = Period.parse("2022-01-01", "2023-03-31")

_SCHEMAS = {
    "yellow_trips": YELLOW.schema,
    "green_trips": GREEN.schema,
    "yellow_reissues": build_schema(*YELLOW.schema, revision=IntegerType()),
    "zone_lookup": LOOKUP_SCHEMA,
    "zone_lookup_lines": build_schema(line_no=LongType(), line_text=StringType()),
}


def table_path(data_dir: str, table_name: str) -> str:
    return join_path(data_dir, f"{table_name}.parquet")


def fleet_path(data_dir: str, fleet: Fleet) -> str:
    return table_path(data_dir, f"{fleet.name}_trips")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_fleets(spark: SparkSession, data_dir: str) -> dict[Fleet, DataFrame]:
    """Read each fleet's raw 2022 trips."""
    return {
        fleet: read_table(spark, data_dir, f"{fleet.name}_trips") for fleet in FLEETS
    }


def all_yellow_paths(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, "yellow_trips"),
        table_path(data_dir, "yellow_trips_2023"),
    ]
