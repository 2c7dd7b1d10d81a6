"""Export prepared trips as a star schema: a trip fact table and a zone dimension table.

Surrogate keys are consecutive integers from 0, assigned in ``file_month`` order. Within a month, row values determine
the order. Unlike hashes, the keys cannot collide. The same input always produces the same keys, and adding a later
month leaves existing keys unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from fareloom.layout import (
    LOOKUP_LABEL_COLUMNS,
    LOCATION_ID_COLUMNS,
    get_zone_column_mapping,
)
from fareloom.operators.joins import broadcast_if_small
from fareloom.operators.positions import with_group_positions, repeat_rows
from fareloom.plans.preparation import prepared_trips
from fareloom.sources.folders import join_path, write_output
from fareloom.sources.scratch import materialize, new_scratch_path

_ZONE_COLUMNS = ("location_id", *LOOKUP_LABEL_COLUMNS)
# Each month is sorted in 2**12 independent chunks.
_CHUNK_BITS = 12


def _zone_struct(end: str) -> Column:
    """Pack the pickup or dropoff zone columns into a struct, whose fields compare null-safely in a join."""
    columns = LOCATION_ID_COLUMNS[end], *get_zone_column_mapping(end).values()
    return struct(
        *(col(column).alias(name) for column, name in zip(columns, _ZONE_COLUMNS))
    )


def _build_zone_keys(trips: DataFrame) -> DataFrame:
    """Assign a ``zone_key`` to each ``zone`` in use. The row count is bounded by that of all lookup versions combined."""
    monthly_zones = trips.select(
        "file_month",
        explode(array(*map(_zone_struct, LOCATION_ID_COLUMNS))).alias("zone"),
    ).distinct()
    first_seen = monthly_zones.groupBy("zone").agg(
        F.min(struct("file_month")).alias("first_month")
    )
    zone_key = row_number().over(Window.orderBy("first_month", "zone")) - 1
    return first_seen.select(zone_key.cast("bigint").alias("zone_key"), "zone")


def _with_trip_id(trips: DataFrame) -> DataFrame:
    """Add ``trip_id``. Duplicate rows are collapsed for the shuffle, then expanded with consecutive ids."""
    trip_counts = trips.groupBy(*trips.columns).agg(count("*").alias("copies"))
    chunk = struct("file_month", shiftright(xxhash64(*trips.columns), 64 - _CHUNK_BITS))
    expanded = repeat_rows(
        with_group_positions(trip_counts, [], trips.columns, chunk), "copies"
    )
    return expanded.select(
        (col("rows_before") + col("copy_number")).alias("trip_id"), *trips.columns
    )


def write_star_schema(trips: DataFrame, output_root: str) -> None:
    """Overwrite the ``zones`` and ``trips`` tables under ``output_root``. Requires a ``file_month`` column."""
    zones = materialize(_build_zone_keys(trips), "zone-keys")
    write_output(zones.select("zone_key", "zone.*"), join_path(output_root, "zones"))
    fact_trips = trips
    zones = broadcast_if_small(zones)
    for end in LOCATION_ID_COLUMNS:
        fact_trips = fact_trips.join(
            zones.toDF(f"{end}_zone_key", "_zone"), _zone_struct(end) == col("_zone")
        )
        fact_trips = fact_trips.drop("_zone", *get_zone_column_mapping(end).values())
    foreign_keys = [f"{end}_zone_key" for end in LOCATION_ID_COLUMNS]
    write_output(
        _with_trip_id(
            fact_trips.select(*foreign_keys, *fact_trips.drop(*foreign_keys).columns)
        ),
        join_path(output_root, "trips"),
    )


def read_star_schema(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the trip fact table and join the zone dimension to add pickup and dropoff zone names."""
    trips = spark.read.parquet(join_path(output_root, "trips"))
    zones = broadcast_if_small(
        spark.read.parquet(join_path(output_root, "zones")).drop("location_id")
    )
    for end in LOCATION_ID_COLUMNS:
        renamed_zones = zones.withColumnsRenamed(get_zone_column_mapping(end))
        trips = trips.join(
            renamed_zones, col(f"{end}_zone_key") == col("zone_key")
        ).drop("zone_key")
    return trips


def export_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prepared trips for 2022 as a star schema, and read them back denormalized."""
    output_root = new_scratch_path(spark, "star-schema")
    write_star_schema(prepared_trips(spark, data_dir), output_root)
    return read_star_schema(spark, output_root)
