"""Build the zone dimension from the lookup table and join it to pickup and dropoff locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, nullif, struct

from fareloom.functions.numbers import parse_integer
from fareloom.layout import (
    LOOKUP_LABEL_COLUMNS,
    LOCATION_ID_COLUMNS,
    get_zone_column_mapping,
)
from fareloom.operators.joins import broadcast_if_small


def with_location_id(lookup: DataFrame) -> DataFrame:
    """Add an integer ``location_id`` (null if unparseable) and convert empty labels to null."""
    labels = {label: nullif(label, lit("")) for label in LOOKUP_LABEL_COLUMNS}
    return lookup.withColumns(
        {"location_id": parse_integer(col("LocationID").cast("string")), **labels}
    )


def filter_valid_lookup_rows(lookup: DataFrame) -> DataFrame:
    """Return the lookup rows with a valid ``location_id`` join key."""
    return with_location_id(lookup).filter(col("location_id").isNotNull())


def build_zone_dimension(lookup: DataFrame) -> DataFrame:
    """Build the dimension for :func:`join_zones`, keyed by integer id. Check its size once and broadcast it if small."""
    return broadcast_if_small(
        filter_valid_lookup_rows(lookup).select("location_id", *LOOKUP_LABEL_COLUMNS)
    )


def count_rows_per_location(lookup: DataFrame) -> DataFrame:
    """Return one row per valid ``location_id``, with its row count in ``lookup_rows``."""
    return (
        filter_valid_lookup_rows(lookup)
        .groupBy("location_id")
        .agg(count("*").alias("lookup_rows"))
    )


def validate_unique_ids(lookup: DataFrame) -> None:
    """Raise ``ValueError`` if the lookup has duplicate ids, which would fan out trips in a join."""
    duplicates = count_rows_per_location(lookup).filter(col("lookup_rows") > 1)
    duplicate_count, example_id = duplicates.agg(
        count("*"), F.min("location_id")
    ).first()
    if duplicate_count:
        raise ValueError(
            f"the lookup repeats {duplicate_count} location id(s), such as {example_id}"
        )


def join_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff borough, zone and service zone from the output of :func:`build_zone_dimension`.

    Uses inner joins: a trip is dropped if either location is unmatched, and appears once per match of a duplicate id.
    """
    for end, id_column in LOCATION_ID_COLUMNS.items():
        renamed_zones = zones.withColumnsRenamed(
            {"location_id": "_zone_id", **get_zone_column_mapping(end)}
        )
        trips = trips.join(renamed_zones, col(id_column) == col("_zone_id")).drop(
            "_zone_id"
        )
    return trips


def with_match_counts(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``pickup_matches`` and ``dropoff_matches``, the counts of matching lookup rows. Unmatched trips are kept."""
    location_counts = broadcast_if_small(count_rows_per_location(lookup))
    for end, id_column in LOCATION_ID_COLUMNS.items():
        count_column = f"{end}_matches"
        joined = trips.join(
            location_counts.toDF("_zone_id", count_column),
            col(id_column) == col("_zone_id"),
            "left",
        )
        trips = joined.drop("_zone_id").fillna(0, [count_column])
    return trips


def explode_trip_ends() -> Column:
    """Return a generator expression that explodes a trip into two rows of ``trip_end`` and ``location_id``."""
    end_structs = [
        struct(lit(end).alias("trip_end"), col(id_column).alias("location_id"))
        for end, id_column in LOCATION_ID_COLUMNS.items()
    ]
    return inline(array(*end_structs))
