"""Archive a trip store's old trips as aggregated totals that still support the three main reports.

Totals are written first and become visible only once the store's manifest references them. The same commit removes
the trips from the store, so after a failure every trip is in exactly one of the two. Totals are tied to a revision of
a monthly file, and a reissue replaces them along with the file's other rows. Their zone names are fixed at archive time.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType

from fareloom.functions.times import timestamp_ntz_literal
from fareloom.layout import build_schema
from fareloom.operators.totals import (
    TOTALS_SCHEMA,
    reaggregate_totals,
    aggregate_trip_totals,
)
from fareloom.plans.analysis import REPORT_KEYS
from fareloom.plans.preparation import PREPARED_TRIPS_SQL
from fareloom.sources.folders import join_path
from fareloom.sources.parts import MultipartTable
from fareloom.sources.scratch import cached
from fareloom.upkeep.loading import build_2022_store
from fareloom.upkeep.trip_store import FILE_KEY, TripStore, build_file_predicate

_ARCHIVE_SCHEMA = build_schema(
    *TOTALS_SCHEMA, **dict.fromkeys([*FILE_KEY, *REPORT_KEYS], StringType())
)


def _archive_table(store: TripStore) -> MultipartTable:
    return MultipartTable(
        store.spark, join_path(store.root, "archive"), _ARCHIVE_SCHEMA
    )


def archive_before(store: TripStore, cutoff: date) -> bool:
    """Archive trips picked up before ``cutoff``, rewriting only the affected files. Return False if there are none."""
    manifest = store.ledger()
    archive = _archive_table(store)
    trips = store.read("revision", "relabelled")
    is_before_cutoff = col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    with cached(
        aggregate_trip_totals(trips.filter(is_before_cutoff), [*FILE_KEY, *REPORT_KEYS])
    ) as totals:
        affected_files = [
            manifest.files[tuple(key)]
            for key in totals.select(*FILE_KEY).distinct().collect()
        ]
        if not affected_files:
            return False
        archive.write(part_number := archive.next_number(), totals)
    remaining_trips = trips.filter(
        ~is_before_cutoff
        & build_file_predicate(
            "revision", [(file, file.revision) for file in affected_files]
        )
    )
    updated_files = [
        replace(file, parts=[], archive_parts=[*file.archive_parts, part_number])
        for file in affected_files
    ]
    store.commit(remaining_trips, updated_files, manifest.period)
    return True


def totals_with_archive(store: TripStore) -> DataFrame:
    """Return totals per pickup zone and destination for archived and active trips, flagged by ``archived``."""
    active_parts = [
        (file, part)
        for file in store.ledger().files.values()
        for part in file.archive_parts
    ]
    archived_totals = (
        _archive_table(store)
        .read_parts(sorted({part for _, part in active_parts}))
        .filter(build_file_predicate("part", active_parts))
    )
    active_totals = aggregate_trip_totals(store.read(), REPORT_KEYS).withColumn(
        "archived", lit(False)
    )
    return (
        reaggregate_totals(archived_totals, REPORT_KEYS)
        .withColumn("archived", lit(True))
        .unionByName(active_totals)
    )


def archive_old_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2022 store, archive the first half of the year and return the totals."""
    store = build_2022_store(spark, data_dir)
    archive_before(store, date(2022, 7, 1))
    sum_columns = {
        "revenue": "fare_sum",
        "tip_sum": "tip_sum",
        "distance_sum": "distance_sum",
    }
    return totals_with_archive(store).select(
        "archived",
        *REPORT_KEYS,
        "num_trips",
        "total_tippers",
        col("distance_count").alias("num_distances"),
        *(
            coalesce(column, lit(0.0)).alias(alias)
            for alias, column in sum_columns.items()
        ),
    )


HALF_YEAR_ARCHIVE_SQL = f"""
SELECT pickup_datetime < TIMESTAMP '2022-07-01' AS archived, pickup_zone, dropoff_service_zone, dropoff_borough,
       dropoff_zone, count(*) AS num_trips, count(*) FILTER (tip_amount > 0) AS total_tippers,
       count(trip_distance) AS num_distances, sum(total_amount) AS revenue, sum(tip_amount) AS tip_sum,
       coalesce(sum(trip_distance), 0) AS distance_sum
FROM ({PREPARED_TRIPS_SQL}) GROUP BY ALL
"""
