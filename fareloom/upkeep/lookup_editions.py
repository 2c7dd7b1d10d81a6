"""Upsert a new revision of the zone lookup into the current lookup, and apply it to stored trips.

A revision is a table of lookup rows with a ``line_no`` column. For duplicate IDs, the highest ``line_no`` is used.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import LongType, StringType

from fareloom.functions.logic import first_matching_condition
from fareloom.layout import (
    LOOKUP_LABEL_COLUMNS,
    LOOKUP_SCHEMA,
    LOCATION_ID_COLUMNS,
    get_zone_column_mapping,
    build_schema,
)
from fareloom.operators.joins import broadcast_if_small
from fareloom.operators.zones import filter_valid_lookup_rows, with_location_id
from fareloom.plans.preparation import NUMBERED_LOOKUP_SQL, PREPARED_TRIPS_SQL
from fareloom.sources.folders import join_path, overwrite_and_read
from fareloom.sources.lookup_files import PARSED_LOOKUP_LINES_SQL, parse_lookup_lines
from fareloom.sources.parts import MultipartTable
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.tables import read_table
from fareloom.upkeep.loading import build_2022_store
from fareloom.upkeep.trip_store import TripStore

_MERGED_SCHEMA = build_schema(
    location_id=LongType(),
    **dict.fromkeys([*LOOKUP_LABEL_COLUMNS, "change_kind"], StringType()),
)


def _latest_labels(lookup_updates: DataFrame) -> DataFrame:
    latest_labels = (
        filter_valid_lookup_rows(lookup_updates)
        .groupBy("location_id")
        .agg(max_by(struct(*LOOKUP_LABEL_COLUMNS), "line_no").alias("new"))
    )
    return latest_labels.select("location_id", "new.*")


def upsert_lookup(lookup: DataFrame, lookup_updates: DataFrame) -> DataFrame:
    """Merge updates into the lookup, returning one row per valid ID in either table with its ``change_kind``.

    An ID missing from the updates keeps the existing row that sorts first, so the result is independent of row order.
    """
    labels = struct(*LOOKUP_LABEL_COLUMNS)
    existing = (
        filter_valid_lookup_rows(lookup)
        .groupBy("location_id")
        .agg(F.min(labels).alias("least"), F.max(labels).alias("greatest"))
    )
    incoming = _latest_labels(lookup_updates).select("location_id", labels.alias("new"))
    change_kind = first_matching_condition(
        inserted=isnull("least"),
        kept=isnull("new"),
        unchanged=(col("least") == col("new")) & (col("greatest") == col("new")),
        updated=lit(True),
    )
    merged = existing.join(incoming, "location_id", "full").withColumn(
        "chosen", coalesce("new", "least")
    )
    return merged.select("location_id", "chosen.*", change_kind.alias("change_kind"))


def find_invalid_id_rows(lookup: DataFrame, lookup_updates: DataFrame) -> DataFrame:
    """Return rows with a non-numeric ID from both tables, tagged ``"old"`` or ``"new"`` in the ``edition`` column."""
    combined = lookup.withColumn("edition", lit("old")).unionByName(
        lookup_updates.withColumn("edition", lit("new")), allowMissingColumns=True
    )
    return (
        with_location_id(combined)
        .filter(isnull("location_id"))
        .select("edition", "line_no", *LOOKUP_SCHEMA.names)
    )


class LookupStore:
    """Versioned storage for the merged lookup. Each upsert writes a new version and never overwrites the one it reads."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._versions = MultipartTable(
            spark, join_path(root, "merged"), _MERGED_SCHEMA
        )
        self.unusable_path = join_path(root, "unusable")

    def read(self) -> DataFrame:
        return self._versions.read_latest()

    def as_lookup(self) -> DataFrame:
        """Return the merged lookup in the raw lookup schema, for use in trip cleaning."""
        return self.read().select(
            col("location_id").cast("string").alias("LocationID"), *LOOKUP_LABEL_COLUMNS
        )

    def upsert(
        self, lookup_updates: DataFrame, lookup: DataFrame | None = None
    ) -> None:
        """Merge updates into ``lookup`` (the stored lookup by default) and quarantine rows with an invalid ID."""
        lookup = self.as_lookup() if lookup is None else lookup
        overwrite_and_read(
            find_invalid_id_rows(lookup, lookup_updates), self.unusable_path
        )
        self._versions.write(
            self._versions.next_number(), upsert_lookup(lookup, lookup_updates)
        )


def relabel(trips: DataFrame, lookup_updates: DataFrame) -> DataFrame:
    """Update pickup and dropoff labels for the IDs in ``lookup_updates``, without dropping or duplicating trips.

    ``relabelled`` is true for trips whose labels were changed by this or an earlier run.
    """
    new_label_columns = [f"_new_{label}" for label in LOOKUP_LABEL_COLUMNS]
    latest_labels = broadcast_if_small(_latest_labels(lookup_updates)).toDF(
        "_zone_id", *new_label_columns
    )
    is_matched = isnotnull("_zone_id")
    if "relabelled" not in trips.columns:
        trips = trips.withColumn("relabelled", lit(False))
    for trip_end, id_column in LOCATION_ID_COLUMNS.items():
        label_columns = list(get_zone_column_mapping(trip_end).values())
        is_changed = is_matched & (array(*label_columns) != array(*new_label_columns))
        update_exprs = {
            old: when(is_matched, col(new)).otherwise(col(old))
            for old, new in zip(label_columns, new_label_columns)
        }
        trips = (
            trips.join(latest_labels, col(id_column) == col("_zone_id"), "left")
            .withColumns({**update_exprs, "relabelled": col("relabelled") | is_changed})
            .drop("_zone_id", *new_label_columns)
        )
    return trips


def relabel_store(store: TripStore, lookup_updates: DataFrame) -> None:
    """Relabel the stored trips without rereading raw files. The old rows stay visible until the rewrite is committed."""
    manifest = store.ledger()
    if manifest.files:
        trips = relabel(store.read("revision", "relabelled"), lookup_updates)
        store.commit(
            trips,
            [replace(file, parts=[]) for file in manifest.files.values()],
            manifest.period,
        )


def upsert_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer revision of the zone lookup and return the stored result."""
    store = LookupStore(spark, new_scratch_path(spark, "lookup"))
    lookup_updates = parse_lookup_lines(
        read_table(spark, data_dir, "zone_lookup_lines")
    )
    store.upsert(lookup_updates, read_table(spark, data_dir, "zone_lookup"))
    return store.read()


def relabel_prepared_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored 2022 trips with zone names from the newer lookup revision."""
    store = build_2022_store(spark, data_dir)
    relabel_store(
        store, parse_lookup_lines(read_table(spark, data_dir, "zone_lookup_lines"))
    )
    return store.read("relabelled")


_LATEST_LABELS_SQL = f"""
SELECT trim(LocationID)::BIGINT AS location_id, arg_max([Borough, Zone, service_zone], line_no) AS labels
FROM ({PARSED_LOOKUP_LINES_SQL}) WHERE regexp_full_match(LocationID, ' *[+-]?[0-9]+ *') GROUP BY 1
"""

MERGED_LOOKUP_SQL = f"""
WITH old AS (
    SELECT location_id,
           list([Borough, Zone, service_zone] ORDER BY Borough NULLS FIRST, Zone NULLS FIRST, service_zone NULLS FIRST)
               AS rows
    FROM ({NUMBERED_LOOKUP_SQL}) WHERE location_id IS NOT NULL GROUP BY ALL
), chosen AS (
    SELECT *, coalesce(labels, rows[1]) AS result FROM old FULL JOIN ({_LATEST_LABELS_SQL}) USING (location_id)
)
SELECT location_id, result[1] AS Borough, result[2] AS Zone, result[3] AS service_zone,
       CASE WHEN rows IS NULL THEN 'inserted' WHEN labels IS NULL THEN 'kept'
            WHEN len([1 FOR old_row IN rows IF old_row IS DISTINCT FROM labels]) = 0 THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM chosen
"""

RELABELLED_TRIPS_SQL = f"""
WITH latest AS ({_LATEST_LABELS_SQL})
SELECT * EXCLUDE (names) REPLACE (
           names[1] AS pickup_borough, names[2] AS pickup_zone, names[3] AS pickup_service_zone,
           names[4] AS dropoff_borough, names[5] AS dropoff_zone, names[6] AS dropoff_service_zone
       ),
       names IS DISTINCT FROM [
           pickup_borough, pickup_zone, pickup_service_zone, dropoff_borough, dropoff_zone, dropoff_service_zone
       ] AS relabelled
FROM (
    SELECT t.*, coalesce(p.labels, [pickup_borough, pickup_zone, pickup_service_zone])
                || coalesce(d.labels, [dropoff_borough, dropoff_zone, dropoff_service_zone]) AS names
    FROM ({PREPARED_TRIPS_SQL}) t
    LEFT JOIN latest p ON p.location_id = t.PULocationID LEFT JOIN latest d ON d.location_id = t.DOLocationID
)
"""
