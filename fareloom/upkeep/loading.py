"""Load monthly files into a trip store exactly once, and replace them when they are reissued."""

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import LongType, StringType

from fareloom.layout import FLEETS, YELLOW, Fleet, build_schema
from fareloom.operators.cleaning import union_raw_trips
from fareloom.period import Period
from fareloom.plans.preparation import (
    PREPARED_REISSUES_SQL,
    PREPARED_TRIPS_SQL,
    RAW_TRIPS_SQL,
    prepare_trips,
)
from fareloom.sources.literals import create_literal_df
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.tables import YEAR_2022, fleet_path, read_table, table_path
from fareloom.sources.trip_files import list_trip_files, read_listed_files
from fareloom.upkeep.trip_store import (
    FILE_KEY,
    Manifest,
    MonthlyFile,
    SourceFile,
    TripStore,
    build_file_predicate,
)

logger = logging.getLogger(__name__)

_LEDGER_SCHEMA = build_schema(
    **dict.fromkeys(FILE_KEY, StringType()), raw_rows=LongType()
)


def with_revision(df: DataFrame, default: int | None = 0) -> DataFrame:
    """Set ``revision`` to ``default`` where the column is missing or null."""
    explicit_revision = (
        col("revision").cast("int") if "revision" in df.columns else lit(None)
    )
    return df.withColumn(
        "revision", coalesce(explicit_revision, lit(default).cast("int"))
    )


def _with_default_revisions(
    raw_by_fleet: Mapping[Fleet, DataFrame],
) -> dict[Fleet, DataFrame]:
    return {fleet: with_revision(df) for fleet, df in raw_by_fleet.items()}


def _count_rows_per_revision(raw_df: DataFrame, group_column: str) -> list[Row]:
    revision_counts = (
        raw_df.groupBy("file_month", group_column, "revision").count().collect()
    )
    if any(row.file_month is None for row in revision_counts):
        raise ValueError("every raw row needs a file_month")
    return revision_counts


def list_file_revisions(raw_by_fleet: Mapping[Fleet, DataFrame]) -> list[MonthlyFile]:
    """List the monthly file revisions in the raw tables, oldest first. A missing ``revision`` defaults to 0.

    Only one row per revision is collected to the driver, regardless of its trip count.
    """
    revision_counts = _count_rows_per_revision(
        union_raw_trips(
            _with_default_revisions(raw_by_fleet), keep_columns=["revision"]
        ),
        "taxi_type",
    )
    return [
        MonthlyFile(fleet, month, revision, row_count)
        for month, fleet, revision, row_count in sorted(revision_counts)
    ]


def prepare_files(
    raw_by_fleet: Mapping[Fleet, DataFrame],
    files: Iterable[MonthlyFile],
    lookup: DataFrame,
    period: Period,
) -> DataFrame:
    """Return the prepared trips for the given file revisions, including the ``revision`` column."""
    trips = prepare_trips(
        _with_default_revisions(raw_by_fleet), lookup, period, keep_columns=["revision"]
    )
    return trips.filter(
        build_file_predicate("revision", [(file, file.revision) for file in files])
    )


def _select_pending_files(
    manifest: Manifest, candidate_files: Iterable[MonthlyFile], period: Period
) -> list[MonthlyFile]:
    """Return each file's latest revision unless it or a later one is stored. Candidates must be sorted oldest first."""
    if manifest.period not in (None, period):
        raise ValueError(
            f"the store holds {manifest.period}; widen it with a backfill before loading {period}"
        )
    latest_by_key = {file.key: file for file in candidate_files}
    for key in latest_by_key.keys() & manifest.files.keys():
        file, stored_file = latest_by_key[key], manifest.files[key]
        if (
            file.revision == stored_file.revision
            and file.raw_rows != stored_file.raw_rows
        ):
            logger.warning(
                "%s has changed since it was loaded, and needs a higher revision to be loaded again",
                key,
            )
    pending_files = [file for file in latest_by_key.values() if manifest.lacks(file)]
    logger.info(
        "loading %d of %d offered files", len(pending_files), len(latest_by_key)
    )
    return pending_files


def _split_into_batches(
    files: list[MonthlyFile], batch_size: int
) -> Iterator[list[MonthlyFile]]:
    return (
        files[start : start + batch_size] for start in range(0, len(files), batch_size)
    )


def load_files(
    store: TripStore,
    raw_by_fleet: Mapping[Fleet, DataFrame],
    lookup: DataFrame,
    period: Period,
    files_per_commit: int = 24,
) -> list[MonthlyFile]:
    """Load new files and newer revisions from the raw tables, and return the files that were loaded.

    A newer revision replaces all rows of the previous one, even if all of its own rows are filtered out. Other files
    are skipped, so redelivery in any order is safe. A failure loses progress on at most ``files_per_commit`` files.
    """
    pending_files = _select_pending_files(
        store.ledger(), list_file_revisions(raw_by_fleet), period
    )
    for batch in _split_into_batches(pending_files, files_per_commit):
        store.commit(prepare_files(raw_by_fleet, batch, lookup, period), batch, period)
    return pending_files


def _read_sources(
    spark: SparkSession,
    sources: Iterable[SourceFile],
    fleet: Fleet,
    revision: int | None,
) -> DataFrame:
    """Read source files, adding missing schema columns as nulls so the result does not depend on how files are batched."""
    df = with_revision(
        read_listed_files(spark, [source.path for source in sources], fleet), revision
    )
    missing_fields = [field for field in fleet.schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def _find_sources(
    spark: SparkSession, manifest: Manifest, paths: Sequence[str], fleet: Fleet
) -> list[SourceFile]:
    """List the Parquet files under ``paths`` with the revisions they contain. Only new or modified files are scanned."""
    listed_sources = {
        SourceFile(*row) for row in list_trip_files(spark, paths).collect()
    }
    known_sources = [
        source for source in manifest.sources.values() if source in listed_sources
    ]
    revisions_by_path = defaultdict(list)
    if sources_to_scan := listed_sources.difference(known_sources):
        df = _read_sources(spark, sources_to_scan, fleet, revision=None)
        for month, path, revision, row_count in _count_rows_per_revision(
            df, "source_path"
        ):
            revisions_by_path[path].append((month, revision, row_count))
    return known_sources + [
        replace(source, editions=revisions_by_path[source.path])
        for source in sources_to_scan
    ]


def load_paths(
    store: TripStore,
    paths: Mapping[Fleet, Sequence[str]],
    lookup: DataFrame,
    period: Period,
    revision: int = 0,
    files_per_commit: int = 24,
) -> list[MonthlyFile]:
    """Incrementally load the Parquet files under ``paths``, with the same semantics as :func:`load_files`.

    The manifest tracks each Parquet file's size, modification time and revisions. A file is read only if it is new,
    modified or contains a pending revision. ``revision`` is the default for rows that do not specify one.
    """
    manifest = store.ledger()
    raw_row_counts = Counter()
    sources_by_revision = defaultdict(set)
    sources_by_fleet = {
        fleet: _find_sources(store.spark, manifest, fleet_paths, fleet)
        for fleet, fleet_paths in paths.items()
    }
    for fleet, source in (
        (fleet, source)
        for fleet in sources_by_fleet
        for source in sources_by_fleet[fleet]
    ):
        for month, explicit_revision, row_count in source.editions:
            revision_key = (
                month,
                fleet.name,
                revision if explicit_revision is None else explicit_revision,
            )
            raw_row_counts[revision_key] += row_count
            sources_by_revision[revision_key].add(source)
    candidate_files = (
        MonthlyFile(fleet, month, file_revision, row_count)
        for (month, fleet, file_revision), row_count in sorted(raw_row_counts.items())
    )
    pending_files = _select_pending_files(manifest, candidate_files, period)
    untracked_sources = (
        set().union(*sources_by_fleet.values()).difference(manifest.sources.values())
    )
    for batch in _split_into_batches(pending_files, files_per_commit):
        batch_sources = set().union(
            *(
                sources_by_revision[file.file_month, file.taxi_type, file.revision]
                for file in batch
            )
        )
        raw_by_fleet = {
            fleet: _read_sources(store.spark, fleet_sources, fleet, revision).drop(
                "source_path"
            )
            for fleet in sources_by_fleet
            if (fleet_sources := batch_sources.intersection(sources_by_fleet[fleet]))
        }
        store.commit(
            prepare_files(raw_by_fleet, batch, lookup, period),
            batch,
            period,
            untracked_sources,
        )
    if untracked_sources and not pending_files:
        store.commit(store.read("revision").limit(0), [], period, untracked_sources)
    return pending_files


def reconcile_files(store: TripStore) -> DataFrame:
    """Return each file's raw row count from the manifest, alongside its actual row count and revenue in the store."""
    entries = [(*file.key, file.raw_rows) for file in store.ledger().files.values()]
    agg_exprs = [
        count("*").alias("stored_rows"),
        F.sum("total_amount").alias("revenue"),
    ]
    stored_totals = store.read().groupBy(*FILE_KEY).agg(*agg_exprs)
    reconciliation = create_literal_df(store.spark, entries, _LEDGER_SCHEMA).join(
        stored_totals, list(FILE_KEY), "left"
    )
    return reconciliation.withColumns(
        {name: coalesce(name, lit(0)) for name in ("stored_rows", "revenue")}
    )


def build_2022_store(spark: SparkSession, data_dir: str) -> TripStore:
    """Create a store and load both fleets' prepared 2022 trips into it."""
    store = TripStore(spark, new_scratch_path(spark, "trip-store"))
    paths = {fleet: [fleet_path(data_dir, fleet)] for fleet in FLEETS}
    load_paths(store, paths, read_table(spark, data_dir, "zone_lookup"), YEAR_2022)
    return store


def apply_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored 2022 trips after each reissued yellow file has replaced its previous revision."""
    store = build_2022_store(spark, data_dir)
    reissue_paths = {YELLOW: [table_path(data_dir, "yellow_reissues")]}
    load_paths(
        store, reissue_paths, read_table(spark, data_dir, "zone_lookup"), YEAR_2022
    )
    return store.read("revision")


FILE_RECONCILIATION_SQL = f"""
SELECT taxi_type, file_month, raw_rows, coalesce(stored_rows, 0) AS stored_rows, coalesce(revenue, 0) AS revenue
FROM (SELECT taxi_type, file_month, count(*) AS raw_rows FROM ({RAW_TRIPS_SQL}) GROUP BY ALL)
LEFT JOIN (
    SELECT taxi_type, file_month, count(*) AS stored_rows, sum(total_amount) AS revenue
    FROM ({PREPARED_TRIPS_SQL}) GROUP BY ALL
) USING (taxi_type, file_month)
"""

TRIPS_AFTER_REISSUES_SQL = f"""
SELECT *, 0 AS revision FROM ({PREPARED_TRIPS_SQL})
WHERE taxi_type = 'green' OR file_month NOT IN (SELECT file_month FROM yellow_reissues)
UNION ALL BY NAME SELECT * FROM ({PREPARED_REISSUES_SQL})
"""
