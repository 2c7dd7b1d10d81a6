"""Cleanup job that builds one table of prepared trips from both fleets' raw files and a zone lookup."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from fareloom.layout import GREEN, YELLOW, Fleet
from fareloom.operators.zones import validate_unique_ids
from fareloom.period import Period
from fareloom.plans.preparation import prepare_trips
from fareloom.sources.folders import validate_no_path_overlap, overwrite_and_read
from fareloom.sources.lookup_files import read_lookup
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.tables import THROUGH_MARCH_2023, table_path, all_yellow_paths
from fareloom.sources.trip_files import read_trip_files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanupSettings:
    """Input paths and filter options for the cleanup job. A fleet may have several paths, such as one per year.

    ``keep_columns`` lists taximeter metadata columns that would otherwise be dropped, such as ``payment_type``.
    """

    yellow_paths: str | Sequence[str]
    green_paths: str | Sequence[str]
    lookup_path: str
    period: Period
    keep_null_amounts: bool = False
    require_unique_ids: bool = False
    keep_columns: Sequence[str] = ()

    def fleet_paths(self) -> dict[Fleet, list[str]]:
        paths_by_fleet = {YELLOW: self.yellow_paths, GREEN: self.green_paths}
        return {
            fleet: [paths] if isinstance(paths, str) else list(paths)
            for fleet, paths in paths_by_fleet.items()
        }

    def input_paths(self) -> list[str]:
        return [
            *(path for paths in self.fleet_paths().values() for path in paths),
            self.lookup_path,
        ]


@dataclass(frozen=True)
class CleanupResult:
    """The written trips and the ``raw_yellow``, ``raw_green`` and ``prepared`` row counts."""

    trips: DataFrame
    row_counts: dict[str, int]


def run_cleanup(
    spark: SparkSession, settings: CleanupSettings, output_path: str
) -> CleanupResult:
    """Write the prepared trips, overwriting existing output so that an interrupted run is safe to retry.

    Invalid paths and schemas are rejected before the output is modified. Trip data is scanned once: the raw counts
    read no columns, and the output count is observed during the write.
    """
    validate_no_path_overlap(spark, settings.input_paths(), [output_path])
    raw_by_fleet = {
        fleet: read_trip_files(spark, paths, fleet)
        for fleet, paths in settings.fleet_paths().items()
    }
    if any("revision" in df.columns for df in raw_by_fleet.values()):
        logger.warning(
            "the cleanup reads every edition of a reissued file; a load would keep only the newest"
        )
    lookup = read_lookup(spark, settings.lookup_path)
    if settings.require_unique_ids:
        validate_unique_ids(lookup)
    prepared = prepare_trips(
        raw_by_fleet,
        lookup,
        settings.period,
        settings.keep_null_amounts,
        settings.keep_columns,
    )

    row_counts = {f"raw_{fleet.name}": df.count() for fleet, df in raw_by_fleet.items()}
    observation = Observation()
    written_trips = overwrite_and_read(
        prepared.observe(observation, count("*").alias("prepared")), output_path
    )
    row_counts.update(observation.get)
    logger.info("cleanup wrote %s; rows: %s", output_path, row_counts)
    return CleanupResult(written_trips, row_counts)


def cleanup_across_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleanup job for 2022 and Q1 2023. The 2023 yellow files have a different schema."""
    settings = CleanupSettings(
        yellow_paths=all_yellow_paths(data_dir),
        green_paths=table_path(data_dir, "green_trips"),
        lookup_path=table_path(data_dir, "zone_lookup"),
        period=THROUGH_MARCH_2023,
    )
    return run_cleanup(spark, settings, new_scratch_path(spark, "prepared")).trips
