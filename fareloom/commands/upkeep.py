"""Commands for loading, maintaining and exporting stored tables."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareloom.commands.options import (
    LOOKUP_OPTION,
    OUTPUT_OPTION,
    PERIOD_OPTIONS,
    PREPARED_TRIPS_OPTION,
    RAW_TRIPS_OPTIONS,
    command,
    option,
    resolve_raw_trip_paths,
    read_prepared_trips,
    read_raw_trips,
    required,
)
from fareloom.layout import FLEETS
from fareloom.period import parse_day
from fareloom.plans.analysis import build_reports
from fareloom.sources.folders import join_path, validate_no_path_overlap, write_output
from fareloom.sources.lookup_files import (
    parse_lookup_lines,
    read_lookup,
    read_numbered_lines,
)
from fareloom.sources.parts import require_committed_parts
from fareloom.sources.scratch import cached
from fareloom.streaming import daily_totals, demand, first_sightings, tips
from fareloom.upkeep.archive import archive_before, totals_with_archive
from fareloom.upkeep.backfill import backfill_period
from fareloom.upkeep.compaction import TARGET_FILE_BYTES, compact_folders
from fareloom.upkeep.loading import reconcile_files, load_paths
from fareloom.upkeep.lookup_editions import LookupStore, relabel_store
from fareloom.upkeep.route_report import RouteReport
from fareloom.upkeep.trip_store import TripStore

_TABLE_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "trips": lambda spark, root: TripStore(spark, root).read(),
    "ledger": lambda spark, root: reconcile_files(TripStore(spark, root)),
    "lookup": lambda spark, root: LookupStore(spark, root).as_lookup(),
    "routes": lambda spark, root: RouteReport(spark, root).read(),
    "busy-spells": demand.read_busy_spells,
    "daily-totals": daily_totals.read_daily_totals,
    "late-trips": daily_totals.read_late_trips,
    "sliding-demand": demand.read_sliding_demand,
    "tips": tips.read_tip_report,
    **{
        f"{fleet.name}-distinct-trips": partial(
            first_sightings.read_distinct_trips, fleet=fleet
        )
        for fleet in FLEETS
    },
    **{
        f"{fleet.name}-refunds": partial(
            first_sightings.read_refund_matches, fleet=fleet
        )
        for fleet in FLEETS
    },
}

_STORE_OPTION = required("--store", "the trip store's folder")
_LOOKUP_VERSION_OPTION = required(
    "--edition", "the CSV file of the lookup's new edition"
)


def _read_lookup_version(spark: SparkSession, args: Namespace) -> DataFrame:
    return parse_lookup_lines(read_numbered_lines(spark, args.edition))


@command(
    *RAW_TRIPS_OPTIONS,
    LOOKUP_OPTION,
    *PERIOD_OPTIONS,
    _STORE_OPTION,
    option(
        "--revision",
        "the edition of files that do not name theirs; 1 is a first reissue",
        type=int,
        default=0,
    ),
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load new monthly files into a trip store, and replace files that were reissued."""
    paths_by_fleet = resolve_raw_trip_paths(spark, args, args.store)
    load_paths(
        TripStore(spark, args.store),
        paths_by_fleet,
        read_lookup(spark, args.lookup),
        args.period,
        args.revision,
    )


@command(*RAW_TRIPS_OPTIONS, LOOKUP_OPTION, *PERIOD_OPTIONS, _STORE_OPTION)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a trip store to cover a longer period."""
    raw_dfs = read_raw_trips(spark, args, args.store)
    backfill_period(
        TripStore(spark, args.store),
        raw_dfs,
        read_lookup(spark, args.lookup),
        args.period,
    )


@command(
    _STORE_OPTION,
    required(
        "--before",
        "the first pickup day that stays",
        type=parse_day,
        metavar="YYYY-MM-DD",
    ),
)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Replace a trip store's old trips with aggregated totals."""
    require_committed_parts(spark, args.store)
    archive_before(TripStore(spark, args.store), args.before)


@command(_STORE_OPTION, OUTPUT_OPTION)
def analyse_store(spark: SparkSession, args: Namespace) -> None:
    """Write the tip, fare and origin-destination reports for a trip store, including its archived totals."""
    validate_no_path_overlap(spark, [args.store], [args.output])
    require_committed_parts(spark, args.store)
    with cached(totals_with_archive(TripStore(spark, args.store))) as totals_df:
        for name, report_df in build_reports(totals_df).items():
            write_output(report_df, join_path(args.output, name))


@command(
    required("--source", "prepared trips in one folder per fleet and pickup month"),
    option(
        "--target-mib",
        "the size that merged files aim at",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files in each folder of fleet and pickup month."""
    compact_folders(spark, args.source, args.target_mib << 20)


@command(_STORE_OPTION, _LOOKUP_VERSION_OPTION)
def relabel(spark: SparkSession, args: Namespace) -> None:
    """Update the zone names in a trip store from a new lookup version."""
    require_committed_parts(spark, args.store)
    relabel_store(TripStore(spark, args.store), _read_lookup_version(spark, args))


@command(
    _LOOKUP_VERSION_OPTION,
    option("--lookup", "the lookup to start from, if not the stored one"),
    OUTPUT_OPTION,
)
def merge_lookup(spark: SparkSession, args: Namespace) -> None:
    """Upsert a new lookup version into the stored lookup table."""
    validate_no_path_overlap(
        spark, filter(None, [args.edition, args.lookup]), [args.output]
    )
    LookupStore(spark, args.output).upsert(
        _read_lookup_version(spark, args),
        args.lookup and read_lookup(spark, args.lookup),
    )


@command(
    PREPARED_TRIPS_OPTION,
    required("--file-month", "the month whose files are merged", metavar="YYYY-MM"),
    OUTPUT_OPTION,
)
def merge_routes(spark: SparkSession, args: Namespace) -> None:
    """Merge one month's files into the stored origin-destination report."""
    RouteReport(spark, args.output).merge(
        read_prepared_trips(spark, args), args.file_month
    )


@command(
    option("name", "what is stored there", choices=_TABLE_READERS),
    required("--source", "its folder"),
    OUTPUT_OPTION,
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the current snapshot of a stored table or streaming output to a plain Parquet directory."""
    validate_no_path_overlap(spark, [args.source], [args.output])
    require_committed_parts(spark, args.source)
    write_output(_TABLE_READERS[args.name](spark, args.source), args.output)


COMMANDS = (
    load,
    backfill,
    archive,
    analyse_store,
    compact,
    relabel,
    merge_lookup,
    merge_routes,
    export,
)
