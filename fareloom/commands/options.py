"""Shared CLI options and helpers for declaring subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareloom.layout import FLEETS, Fleet
from fareloom.sources.filed_trips import read_written_trips
from fareloom.sources.folders import validate_no_path_overlap
from fareloom.sources.parts import require_committed_parts
from fareloom.sources.trip_files import read_trip_files
from fareloom.upkeep.trip_store import TripStore

Option = Callable[[ArgumentParser], object]
Job = Callable[[SparkSession, Namespace], None]

FLEETS_BY_NAME = {fleet.name: fleet for fleet in FLEETS}


@dataclass(frozen=True)
class Command:
    """A job with its options. The function's name and docstring become the subcommand's name and help."""

    job: Job
    options: Sequence[Option]


def command(*options: Option) -> Callable[[Job], Command]:
    return lambda job: Command(job, options)


def option(name: str, description: str, **settings) -> Option:
    return lambda parser: parser.add_argument(name, help=description, **settings)


def required(name: str, description: str, **settings) -> Option:
    return option(name, description, required=True, **settings)


def _add_source_or_store_args(parser: ArgumentParser) -> None:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--source", help="a folder of prepared trips")
    input_group.add_argument("--store", help="a trip store")


OUTPUT_OPTION = required("--output", "the folder to write")
LOOKUP_OPTION = required("--lookup", "the zone lookup's CSV file")
FLEET_OPTION = required("--fleet", "whose files these are", choices=FLEETS_BY_NAME)
PERIOD_OPTIONS = [
    required(f"--{bound}-day", f"the period's {bound} day", metavar="YYYY-MM-DD")
    for bound in ("first", "last")
]
PREPARED_TRIPS_OPTION: Option = _add_source_or_store_args
RAW_TRIPS_OPTIONS = [
    option(f"--{name}", "raw Parquet files or folders", nargs="+", default=[])
    for name in FLEETS_BY_NAME
]


def resolve_raw_trip_paths(
    spark: SparkSession, args: Namespace, output_path: str
) -> dict[Fleet, list[str]]:
    """Return the :data:`RAW_TRIPS_OPTIONS` paths by fleet, checking that neither they nor the lookup overlap ``output_path``."""
    paths_by_fleet = {
        fleet: paths for fleet in FLEETS if (paths := getattr(args, fleet.name))
    }
    if not paths_by_fleet:
        raise ValueError("name the files of at least one fleet")
    validate_no_path_overlap(
        spark, [*args.yellow, *args.green, args.lookup], [output_path]
    )
    return paths_by_fleet


def read_raw_trips(
    spark: SparkSession, args: Namespace, output_path: str
) -> dict[Fleet, DataFrame]:
    paths_by_fleet = resolve_raw_trip_paths(spark, args, output_path)
    return {
        fleet: read_trip_files(spark, paths, fleet, month_from_name=True)
        for fleet, paths in paths_by_fleet.items()
    }


def read_prepared_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read trips from the :data:`PREPARED_TRIPS_OPTION` path, checking that it does not overlap :data:`OUTPUT_OPTION`."""
    validate_no_path_overlap(spark, [args.store or args.source], [args.output])
    if args.source:
        return read_written_trips(spark, args.source)
    require_committed_parts(spark, args.store)
    return TripStore(spark, args.store).read()
