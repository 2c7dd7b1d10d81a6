"""Data quality commands for validating and repairing raw files."""

from argparse import Namespace
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from fareloom.commands.options import (
    FLEET_OPTION,
    FLEETS_BY_NAME,
    LOOKUP_OPTION,
    OUTPUT_OPTION,
    PERIOD_OPTIONS,
    RAW_TRIPS_OPTIONS,
    command,
    option,
    read_raw_trips,
    required,
)
from fareloom.layout import Fleet
from fareloom.operators.cleaning import filter_by_pickup_period, union_raw_trips
from fareloom.period import Period
from fareloom.plans.preparation import normalize_trips
from fareloom.quality import drift, inputs, rejections, surcharges
from fareloom.reports.revenue import compute_net_revenue
from fareloom.sources.folders import validate_no_path_overlap, write_output
from fareloom.sources.lookup_files import read_lookup
from fareloom.sources.trip_files import read_trip_files
from fareloom.upkeep import repeats
from fareloom.upkeep.loading import with_revision

CHECKS: dict[
    str, Callable[[Mapping[Fleet, DataFrame], DataFrame, Period], DataFrame]
] = {
    "amounts": lambda raw_dfs, lookup_df, period: rejections.count_amount_violations(
        raw_dfs
    ),
    "columns": lambda raw_dfs, lookup_df, period: inputs.profile_fleets(raw_dfs),
    "drift": lambda raw_dfs, lookup_df, period: drift.compute_file_drift(
        union_raw_trips(raw_dfs)
    ),
    "feed-gaps": lambda raw_dfs, lookup_df, period: inputs.find_feed_gaps(
        filter_by_pickup_period(raw_dfs, period)
    ),
    "late-trips": lambda raw_dfs, lookup_df, period: inputs.count_pickup_months_per_file(
        union_raw_trips(raw_dfs)
    ),
    "lookup": lambda raw_dfs, lookup_df, period: inputs.audit_lookup(
        lookup_df, union_raw_trips(raw_dfs)
    ),
    "losses": rejections.losses_by_destination,
    "refunds": lambda raw_dfs, lookup_df, period: compute_net_revenue(
        filter_by_pickup_period(raw_dfs, period)
    ),
    "row-counts": rejections.rows_by_stage,
    "unmatched-ids": lambda raw_dfs, lookup_df, period: rejections.find_unmatched_ids(
        normalize_trips(raw_dfs, period), lookup_df
    ),
}

_SINGLE_FLEET_OPTIONS = [
    FLEET_OPTION,
    required("--source", "raw Parquet files or folders", nargs="+"),
    OUTPUT_OPTION,
]


def _read_files(spark: SparkSession, args: Namespace, paths: list[str]) -> DataFrame:
    validate_no_path_overlap(spark, paths, [args.output])
    return read_trip_files(
        spark, paths, FLEETS_BY_NAME[args.fleet], month_from_name=True
    )


@command(
    option("name", "what to check", choices=CHECKS),
    *RAW_TRIPS_OPTIONS,
    LOOKUP_OPTION,
    *PERIOD_OPTIONS,
    OUTPUT_OPTION,
)
def check(spark: SparkSession, args: Namespace) -> None:
    """Write the selected data quality report for the cleanup job's inputs."""
    raw_dfs = read_raw_trips(spark, args, args.output)
    lookup_df = read_lookup(spark, args.lookup)
    write_output(CHECKS[args.name](raw_dfs, lookup_df, args.period), args.output)


@command(*RAW_TRIPS_OPTIONS, LOOKUP_OPTION, *PERIOD_OPTIONS, OUTPUT_OPTION)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the raw trips that the cleanup job rejects, each with its rejection reason."""
    raw_dfs = read_raw_trips(spark, args, args.output)
    lookup_df = read_lookup(spark, args.lookup)
    write_output(
        rejections.find_rejected_trips(raw_dfs, lookup_df, args.period), args.output
    )


@command(*_SINGLE_FLEET_OPTIONS)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write a fleet's raw trips with duplicates removed."""
    write_output(
        repeats.distinct_trips(
            _read_files(spark, args, args.source), FLEETS_BY_NAME[args.fleet]
        ),
        args.output,
    )


@command(*_SINGLE_FLEET_OPTIONS)
def fill_surcharges(spark: SparkSession, args: Namespace) -> None:
    """Write a fleet's raw trips that are missing a surcharge, with values imputed by route."""
    write_output(
        surcharges.impute_surcharges(_read_files(spark, args, args.source)), args.output
    )


@command(
    *_SINGLE_FLEET_OPTIONS,
    required("--reissues", "the files that were delivered again", nargs="+"),
    option(
        "--summary",
        "write one row per reissue instead of the rows that differ",
        action="store_true",
    ),
)
def compare_reissues(spark: SparkSession, args: Namespace) -> None:
    """Write the differences between reissued files and their previous revisions."""
    fleet = FLEETS_BY_NAME[args.fleet]
    reissued_df = with_revision(_read_files(spark, args, args.reissues), default=1)
    diff_df = repeats.diff_revisions(
        _read_files(spark, args, args.source), reissued_df, fleet
    )
    write_output(
        repeats.summarize_differences(diff_df, fleet) if args.summary else diff_df,
        args.output,
    )


COMMANDS = (check, quarantine, deduplicate, fill_surcharges, compare_reissues)
