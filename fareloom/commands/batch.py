"""Batch commands for cleanup, analysis and the end-to-end pipeline."""

from argparse import Namespace

from pyspark.sql import SparkSession

from fareloom.commands.options import (
    FLEETS_BY_NAME,
    LOOKUP_OPTION,
    OUTPUT_OPTION,
    PERIOD_OPTIONS,
    PREPARED_TRIPS_OPTION,
    command,
    option,
    read_prepared_trips,
    required,
)
from fareloom.layout import METER_COLUMNS
from fareloom.plans.analysis import REPORT_NAMES, run_analysis
from fareloom.plans.chain import run_pipeline
from fareloom.plans.cleanup import CleanupSettings, run_cleanup
from fareloom.plans.monthly_folders import write_monthly_partitions
from fareloom.plans.star_schema import write_star_schema

_CLEANING_OPTIONS = [
    *(
        required(f"--{name}", "raw Parquet files or folders", nargs="+")
        for name in FLEETS_BY_NAME
    ),
    LOOKUP_OPTION,
    *PERIOD_OPTIONS,
    OUTPUT_OPTION,
    option("--keep-null-amounts", "drop negative amounts only", action="store_true"),
    option(
        "--require-unique-ids", "fail if the lookup repeats an id", action="store_true"
    ),
    option(
        "--keep-columns",
        "meter bookkeeping to keep",
        nargs="+",
        default=[],
        choices=METER_COLUMNS,
    ),
]


def _build_cleaning_settings(args: Namespace) -> CleanupSettings:
    return CleanupSettings(
        yellow_paths=args.yellow,
        green_paths=args.green,
        lookup_path=args.lookup,
        period=args.period,
        keep_null_amounts=args.keep_null_amounts,
        require_unique_ids=args.require_unique_ids,
        keep_columns=args.keep_columns,
    )


@command(*_CLEANING_OPTIONS)
def cleanup(spark: SparkSession, args: Namespace) -> None:
    """Clean and combine both fleets' raw trips, add zone names and write the prepared trips."""
    run_cleanup(spark, _build_cleaning_settings(args), args.output)


@command(
    required("--source", "a folder of prepared trips"),
    *(required(f"--{name}", "the folder for this report") for name in REPORT_NAMES),
)
def analyse(spark: SparkSession, args: Namespace) -> None:
    """Write the tip, fare and origin-destination reports from prepared trips."""
    run_analysis(spark, args.source, args.tips, args.fares, args.pairs)


@command(*_CLEANING_OPTIONS)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Run cleanup and analysis, skipping steps completed by a previous run."""
    run_pipeline(spark, _build_cleaning_settings(args), args.output).show()


@command(PREPARED_TRIPS_OPTION, OUTPUT_OPTION)
def file_by_month(spark: SparkSession, args: Namespace) -> None:
    """Copy prepared trips into one folder per fleet and pickup month."""
    write_monthly_partitions(read_prepared_trips(spark, args), args.output)


@command(PREPARED_TRIPS_OPTION, OUTPUT_OPTION)
def star_schema(spark: SparkSession, args: Namespace) -> None:
    """Write prepared trips as a trip fact table and a zone dimension, with keys that stay stable as months are added."""
    write_star_schema(read_prepared_trips(spark, args), args.output)


COMMANDS = (cleanup, analyse, chain, file_by_month, star_schema)
