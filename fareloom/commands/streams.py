"""Structured Streaming commands that process trip files from landing directories."""

from argparse import Namespace

from pyspark.sql import SparkSession

from fareloom.commands.options import (
    FLEET_OPTION,
    FLEETS_BY_NAME,
    LOOKUP_OPTION,
    OUTPUT_OPTION,
    PERIOD_OPTIONS,
    command,
    option,
    required,
)
from fareloom.layout import GREEN, YELLOW
from fareloom.sources.folders import validate_no_path_overlap
from fareloom.sources.lookup_files import read_lookup
from fareloom.streaming.cleanup import start_cleanup
from fareloom.streaming.daily_totals import start_daily_totals
from fareloom.streaming.demand import start_busy_spells, start_sliding_demand
from fareloom.streaming.feeds import stream_prepared_trips, stream_raw_trips
from fareloom.streaming.first_sightings import (
    start_deduplication,
    start_refund_matching,
)
from fareloom.streaming.sinks import StreamConfig
from fareloom.streaming.tips import start_tip_report

_PREPARED_TRIP_STREAMS = {
    "busy-spells": start_busy_spells,
    "cleanup": start_cleanup,
    "daily-totals": start_daily_totals,
    "sliding-demand": start_sliding_demand,
    "tips": start_tip_report,
}

_RAW_TRIP_STREAMS = {
    "distinct-trips": start_deduplication,
    "refunds": start_refund_matching,
}

_LANDING_DIR_HELP = "the folder in which raw Parquet files arrive"
_STREAM_OPTIONS = [
    OUTPUT_OPTION,
    required(
        "--checkpoint", "the shared folder in which the stream keeps its progress"
    ),
    option(
        "--interval", 'keep running, with a batch every so often, such as "15 minutes"'
    ),
    option(
        "--files-per-batch",
        "take at most so many of a fleet's files at a time; results stay the same",
        type=int,
    ),
]


@command(
    option("name", "which output", choices=_PREPARED_TRIP_STREAMS),
    *(required(f"--{name}", _LANDING_DIR_HELP) for name in FLEETS_BY_NAME),
    LOOKUP_OPTION,
    *PERIOD_OPTIONS,
    *_STREAM_OPTIONS,
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Prepare both fleets' trips as their files arrive, and incrementally update the selected output."""
    validate_no_path_overlap(
        spark, [args.yellow, args.green, args.lookup], [args.output, args.checkpoint]
    )
    landing_dirs = {YELLOW: args.yellow, GREEN: args.green}
    trips_df = stream_prepared_trips(
        landing_dirs, read_lookup(spark, args.lookup), args.period, args.files_per_batch
    )
    _PREPARED_TRIP_STREAMS[args.name](
        trips_df, args.output, StreamConfig(args.checkpoint, args.interval)
    ).awaitTermination()


@command(
    option("name", "which output", choices=_RAW_TRIP_STREAMS),
    FLEET_OPTION,
    required("--source", _LANDING_DIR_HELP),
    *_STREAM_OPTIONS,
)
def stream_raw(spark: SparkSession, args: Namespace) -> None:
    """Stream one fleet's raw files to deduplicate trips or match refunds."""
    validate_no_path_overlap(spark, [args.source], [args.output, args.checkpoint])
    fleet = FLEETS_BY_NAME[args.fleet]
    raw_df = stream_raw_trips(spark, args.source, fleet, args.files_per_batch)
    _RAW_TRIP_STREAMS[args.name](
        raw_df, fleet, args.output, StreamConfig(args.checkpoint, args.interval)
    ).awaitTermination()


COMMANDS = (stream, stream_raw)
