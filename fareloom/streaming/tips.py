"""A persisted tip report, updated from a stream of prepared trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType

from fareloom.layout import DESTINATION_COLUMNS, build_schema
from fareloom.operators.totals import aggregate_trip_totals
from fareloom.reports.destinations import build_tip_report
from fareloom.sources.parts import MultipartTable
from fareloom.sources.scratch import cached
from fareloom.streaming.feeds import load_prepared_stream
from fareloom.streaming.sinks import (
    StreamConfig,
    run_to_completion,
    write_part_per_batch,
)

_REPORT_SCHEMA = build_schema(
    **dict.fromkeys(DESTINATION_COLUMNS, StringType()),
    avg_tip=DoubleType(),
    total_tippers=LongType(),
    num_rows=LongType(),
    proportion_tipped=DoubleType(),
)


def start_tip_report(
    trips: DataFrame, output_path: str, run: StreamConfig
) -> StreamingQuery:
    """Publish a new version of the report after every micro-batch.

    The state holds one row of totals per destination, including those below the report's minimum trip count.
    """
    report_table = MultipartTable(trips.sparkSession, output_path, _REPORT_SCHEMA)

    def write_report(batch_id: int, totals: DataFrame) -> None:
        # Cache the batch: sorting reads its input twice, and the state must be updated only once.
        with cached(totals):
            report_table.write(batch_id, build_tip_report(totals))

    return write_part_per_batch(
        aggregate_trip_totals(trips, DESTINATION_COLUMNS),
        report_table,
        run,
        "complete",
        write_report,
    )


def read_tip_report(spark: SparkSession, output_path: str) -> DataFrame:
    return MultipartTable(spark, output_path, _REPORT_SCHEMA).read_latest()


def stream_tips_by_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all 2022 trips and return the final tip report."""
    return read_tip_report(
        spark,
        run_to_completion(start_tip_report, load_prepared_stream(spark, data_dir)),
    )
