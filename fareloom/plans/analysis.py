"""Analysis job that builds the tip, fare and origin-destination reports from prepared trips."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareloom.functions.numbers import sum_or_zero
from fareloom.layout import DESTINATION_COLUMNS, ZONE_PAIR_COLUMNS
from fareloom.operators.totals import reaggregate_totals, aggregate_trip_totals
from fareloom.plans.preparation import prepared_trips
from fareloom.reports.destinations import (
    FARE_REPORT_SQL,
    PAIR_REPORT_SQL,
    TIP_REPORT_SQL,
    build_fare_report,
    build_pair_report,
    build_tip_report,
)
from fareloom.sources.filed_trips import read_written_trips
from fareloom.sources.folders import (
    join_path,
    validate_no_path_overlap,
    overwrite_and_read,
)
from fareloom.sources.scratch import cached, new_scratch_path

logger = logging.getLogger(__name__)

REPORT_NAMES = ("tips", "fares", "pairs")
REPORT_KEYS = ("pickup_zone", *DESTINATION_COLUMNS)


@dataclass(frozen=True)
class AnalysisResult:
    """The input row count and the reports, keyed by name."""

    input_rows: int
    reports: dict[str, DataFrame]


def build_reports(totals: DataFrame) -> dict[str, DataFrame]:
    """Build the three reports, keyed by name, from totals at the grain of :data:`REPORT_KEYS` or finer."""
    destination_totals = reaggregate_totals(totals, DESTINATION_COLUMNS)
    return {
        "tips": build_tip_report(destination_totals),
        "fares": build_fare_report(destination_totals),
        "pairs": build_pair_report(reaggregate_totals(totals, ZONE_PAIR_COLUMNS)),
    }


@contextmanager
def analyse(trips: DataFrame) -> Iterator[AnalysisResult]:
    """Compute the input row count and all three reports from a single scan of the trips.

    The scan produces totals per pickup zone and destination, so their row count is bounded by the number of zone
    pairs. The totals stay cached until the context manager exits.
    """
    with cached(aggregate_trip_totals(trips, REPORT_KEYS)) as totals:
        input_rows = totals.agg(sum_or_zero("num_trips")).first()[0]
        logger.info("analysing %d prepared trips", input_rows)
        yield AnalysisResult(input_rows, build_reports(totals))


def run_analysis(
    spark: SparkSession,
    source_path: str,
    tips_path: str,
    fares_path: str,
    pairs_path: str,
) -> AnalysisResult:
    """Write the three reports in rank order, overwriting existing output, and read them back."""
    output_paths = {"tips": tips_path, "fares": fares_path, "pairs": pairs_path}
    validate_no_path_overlap(spark, [source_path], output_paths.values())
    with analyse(
        read_written_trips(spark, source_path, pathGlobFilter="*.parquet")
    ) as analysis:
        written_reports = {
            name: overwrite_and_read(report, output_paths[name])
            for name, report in analysis.reports.items()
        }
    return AnalysisResult(analysis.input_rows, written_reports)


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three reports, tagging each row with its ``report`` name and filling missing columns with null."""
    tagged_reports = [
        report.withColumnRenamed("num_rows", "num_trips").withColumn(
            "report", lit(name)
        )
        for name, report in reports.items()
    ]
    metric_columns = [
        "num_trips",
        "avg_fare",
        "avg_tip",
        "avg_distance",
        "total_tippers",
        "proportion_tipped",
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_reports,
    )
    return combined.select(
        "report", *DESTINATION_COLUMNS, "pickup_zone", *metric_columns
    )


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared trips for 2022, run the analysis on those files and return the union of its reports."""
    scratch_path = new_scratch_path(spark, "analysis")
    source_path = join_path(scratch_path, "prepared")
    prepared_trips(spark, data_dir).write.parquet(source_path)
    analysis = run_analysis(
        spark, source_path, *(join_path(scratch_path, name) for name in REPORT_NAMES)
    )
    return union_reports(analysis.reports)


COMBINED_REPORTS_SQL = f"""
SELECT report, dropoff_service_zone, dropoff_borough, dropoff_zone, pickup_zone, num_trips,
       avg_fare, avg_tip, avg_distance, total_tippers, proportion_tipped
FROM (
    SELECT 'tips' AS report, num_rows AS num_trips, * FROM ({TIP_REPORT_SQL})
    UNION ALL BY NAME SELECT 'fares' AS report, * FROM ({FARE_REPORT_SQL})
    UNION ALL BY NAME SELECT 'pairs' AS report, * FROM ({PAIR_REPORT_SQL})
)
"""
