"""Resumable pipeline that runs the cleanup job and then the analysis job.

Each completed output is committed with lineage metadata. A rerun skips outputs whose lineage still matches and
rebuilds the rest. The two jobs share only the prepared trips written to storage.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import LongType, StringType

from fareloom.functions.numbers import sum_or_zero
from fareloom.layout import build_schema
from fareloom.plans.analysis import REPORT_NAMES, analyse
from fareloom.plans.cleanup import CleanupSettings, run_cleanup
from fareloom.sources.folders import (
    read_commit_metadata,
    join_path,
    mark_finished,
    validate_no_path_overlap,
    overwrite_and_read,
    require_committed,
)
from fareloom.sources.literals import create_literal_df

logger = logging.getLogger(__name__)

_RUN_SUMMARY_SCHEMA = build_schema(
    dataset=StringType(), num_rows=LongType(), num_trips=LongType()
)


def run_pipeline(
    spark: SparkSession, settings: CleanupSettings, output_root: str
) -> DataFrame:
    """Bring ``prepared``, ``tips``, ``fares`` and ``pairs`` under ``output_root`` up to date.

    Return the row count and the number of trips represented for both raw inputs and each output.
    """
    run_cleanup_if_stale(spark, settings, output_root)
    refresh_stale_reports(spark, output_root)
    row_counts = read_commit_metadata(spark, join_path(output_root, "prepared"))[
        "row_counts"
    ]
    dataset_counts = {
        name: (num_rows, num_rows) for name, num_rows in row_counts.items()
    }
    dataset_counts.update(
        {
            name: read_commit_metadata(spark, join_path(output_root, name))["size"]
            for name in REPORT_NAMES
        }
    )
    return create_literal_df(
        spark,
        [(name, *counts) for name, counts in dataset_counts.items()],
        _RUN_SUMMARY_SCHEMA,
    )


def run_cleanup_if_stale(
    spark: SparkSession, settings: CleanupSettings, output_root: str
) -> None:
    """Run the cleanup job unless it has already completed with the same settings and input files."""
    prepared_path = join_path(output_root, "prepared")
    validate_no_path_overlap(
        spark,
        settings.input_paths(),
        [prepared_path, *(join_path(output_root, name) for name in REPORT_NAMES)],
    )
    lineage = {
        "files": _fingerprint(spark, settings.input_paths()),
        "period": settings.period.as_text(),
        "keep_null_amounts": settings.keep_null_amounts,
        "require_unique_ids": settings.require_unique_ids,
        "keep_columns": list(settings.keep_columns),
    }
    if not _is_up_to_date(spark, prepared_path, lineage):
        row_counts = run_cleanup(spark, settings, prepared_path).row_counts
        mark_finished(
            spark,
            prepared_path,
            {"made_from": lineage, "run": uuid.uuid4().hex, "row_counts": row_counts},
        )


def refresh_stale_reports(spark: SparkSession, output_root: str) -> None:
    """Rebuild the reports that are missing, partially written or older than the prepared trips."""
    prepared_path = join_path(output_root, "prepared")
    lineage = {"run": require_committed(spark, prepared_path)["run"]}
    report_paths = {name: join_path(output_root, name) for name in REPORT_NAMES}
    stale_paths = {
        name: path
        for name, path in report_paths.items()
        if not _is_up_to_date(spark, path, lineage)
    }
    if not stale_paths:
        return
    with analyse(spark.read.parquet(prepared_path)) as analysis:
        for name, path in stale_paths.items():
            written_report = overwrite_and_read(
                analysis.reports[name], path
            ).withColumnRenamed("num_rows", "num_trips")
            counts = written_report.agg(count("*"), sum_or_zero("num_trips")).first()
            mark_finished(spark, path, {"made_from": lineage, "size": list(counts)})


def _is_up_to_date(spark: SparkSession, folder: str, made_from: dict) -> bool:
    metadata = read_commit_metadata(spark, folder)
    is_current = metadata is not None and metadata["made_from"] == made_from
    logger.info("%s %s", "keeping" if is_current else "writing", folder)
    return is_current


def _fingerprint(spark: SparkSession, paths: list[str]) -> int:
    """Hash the file metadata under ``paths`` to detect added, removed or rewritten files without reading them."""
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
