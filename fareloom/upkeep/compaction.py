"""Merging the small files that monthly loads and late trips leave in the folders of fleet and pickup month.

Spark's file scan packs a folder's small files into tasks of the target size, and each task writes one file, so their
rows are not shuffled. Files of a good size are neither read nor written.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from fareloom.layout import build_schema
from fareloom.plans.monthly_folders import summarize_partitions
from fareloom.session import changed_settings
from fareloom.sources.filed_trips import PARTITION_COLUMNS, DataFile, FiledTrips
from fareloom.sources.literals import create_literal_df

TARGET_FILE_BYTES = 128 << 20

_COUNTS_SCHEMA = build_schema(
    **dict.fromkeys(PARTITION_COLUMNS, StringType()),
    files_before=LongType(),
    files_after=LongType(),
)


def _groups_to_rewrite(
    files: Iterable[DataFile], target_bytes: int
) -> Iterator[list[DataFile]]:
    """For partitions with multiple small files, yield those as one group and each file over twice the target separately."""
    files_by_partition = defaultdict(list)
    for file in files:
        files_by_partition[file.folder].append(file)
    for partition_files in files_by_partition.values():
        if (
            len(
                small_files := [
                    file for file in partition_files if 2 * file.size < target_bytes
                ]
            )
            > 1
        ):
            yield small_files
            yield from (
                [file] for file in partition_files if file.size > 2 * target_bytes
            )


def _rewrite(
    table: FiledTrips, groups: list[list[DataFile]], target_bytes: int
) -> FiledTrips:
    files = [file for group in groups for file in group]
    schema = table.schema(files)

    def read_at_target_size(group: list[DataFile]) -> DataFrame:
        df = table.read_together(group, schema)
        return (
            df if len(group) > 1 else df.repartition(ceil(group[0].size / target_bytes))
        )

    one_file_per_task_conf = {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionNum": None,
        "spark.sql.files.maxRecordsPerFile": "0",
    }
    with changed_settings(table.spark, one_file_per_task_conf):
        return table.replace(
            files, reduce(DataFrame.union, map(read_at_target_size, groups))
        )


def compact_folders(
    spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition until at most one file is under half the target size, without changing any rows.

    Tiny files are mostly Parquet footer and shrink when merged, so compaction repeats until no partition has multiple
    small files. It is therefore idempotent, and the next run completes an interrupted one. Replaced files are left in
    place and listed in :class:`FiledTrips` ``unused_files``, where a retention job may remove them.

    Returns each partition's ``num_trips`` and ``revenue`` after compaction, with ``files_before`` and ``files_after``.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    original_table = table = FiledTrips(spark, root)
    while groups := list(_groups_to_rewrite(table.files, target_bytes)):
        table = _rewrite(table, groups, target_bytes)
    counts_before, counts_after = (
        Counter(file.folder for file in snapshot.files)
        for snapshot in (original_table, table)
    )
    file_counts = create_literal_df(
        spark,
        [
            (*partition, counts_before[partition], counts_after[partition])
            for partition in counts_after
        ],
        _COUNTS_SCHEMA,
    )
    partition_stats = summarize_partitions(table.read()).select(
        *PARTITION_COLUMNS, "num_trips", "revenue"
    )
    join_condition = [
        partition_stats[key].eqNullSafe(file_counts[key]) for key in PARTITION_COLUMNS
    ]
    return partition_stats.join(file_counts, join_condition).select(
        partition_stats["*"], "files_before", "files_after"
    )
