"""Trips in one folder per fleet and pickup month, some of whose files have been replaced by merged ones.

Merged files lie in numbered parts below ``_merged``. A part counts once it is marked as finished, and the same mark
names the files that no longer count, so every trip is there exactly once wherever a job stops. No file is ever
removed here. A plain Parquet reader skips ``_merged`` and sees the original files, for as long as those are kept.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from fareloom.layout import PREPARED_SCHEMA, build_schema
from fareloom.sources.folders import (
    COMMIT_MARKER,
    read_commit_metadata,
    join_path,
    mark_finished,
    matching_paths,
    write_partitioned_parquet,
)
from fareloom.sources.literals import create_literal_df
from fareloom.sources.trip_files import (
    RECURSIVE_READ_OPTIONS,
    HIVE_NULL_PARTITION,
    as_literal_path,
    list_trip_files,
)

PARTITION_COLUMNS = ("taxi_type", "pickup_month")

_COMPACTED_DIR = "_merged"
_PARTITION_PATH_PATTERN = re.compile(
    rf"(?P<part>/{_COMPACTED_DIR}/part=\d+)?/taxi_type=([^/]*)/pickup_month=([^/]*)/[^/]+$"
)


class DataFile(NamedTuple):
    """Metadata for one data file.

    ``name`` is the path relative to the table root, and ``folder`` holds the values of the :data:`PARTITION_COLUMNS`.
    """

    uri: str
    size: int
    name: str
    folder: tuple[str | None, ...]
    is_merged: bool

    @classmethod
    def at(cls, uri: str, size: int) -> "DataFile":
        if not (path_match := _PARTITION_PATH_PATTERN.search(uri)):
            raise ValueError(
                f"{uri} does not lie in a folder of its fleet and pickup month"
            )
        partition_values = tuple(
            None if value == HIVE_NULL_PARTITION else unquote(unquote(value))
            for value in path_match.groups()[1:]
        )
        return cls(
            uri, size, path_match[0], partition_values, path_match["part"] is not None
        )


class FiledTrips:
    """A snapshot of the table at ``root``, with its active ``files`` and the ``unused_files`` that were replaced.

    New files may be appended at any time under unique names. Only one job at a time may replace files.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        committed_parts = [
            self._part(part_number)
            for part_number in _part_numbers(spark, root, COMMIT_MARKER)
        ]
        replaced_file_sizes = (
            read_commit_metadata(spark, committed_parts[-1])["replaced"]
            if committed_parts
            else {}
        )
        all_files = sorted(
            DataFile.at(row.path, row.size)
            for row in list_trip_files(spark, [root, *committed_parts]).collect()
        )
        self.files = [
            file
            for file in all_files
            if replaced_file_sizes.get(file.name) != file.size
        ]
        self.unused_files = [
            file
            for file in all_files
            if replaced_file_sizes.get(file.name) == file.size
        ]

    def _part(self, part_number: int) -> str:
        return join_path(self.root, _COMPACTED_DIR, f"part={part_number}")

    def schema(self, files: Collection[DataFile]) -> StructType:
        """Return the merged schema of ``files``, with the partition columns last."""
        paths = _paths(files)
        merged_schema = (
            self.spark.read.parquet(
                *paths, mergeSchema=True, **RECURSIVE_READ_OPTIONS
            ).schema
            if paths
            else PREPARED_SCHEMA
        )
        data_fields = (
            field for field in merged_schema if field.name not in PARTITION_COLUMNS
        )
        return build_schema(
            *data_fields, **dict.fromkeys(PARTITION_COLUMNS, StringType())
        )

    def read(self) -> DataFrame:
        """Read all trips. Filters on the partition columns benefit from partition pruning."""
        schema, scans = self.schema(self.files), []
        for is_merged, base_path in (
            (False, self.root),
            (True, join_path(self.root, _COMPACTED_DIR)),
        ):
            if paths := _paths(
                file for file in self.files if file.is_merged == is_merged
            ):
                scans.append(
                    self.spark.read.schema(schema)
                    .option("basePath", base_path)
                    .parquet(*paths)[schema.names]
                )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_literal_df(self.spark, [], schema)
        )

    def read_together(self, files: Sequence[DataFile], schema: StructType) -> DataFrame:
        """Read files from one partition in a single scan, so a task can process both original and compacted files."""
        partition_literals = {
            column: lit(value).cast("string")
            for column, value in zip(PARTITION_COLUMNS, files[0].folder)
        }
        return (
            self.spark.read.schema(schema)
            .parquet(*_paths(files), **RECURSIVE_READ_OPTIONS)
            .withColumns(partition_literals)
        )

    def replace(self, files: Collection[DataFile], rows: DataFrame) -> "FiledTrips":
        """Atomically replace ``files`` with ``rows`` and return the new table snapshot."""
        part_path = self._part(
            max(_part_numbers(self.spark, self.root), default=-1) + 1
        )
        write_partitioned_parquet(rows, part_path, PARTITION_COLUMNS)
        mark_finished(
            self.spark,
            part_path,
            {
                "replaced": {
                    file.name: file.size for file in (*self.unused_files, *files)
                }
            },
        )
        return FiledTrips(self.spark, self.root)


def _paths(files: Iterable[DataFile]) -> list[str]:
    return [as_literal_path(file.uri) for file in files]


def _part_numbers(spark: SparkSession, root: str, *required_subpath: str) -> list[int]:
    paths = matching_paths(
        spark, join_path(root, _COMPACTED_DIR, "part=*", *required_subpath)
    )
    return sorted(int(re.findall(r"/part=(\d+)", path)[-1]) for path in paths)


def read_written_trips(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Read the prepared trips at ``root``. ``options`` apply only to uncompacted tables, read as plain Parquet."""
    if _part_numbers(spark, root, COMMIT_MARKER):
        return FiledTrips(spark, root).read()
    return spark.read.parquet(root, **options)
