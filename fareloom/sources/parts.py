"""Parquet tables updated by committing whole directories, so an interrupted job cannot corrupt them."""

import re
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from fareloom.layout import build_schema
from fareloom.sources.folders import (
    COMMIT_MARKER,
    read_commit_metadata,
    join_path,
    mark_finished,
    matching_paths,
    read_small_file,
    require_uncommitted,
    write_output,
    write_small_file,
)
from fareloom.sources.literals import create_literal_df

_LATEST_HINT = "_LATEST"


@dataclass(frozen=True)
class MultipartTable:
    """A table stored as numbered ``root/part=N`` directories, of which only committed ones are visible.

    Parts are either appends, which are read together, or successive versions, of which only the latest is read.
    An interrupted write leaves an uncommitted directory, which readers skip and the next attempt overwrites.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    schema: StructType

    def folder(self, part_number: int) -> str:
        return join_path(self.root, f"part={part_number}")

    def finished(self) -> list[int]:
        marker_paths = matching_paths(
            self.spark, join_path(self.root, "part=*", COMMIT_MARKER)
        )
        return sorted(
            int(re.findall(r"/part=(\d+)/", path)[-1]) for path in marker_paths
        )

    def latest(self) -> int | None:
        """Return the highest committed part number, avoiding a directory listing where possible.

        The search starts from a hint file updated by each write. An interrupted write can leave the hint stale or
        truncated, so it is verified against the commit markers.
        """
        with suppress(ValueError, Py4JJavaError):
            part_number = int(
                read_small_file(self.spark, join_path(self.root, _LATEST_HINT)) or ""
            )
            if self.is_finished(part_number):
                while self.is_finished(part_number + 1):
                    part_number += 1
                return part_number
        return max(self.finished(), default=None)

    def next_number(self) -> int:
        return 0 if (latest := self.latest()) is None else latest + 1

    def is_finished(self, part_number: int) -> bool:
        return read_commit_metadata(self.spark, self.folder(part_number)) is not None

    def note_of(self, part_number: int | None) -> dict:
        """Return a committed part's metadata, or an empty dict if ``part_number`` is None."""
        return (
            {}
            if part_number is None
            else read_commit_metadata(self.spark, self.folder(part_number))
        )

    def latest_note(self) -> dict:
        return self.note_of(self.latest())

    def write(
        self,
        part_number: int,
        rows: DataFrame,
        metadata: dict | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write and commit a part. Its rows and metadata become visible atomically."""
        part_path = self.folder(part_number)
        require_uncommitted(self.spark, part_path)
        write_output(rows.select(*self.schema.names), part_path, partition_by)
        mark_finished(self.spark, part_path, metadata or {})
        write_small_file(
            self.spark, join_path(self.root, _LATEST_HINT), str(part_number)
        )

    def read_parts(self, part_numbers: Sequence[int]) -> DataFrame:
        """Read the given parts, with each row's part number in the ``part`` column."""
        schema = build_schema(*self.schema, part=LongType())
        if not part_numbers:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*map(self.folder, part_numbers)).select(*schema.names)

    def read_all(self) -> DataFrame:
        return self.read_parts(self.finished()).drop("part")

    def read_version(self, part_number: int | None) -> DataFrame:
        """Read one part, or return an empty DataFrame if ``part_number`` is None."""
        return self.read_parts([] if part_number is None else [part_number]).drop(
            "part"
        )

    def read_latest(self) -> DataFrame:
        return self.read_version(self.latest())


def require_committed_parts(spark: SparkSession, root: str) -> None:
    """Raise unless a table at or directly under ``root`` has a committed part. A mistyped path would read as empty."""
    marker_patterns = (
        join_path(root, part_glob, COMMIT_MARKER)
        for part_glob in ("part=*", "*/part=*")
    )
    if not any(matching_paths(spark, pattern) for pattern in marker_patterns):
        raise FileNotFoundError(f"nothing is stored in {root}")
