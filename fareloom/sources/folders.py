"""File system utilities for any storage available through the cluster's Hadoop configuration."""

import json
import os
from collections.abc import Iterable, Sequence
from itertools import combinations, product
from pathlib import PurePosixPath

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from fareloom.session import changed_settings

COMMIT_MARKER = "_FINISHED"

# Entries created by a Parquet write: hidden metadata files, data files and name=value partition directories.
_OUTPUT_ENTRIES_GLOB = "{[._]*,*.parquet,*=*}"

# Each open file buffers one compressed row group, which cannot spill, so together these cap a task's buffer memory.
_MAX_OPEN_FILES = 64
_ROW_GROUP_BYTES = 16 << 20


def join_path(base: str, *segments: str) -> str:
    return "/".join([base.rstrip("/"), *segments])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def _normalize_path(spark: SparkSession, path: str) -> PurePosixPath:
    """Return a canonical path without its scheme, since s3:// and s3a:// can refer to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    resolved_path = (
        os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.getPath()
    )
    return PurePosixPath(f"{uri.getAuthority() or ''}{resolved_path}")


def validate_no_path_overlap(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise if an output path equals, contains or is nested under an input or another output.

    Spark clears the output directory before reading anything, so such a job would delete its own input.
    """
    sources = [
        (path, _normalize_path(spark, match))
        for path in inputs
        for match in [path, *matching_paths(spark, path)]
    ]
    targets = [(path, _normalize_path(spark, path)) for path in outputs]
    for (output, normalized), (other, other_normalized) in [
        *product(targets, sources),
        *combinations(targets, 2),
    ]:
        if normalized.is_relative_to(
            other_normalized
        ) or other_normalized.is_relative_to(normalized):
            raise ValueError(f"the output {output!r} overlaps {other!r}")


def _contains_only_output(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    output_entries = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(_OUTPUT_ENTRIES_GLOB)
    )
    return fs.isDirectory(hadoop_path) and len(output_entries) == len(
        fs.listStatus(hadoop_path)
    )


def write_partitioned_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "error"
) -> None:
    """Write a DataFrame as Parquet, partitioned by the ``partition_by`` columns, if any.

    By default, Spark sorts all of a task's rows by partition before writing, which for trips takes about 15 times
    their on-disk size. With concurrent writers, a task keeps one file open per partition and writes rows directly.
    It only sorts the remaining rows once it reaches ``_MAX_OPEN_FILES`` partitions, and that sort spills to disk.
    """
    writer = (
        df.write.mode(mode)
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", "static")
    )
    if not partition_by:
        writer.parquet(path)
        return
    with changed_settings(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)},
    ):
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)


def write_output(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as Parquet, overwriting previous output. Raise if the path contains anything else."""
    if not _contains_only_output(df.sparkSession, path):
        raise FileExistsError(
            f"{path} is not a folder of earlier output, so it is not replaced"
        )
    write_partitioned_parquet(df, path, partition_by, mode="overwrite")


def overwrite_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame with :func:`write_output` and read it back."""
    write_output(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Return a file's contents as text, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def mark_finished(spark: SparkSession, path: str, metadata: dict) -> None:
    """Commit a directory by atomically creating a marker file that holds ``metadata`` as JSON."""
    marker_path = join_path(path, COMMIT_MARKER)
    write_small_file(spark, f"{marker_path}.draft", json.dumps(metadata))
    fs, temp_path = _get_fs_and_path(spark, f"{marker_path}.draft")
    if not fs.rename(temp_path, _get_fs_and_path(spark, marker_path)[1]):
        raise OSError(f"could not mark {path} as finished")


def read_commit_metadata(spark: SparkSession, path: str) -> dict | None:
    """Return a directory's commit metadata, or None if the directory is missing or uncommitted."""
    metadata_json = read_small_file(spark, join_path(path, COMMIT_MARKER))
    return None if metadata_json is None else json.loads(metadata_json)


def require_committed(spark: SparkSession, path: str) -> dict:
    """Return a directory's commit metadata, or raise if it has not been committed."""
    metadata = read_commit_metadata(spark, path)
    if metadata is None:
        raise RuntimeError(f"the job that writes {path} has not finished")
    return metadata


def require_uncommitted(spark: SparkSession, path: str) -> None:
    """Raise if a write-once directory has already been committed."""
    if read_commit_metadata(spark, path) is not None:
        raise FileExistsError(f"{path} is already finished")
