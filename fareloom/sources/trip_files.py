"""Read raw trip files recursively, handling monthly schema drift in column type, case and presence."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_substr,
    replace,
    substring_index,
    try_url_decode,
    unix_millis,
    when,
)
from pyspark.sql.types import IntegerType, StructType

from fareloom.layout import Fleet, build_schema

# With these options, a batch or streaming reader finds every Parquet file at or below a path.
RECURSIVE_READ_OPTIONS = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": True}
HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FILE_MONTH_PATTERN = r"\d{4}-\d{2}(?=\.parquet$)"


def read_trip_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    fleet: Fleet,
    month_from_name: bool = False,
) -> DataFrame:
    """Read every ``*.parquet`` file at or below the given paths once, into one DataFrame of a fleet's raw trips.

    Files are read with their own schemas, enriched by :func:`with_partition_values` and combined by
    :func:`union_with_fleet_schema`. ``month_from_name`` applies :func:`with_file_month`.
    """
    scans, seen_files = [], set()
    for path in [paths] if isinstance(paths, str) else paths:
        files = set(list_trip_files(spark, [path]).inputFiles())
        if not files:
            raise FileNotFoundError(f"there is no Parquet file at or below {path}")
        if new_files := files - seen_files:
            scans += _build_enriched_scans(
                spark,
                new_files,
                fleet,
                month_from_name,
                folder=path if new_files == files else None,
            )
        seen_files |= files
    return union_with_fleet_schema(scans, fleet)


def read_listed_files(
    spark: SparkSession, uris: Collection[str], fleet: Fleet
) -> DataFrame:
    """Read files returned by :func:`list_trip_files` as raw trips, adding ``file_month`` and ``source_path``."""
    scans = _build_enriched_scans(spark, uris, fleet, month_from_name=True)
    return union_with_fleet_schema(
        (
            scan.withColumn("source_path", _file_metadata(scan, "file_path"))
            for scan in scans
        ),
        fleet,
    )


def list_trip_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List each trip file's ``path`` (as a URI), ``size`` and ``modified`` time without opening it."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), **RECURSIVE_READ_OPTIONS
    )
    path = _file_metadata(files_df, "file_path")
    modified = unix_millis("modificationTime")
    return files_df.select(
        path.alias("path"), col("length").alias("size"), modified.alias("modified")
    )


def union_with_fleet_schema(dfs: Iterable[DataFrame], fleet: Fleet) -> DataFrame:
    """Union one fleet's raw DataFrames by column name.

    Columns in the fleet schema take its casing and types; other columns pass through unchanged. A column missing
    from some inputs is filled with nulls. A column missing from all inputs is not added.
    """
    fields_by_name = {field.name.lower(): field for field in fleet.schema}

    def conform_to_schema(df: DataFrame) -> DataFrame:
        fields = [
            fields_by_name[name.lower()]
            for name in df.columns
            if name.lower() in fields_by_name
        ]
        renamed_df = df.toDF(
            *(fields_by_name.get(field.name.lower(), field).name for field in df.schema)
        )
        return renamed_df.withColumns(
            {field.name: col(field.name).cast(field.dataType) for field in fields}
        )

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(conform_to_schema, dfs),
    )


def get_partition_columns(files: Iterable[str]) -> set[str]:
    """Return the column names of all ``name=value`` partition directories in the file paths."""
    return {
        name for file in files for name in re.findall(r"/([^/=]+)=[^/]*(?=/)", file)
    }


def with_partition_values(
    scan: DataFrame, partition_cols: Collection[str], fleet: Fleet
) -> DataFrame:
    """Fill each partition column of a file scan or stream from its innermost ``name=value`` directory, at any depth.

    Only ``revision`` and columns in the fleet schema are filled. Non-null values in the file take precedence.
    """
    fields_by_name = {
        field.name.lower(): field
        for field in build_schema(*fleet.schema, revision=IntegerType())
    }
    for name in sorted(
        name for name in partition_cols if name.lower() in fields_by_name
    ):
        path, field = _file_metadata(scan, "file_path"), fields_by_name[name.lower()]
        suffix = substring_index(path, f"/{name}=", -1)
        value = when(
            path.contains(f"/{name}=") & suffix.contains("/"),
            substring_index(suffix, "/", 1),
        )
        # Special characters are percent-encoded twice: once in the directory name and again in the URI.
        decoded = when(value.contains("%"), _unescape(_unescape(value))).when(
            value != HIVE_NULL_PARTITION, value
        )
        scan = _fill_column(scan, field.name, decoded.cast(field.dataType))
    return scan


def with_file_month(scan: DataFrame) -> DataFrame:
    """Fill missing ``file_month`` values in a file scan or stream from the file name's ``YYYY-MM`` suffix."""
    return _fill_column(
        scan,
        "file_month",
        regexp_substr(_file_metadata(scan, "file_name"), lit(_FILE_MONTH_PATTERN)),
    )


def _file_metadata(scan: DataFrame, field_name: str) -> Column:
    return scan.metadataColumn("_metadata")[field_name]


def _has_column(df: DataFrame, name: str) -> bool:
    return name.lower() in map(str.lower, df.columns)


def _fill_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.withColumn(
        name, coalesce(name, value) if _has_column(df, name) else value
    )


def _unescape(encoded: Column) -> Column:
    return coalesce(try_url_decode(replace(encoded, lit("+"), lit("%2B"))), encoded)


def _build_enriched_scans(
    spark: SparkSession,
    uris: Collection[str],
    fleet: Fleet,
    month_from_name: bool,
    folder: str | None = None,
) -> Iterator[DataFrame]:
    """Yield scans with path-derived values filled in. Other columns are left as is to preserve predicate pushdown."""
    partition_cols = get_partition_columns(uris)
    has_month_suffix = any(re.search(_FILE_MONTH_PATTERN, uri) for uri in uris)
    for scan in _scans_by_schema(spark, sorted(map(as_literal_path, uris)), folder):
        scan = with_partition_values(scan, partition_cols, fleet)
        yield (
            with_file_month(scan)
            if month_from_name
            and (has_month_suffix or not _has_column(scan, "file_month"))
            else scan
        )


def as_literal_path(uri: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def _scans_by_schema(
    spark: SparkSession, files: list[str], folder: str | None
) -> list[DataFrame]:
    """Build one scan per schema, so the plan grows with the number of schemas rather than the number of files."""
    reader = spark.read.options(**RECURSIVE_READ_OPTIONS)
    combined_scan = (
        reader.parquet(*files)
        if len(files) == 1
        else _scan_if_compatible(reader, files, folder)
    )
    if combined_scan is not None:
        return [combined_scan]
    files_by_schema = defaultdict(list)
    for schema, file_group in _split_by_compatible_schema(reader, files):
        files_by_schema[schema].extend(file_group)
    return [
        reader.schema(schema).parquet(*file_group)
        for schema, file_group in files_by_schema.items()
    ]


def _split_by_compatible_schema(
    reader: DataFrameReader, files: list[str]
) -> Iterator[tuple[StructType, list[str]]]:
    """Recursively bisect a sorted list of files with conflicting schemas until each group is compatible.

    Schemas change rarely and file names sort chronologically, so this takes a few Spark jobs per schema change
    instead of one per file.
    """
    middle = len(files) // 2
    for half in (files[:middle], files[middle:]):
        scan = (
            reader.parquet(*half)
            if len(half) == 1
            else _scan_if_compatible(reader, half)
        )
        yield from (
            _split_by_compatible_schema(reader, half)
            if scan is None
            else [(scan.schema, half)]
        )


def _scan_if_compatible(
    reader: DataFrameReader, files: list[str], folder: str | None = None
) -> DataFrame | None:
    """Scan the files, or the ``folder`` that holds exactly those files. Return None if column types conflict.

    Schema merging reads the footers on the executors and fails on a conflict. Comparing the first and last files
    up front catches nearly all conflicts without a failed job.
    """
    first_types, last_types = (
        {name.lower(): dtype for name, dtype in reader.parquet(files[i]).dtypes}
        for i in (0, -1)
    )
    if any(
        first_types[name] != last_types[name]
        for name in first_types.keys() & last_types.keys()
    ):
        return None
    try:
        return reader.parquet(*([folder] if folder else files), mergeSchema=True)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            return None
        raise
