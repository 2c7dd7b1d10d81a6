"""Storage for prepared trips, with a manifest of the monthly files they were loaded from.

Each commit writes its rows to a new part and publishes it together with a new manifest, which maps each file to the
parts containing its rows. Existing data is immutable, so commits are atomic regardless of where the
job fails.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, IntegerType

from fareloom.functions.logic import any_of
from fareloom.layout import PREPARED_SCHEMA, build_schema
from fareloom.period import Period
from fareloom.sources.parts import MultipartTable

FILE_KEY = ("taxi_type", "file_month")

_STORED_SCHEMA = build_schema(
    *PREPARED_SCHEMA, revision=IntegerType(), relabelled=BooleanType()
)


@dataclass(frozen=True)
class MonthlyFile:
    """One revision of a fleet's monthly file. Revision 0 is the original delivery."""

    taxi_type: str
    file_month: str
    revision: int
    raw_rows: int
    parts: list[int] = field(default_factory=list)
    archive_parts: list[int] = field(default_factory=list)

    @property
    def key(self) -> tuple[str, str]:
        return self.taxi_type, self.file_month


@dataclass(frozen=True)
class SourceFile:
    """A Parquet file scanned during a load, with its row count per ``file_month`` and ``revision``."""

    path: str
    size: int
    modified: int
    editions: Sequence[tuple[str, int | None, int]] = field(default=(), compare=False)


@dataclass(frozen=True)
class Manifest:
    """Store metadata: the period covered (None for an empty store), monthly files by key and source files by path."""

    period: Period | None
    files: dict[tuple[str, str], MonthlyFile]
    sources: dict[str, SourceFile]

    def lacks(self, file: MonthlyFile) -> bool:
        """Return True if neither this revision of the file nor a later one is stored."""
        return (
            file.key not in self.files or file.revision > self.files[file.key].revision
        )


def build_file_predicate(
    column: str, file_values: Iterable[tuple[MonthlyFile, int]]
) -> Column:
    """Build a predicate matching each file's rows where ``column`` equals its paired value. Supports partition pruning."""
    months_by_fleet_and_value = defaultdict(list)
    for file, value in file_values:
        months_by_fleet_and_value[file.taxi_type, value].append(file.file_month)
    return any_of(
        (col("taxi_type") == taxi_type)
        & (col(column) == value)
        & col("file_month").isin(file_months)
        for (taxi_type, value), file_months in months_by_fleet_and_value.items()
    )


class TripStore:
    """A directory of prepared trips that supports per-file loads, corrections and backfills. Assumes a single writer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._table = MultipartTable(spark, root, _STORED_SCHEMA)

    def ledger(self) -> Manifest:
        metadata = self._table.latest_note()
        files = [MonthlyFile(**entry) for entry in metadata.get("files", [])]
        sources = {
            entry["path"]: SourceFile(**entry) for entry in metadata.get("sources", [])
        }
        return Manifest(
            Period.parse(*metadata["period"]) if metadata else None,
            {file.key: file for file in files},
            sources,
        )

    def read(self, *metadata_columns: str) -> DataFrame:
        """Read the current prepared trips, optionally including the ``revision``, ``relabelled`` and ``part`` columns."""
        active_parts = [
            (file, part) for file in self.ledger().files.values() for part in file.parts
        ]
        # Spark reads an empty partition value back as null.
        stored_trips = self._table.read_parts(
            sorted({part for _, part in active_parts})
        ).fillna("", ["file_month"])
        return stored_trips.filter(build_file_predicate("part", active_parts)).select(
            *PREPARED_SCHEMA.names, *metadata_columns
        )

    def commit(
        self,
        trips: DataFrame,
        files: Iterable[MonthlyFile],
        period: Period,
        sources: Iterable[SourceFile] = (),
    ) -> int:
        """Write the trips for the given files as a new part, and return the part number.

        After the commit, each file consists of its rows in the new part and in the ``parts`` it was passed with.
        ``sources`` are merged into those already in the manifest.
        """
        part_number = self._table.next_number()
        manifest = self.ledger()
        updated_files = manifest.files | {
            file.key: replace(file, parts=[*file.parts, part_number]) for file in files
        }
        updated_sources = manifest.sources | {source.path: source for source in sources}
        metadata = {
            "period": period.as_text(),
            "files": list(map(asdict, updated_files.values())),
            "sources": list(map(asdict, updated_sources.values())),
        }
        if "relabelled" not in trips.columns:
            trips = trips.withColumn("relabelled", lit(False))
        self._table.write(part_number, trips, metadata, partition_by=FILE_KEY)
        return part_number

    def unused_folders(self) -> list[str]:
        """List the directories of fully superseded parts. The store never deletes them, but a retention job may."""
        active_parts = {
            part for file in self.ledger().files.values() for part in file.parts
        }
        return [
            self._table.folder(part_number)
            for part_number in self._table.finished()[:-1]
            if part_number not in active_parts
        ]
