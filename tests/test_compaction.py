import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from fareloom.layout import PREPARED_SCHEMA, build_schema
from fareloom.sources import filed_trips
from fareloom.sources.filed_trips import FiledTrips, read_written_trips
from fareloom.sources.trip_files import HIVE_NULL_PARTITION
from fareloom.upkeep.compaction import compact_folders
from tests.builders import (
    seconds_later,
    collect_column,
    collect_rows,
    make_trip,
    write_parquet,
)
from tests.comparing import assert_same_rows
from tests.memory import NUM_COPIES, assert_rows_are_written_as_they_come
from tests.stops import Stopped, stop_at_call

FILE_SCHEMA = build_schema(
    *(field for field in PREPARED_SCHEMA if field.name != "taxi_type")
)


def add_file(
    root: Path, month: str, name: str, trips: list[dict], schema=FILE_SCHEMA
) -> None:
    write_parquet(
        root / "taxi_type=yellow" / f"pickup_month={month}" / f"{name}.parquet",
        trips,
        schema,
    )


def random_trips(count: int, seed: int) -> list[dict]:
    rand = random.Random(seed).random
    return [
        make_trip(
            seconds_later(rand() * 1e6), trip_distance=rand(), total_amount=rand()
        )
        for _ in range(count)
    ]


def file_mtimes(root: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


@pytest.fixture
def root(tmp_path) -> Path:
    """Create a table with three small March files, including duplicates and nulls, and one April file."""
    root = tmp_path / "by month"
    add_file(
        root,
        "2022-03",
        "first",
        [make_trip(), make_trip(), make_trip(passenger_count=None)],
    )
    add_file(
        root,
        "2022-03",
        "late [é]",
        [make_trip(total_amount=None, file_month="2022-04")],
    )
    add_file(root, "2022-03", "again", [make_trip()])
    add_file(root, "2022-04", "first", [make_trip(total_amount=7.0)])
    return root


def test_compacts_only_partitions_with_multiple_small_files_and_is_idempotent(
    spark, root
):
    expected_rows = spark.read.parquet(str(root)).toArrow()
    mtimes_before = file_mtimes(root)
    summary_df = compact_folders(spark, str(root))
    assert collect_rows(summary_df) == [
        ("yellow", "2022-03", 5, 40.0, 3, 1),
        ("yellow", "2022-04", 1, 7.0, 1, 1),
    ]
    assert [
        file.folder for file in FiledTrips(spark, str(root)).files if file.is_merged
    ] == [("yellow", "2022-03")]
    assert_same_rows(read_written_trips(spark, str(root)), expected_rows)
    assert_same_rows(spark.read.parquet(str(root)), expected_rows)
    assert mtimes_before.items() < (mtimes_after := file_mtimes(root)).items()

    assert collect_rows(
        compact_folders(spark, str(root)), "files_before", "files_after"
    ) == [(1, 1), (1, 1)]
    assert file_mtimes(root) == mtimes_after


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, root):
    expected_rows = spark.read.parquet(str(root)).toArrow()
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with stop_at_call(filed_trips, "mark_finished"), pytest.raises(Stopped):
        compact_folders(spark, str(root), 1 << 20)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size
    assert_same_rows(FiledTrips(spark, str(root)).read(), expected_rows)
    assert collect_column(compact_folders(spark, str(root)), "files_after") == [1, 1]
    assert_same_rows(read_written_trips(spark, str(root)), expected_rows)


def test_recompaction_merges_new_files_and_reads_skip_superseded_files(spark, root):
    compact_folders(spark, str(root))
    add_file(
        root,
        "2022-03",
        "wider",
        [make_trip(payment_type=2)],
        build_schema(*FILE_SCHEMA, payment_type=LongType()),
    )
    assert collect_rows(compact_folders(spark, str(root)))[0] == (
        "yellow",
        "2022-03",
        6,
        50.0,
        2,
        1,
    )

    trips_df = read_written_trips(spark, str(root))
    unused_files = FiledTrips(spark, str(root)).unused_files
    assert len(unused_files) == 5 and not any(
        path.endswith(file.name)
        for path in trips_df.inputFiles()
        for file in unused_files
    )
    assert collect_column(
        trips_df.filter(col("pickup_month") == "2022-03"), "payment_type"
    ) == [None] * 5 + [2]


def test_small_and_oversized_files_are_rewritten_near_target_size(spark, tmp_path):
    target_bytes = 64 << 10
    for i in range(60):
        add_file(tmp_path, HIVE_NULL_PARTITION, f"tiny-{i}", random_trips(50, i))
    add_file(tmp_path, HIVE_NULL_PARTITION, "good", random_trips(1200, 60))
    add_file(tmp_path, HIVE_NULL_PARTITION, "huge", random_trips(10_000, 61))
    expected_rows = FiledTrips(spark, str(tmp_path)).read().toArrow()

    [summary] = compact_folders(spark, str(tmp_path), target_bytes).collect()
    table = FiledTrips(spark, str(tmp_path))
    sizes = sorted(file.size for file in table.files)
    assert (summary.pickup_month, summary.num_trips, summary.files_before) == (
        None,
        14_200,
        62,
    )
    assert (
        summary.files_after == len(sizes)
        and target_bytes / 2 <= sizes[1] <= sizes[-1] <= 2 * target_bytes
    )
    assert [Path(file.name).stem for file in table.files if not file.is_merged] == [
        "good"
    ]
    assert_same_rows(table.read(), expected_rows)


def test_compaction_does_not_buffer_partitions_in_memory(spark, root):
    for month in ("2022-03", "2022-04"):
        add_file(root, month, "many", [make_trip()] * NUM_COPIES)
    with assert_rows_are_written_as_they_come(spark):
        summary_df = compact_folders(spark, str(root))
    assert collect_rows(summary_df, "num_trips", "files_before", "files_after") == [
        (NUM_COPIES + 1, 2, 1),
        (NUM_COPIES + 5, 4, 1),
    ]


def test_rejects_table_not_partitioned_by_month(spark, tmp_path):
    write_parquet(tmp_path / "trips.parquet", [make_trip()], PREPARED_SCHEMA)
    with pytest.raises(ValueError, match="fleet and pickup month"):
        compact_folders(spark, str(tmp_path))
