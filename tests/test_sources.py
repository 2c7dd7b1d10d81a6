from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DoubleType, LongType

from fareloom.layout import YELLOW, build_schema
from fareloom.sources import parts
from fareloom.sources.folders import (
    read_commit_metadata,
    mark_finished,
    validate_no_path_overlap,
    overwrite_and_read,
    write_output,
)
from fareloom.sources.lookup_files import (
    PARSED_LOOKUP_LINES_SQL,
    parse_lookup_lines,
    read_lookup,
    read_numbered_lines,
)
from fareloom.sources.parts import MultipartTable
from fareloom.sources.scratch import materialize, new_scratch_path
from fareloom.sources.tables import read_table
from fareloom.sources.trip_files import read_trip_files
from tests.builders import (
    MIXED_PARTITION_FILES,
    collect_column,
    collect_rows,
    write_mixed_partitions,
    write_parquet,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.plans import physical_plan
from tests.stops import Stopped, stop_at_call

OLD_SCHEMA = build_schema(
    passenger_count=DoubleType(), airport_fee=DoubleType(), extra=DoubleType()
)
NEW_SCHEMA = build_schema(
    Airport_fee=DoubleType(), passenger_count=LongType(), cab_colour=LongType()
)


def test_merges_schemas_with_different_types_case_and_columns(spark, tmp_path):
    input_dir = tmp_path / "yellow trips"
    for month, schema in enumerate(
        [OLD_SCHEMA, OLD_SCHEMA, NEW_SCHEMA, OLD_SCHEMA], start=1
    ):
        row = dict.fromkeys(schema.names, month)
        write_parquet(
            input_dir / "2022" / f"trips[copy]_2022-0{month}.parquet", [row], schema
        )
    (input_dir / "notes.txt").write_text("not a trip file")

    trips_df = read_trip_files(spark, f"{input_dir}/", YELLOW, month_from_name=True)

    assert collect_rows(
        trips_df, "file_month", "passenger_count", "airport_fee", "extra", "cab_colour"
    ) == [
        ("2022-01", 1.0, 1.0, 1.0, None),
        ("2022-02", 2.0, 2.0, 2.0, None),
        ("2022-03", 3.0, 3.0, None, 3),
        ("2022-04", 4.0, 4.0, 4.0, None),
    ]
    assert dict(trips_df.dtypes)["passenger_count"] == "double"
    assert physical_plan(trips_df).count("FileScan") == 2


def test_discovers_partition_columns(spark, tmp_path):
    write_parquet(
        tmp_path / "file_month=2022-05" / "a.parquet", [{"extra": 1.0}], OLD_SCHEMA
    )
    assert collect_column(
        read_trip_files(spark, str(tmp_path), YELLOW), "file_month"
    ) == ["2022-05"]


def test_discovers_partition_columns_when_schemas_differ(spark, tmp_path):
    for revision, schema in enumerate([OLD_SCHEMA, NEW_SCHEMA]):
        write_parquet(
            tmp_path / f"revision={revision}" / "a.parquet",
            [{"passenger_count": 2}],
            schema,
        )
    trips_df = read_trip_files(spark, str(tmp_path), YELLOW)
    assert collect_rows(trips_df, "revision", "passenger_count") == [(0, 2.0), (1, 2.0)]


@pytest.mark.parametrize(
    "paths",
    [[""], ["", "/"], ["/2022", "", "/rev*"], ["/2022/..", "/yellow_2022-01.parquet"]],
)
def test_reads_each_file_once_with_mixed_partitions_and_overlapping_paths(
    spark, tmp_path, paths
):
    write_mixed_partitions(tmp_path)
    trips_df = read_trip_files(
        spark, [f"{tmp_path}{path}" for path in paths], YELLOW, month_from_name=True
    )
    assert collect_rows(trips_df, "total_amount", "file_month", "revision") == list(
        MIXED_PARTITION_FILES.values()
    )


def test_null_and_escaped_partition_values_populate_declared_columns(spark, tmp_path):
    df = spark.sql(
        "VALUES (1, '2022/03 +é=%', 1.0), (NULL, NULL, 2.0) AS t(vendorid, file_month, extra)"
    )
    df.write.partitionBy("vendorid", "file_month").parquet(f"{tmp_path}/year=2022")
    trips_df = read_trip_files(spark, str(tmp_path), YELLOW)
    assert collect_rows(trips_df, "VendorID", "file_month", "extra") == [
        (None, None, 2.0),
        (1, "2022/03 +é=%", 1.0),
    ]


def test_rejects_directory_without_trip_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no Parquet file"):
        read_trip_files(spark, str(tmp_path), YELLOW)


def test_preserves_values_when_column_names_differ_only_by_case(spark, tmp_path):
    for year, name in {2022: "airport_fee", 2023: "Airport_fee"}.items():
        write_parquet(
            tmp_path / str(year) / "a.parquet",
            [{name: year}],
            build_schema(**{name: DoubleType()}),
        )
    assert collect_rows(
        read_trip_files(spark, str(tmp_path), YELLOW).filter("airport_fee >= 0")
    ) == [(2022.0,), (2023.0,)]


@pytest.mark.parametrize(
    "header", ["LocationID,Zone,Borough,service_zone", "id,area,name,kind"]
)
def test_lookup_readers_parse_by_position_and_warn_on_header_mismatch(
    spark, tmp_path, caplog, header
):
    (path := tmp_path / "zones.csv").write_text(f"{header}\n1,A,B,C")
    parsed_df = parse_lookup_lines(read_numbered_lines(spark, str(path))).drop(
        "line_no"
    )
    assert (
        collect_rows(read_lookup(spark, str(path)))
        == collect_rows(parsed_df)
        == [("1", "A", "B", "C")]
    )
    assert caplog.text.count("has the header") == 2


def test_lookup_readers_preserve_raw_values(spark, tmp_path):
    # Synthetic lookup file with deliberately messy formatting.
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '07,North,"Pier, Lower",N/A',
        "",
        ' 8 ,"",Pré ',
        'x9,,"The ""Quay""",Outer,surplus',
    ]
    path = tmp_path / "zones.csv"
    path.write_bytes("\r\n".join(lines).encode())
    expected = [
        (" 8 ", None, "Pré ", None),
        ("07", "North", "Pier, Lower", "N/A"),
        ("x9", None, 'The "Quay"', "Outer"),
    ]

    assert collect_rows(read_lookup(spark, str(path))) == expected
    parsed_df = parse_lookup_lines(read_numbered_lines(spark, str(path)))
    assert collect_rows(parsed_df.drop("line_no")) == expected
    assert collect_column(parsed_df, "line_no") == [2, 4, 5]


def test_parsing_newer_lookup_version_matches_sql(spark, small_data):
    parsed_df = parse_lookup_lines(read_table(spark, small_data, "zone_lookup_lines"))
    assert_matches_sql(parsed_df, PARSED_LOOKUP_LINES_SQL, small_data)


@pytest.mark.parametrize(
    "output",
    ["raw/2022", "raw/2022/", "raw", "raw/2022/out", "other/../raw/2022", "link"],
)
def test_rejects_output_path_overlapping_input(spark, tmp_path, output):
    (tmp_path / "raw" / "2022").mkdir(parents=True)
    (tmp_path / "link").symlink_to(tmp_path / "raw")
    with pytest.raises(ValueError, match="overlaps"):
        validate_no_path_overlap(
            spark, [f"file:{tmp_path}/raw/20*"], [f"{tmp_path}/{output}"]
        )


def test_output_paths_may_share_prefix_but_not_directory(spark, tmp_path):
    validate_no_path_overlap(
        spark, [f"{tmp_path}/trips"], [f"{tmp_path}/trips-a", f"{tmp_path}/trips-ab"]
    )
    with pytest.raises(ValueError, match="overlaps"):
        validate_no_path_overlap(spark, [], [f"{tmp_path}/tips", f"{tmp_path}/tips/"])


@pytest.mark.parametrize(
    ("held", "output"),
    [("notes.txt", "."), ("2022/a.parquet", "."), ("a.parquet", "a.parquet")],
)
def test_write_output_does_not_overwrite_unrelated_files(spark, tmp_path, held, output):
    (tmp_path / held).parent.mkdir(exist_ok=True)
    (tmp_path / held).write_text("someone's file")
    with pytest.raises(FileExistsError, match="not a folder of earlier output"):
        write_output(spark.range(1), str(tmp_path / output))
    assert (tmp_path / held).read_text() == "someone's file"


def test_commit_metadata_exists_only_after_commit(spark, tmp_path):
    assert read_commit_metadata(spark, str(tmp_path)) is None
    mark_finished(spark, str(tmp_path), {"zone": "Pré"})
    assert read_commit_metadata(spark, str(tmp_path)) == {"zone": "Pré"}


def test_uncommitted_parts_are_skipped_then_overwritten(spark, tmp_path):
    table = MultipartTable(spark, str(tmp_path / "table"), build_schema(id=LongType()))
    assert table.read_latest().collect() == []
    table.write(0, spark.range(2))
    spark.range(100, 110).write.parquet(table.folder(1))
    assert collect_column(table.read_all(), "id") == [0, 1]

    table.write(table.next_number(), spark.range(2, 3), {"step": "second"})

    assert collect_column(table.read_all(), "id") == [0, 1, 2]
    assert collect_column(table.read_latest(), "id") == [2]
    assert table.latest_note() == {"step": "second"}
    with pytest.raises(FileExistsError):
        table.write(1, spark.range(5))


def test_finds_latest_part_without_directory_listing_after_crash(spark, tmp_path):
    table = MultipartTable(spark, str(tmp_path), build_schema(id=LongType()))
    table.write(0, spark.range(1))
    with stop_at_call(parts, "mark_finished", afterwards=True), pytest.raises(Stopped):
        table.write(1, spark.range(2))
    with stop_at_call(parts, "matching_paths"):
        assert table.latest() == 1
    # Deliberately corrupt the _LATEST hint file.
    (tmp_path / "_LATEST").write_text("7")
    assert table.latest() == 1


def test_materialize_writes_to_checkpoint_directory(spark, tmp_path, set_setting):
    set_setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    set_setting("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(spark.range(3), "numbers")
    assert collect_column(materialized_df, "id") == [0, 1, 2]
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="application", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_task_can_write_more_partitions_than_open_file_limit(spark, tmp_path):
    df = spark.range(700, numPartitions=1).selectExpr("id", "nullif(id % 70, 0) AS key")
    original_conf = spark.conf.getAll
    assert_same_rows(overwrite_and_read(df, str(tmp_path), ["key"]), df)
    assert len(list(tmp_path.glob("key=*/*.parquet"))) == 70
    assert spark.conf.getAll == original_conf


def test_partitioned_write_limits_row_group_size(spark, tmp_path):
    noise_exprs = [f"xxhash64(id, {i}) AS noise_{i}" for i in range(10)]
    write_output(
        spark.range(400_000, numPartitions=1).selectExpr(*noise_exprs, "1 AS key"),
        str(tmp_path),
        ["key"],
    )
    [footer] = map(pq.read_metadata, tmp_path.glob("key=1/*.parquet"))
    assert (
        max(footer.row_group(i).total_byte_size for i in range(footer.num_row_groups))
        < 20 << 20
    )
