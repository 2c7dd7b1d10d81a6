"""End-to-end tests for the cleanup job, the analysis job and the pipeline that runs both."""

import dataclasses
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DoubleType

from fareloom import GREEN, YELLOW, Period
from fareloom.layout import DESTINATION_COLUMNS, PREPARED_SCHEMA, build_schema
from fareloom.operators.totals import aggregate_trip_totals
from fareloom.plans import chain
from fareloom.plans.analysis import run_analysis
from fareloom.plans.cleanup import CleanupSettings, run_cleanup
from fareloom.plans.monthly_folders import write_monthly_partitions
from fareloom.reports.destinations import build_tip_report
from tests.builders import (
    ZONES,
    seconds_later,
    make_df,
    collect_rows,
    make_trip,
    write_lookup_csv,
    write_parquet,
)
from tests.memory import (
    NUM_COPIES,
    assert_rows_are_shuffled_as_they_come,
    assert_rows_are_written_as_they_come,
    replicate_rows,
)
from tests.stops import Stopped, stop_at_call

MARCH = Period.parse("2022-03-01", "2022-03-31")


@pytest.fixture
def settings(tmp_path) -> CleanupSettings:
    yellow_trips = [make_trip(tip_amount=2.0)] * 11 + [
        make_trip(fare_amount=-1.0),
        make_trip(PULocationID=99),
    ]
    write_parquet(tmp_path / "yellow" / "2022-03.parquet", yellow_trips, YELLOW.schema)
    write_parquet(
        tmp_path / "green" / "2022-03.parquet",
        [make_trip(DOLocationID=3), make_trip(None)],
        GREEN.schema,
    )
    return CleanupSettings(
        f"{tmp_path}/yellow/",
        f"{tmp_path}/green/",
        write_lookup_csv(tmp_path / "zones.csv"),
        MARCH,
    )


def data_files(directory: Path) -> list[Path]:
    return sorted(directory.glob("**/*.parquet"))


def test_cleanup_reports_row_counts_and_overwrites_existing_output(
    spark, settings, tmp_path
):
    write_parquet(
        tmp_path / "out" / "left-by-a-stopped-run.parquet",
        [make_trip()],
        PREPARED_SCHEMA,
    )
    result = run_cleanup(spark, settings, f"{tmp_path}/out/")
    assert result.row_counts == {"raw_yellow": 13, "raw_green": 2, "prepared": 12}
    assert (
        collect_rows(result.trips, "taxi_type", "dropoff_zone")
        == [("green", "Field")] + [("yellow", "Pier")] * 11
    )


def test_cleanup_writes_empty_table_for_period_without_trips(spark, settings, tmp_path):
    may_settings = dataclasses.replace(
        settings, period=Period.parse("2022-05-01", "2022-05-31")
    )
    assert (
        run_cleanup(spark, may_settings, f"{tmp_path}/out").row_counts["prepared"] == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").columns == PREPARED_SCHEMA.names


def test_cleanup_rejects_output_path_overlapping_input(spark, settings, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        run_cleanup(spark, settings, f"{tmp_path}/green")
    assert data_files(tmp_path / "green")


def test_cleanup_rejects_fleet_schema_mismatch_before_modifying_output(
    spark, settings, tmp_path
):
    existing_file = write_parquet(
        tmp_path / "out" / "earlier.parquet", [make_trip()], PREPARED_SCHEMA
    )
    write_parquet(
        tmp_path / "green" / "2022-04.parquet",
        [make_trip()],
        build_schema(*GREEN.schema, new_fee=DoubleType()),
    )
    with pytest.raises(ValueError, match="new_fee"):
        run_cleanup(spark, settings, f"{tmp_path}/out")
    assert Path(existing_file).exists()


def test_cleanup_can_require_unique_lookup_ids(spark, settings, tmp_path):
    write_lookup_csv(tmp_path / "zones.csv", ZONES + ZONES[:1])
    with pytest.raises(ValueError, match="repeats"):
        run_cleanup(
            spark,
            dataclasses.replace(settings, require_unique_ids=True),
            f"{tmp_path}/out",
        )


def test_reports_are_written_in_rank_order_with_expected_columns(spark, tmp_path):
    trips = [
        make_trip(
            dropoff_zone=zone, total_amount=amount, tip_amount=float(i < num_tipped)
        )
        for zone, num_trips, num_tipped, amount in [
            ("Mill", 11, 5, 30.0),
            ("Pier", 12, 12, 10.0),
            (None, 13, 0, 20.0),
        ]
        for i in range(num_trips)
    ]
    write_parquet(tmp_path / "prepared" / "trips.parquet", trips, PREPARED_SCHEMA)

    analysis = run_analysis(
        spark,
        *(f"{tmp_path}/{name}" for name in ("prepared", "tips", "fares", "pairs")),
    )

    tips, fares, pairs = (
        pq.read_table(data_files(tmp_path / name))
        for name in ("tips", "fares", "pairs")
    )
    assert analysis.input_rows == 36
    assert tips["dropoff_zone"].to_pylist() == ["Pier", "Mill", None]
    assert fares["dropoff_zone"].to_pylist() == ["Mill", None, "Pier"]
    assert pairs["dropoff_zone"].to_pylist() == [None, "Pier", "Mill"]
    assert tips.column_names == [
        *DESTINATION_COLUMNS,
        "avg_tip",
        "total_tippers",
        "num_rows",
        "proportion_tipped",
    ]
    assert fares.column_names == [*DESTINATION_COLUMNS, "avg_fare", "num_trips"]
    assert pairs.column_names == [
        "pickup_zone",
        "dropoff_zone",
        "avg_fare",
        "avg_tip",
        "avg_distance",
        "num_trips",
    ]


def test_analysis_rejects_output_path_overlapping_input(spark, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        run_analysis(
            spark,
            *(
                f"{tmp_path}/{name}"
                for name in ("prepared", "tips", "fares", "prepared/")
            ),
        )
    assert not (tmp_path / "tips").exists()


def test_tip_report_requires_more_than_ten_trips_and_ignores_null_tips(spark):
    pier_trips = [
        make_trip(dropoff_zone="Pier", tip_amount=tip)
        for tip in [None] * 7 + [0.0, 0.0, 0.0, 8.0]
    ]
    totals_df = aggregate_trip_totals(
        make_df(spark, pier_trips + [make_trip(dropoff_zone="Mill")] * 10),
        DESTINATION_COLUMNS,
    )
    assert collect_rows(build_tip_report(totals_df)) == [
        (None, None, "Pier", 2.0, 1, 11, 1 / 11)
    ]


EXPECTED_TABLE_COUNTS = [
    ("fares", 2, 12),
    ("pairs", 2, 12),
    ("prepared", 12, 12),
    ("raw_green", 2, 2),
    ("raw_yellow", 13, 13),
    ("tips", 1, 11),
]


def test_restarted_pipeline_reruns_only_incomplete_steps(spark, settings, tmp_path):
    output_dir = tmp_path / "out"
    with stop_at_call(chain, "mark_finished", 1), pytest.raises(Stopped):
        chain.run_pipeline(spark, settings, str(output_dir))
    with pytest.raises(RuntimeError, match="has not finished"):
        chain.refresh_stale_reports(spark, str(output_dir))

    with stop_at_call(chain, "mark_finished", 3), pytest.raises(Stopped):
        chain.run_pipeline(spark, settings, str(output_dir))
    files_before = {
        name: data_files(output_dir / name) for name in ("prepared", "tips", "fares")
    }

    assert (
        collect_rows(chain.run_pipeline(spark, settings, str(output_dir)))
        == EXPECTED_TABLE_COUNTS
    )
    assert [
        name
        for name, files in files_before.items()
        if data_files(output_dir / name) == files
    ] == ["prepared", "tips"]


def test_pipeline_reruns_when_input_file_is_added(spark, settings, tmp_path):
    assert (
        collect_rows(chain.run_pipeline(spark, settings, f"{tmp_path}/out"))
        == EXPECTED_TABLE_COUNTS
    )
    write_parquet(tmp_path / "green" / "2022-04.parquet", [make_trip()], GREEN.schema)
    assert ("tips", 1, 12) in collect_rows(
        chain.run_pipeline(spark, settings, f"{tmp_path}/out")
    )


def test_partitioned_write_uses_pickup_month_and_overwrites_all_partitions(
    spark, tmp_path, set_setting
):
    set_setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_monthly_partitions(
        make_df(spark, [make_trip(taxi_type="green")]), str(tmp_path)
    )
    output_df = write_monthly_partitions(
        make_df(spark, [make_trip(), make_trip(seconds_later(-86_400))]), str(tmp_path)
    )
    assert output_df.count() == 2
    assert [
        str(file.parent.relative_to(tmp_path)) for file in data_files(tmp_path)
    ] == [
        "taxi_type=yellow/pickup_month=2022-02",
        "taxi_type=yellow/pickup_month=2022-03",
    ]


def test_partitioned_write_does_not_buffer_on_time_or_late_trips(spark, tmp_path):
    february = seconds_later(-86_400)
    trips_df = replicate_rows(
        make_df(
            spark,
            [
                make_trip(),
                make_trip(february, file_month="2022-02"),
                make_trip(february),
            ],
        )
    )
    with assert_rows_are_written_as_they_come(spark):
        output_df = write_monthly_partitions(trips_df, str(tmp_path))
    assert collect_rows(output_df.groupBy("pickup_month").count()) == [
        ("2022-02", 2 * NUM_COPIES),
        ("2022-03", NUM_COPIES),
    ]


@pytest.mark.parametrize(
    "missing_columns", [[], ["file_month"]], ids=["late", "without_file_month"]
)
def test_partitioned_write_does_not_buffer_with_many_shuffle_partitions(
    spark, tmp_path, set_setting, missing_columns
):
    set_setting("spark.sql.shuffle.partitions", "600")
    february = seconds_later(-86_400)
    trips_df = replicate_rows(
        make_df(spark, [make_trip(february), make_trip(february, taxi_type="green")])
    ).drop(*missing_columns)
    with assert_rows_are_shuffled_as_they_come(spark, 2 * NUM_COPIES):
        output_df = write_monthly_partitions(trips_df, str(tmp_path))
    counts_df = output_df.groupBy("taxi_type", "pickup_month").count()
    assert collect_rows(counts_df) == [
        ("green", "2022-02", NUM_COPIES),
        ("yellow", "2022-02", NUM_COPIES),
    ]
    assert len(data_files(tmp_path)) == 2
