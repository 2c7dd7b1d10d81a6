import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from fareloom import YELLOW, Period
from fareloom.plans.preparation import PREPARED_TRIPS_SQL, prepared_trips
from fareloom.sources import parts
from fareloom.sources.tables import YEAR_2022, read_fleets, read_table
from fareloom.upkeep.archive import archive_before, totals_with_archive
from fareloom.upkeep.backfill import backfill_period
from fareloom.upkeep.loading import (
    FILE_RECONCILIATION_SQL,
    reconcile_files,
    load_files,
    load_paths,
)
from fareloom.upkeep.lookup_editions import LookupStore, relabel_store
from fareloom.upkeep.route_report import MERGED_PAIR_REPORT_SQL, RouteReport
from fareloom.upkeep.trip_store import TripStore
from tests.builders import (
    collect_column,
    make_df,
    make_lookup_df,
    make_raw_fleets,
    collect_rows,
    make_trip,
    write_parquet,
)
from tests.comparing import assert_matches_sql
from tests.memory import (
    NUM_COPIES,
    assert_rows_are_written_as_they_come,
    replicate_rows,
)
from tests.stops import Stopped, stop_at_call


@pytest.fixture
def store(spark, tmp_path) -> TripStore:
    return TripStore(spark, str(tmp_path / "store"))


def make_source_revision(spark, revision: int, *trips: dict) -> dict:
    return {
        YELLOW: make_df(spark, trips, YELLOW.schema).withColumn(
            "revision", lit(revision)
        )
    }


def edition(spark, *zones: tuple):
    return make_lookup_df(spark, zones).withColumn("line_no", lit(2))


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, small_data, store, tmp_path
):
    raw_dfs = read_fleets(spark, small_data)
    lookup_df = read_table(spark, small_data, "zone_lookup")
    with stop_at_call(parts, "mark_finished", 2), pytest.raises(Stopped):
        load_files(store, raw_dfs, lookup_df, YEAR_2022, files_per_commit=10)
    assert (
        collect_column(store.read().select("file_month").distinct(), "file_month")[-1]
        == "2022-05"
    )
    first_commit_files = set(Path(tmp_path, "store", "part=0").glob("**/*.parquet"))

    assert len(load_files(store, raw_dfs, lookup_df, YEAR_2022)) == 14
    assert load_files(store, raw_dfs, lookup_df, YEAR_2022) == []

    assert first_commit_files == set(
        Path(tmp_path, "store", "part=0").glob("**/*.parquet")
    )
    assert_matches_sql(store.read(), PREPARED_TRIPS_SQL, small_data)
    assert_matches_sql(reconcile_files(store), FILE_RECONCILIATION_SQL, small_data)


def test_file_is_replaced_atomically_and_only_by_newer_revision(spark, store):
    lookup_df = make_lookup_df(spark)
    columns = ("taxi_type", "total_amount", "revision")
    load_files(
        store,
        make_raw_fleets(spark, [make_trip(), make_trip()], [make_trip()]),
        lookup_df,
        YEAR_2022,
    )
    with stop_at_call(parts, "mark_finished"), pytest.raises(Stopped):
        load_files(
            store,
            make_source_revision(spark, 2, make_trip(total_amount=22.0)),
            lookup_df,
            YEAR_2022,
        )
    assert collect_rows(store.read("revision"), *columns) == [
        ("green", 10.0, 0),
        ("yellow", 10.0, 0),
        ("yellow", 10.0, 0),
    ]

    for revision in (2, 1, 2):
        load_files(
            store,
            make_source_revision(
                spark, revision, make_trip(total_amount=11.0 * revision)
            ),
            lookup_df,
            YEAR_2022,
        )
    assert collect_rows(store.read("revision"), *columns) == [
        ("green", 10.0, 0),
        ("yellow", 22.0, 2),
    ]

    load_files(
        store,
        make_source_revision(spark, 3, make_trip(total_amount=-1.0)),
        lookup_df,
        YEAR_2022,
    )
    assert collect_rows(reconcile_files(store)) == [
        ("green", "2022-03", 1, 1, 10.0),
        ("yellow", "2022-03", 1, 0, 0.0),
    ]
    assert [Path(folder).name for folder in store.unused_folders()] == ["part=1"]


def test_initial_and_revision_loads_do_not_buffer_rows_in_memory(spark, store):
    raw_df = replicate_rows(
        make_df(spark, [make_trip(file_month="2022-04"), make_trip()], YELLOW.schema)
    )
    revised_df = raw_df.filter("file_month = '2022-04'").withColumn("revision", lit(1))
    for batch_df in (raw_df, revised_df):
        with assert_rows_are_written_as_they_come(spark):
            load_files(store, {YELLOW: batch_df}, make_lookup_df(spark), YEAR_2022)
    revision_counts_df = (
        store.read("revision").groupBy("file_month", "revision").count()
    )
    assert collect_rows(revision_counts_df) == [
        ("2022-03", 0, NUM_COPIES),
        ("2022-04", 1, NUM_COPIES),
    ]


def corrupt_file_preserving_metadata(path: Path) -> None:
    """Overwrite a file with zeros so that reading it fails, preserving its size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_incremental_load_reads_only_new_and_modified_files(
    spark, store, tmp_path, caplog
):
    source_dir = tmp_path / "raw files"

    def run_load() -> list[str]:
        loaded_files = load_paths(
            store,
            {YELLOW: [str(source_dir)]},
            make_lookup_df(spark),
            YEAR_2022,
            files_per_commit=1,
        )
        return [file.file_month for file in loaded_files]

    write_parquet(
        source_dir / "old.parquet",
        [make_trip(file_month="2022-01"), make_trip(file_month="2022-02")],
        YELLOW.schema,
    )
    with stop_at_call(parts, "mark_finished", 2), pytest.raises(Stopped):
        run_load()
    assert run_load() == ["2022-02"]
    corrupt_file_preserving_metadata(source_dir / "old.parquet")
    write_parquet(source_dir / "new.parquet", [make_trip()], YELLOW.schema)
    assert run_load() == ["2022-03"]

    write_parquet(
        source_dir / "new.parquet",
        [make_trip(total_amount=7.0), make_trip(total_amount=8.0)],
        YELLOW.schema,
    )
    assert run_load() == []
    assert "needs a higher revision" in caplog.text
    load_paths(
        store,
        {YELLOW: [f"{source_dir}/new.parquet"]},
        make_lookup_df(spark),
        YEAR_2022,
        revision=1,
    )
    corrupt_file_preserving_metadata(source_dir / "new.parquet")
    assert run_load() == []
    assert collect_column(store.read(), "total_amount") == [7.0, 8.0, 10.0, 10.0]


def test_file_month_accepts_any_non_null_string(spark, store):
    file_months = ["", "007", "2022/03 b=c", "Pré"]
    load_files(
        store,
        make_raw_fleets(
            spark, [make_trip(file_month=file_month) for file_month in file_months]
        ),
        make_lookup_df(spark),
        YEAR_2022,
    )
    assert collect_column(store.read(), "file_month") == file_months
    with pytest.raises(ValueError, match="file_month"):
        load_files(
            store,
            make_raw_fleets(spark, [make_trip(file_month=None)]),
            make_lookup_df(spark),
            YEAR_2022,
        )


def test_backfill_adds_missing_rows_idempotently(spark, store):
    july_start = datetime(2022, 7, 1)
    cross_midnight_trip = make_trip(datetime(2022, 6, 30, 23, 55))
    negative_duration_trip = make_trip(july_start, -0.5)
    raw_dfs = make_raw_fleets(
        spark,
        [
            make_trip(),
            make_trip(),
            cross_midnight_trip,
            negative_duration_trip,
            make_trip(july_start),
        ],
    )
    lookup_df = make_lookup_df(spark)
    second_half = Period.parse("2022-07-01", "2022-12-31")
    load_files(store, raw_dfs, lookup_df, second_half)
    with pytest.raises(ValueError, match="backfill"):
        load_files(store, raw_dfs, lookup_df, YEAR_2022)
    with pytest.raises(ValueError, match="not offered"):
        backfill_period(
            store, make_source_revision(spark, 1, make_trip()), lookup_df, YEAR_2022
        )
    with stop_at_call(parts, "mark_finished"), pytest.raises(Stopped):
        backfill_period(store, raw_dfs, lookup_df, YEAR_2022)

    assert collect_rows(backfill_period(store, raw_dfs, lookup_df, YEAR_2022)) == [
        ("yellow", "2022-03", 0, 2, 2),
        ("yellow", "2022-06", 0, 1, 1),
        ("yellow", "2022-07", 1, 1, 2),
    ]
    assert collect_rows(
        backfill_period(store, raw_dfs, lookup_df, YEAR_2022),
        "rows_added",
        "rows_after",
    ) == [(0, 1), (0, 2), (0, 2)]
    with pytest.raises(ValueError, match="does not cover"):
        backfill_period(store, raw_dfs, lookup_df, second_half)


def test_archive_totals_count_each_trip_once_across_interruptions_cutoffs_and_revisions(
    spark, store
):
    def collect_totals() -> list[tuple]:
        return collect_rows(
            totals_with_archive(store), "archived", "num_trips", "fare_sum"
        )

    yellow_trips = [
        make_trip(datetime(2022, month, 1), total_amount=month) for month in (1, 2, 3)
    ]
    load_files(
        store,
        make_raw_fleets(spark, yellow_trips, [make_trip()]),
        make_lookup_df(spark),
        YEAR_2022,
    )
    for call_number in (1, 2):
        with stop_at_call(parts, "mark_finished", call_number), pytest.raises(Stopped):
            archive_before(store, date(2022, 2, 1))
        assert collect_totals() == [(False, 4, 16.0)]
    assert [archive_before(store, date(2022, 2, 1)) for _ in range(2)] == [True, False]
    assert collect_totals() == [(False, 3, 15.0), (True, 1, 1.0)]
    assert collect_rows(store.read("part"), "taxi_type", "part") == [
        ("green", 0),
        ("yellow", 1),
        ("yellow", 1),
    ]

    archive_before(store, date(2022, 4, 1))
    assert collect_totals() == [(True, 4, 16.0)]
    load_files(
        store,
        make_source_revision(spark, 1, make_trip(total_amount=50.0)),
        make_lookup_df(spark),
        YEAR_2022,
    )
    assert collect_totals() == [(False, 1, 50.0), (True, 1, 10.0)]


def test_relabelling_is_atomic_and_idempotent(spark, store):
    load_files(
        store,
        make_raw_fleets(spark, [make_trip(), make_trip(DOLocationID=3)]),
        make_lookup_df(spark),
        YEAR_2022,
    )
    updated_lookup_df = edition(spark, ("02", "North", None, "Outer"))
    columns = ("DOLocationID", "dropoff_zone", "relabelled")
    with stop_at_call(parts, "mark_finished"), pytest.raises(Stopped):
        relabel_store(store, updated_lookup_df)
    assert collect_rows(store.read("relabelled"), *columns) == [
        (2, "Pier", False),
        (3, "Field", False),
    ]
    for _ in range(2):
        relabel_store(store, updated_lookup_df)
        assert collect_rows(store.read("relabelled"), *columns) == [
            (2, None, True),
            (3, "Field", False),
        ]


def test_lookup_upsert_merges_into_stored_lookup(spark, tmp_path):
    lookup_store = LookupStore(spark, str(tmp_path))
    lookup_store.upsert(
        edition(spark, ("4", "West", "Quay", "Outer")), make_lookup_df(spark)
    )
    lookup_store.upsert(
        edition(
            spark,
            ("1", "North", "Mill", "Core"),
            ("2", "West", "Pier", None),
            ("5b", "West", "", ""),
        )
    )
    assert collect_rows(
        lookup_store.read(), "location_id", "Borough", "change_kind"
    ) == [
        (1, "North", "unchanged"),
        (2, "West", "updated"),
        (3, "South", "kept"),
        (4, "West", "kept"),
    ]
    assert collect_rows(
        spark.read.parquet(lookup_store.unusable_path), "edition", "LocationID"
    ) == [("new", "5b")]


def test_route_report_merges_each_month_exactly_once(spark, small_data, tmp_path):
    trips_df = prepared_trips(spark, small_data)
    report = RouteReport(spark, str(tmp_path))
    with stop_at_call(parts, "mark_finished"), pytest.raises(Stopped):
        report.merge(trips_df, "2022-12")
    assert all(
        report.merge(trips_df, f"2022-{month:02}") for month in (12, *range(1, 12))
    )
    assert not report.merge(trips_df, "2022-12")
    assert_matches_sql(report.read(), MERGED_PAIR_REPORT_SQL, small_data)


def test_route_report_merges_late_arriving_month_or_fleet(spark, tmp_path):
    report = RouteReport(spark, str(tmp_path))
    yellow_trip = make_trip()
    green_trip = make_trip(taxi_type="green", total_amount=40.0)
    batches = [
        [],
        [yellow_trip],
        [yellow_trip],
        [yellow_trip, green_trip, green_trip],
        [yellow_trip, green_trip, green_trip],
    ]
    assert [report.merge(make_df(spark, trips), "2022-03") for trips in batches] == [
        False,
        True,
        False,
        True,
        False,
    ]
    assert collect_rows(report.read(), "num_trips", "avg_fare") == [(3, 30.0)]
