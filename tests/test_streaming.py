"""Test streaming queries with incremental input, restarts between deliveries and mid-batch crashes."""

import os
from collections.abc import Callable, Iterable
from datetime import date, datetime
from operator import itemgetter, methodcaller
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fareloom.layout import FLEETS, GREEN, YELLOW, Fleet
from fareloom.plans.preparation import PREPARED_TRIPS_SQL
from fareloom.reports.destinations import TIP_REPORT_SQL
from fareloom.sources import parts
from fareloom.sources.tables import YEAR_2022, read_table, table_path
from fareloom.streaming import cleanup, daily_totals, demand, first_sightings, tips
from fareloom.streaming.feeds import stream_prepared_trips, stream_raw_trips
from fareloom.streaming.sinks import StreamConfig
from tests.builders import (
    NOON,
    seconds_later,
    make_arrow_table,
    collect_column,
    collect_rows,
    make_trip,
)
from tests.comparing import assert_matches_sql
from tests.stops import stop_at_call


class StreamHarness:
    """Manage input directories for both fleets and a restartable streaming query that reads them."""

    def __init__(self, spark, data_dir: str, root: Path) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.root = root
        self.output = str(root / "output")
        self.run = StreamConfig(str(root / "checkpoint"))
        for fleet in FLEETS:
            (root / fleet.name).mkdir()

    def _write(self, fleet: Fleet, table: pa.Table) -> None:
        input_dir = self.root / fleet.name
        file = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(table, file)
        # The file source orders files by modification time, so add an offset to avoid ties on coarse clocks.
        os.utime(file, (file.stat().st_mtime + int(file.stem),) * 2)

    def deliver(self, select_rows: Callable) -> None:
        for fleet in FLEETS:
            table = pq.read_table(table_path(self.data_dir, f"{fleet.name}_trips"))
            self._write(fleet, select_rows(table))

    def deliver_trips(self, trips: Iterable[dict], fleet: Fleet = YELLOW) -> None:
        self._write(fleet, make_arrow_table(trips, fleet.schema))

    def drain(
        self,
        start_query: Callable,
        raw_fleet: Fleet | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        input_dirs = {fleet: str(self.root / fleet.name) for fleet in FLEETS}
        if raw_fleet:
            source_args = [
                stream_raw_trips(self.spark, input_dirs[raw_fleet], raw_fleet),
                raw_fleet,
            ]
        else:
            lookup_df = read_table(self.spark, self.data_dir, "zone_lookup")
            source_args = [
                stream_prepared_trips(input_dirs, lookup_df, YEAR_2022, files_per_batch)
            ]
        start_query(*source_args, self.output, self.run).awaitTermination()

    def drain_with_stops(
        self,
        splits: list[Callable],
        start_query: Callable,
        raw_fleet=None,
        marks_per_batch=1,
    ) -> None:
        """Crash the first split's batch just before commit and the second's just after, then run to completion."""
        for split, after_commit in zip(splits, (False, True), strict=True):
            self.deliver(split)
            with stop_at_call(
                parts, "mark_finished", marks_per_batch, afterwards=after_commit
            ):
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    self.drain(start_query, raw_fleet)
        self.drain(start_query, raw_fleet)


# Alternate rows so that each split spans the full time range and contains duplicates of rows in the other.
INTERLEAVED_SPLITS = [lambda table: table[0::2], lambda table: table[1::2]]
HALF_YEAR_SPLITS = [
    lambda table: table.filter(pc.field("file_month") < "2022-07"),
    lambda table: table.filter(pc.field("file_month") >= "2022-07"),
]


@pytest.fixture
def feed(spark, awkward_data, tmp_path) -> StreamHarness:
    return StreamHarness(spark, awkward_data, tmp_path)


def test_streaming_cleanup_matches_batch_cleanup(spark, feed):
    feed.deliver(lambda table: table[0::3])
    feed.drain(cleanup.start_cleanup)
    feed.deliver(lambda table: table[1::3])
    feed.deliver(lambda table: table[2::3])
    feed.drain(cleanup.start_cleanup, files_per_batch=1)
    assert_matches_sql(
        cleanup.read_appended_trips(spark, feed.output),
        PREPARED_TRIPS_SQL,
        feed.data_dir,
    )


def test_replaying_uncommitted_batch_does_not_duplicate_rows(spark, feed):
    for split in INTERLEAVED_SPLITS:
        feed.deliver(split)
        feed.drain(cleanup.start_cleanup)
    # Simulate a crash after the second batch writes its files but before it commits.
    for log_dir in (
        Path(feed.output, "_spark_metadata"),
        Path(feed.run.checkpoint_path, "commits"),
    ):
        for entry in ("1", ".1.crc"):
            (log_dir / entry).unlink()
    count_before_replay = cleanup.read_appended_trips(spark, feed.output).count()

    feed.drain(cleanup.start_cleanup)

    trips_df = cleanup.read_appended_trips(spark, feed.output)
    assert count_before_replay < trips_df.count()
    assert_matches_sql(trips_df, PREPARED_TRIPS_SQL, feed.data_dir)


@pytest.mark.parametrize(
    ("start", "read", "sql"),
    [
        (tips.start_tip_report, tips.read_tip_report, TIP_REPORT_SQL),
        (
            demand.start_sliding_demand,
            demand.read_sliding_demand,
            demand.SLIDING_DEMAND_SQL,
        ),
        (demand.start_busy_spells, demand.read_busy_spells, demand.DEMAND_SESSIONS_SQL),
    ],
    ids=["tips", "sliding demand", "busy spells"],
)
def test_aggregates_match_sql_despite_out_of_order_data_and_crashes(
    spark, feed, start, read, sql
):
    feed.drain_with_stops(INTERLEAVED_SPLITS, start)
    assert_matches_sql(read(spark, feed.output), sql, feed.data_dir)


def test_sliding_demand_reads_only_latest_snapshot_and_later_parts(
    spark, feed, monkeypatch
):
    monkeypatch.setattr(demand, "_BATCHES_PER_SNAPSHOT", 2)
    for offset in range(4):
        feed.deliver(itemgetter(slice(offset, None, 4)))
    feed.drain(demand.start_sliding_demand, files_per_batch=1)
    windows_df = demand.read_sliding_demand(spark, feed.output)
    assert {Path(file).parent.name for file in windows_df.inputFiles()} == {
        "part=2",
        "part=3",
    }
    assert_matches_sql(windows_df, demand.SLIDING_DEMAND_SQL, feed.data_dir)


def test_deduplication_emits_each_trip_exactly_once(spark, feed):
    feed.drain_with_stops(
        INTERLEAVED_SPLITS, first_sightings.start_deduplication, GREEN
    )
    trips_df = first_sightings.read_distinct_trips(spark, feed.output, GREEN)
    assert_matches_sql(trips_df, first_sightings.DISTINCT_GREEN_SQL, feed.data_dir)


def test_refunds_are_matched_exactly_once_despite_redelivery(spark, feed):
    feed.drain_with_stops(
        INTERLEAVED_SPLITS, first_sightings.start_refund_matching, YELLOW
    )
    feed.deliver(lambda table: table)
    feed.drain(first_sightings.start_refund_matching, YELLOW)
    matches_df = first_sightings.read_refund_matches(spark, feed.output, YELLOW)
    assert_matches_sql(
        matches_df, first_sightings.YELLOW_REFUND_MATCHES_SQL, feed.data_dir
    )


def test_rejects_mismatched_checkpoint_and_output(feed):
    feed.deliver_trips([make_trip()])
    feed.drain(demand.start_busy_spells)
    feed.deliver_trips([make_trip()])
    original_config, feed.run = feed.run, StreamConfig(
        str(feed.root / "new checkpoint")
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        feed.drain(demand.start_busy_spells)
    feed.run, feed.output = original_config, str(feed.root / "new output")
    with pytest.raises(StreamingQueryException, match="lacks the batches"):
        feed.drain(demand.start_busy_spells)


def test_late_pickup_merges_two_sessions_without_rewriting_output(spark, feed):
    feed.deliver_trips(
        [
            make_trip(NOON),
            make_trip(seconds_later(3_600)),
            make_trip(seconds_later(5_400.000001)),
        ]
    )
    feed.drain(demand.start_busy_spells)
    assert demand.read_busy_spells(spark, feed.output).count() == 3
    feed.deliver_trips([make_trip(seconds_later(1_800))])
    feed.drain(demand.start_busy_spells)
    assert collect_rows(
        demand.read_busy_spells(spark, feed.output), "first_pickup", "num_trips"
    ) == [
        (NOON, 3),
        (seconds_later(5_400.000001), 1),
    ]
    assert pq.read_table(f"{feed.output}/part=1").num_rows == 1


def test_daily_totals_and_late_trips_are_consistent_after_crashes(spark, feed):
    feed.drain_with_stops(
        HALF_YEAR_SPLITS, daily_totals.start_daily_totals, marks_per_batch=2
    )
    totals_df = daily_totals.read_daily_totals(spark, feed.output)
    assert_matches_sql(
        totals_df, daily_totals.DAILY_TOTALS_WITH_CUTOFF_SQL, feed.data_dir
    )
    assert (
        daily_totals.read_late_trips(spark, feed.output).count()
        == sum(collect_column(totals_df, "num_late"))
        > 0
    )


def test_daily_totals_match_sql_for_year_of_monthly_batches(
    spark, medium_data, tmp_path
):
    feed = StreamHarness(spark, medium_data, tmp_path)
    for month in range(1, 13):
        feed.deliver(
            methodcaller("filter", pc.field("file_month") == f"2022-{month:02}")
        )
    feed.drain(daily_totals.start_daily_totals, files_per_batch=1)
    totals_df = daily_totals.read_daily_totals(spark, feed.output)
    assert_matches_sql(
        totals_df, daily_totals.DAILY_TOTALS_WITH_CUTOFF_SQL, medium_data
    )


def test_daily_totals_reject_null_file_month(feed):
    feed.deliver_trips([make_trip(file_month=None)])
    with pytest.raises(StreamingQueryException, match="needs a file_month"):
        feed.drain(daily_totals.start_daily_totals)


def test_trips_for_finalized_day_only_increment_late_count(spark, feed):
    def make_march_trip(day: int, file_month: str) -> dict:
        return make_trip(datetime(2022, 3, day, 12), file_month=file_month)

    batches = [
        [make_march_trip(23, "2022-03"), make_march_trip(31, "2022-03")],
        [make_march_trip(1, "2022-03")],
        [make_march_trip(23, "2022-04"), make_march_trip(24, "2022-04")],
    ]
    for trips in batches:
        feed.deliver_trips(trips)
        feed.drain(daily_totals.start_daily_totals)
    assert collect_rows(
        daily_totals.read_daily_totals(spark, feed.output).drop("taxi_type")
    ) == [
        (date(2022, 3, 1), 1, 10.0, 0),
        (date(2022, 3, 23), 1, 10.0, 1),
        (date(2022, 3, 24), 1, 10.0, 0),
        (date(2022, 3, 31), 1, 10.0, 0),
    ]
    feed.deliver_trips([make_march_trip(1, "2022-02")])
    with pytest.raises(StreamingQueryException, match="out of order"):
        feed.drain(daily_totals.start_daily_totals)


@pytest.mark.parametrize("files_per_batch", [None, 1, 3])
def test_daily_totals_are_unaffected_by_lag_between_fleets(
    spark, feed, files_per_batch
):
    # One entry per file: (file month, [(pickup month, pickup day), ...]).
    files = {
        YELLOW: [
            (1, [(1, 5)]),
            (1, [(1, 31)]),
            (2, [(1, 23), (1, 24)]),
            (2, [(2, 28)]),
            (3, [(3, 1)]),
        ],
        GREEN: [
            (1, [(1, 10)]),
            (2, [(1, 23), (2, 20)]),
            (3, [(2, 20), (3, 31)]),
            (4, [(3, 1)]),
        ],
    }
    for fleet, (month, days) in (
        (fleet, file) for fleet in files for file in files[fleet]
    ):
        feed.deliver_trips(
            [
                make_trip(datetime(2022, *day, 23), file_month=f"2022-0{month}")
                for day in days
            ],
            fleet,
        )
    feed.drain(daily_totals.start_daily_totals, files_per_batch=files_per_batch)
    totals = collect_rows(daily_totals.read_daily_totals(spark, feed.output))
    assert [row for row in totals if row[2:] != (1, 10.0, 0)] == [
        ("green", date(2022, 1, 23), 0, 0.0, 1),
        ("green", date(2022, 2, 20), 1, 10.0, 1),
        ("green", date(2022, 3, 1), 0, 0.0, 1),
        ("yellow", date(2022, 1, 23), 0, 0.0, 1),
    ]
    assert len(totals) == 11
    late_file_months = collect_column(
        daily_totals.read_late_trips(spark, feed.output), "file_month"
    )
    assert late_file_months == ["2022-02", "2022-02", "2022-03", "2022-04"]
