import shlex
from datetime import datetime
from pathlib import Path

import pytest

from fareloom.cli import parse_arguments
from fareloom.commands.quality import CHECKS
from fareloom.layout import FLEETS, GREEN, PREPARED_SCHEMA, YELLOW, Fleet, build_schema
from fareloom.streaming.first_sightings import read_distinct_trips
from fareloom.upkeep.lookup_editions import LookupStore
from fareloom.upkeep.route_report import RouteReport
from tests.builders import (
    collect_column,
    collect_rows,
    make_trip,
    write_lookup_csv,
    write_mixed_partitions,
    write_parquet,
)

INPUTS = "--yellow {0}/yellow --green {0}/green --lookup {0}/zones.csv"
MARCH = "--first-day 2022-03-01 --last-day 2022-03-31"


def write_march_file(directory: Path, fleet: Fleet, trips: list[dict]) -> None:
    """Write a raw March file. As in the source data, the file month appears only in the file name."""
    schema = build_schema(
        *(field for field in fleet.schema if field.name != "file_month")
    )
    write_parquet(directory / "2022" / f"{fleet.name}_2022-03.parquet", trips, schema)


@pytest.fixture
def written(spark, tmp_path):
    """Return a function that collects the rows of an output directory."""
    return lambda name, *columns: collect_rows(
        spark.read.parquet(f"{tmp_path}/{name}"), *columns
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``{0}`` with a directory containing raw files and lookups."""
    for fleet in FLEETS:
        write_march_file(
            tmp_path / fleet.name,
            fleet,
            [make_trip(), make_trip(), make_trip(fare_amount=-1.0)],
        )
    write_lookup_csv(tmp_path / "zones.csv")
    write_lookup_csv(tmp_path / "edition.csv", [("2", "North", "New Pier", "Outer")])

    def run_command(command: str) -> None:
        args = parse_arguments(shlex.split(command.format(tmp_path)))
        args.job(spark, args)

    return run_command


def test_end_to_end_from_raw_files_to_reports(spark, run, tmp_path):
    run(f"cleanup {INPUTS} {MARCH} --output {{0}}/prepared")
    run(
        "analyse --source {0}/prepared --tips {0}/tips --fares {0}/fares --pairs {0}/pairs"
    )
    run("report borough-flows --source {0}/prepared --output {0}/flows")
    run(f"quarantine {INPUTS} {MARCH} --output {{0}}/rejected")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/pairs")) == [
        ("Mill", "Pier", 10.0, 0.0, 2.0, 4)
    ]
    assert collect_column(spark.read.parquet(f"{tmp_path}/flows"), "revenue") == [40.0]
    assert (
        collect_column(spark.read.parquet(f"{tmp_path}/rejected"), "reason")
        == ["negative_amount"] * 2
    )


def test_maintenance_commands_update_stored_tables(spark, run, tmp_path):
    run(
        f"load {INPUTS} --first-day 2022-03-02 --last-day 2022-03-31 --store {{0}}/store"
    )
    run(f"backfill {INPUTS} {MARCH} --store {{0}}/store")
    run("relabel --store {0}/store --edition {0}/edition.csv")
    run("merge-routes --store {0}/store --file-month 2022-03 --output {0}/routes")
    run(
        "merge-lookup --lookup {0}/zones.csv --edition {0}/edition.csv --output {0}/lookup"
    )
    assert collect_rows(
        RouteReport(spark, f"{tmp_path}/routes").read(), "dropoff_zone", "num_trips"
    ) == [("New Pier", 4)]
    assert collect_column(LookupStore(spark, f"{tmp_path}/lookup").read(), "Zone") == [
        "Field",
        "Mill",
        "New Pier",
    ]


def test_store_can_be_exported_archived_and_analysed(run, written):
    run(f"load {INPUTS} {MARCH} --store {{0}}/store")
    run("star-schema --store {0}/store --output {0}/warehouse")
    run("archive --store {0}/store --before 2022-04-01")
    run("analyse-store --store {0}/store --output {0}/reports")
    assert written("warehouse/trips", "trip_id") == [(0,), (1,), (2,), (3,)]
    assert written("reports/pairs") == [("Mill", "Pier", 10.0, 0.0, 2.0, 4)]


def test_reports_read_compacted_files_after_originals_are_deleted(
    run, tmp_path, written
):
    partition_dir = tmp_path / "filed" / "taxi_type=yellow" / "pickup_month=2022-03"
    schema = build_schema(
        *(field for field in PREPARED_SCHEMA if field.name != "taxi_type")
    )
    original_files = [
        Path(write_parquet(partition_dir / f"{name}.parquet", [make_trip()], schema))
        for name in ("early", "late")
    ]
    run("compact --source {0}/filed --target-mib 1")
    for path in original_files:
        path.unlink()
    run(
        "analyse --source {0}/filed --tips {0}/tips --fares {0}/fares --pairs {0}/pairs"
    )
    run("report borough-flows --source {0}/filed --output {0}/flows")
    assert (written("pairs", "num_trips"), written("flows", "revenue")) == (
        [(2,)],
        [(20.0,)],
    )


def test_streams_process_available_files_and_terminate(spark, run, tmp_path):
    run(
        f"stream cleanup {INPUTS} {MARCH} --output {{0}}/prepared --checkpoint {{0}}/first"
    )
    run(
        "stream-raw distinct-trips --fleet green --source {0}/green --output {0}/distinct --checkpoint {0}/second"
    )
    assert spark.read.parquet(f"{tmp_path}/prepared").count() == 4
    assert read_distinct_trips(spark, f"{tmp_path}/distinct", GREEN).count() == 2


def test_streams_derive_month_from_file_name(run, written):
    run(
        f"stream daily-totals {INPUTS} {MARCH} --output {{0}}/days --checkpoint {{0}}/progress"
    )
    run("export daily-totals --source {0}/days --output {0}/plain")
    assert written("plain", "taxi_type", "num_trips", "num_late") == [
        ("green", 2, 0),
        ("yellow", 2, 0),
    ]


@pytest.mark.parametrize("name", CHECKS)
def test_every_quality_check_runs_on_raw_files(run, written, name):
    run(f"check {name} {INPUTS} {MARCH} --output {{0}}/findings")
    assert bool(written("findings")) == (name not in ("feed-gaps", "unmatched-ids"))


def test_imputes_surcharges_and_deduplicates_single_fleet(run, written, tmp_path):
    write_march_file(
        tmp_path / "patchy",
        GREEN,
        [make_trip(congestion_surcharge=2.5), make_trip(congestion_surcharge=None)],
    )
    run("fill-surcharges --fleet green --source {0}/patchy --output {0}/filled")
    run("deduplicate --fleet green --source {0}/green --output {0}/distinct")
    assert written("filled", "congestion_surcharge", "num_filled") == [(2.5, 1)]
    assert written("distinct", "fare_amount", "num_copies") == [(-1.0, 1), (10.0, 2)]


def test_compares_and_loads_reissued_file(run, written, tmp_path):
    write_march_file(
        tmp_path / "again",
        YELLOW,
        [make_trip(), make_trip(total_amount=12.0), make_trip(DOLocationID=3)],
    )
    run(
        "compare-reissues --fleet yellow --source {0}/yellow --reissues {0}/again --summary --output {0}/changes"
    )
    run(f"load {INPUTS} {MARCH} --store {{0}}/store")
    run(
        f"load --yellow {{0}}/again --revision 1 --lookup {{0}}/zones.csv {MARCH} --store {{0}}/store"
    )
    run("export ledger --source {0}/store --output {0}/ledger")
    assert written("changes") == [("2022-03", 1, 1, 1, 1, 2.0)]
    assert written("ledger") == [
        ("green", "2022-03", 3, 2, 20.0),
        ("yellow", "2022-03", 3, 3, 32.0),
    ]


def test_mixed_partitions_are_cleaned_and_streamed_in_full_but_loaded_at_latest_revision(
    run, written, tmp_path
):
    write_mixed_partitions(tmp_path / "mixed")
    write_march_file(
        tmp_path / "dated" / "file_month=2022-03", GREEN, [make_trip(), make_trip()]
    )
    inputs = (
        f"--yellow {{0}}/mixed --green {{0}}/dated --lookup {{0}}/zones.csv {MARCH}"
    )
    run(f"cleanup {inputs} --output {{0}}/prepared")
    run(
        f"stream cleanup {inputs} --files-per-batch 4 --output {{0}}/streamed --checkpoint {{0}}/progress"
    )
    run(f"load {inputs} --store {{0}}/store")
    run("export trips --source {0}/store --output {0}/loaded")
    expected_rows = [
        (amount, f"2022-0{(amount + 1) // 2}") for amount in range(1, 7)
    ] + [(10, "2022-03")] * 2
    assert written("prepared", "total_amount") == [
        (amount,) for amount, _ in expected_rows
    ]
    assert written("streamed", "total_amount", "file_month") == expected_rows
    assert written("loaded", "total_amount", "file_month") == [
        row for row in expected_rows if row[0] not in (1, 3)
    ]


def test_missing_store_raises_file_not_found(run):
    with pytest.raises(FileNotFoundError, match="nothing is stored"):
        run("report speeds --store {0}/nowhere --output {0}/speeds")


def test_cleanup_can_keep_payment_type_column(run, written, tmp_path):
    write_march_file(
        tmp_path / "yellow", YELLOW, [make_trip(payment_type=1, tip_amount=2.0)]
    )
    run(f"cleanup {INPUTS} {MARCH} --keep-columns payment_type --output {{0}}/prepared")
    run("report payments --source {0}/prepared --output {0}/payments")
    assert written("payments", "payment_type", "proportion_tipped") == [
        (None, 0.0),
        (1.0, 1.0),
    ]


@pytest.mark.parametrize(
    ("job", "num_rows"),
    [
        ("report subtotals", 4),
        ("report tip-ranges", 1),
        (f"daily trend {MARCH}", 62),
        (f"daily spikes {MARCH}", 0),
        ("compare-years --quarter 1 --years 2022 2023", 1),
        ("balance --years 2022 2023", 1),
        ("sample --one-in 2", 2),
        (f"forecast {MARCH} --forecast-from 2022-03-31", 24),
    ],
)
def test_reports_accept_command_specific_options(run, written, tmp_path, job, num_rows):
    write_parquet(
        tmp_path / "prepared" / "a.parquet",
        [make_trip()] + [make_trip(datetime(2023, 3, 1))] * 3,
        PREPARED_SCHEMA,
    )
    run(f"{job} --source {{0}}/prepared --output {{0}}/report")
    assert len(written("report")) == num_rows


def test_trained_models_are_reused_for_inference(run, written, tmp_path):
    trips = [
        make_trip(tip_amount=1.0),
        make_trip(datetime(2022, 4, 1), total_amount=99.0),
    ]
    write_parquet(tmp_path / "prepared" / "a.parquet", trips, PREPARED_SCHEMA)
    for model_name in ("fare", "tipping"):
        run(
            f"learn {model_name} --source {{0}}/prepared --before 2022-04-01 --output {{0}}/{model_name}"
        )
    run("quote --model {0}/fare --source {0}/prepared --output {0}/quoted")
    run("estimate-tipping --model {0}/tipping --source {0}/quoted --output {0}/both")
    assert (
        written("both", "quote", "tip_probability") == [(pytest.approx(10.0), 1.0)] * 2
    )


def test_malformed_date_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(
            shlex.split(
                f"cleanup {INPUTS} --first-day 2022-13-99 --last-day 2022-12-31 --output out"
            )
        )
    assert "2022-13-99" in capsys.readouterr().err
