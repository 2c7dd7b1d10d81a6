from fareloom.layout import (
    PREPARED_SCHEMA,
    LOCATION_ID_COLUMNS,
    get_zone_column_mapping,
)
from fareloom.plans.preparation import PREPARED_TRIPS_SQL
from fareloom.plans.star_schema import (
    export_star_schema,
    read_star_schema,
    write_star_schema,
)
from tests.builders import NAN, seconds_later, collect_column, make_df, make_trip
from tests.comparing import assert_matches_sql, assert_same_rows


def test_star_schema_round_trips_prepared_trips(spark, awkward_data):
    exported_df = export_star_schema(spark, awkward_data)
    assert_matches_sql(
        exported_df.select(*PREPARED_SCHEMA.names), PREPARED_TRIPS_SQL, awkward_data
    )
    assert collect_column(exported_df, "trip_id") == list(range(exported_df.count()))
    zone_columns = [
        (f"{end}_zone_key", id_col, *get_zone_column_mapping(end).values())
        for end, id_col in LOCATION_ID_COLUMNS.items()
    ]
    zones = {
        tuple(zone)
        for columns in zone_columns
        for zone in exported_df.select(*columns).distinct().collect()
    }
    assert (
        len(zones)
        == len({zone[0] for zone in zones})
        == len({zone[1:] for zone in zones})
    )


def test_surrogate_keys_are_stable_after_reordering_and_adding_later_month(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fareloom.operators.positions._COPIES_PER_CHUNK", 4)
    march = [
        make_trip(seconds_later(n), PULocationID=5 + n % 3, pickup_zone="Mill")
        for n in range(30)
    ] + [make_trip(extra=NAN)] * 10
    april = [
        make_trip(PULocationID=0, file_month="2022-04"),
        march[0] | {"file_month": "2022-04"},
    ]
    write_star_schema(make_df(spark, march), str(tmp_path))
    initial_snapshot = read_star_schema(spark, str(tmp_path)).toArrow()

    write_star_schema(make_df(spark, april + march[::-1]).repartition(3), str(tmp_path))

    updated_df = read_star_schema(spark, str(tmp_path))
    assert_same_rows(updated_df.filter("file_month = '2022-03'"), initial_snapshot)
    assert collect_column(updated_df, "trip_id") == list(range(42))
