"""Synthetic test tables dominated by edge cases.

Trips cluster within a few hours of month boundaries, with timestamps that land exactly on the jobs' thresholds or
miss them by a microsecond. Pickups are skewed toward one location, duplicates of a single row make up a third of the
yellow table, and the zone lookup is deliberately corrupted.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from fareloom.layout import (
    CHARGE_COLUMNS,
    VALIDATED_AMOUNT_COLUMNS,
    GREEN,
    LOOKUP_SCHEMA,
    YELLOW,
    build_schema,
)
from tests.builders import NAN, make_lookup_rows, make_trip, write_parquet

_ZONES = [
    ("1", "North", "Mill", "Core"),
    ("02", "North", "Pier, Lower", "Outer"),
    (" 3 ", "South", "Field", "Airfields"),
    ("4", None, "", "N/A"),
    ("5", "South", "Mill", "Outer"),
    ("5", "South", "mill ", "Outer"),
    ("6", "North", "Mill", "Core"),
    ("6", "North", "Mill", "Core"),
    ("7", "South", "Pré", "Airfields"),
    ("8", "South", "Pré", None),
    ("20", "South", "Unused", "Outer"),
    ("9.0", "South", "Fraction", "Outer"),
    ("x9", "South", "Letter", "Outer"),
    ("99999999999999999999", "South", "Too large", "Outer"),
    (None, "South", "No id", "Outer"),
]

_LOOKUP_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    '1,"North","Mill","Core"',
    '2,North,"Pier, Upper",Outer',
    "",
    "003,South,Field",
    '5,"South","",Outer,surplus',
    "6,West,Mill,Core",
    " 6 ,North,Mill,Core",
    "30,West, Quay ,N/A",
    "30,West, Quay ,N/A",
    "7b,West,Letter,Outer",
    '"",West,No id,Outer',
]

_MIDNIGHTS = [
    *(datetime(2022, month, 1) for month in (1, 3, 4, 7, 8, 11)),
    datetime(2022, 12, 18),
    datetime(2023, 1, 1),
]
_OFFSETS = [0, 0, 0, 0.000001, -0.000001, -0.5, -1]
_DURATIONS = [
    -60,
    0,
    0.5,
    59.999999,
    60,
    300,
    300,
    600,
    900,
    900,
    1800,
    3600,
    10800,
    10800.000001,
    3 * 86400,
]
_DISTANCES = [None, NAN, -1.0, 0.0, 0.5, 1.0, 2.0, 2.5, 5.0, 20.0, 100.0, 100.5]
_LOCATIONS = [1] * 10 + [2, 3, 4, 5, 6, 7, 8] * 2 + [9, -1, None]

_CHANGED_IN_2023 = {
    "passenger_count": LongType(),
    "RatecodeID": LongType(),
    "payment_type": IntegerType(),
}
_DROPPED_IN_2023 = {"airport_fee", "store_and_fwd_flag", *_CHANGED_IN_2023}
_SCHEMAS = {
    "yellow_trips": YELLOW.schema,
    "green_trips": GREEN.schema,
    "yellow_trips_2023": build_schema(
        *(field for field in YELLOW.schema if field.name not in _DROPPED_IN_2023),
        **_CHANGED_IN_2023,
        Airport_fee=DoubleType(),
    ),
    "yellow_reissues": build_schema(*YELLOW.schema, revision=IntegerType()),
    "zone_lookup": LOOKUP_SCHEMA,
    "zone_lookup_lines": build_schema(line_no=LongType(), line_text=StringType()),
}


def _random_trips(
    rng: random.Random, min_count: int, midnights: list[datetime]
) -> list[dict]:
    trips = []
    while len(trips) < min_count:
        pickup = rng.choice(midnights) + timedelta(
            seconds=300 * rng.randint(-24, 24) + rng.choice(_OFFSETS)
        )
        pickup -= timedelta(hours=rng.choice([0] * 12 + [8, 7 * 24, 8 * 24]))
        charges = {name: rng.choice([0.0, 0.0, 0.5, 1.25]) for name in CHARGE_COLUMNS}
        charges["fare_amount"] = rng.choice([0.0, 8.0, 8.0, 9.0, 9.0, 10.0, 10.0, 90.0])
        row = make_trip(
            pickup,
            rng.choice(_DURATIONS),
            VendorID=rng.choice([1, 2, 2, 2, None]),
            trip_distance=rng.choice(_DISTANCES),
            PULocationID=rng.choice(_LOCATIONS),
            DOLocationID=rng.choice(_LOCATIONS),
            payment_type=rng.choice([1, 2, None]),
            store_and_fwd_flag=rng.choice(["N", "n", "N ", "", None]),
            total_amount=sum(charges.values())
            - rng.choice([0, 0, 0, charges["extra"]]),
            file_month=f"{pickup + timedelta(days=rng.choice([0] * 6 + [10, 45, -31])):%Y-%m}",
            **charges,
        )
        for name in rng.sample(
            [*VALIDATED_AMOUNT_COLUMNS, "ehail_fee"], rng.choice([0] * 8 + [1, 2])
        ):
            row[name] = rng.choice([None, -1.0, -0.0])
        if rng.random() < 0.02:
            event = rng.choice(["pickup", "dropoff"])
            row.update(
                {name: None for name in row if name.endswith(f"{event}_datetime")}
            )
        trips.append(row)
        if rng.random() < 0.08 and row["total_amount"]:
            refund = row | {
                "total_amount": -row["total_amount"],
                "file_month": rng.choice(["2022-02", "2022-12"]),
            }
            trips += [refund] * rng.choice([1, 1, 2])
        if rng.random() < 0.08:
            trips.append(row | rng.choice([{}, {"file_month": "2022-12"}]))
    return trips


def _write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in _SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def _lookups() -> dict[str, list[dict]]:
    lines = [
        {"line_no": 10 + index, "line_text": text}
        for index, text in enumerate(_LOOKUP_LINES)
    ]
    return {"zone_lookup": make_lookup_rows(_ZONES), "zone_lookup_lines": lines[::-1]}


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    nan_trips = [
        make_trip(
            datetime(2022, 5, 5),
            DOLocationID=8,
            tip_amount=NAN,
            total_amount=NAN,
            file_month="2022-05",
        )
    ]
    yellow_trips = (
        _random_trips(rng, 1_000, _MIDNIGHTS)
        + [make_trip(datetime(2022, 3, 1, 0, 5))] * 500
        + nan_trips
    )
    march_trips = [row for row in yellow_trips if row["file_month"] == "2022-03"]
    reissues = [
        *(row | {"revision": 1} for row in march_trips[5:-5]),
        *(
            row | {"revision": 3}
            for row in march_trips + [march_trips[0] | {"tip_amount": 7.0}]
        ),
        make_trip(total_amount=-1.0, file_month="2022-08", revision=2),
    ]
    trips_2023 = _random_trips(
        rng, 300, [datetime(2023, month, 1) for month in (1, 2, 4)]
    )
    tables = {
        "yellow_trips": rng.sample(yellow_trips, len(yellow_trips)),
        "green_trips": _random_trips(rng, 400, _MIDNIGHTS)
        + [make_trip(file_month="2022-13")],
        "yellow_trips_2023": [
            row | {"Airport_fee": row["airport_fee"], "passenger_count": 1}
            for row in trips_2023
        ],
        "yellow_reissues": rng.sample(reissues, len(reissues)),
    }
    return _write(data_dir, tables | _lookups())


def write_tables_without_trips(data_dir: Path) -> str:
    return _write(data_dir, _lookups())
