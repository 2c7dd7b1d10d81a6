"""Builders for small test datasets. All trips, zones and names are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.layout import (
    VALIDATED_AMOUNT_COLUMNS,
    GREEN,
    LOOKUP_SCHEMA,
    PREPARED_SCHEMA,
    YELLOW,
    Fleet,
    build_schema,
)

NOON = datetime(2022, 3, 1, 12)
NAN = float("nan")

ZONES = [
    ("1", "North", "Mill", "Core"),
    ("2", "North", "Pier", "Outer"),
    ("3", "South", "Field", "Airfields"),
]

# Single-trip files in mixed directory layouts: path -> (total_amount, month from the path, revision from the path).
MIXED_PARTITION_FILES = {
    "yellow_2022-01.parquet": (1.0, "2022-01", None),
    "revision=1/yellow_2022-01.parquet": (2.0, "2022-01", 1),
    "2022/yellow_2022-02.parquet": (3.0, "2022-02", None),
    "2022/revision=2/yellow_2022-02.parquet": (4.0, "2022-02", 2),
    "file_month=2022-03/first half.parquet": (5.0, "2022-03", None),
    "file_month=2022-03/rest/a[é].parquet": (6.0, "2022-03", None),
}

_DEFAULT_TRIP = {
    **dict.fromkeys(VALIDATED_AMOUNT_COLUMNS, 0.0),
    "VendorID": 1,
    "passenger_count": 1.0,
    "trip_distance": 2.0,
    "PULocationID": 1,
    "DOLocationID": 2,
    "fare_amount": 10.0,
    "total_amount": 10.0,
    "file_month": "2022-03",
}


def seconds_later(seconds: float, start: datetime = NOON) -> datetime:
    return start + timedelta(seconds=seconds)


def make_trip(
    pickup: datetime | None = NOON, seconds: float | None = 600, **overrides
) -> dict:
    """Build a default trip record with the timestamp columns of every trip schema, then apply ``overrides``."""
    dropoff = None if seconds is None else seconds_later(seconds, pickup or NOON)
    timestamps = {
        f"{prefix}{event}_datetime": timestamp
        for prefix in ("", "tpep_", "lpep_")
        for event, timestamp in (("pickup", pickup), ("dropoff", dropoff))
    }
    return {**_DEFAULT_TRIP, "taxi_type": "yellow", **timestamps, **overrides}


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def write_parquet(path: Path, rows: Iterable[Mapping], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_mixed_partitions(root: Path) -> None:
    schema = build_schema(
        *(field for field in YELLOW.schema if field.name != "file_month")
    )
    for relative_path, (total_amount, _, _) in MIXED_PARTITION_FILES.items():
        write_parquet(
            root / relative_path, [make_trip(total_amount=total_amount)], schema
        )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = PREPARED_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_fleets(
    spark: SparkSession, yellow: Iterable[Mapping], green: Iterable[Mapping] = ()
) -> dict[Fleet, DataFrame]:
    return {
        YELLOW: make_df(spark, yellow, YELLOW.schema),
        GREEN: make_df(spark, green, GREEN.schema),
    }


def make_lookup_rows(zones: Iterable[tuple]) -> list[dict]:
    return [dict(zip(LOOKUP_SCHEMA.names, zone)) for zone in zones]


def make_lookup_df(spark: SparkSession, zones: Iterable[tuple] = ZONES) -> DataFrame:
    return make_df(spark, make_lookup_rows(zones), LOOKUP_SCHEMA)


def write_lookup_csv(path: Path, zones: Iterable[tuple] = ZONES) -> str:
    path.write_text(
        "\n".join(",".join(fields) for fields in [LOOKUP_SCHEMA.names, *zones]) + "\n",
        encoding="utf-8",
    )
    return str(path)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]
