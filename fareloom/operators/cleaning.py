"""Row validation and trip schema normalization. These are narrow transformations, so none requires a shuffle."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.types import TimestampNTZType, TimestampType

from fareloom.functions.logic import all_of
from fareloom.layout import (
    VALIDATED_AMOUNT_COLUMNS,
    METER_COLUMNS,
    TRIP_SCHEMA,
    TRIP_TIME_COLUMNS,
    Fleet,
)
from fareloom.period import Period

logger = logging.getLogger(__name__)


def _lowercase_column_names(df: DataFrame) -> set[str]:
    return {name.lower() for name in df.columns}


def split_present_and_missing_columns(
    df: DataFrame, names: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split column names into those present in the DataFrame and those missing from it, ignoring case."""
    existing = _lowercase_column_names(df)
    present = [name for name in names if name.lower() in existing]
    return present, [name for name in names if name not in present]


def is_non_negative(amount: str) -> Column:
    """Return a predicate that is true for 0.0, -0.0, positive values and NaN, and null for null input."""
    # Parquet orders -0.0 below 0.0, so a pushed-down bound of 0.0 would skip pages that hold only -0.0.
    return col(amount) >= -0.0


def keep_non_negative(
    trips: DataFrame,
    amounts: Sequence[str] = VALIDATED_AMOUNT_COLUMNS,
    keep_nulls: bool = False,
) -> DataFrame:
    """Drop rows with a negative amount or, unless ``keep_nulls`` is set, a null one. Missing columns are skipped."""
    present, missing = split_present_and_missing_columns(trips, amounts)
    logger.info(
        "amounts checked: %s; absent: %s",
        ", ".join(present) or "none",
        ", ".join(missing) or "none",
    )
    if keep_nulls:
        return trips.filter(
            all_of(isnull(name) | is_non_negative(name) for name in present)
        )
    return trips.filter(all_of(map(is_non_negative, present)))


def keep_within(
    trips: DataFrame, period: Period, time_columns: Sequence[str] = TRIP_TIME_COLUMNS
) -> DataFrame:
    """Keep rows whose timestamps all fall within the period, regardless of their relative order."""
    for field in trips.select(*time_columns).schema:
        if not isinstance(field.dataType, (TimestampNTZType, TimestampType)):
            raise TypeError(
                f"{field.name} must be a timestamp, not {field.dataType.simpleString()}"
            )
    return trips.filter(period.holds(*time_columns))


def to_common_layout(
    raw: DataFrame, fleet: Fleet, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Normalize a fleet's raw trips to the common schema: shared timestamp names, ``taxi_type`` and both fleets' fees.

    All rows are kept. Meter metadata, the file's ``revision`` and fleet-specific columns are dropped unless listed in
    ``keep_columns``. Unknown columns are retained and placed last.
    """
    derived_columns = {
        "taxi_type": lit(fleet.name),
        **{fee: lit(0.0) for fee in fleet.fees_never_charged},
        **{
            fee: coalesce(col(fee).cast("double"), lit(0.0))
            for fee in fleet.fees_null_when_unused
        },
    }
    drop_columns = [
        name
        for name in (*METER_COLUMNS, "revision", *fleet.own_columns)
        if name not in keep_columns
    ]
    trips = (
        raw.withColumnsRenamed(dict(zip(fleet.time_columns, TRIP_TIME_COLUMNS)))
        .withColumns(derived_columns)
        .drop(*drop_columns)
    )
    common_columns, _ = split_present_and_missing_columns(trips, TRIP_SCHEMA.names)
    known_names = {name.lower() for name in common_columns}
    return trips.select(
        *common_columns,
        *(name for name in trips.columns if name.lower() not in known_names),
    )


def union_fleets(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Raise ``ValueError`` if their column names differ."""
    dfs = list(dfs)
    column_sets = [_lowercase_column_names(df) for df in dfs]
    if mismatched_columns := set.union(*column_sets) - set.intersection(*column_sets):
        raise ValueError(
            f"the fleets do not share these columns: {', '.join(sorted(mismatched_columns))}"
        )
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_raw_trips(
    raw: Mapping[Fleet, DataFrame], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Union the given fleets' raw trips in the common schema, without validating rows."""
    return union_fleets(
        to_common_layout(df, fleet, keep_columns) for fleet, df in raw.items()
    )


def filter_by_pickup_period(
    raw: Mapping[Fleet, DataFrame], period: Period
) -> DataFrame:
    """Return the rows of :func:`union_raw_trips` with a pickup date in the period. No other validation is applied."""
    return union_raw_trips(raw).filter(period.has_day_of("pickup_datetime"))
