"""Time-zone-independent arithmetic on ``timestamp_ntz`` columns.

``timestampdiff``, ``unix_micros`` and ``date_trunc`` first convert these values to the session time zone,
which shifts them around daylight saving time transitions. These expressions never use a time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, expr, lit, pmod, weekday, when

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

_EPOCH = date(1970, 1, 1)
_SECONDS_DECIMAL_TYPE = "decimal(18,6)"


def timestamp_ntz_literal(value: str | date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed between two timestamps, including fractional seconds."""
    return (col(end_col) - col(start_col)).cast(_SECONDS_DECIMAL_TYPE).cast("double")


def to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp to integer epoch microseconds, for exact comparisons and range frames."""
    return (
        (col(timestamp_col) - timestamp_ntz_literal(_EPOCH)).cast(_SECONDS_DECIMAL_TYPE)
        * MICROS_PER_SECOND
    ).cast("bigint")


def from_epoch_micros(epoch_micros: Column) -> Column:
    return (
        timestamp_ntz_literal(_EPOCH)
        + expr("INTERVAL '0.000001' SECOND") * epoch_micros
    )


def floor_to_slot(epoch_micros: Column, slot_seconds: int) -> Column:
    """Round ``epoch_micros`` down to the start of its fixed-length time slot."""
    return epoch_micros - pmod(epoch_micros, lit(slot_seconds * MICROS_PER_SECOND))


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp ``hour`` whole hours after midnight on ``day``."""
    return day.cast("timestamp_ntz") + expr("INTERVAL '1' HOUR") * hour


def is_weekend(timestamp_col: str) -> Column:
    return weekday(timestamp_col) >= 5


def month_label(day: Column | str) -> Column:
    return date_format(day, "yyyy-MM")


def to_month_index(month_col: str) -> Column:
    """Convert a ``YYYY-MM`` string to a month index for computing differences. Return null for invalid input."""
    year_month = col(month_col)
    month_index = year_month.substr(1, 4).try_cast("int") * 12 + year_month.substr(
        6, 2
    ).try_cast("int")
    return when(year_month.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"), month_index)
