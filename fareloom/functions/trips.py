"""Row-level expressions for trips in the normalized schema."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan

from fareloom.functions.times import HOUR, MINUTE, seconds_between
from fareloom.layout import TRIP_TIME_COLUMNS

MIN_TRIP_SECONDS = MINUTE
MAX_TRIP_SECONDS = 3 * HOUR
MAX_TRIP_MILES = 100


def is_tipped() -> Column:
    return col("tip_amount") > 0


def duration_seconds() -> Column:
    return seconds_between(*TRIP_TIME_COLUMNS)


def has_plausible_duration() -> Column:
    return duration_seconds().between(MIN_TRIP_SECONDS, MAX_TRIP_SECONDS)


def has_plausible_distance() -> Column:
    miles = col("trip_distance")
    return (miles > 0) & (miles <= MAX_TRIP_MILES)


def is_distance_missing() -> Column:
    """Return true where the meter recorded no distance: null, NaN, zero or negative."""
    miles = col("trip_distance")
    return miles.isNull() | isnan(miles) | (miles <= 0)
