"""Inclusive date ranges and their filter predicates."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from fareloom.functions.logic import all_of
from fareloom.functions.times import timestamp_ntz_literal


def parse_day(text: str) -> date:
    """Parse a ``YYYY-MM-DD`` date. Raise on anything else, since Spark could cast it to null and filter out all rows."""
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a day of the calendar") from error
    raise ValueError(f"{text!r} is not a day in the form YYYY-MM-DD")


@dataclass(frozen=True)
class Period:
    """The time range from 00:00:00 on ``first_day`` through 23:59:59 on ``last_day``.

    The upper bound is exactly 23:59:59, so 23:59:59.5 on the last day is out of range.
    """

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"the first day {self.first_day} is after the last day {self.last_day}"
            )

    @classmethod
    def parse(cls, first_day: str, last_day: str) -> Period:
        return cls(parse_day(first_day), parse_day(last_day))

    @classmethod
    def of_quarter(cls, year: int, quarter: int) -> Period:
        next_quarter_start = date(year + quarter // 4, 3 * quarter % 12 + 1, 1)
        return cls(
            date(year, 3 * quarter - 2, 1), next_quarter_start - timedelta(days=1)
        )

    @property
    def num_days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def as_text(self) -> list[str]:
        """Return both bounds as ISO date strings, as accepted by :meth:`parse`."""
        return [self.first_day.isoformat(), self.last_day.isoformat()]

    def covers(self, other: Period) -> bool:
        return self.first_day <= other.first_day and other.last_day <= self.last_day

    def holds(self, *time_columns: str) -> Column:
        """Return a predicate that is true where all ``time_columns`` are within the period. Nulls never match."""
        start = timestamp_ntz_literal(f"{self.first_day} 00:00:00")
        end = timestamp_ntz_literal(f"{self.last_day} 23:59:59")
        return all_of(col(name).between(start, end) for name in time_columns)

    def has_day_of(self, time_column: str) -> Column:
        """Return a predicate that is true where the timestamp's date is in the period, even after 23:59:59."""
        timestamp = col(time_column)
        return (timestamp >= timestamp_ntz_literal(self.first_day)) & (
            timestamp < timestamp_ntz_literal(self.last_day + timedelta(days=1))
        )
