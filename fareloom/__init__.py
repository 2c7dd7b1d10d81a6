"""PySpark jobs that clean, store and analyse taxi trip records."""

from fareloom.layout import GREEN, YELLOW, Fleet
from fareloom.period import Period

__all__ = ["GREEN", "YELLOW", "Fleet", "Period"]
