"""Times in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR, DAY = 3_600_000_000, 86_400_000_000  # microseconds


def utc_time(value) -> Column:
    """A time given as text without a zone, as in ``2026-02-01 00:00:00``, or as a datetime."""
    return F.lit(f"{value}Z" if isinstance(value, str) else value).cast("timestamp")


def utc_day(column: str) -> Column:
    """Whole UTC days since 1970-01-01."""
    return F.floor(F.unix_micros(column) / F.lit(DAY)).cast("long")


def utc_hour(column: str) -> Column:
    """The time cut to the full UTC hour."""
    micros = F.unix_micros(column)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR)))
