"""Time expressions. The session time zone is UTC (see tokenpulse.session.prepare)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The news provider's publication time format.
PUBLISHED_FORMAT = "yyyyMMdd'T'HHmmss"
PUBLISHED_PATTERN = r"^[0-9]{8}T[0-9]{6}$"


def parse_published(text: Column) -> Column:
    """Parse yyyyMMdd'T'HHmmss as UTC; NULL when absent or not a real time (e.g. Feb 31)."""
    return F.when(
        text.rlike(PUBLISHED_PATTERN), F.try_to_timestamp(text, F.lit(PUBLISHED_FORMAT))
    )


def epoch_ms_to_second(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP truncated (not rounded) to the whole second."""
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)))


def midnight(day: Column) -> Column:
    """Midnight UTC at the start of a DATE."""
    return day.cast("timestamp")


def day_of(ts: Column) -> Column:
    """UTC calendar day of a TIMESTAMP."""
    return F.to_date(ts)


def month_of(ts_or_day: Column) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(F.to_date(ts_or_day), "month")
