"""Date and time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketstrata.functions.measures import to_column

SECONDS_PER_HOUR = 3600


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return to_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(to_calendar_date(timestamp), "month")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar days, negative if ``end`` is on an earlier date than ``start``."""
    return F.datediff(to_calendar_date(end), to_calendar_date(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference in seconds. Unlike ``timestampdiff``, this ignores daylight saving time."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def seconds_to_hours(seconds: Column | str) -> Column:
    """Convert seconds to hours without rounding."""
    return to_column(seconds).cast("double") / SECONDS_PER_HOUR


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
