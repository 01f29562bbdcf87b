"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds, the unit of event times.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_index(micros: Column, length: int) -> Column:
    """Floor-divide an epoch time into periods of `length` microseconds; negative before 1970."""
    return call_function("div", micros - pmod(micros, lit(length)), lit(length))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(unix_micros(timestamp), DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(period_index(unix_micros(timestamp), HOUR) * HOUR)


def midnight_micros(day: date) -> int:
    """Return the start of a UTC day in epoch microseconds."""
    return int(datetime.combine(day, time(), UTC).timestamp()) * SECOND
