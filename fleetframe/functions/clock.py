"""UTC calendar arithmetic that does not depend on the session's time zone. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Durations in microseconds, the resolution of a Spark timestamp.
MILLISECOND = 1000
SECOND = 1000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
FIRST_MONDAY = 4 * DAY


def _floor_micros_sql(timestamp: str, period_micros: int, origin: int = 0) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}) - {origin}L, {period_micros}L))"


def period_start(timestamp: str, period_micros: int, origin: int = 0) -> Column:
    """Floor the timestamp to the start of its period, with periods aligned to ``origin``."""
    return expr(
        f"timestamp_micros({_floor_micros_sql(timestamp, period_micros, origin)})"
    )


def utc_date(timestamp: str) -> Column:
    return expr(
        f"date_from_unix_date(CAST({_floor_micros_sql(timestamp, DAY)} DIV {DAY} AS INT))"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / {SECOND}D")
