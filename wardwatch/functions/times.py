"""Expressions for UTC timestamps stored as TIMESTAMP_NTZ. All are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, to_date, trunc, when

# Matches exactly yyyy-MM-dd HH:mm:ss; the subsequent cast rejects invalid dates and times.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_strict_timestamp(text: Column) -> Column:
    """Parse ``text`` as ``yyyy-MM-dd HH:mm:ss``, returning null for any other input."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert ``timestamp`` to a literal column. Naive datetimes are treated as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def current_timestamp_literal() -> Column:
    """Return the current time as a literal, so that every task and retry writes the same value."""
    return timestamp_literal(datetime.now(UTC))


def to_day(timestamp_col: str) -> Column:
    """Return the date of a timestamp column, aliased as ``day``."""
    return to_date(timestamp_col).alias("day")


def to_week_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the Monday of its week, aliased as ``week_start``."""
    return trunc(to_date(timestamp_col), "week").alias("week_start")


def time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the bucket index of a timestamp, using fixed-width buckets of ``bucket_seconds``."""
    return expr(f"CAST({timestamp_col} - {_ORIGIN} AS BIGINT) DIV {bucket_seconds}")


def to_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since 0001-01-01."""
    return expr(
        f"CAST(CAST({timestamp_col} - {_ORIGIN} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time from ``start_col`` to ``end_col`` in fractional seconds."""
    return (col(end_col) - col(start_col)).cast("decimal(18, 6)").cast("double")
