"""Validate parsed items against the events table's constraints and assign rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

# Maximum length, in characters, of each length-limited column in the events table.
LENGTH_LIMITS = {"event_type": 50, "severity": 20, "location": 100}

_EXCEEDS_LENGTH_LIMIT = " OR ".join(
    f"length(rtrim({name})) > {limit}" for name, limit in LENGTH_LIMITS.items()
)
_REJECTION_REASON = f"""
    CASE WHEN fault IS NOT NULL THEN nullif(fault, 'empty_list')
         WHEN has_nested THEN 'nested_field'
         WHEN event_type IS NULL THEN 'null_event_type'
         WHEN severity IS NULL THEN 'null_severity'
         WHEN {_EXCEEDS_LENGTH_LIMIT} THEN 'too_long' END"""


def with_validation_result(items: DataFrame) -> DataFrame:
    """Add ``reason`` (null unless rejected) and ``is_storable``. An empty list is neither rejected nor storable."""
    with_reason = items.selectExpr("*", f"{_REJECTION_REASON} AS reason")
    return with_reason.selectExpr(
        "*", "fault IS NULL AND reason IS NULL AS is_storable"
    )


def get_storable_events(items: DataFrame) -> DataFrame:
    """Return the valid events, truncating trailing spaces that exceed a column's length limit."""
    truncated_columns = {
        name: substring(name, 1, limit) for name, limit in LENGTH_LIMITS.items()
    }
    return (
        with_validation_result(items)
        .filter("is_storable")
        .withColumns(truncated_columns)
    )


def rejections(items: DataFrame) -> DataFrame:
    """Return the rejected records, list elements and events, each with its ``reason``."""
    return with_validation_result(items).filter("reason IS NOT NULL")
