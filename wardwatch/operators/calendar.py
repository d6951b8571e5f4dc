"""Daily event aggregates, and date spines that fill in days without events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode

from wardwatch.functions.literals import array_literal
from wardwatch.functions.times import to_day
from wardwatch.session import materialize


def summarise_days(
    events: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> tuple[DataFrame, list[date]]:
    """Aggregate timestamped events by ``location``, ``day`` and any columns in ``by``, in one scan.

    Also returns the sorted distinct ingestion dates, including those of events with a null location. Their
    number is bounded by the date range, so they are safe to collect to the driver.
    """
    timestamped_events = events.filter("ingested_at IS NOT NULL")
    daily_df = materialize(
        timestamped_events.groupBy("location", to_day("ingested_at"), *by).agg(
            *aggregates
        )
    )
    days = daily_df.agg(collect_set("day")).first()[0]
    return daily_df.filter("location IS NOT NULL"), sorted(days)


def explode_days(df: DataFrame, days: list[date]) -> DataFrame:
    """Repeat each row once per date in ``days``, adding the date as a ``day`` column."""
    return df.withColumn("day", explode(array_literal(days, "date")))
