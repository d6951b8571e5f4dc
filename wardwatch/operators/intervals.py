"""As-of joins and gap-based sessionization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sequence,
)

from wardwatch.functions.times import time_bucket
from wardwatch.operators.joins import skew_safe_left_join

_MIN_BUCKET_SECONDS = 600
_MAX_BUCKETS = 200_000


def asof_join_forward(
    df: DataFrame, time_col: str, schedule: DataFrame, spread_by: str
) -> DataFrame:
    """As-of join each row with a non-null ``time_col`` to the first ``schedule`` row at or after that time.

    ``schedule`` has one row per distinct timestamp in the column ``mark``, so its size depends on the time
    range rather than the data volume. Rows later than the last mark get nulls.

    The marks split time into intervals, and each interval is exploded into the time buckets it overlaps. This turns
    the range join into an equi-join in which a row matches only the few intervals in its own bucket. Bucket width
    grows with the schedule's time range, so an outlier timestamp that is centuries off cannot inflate the bucket count.
    """
    min_seconds, max_seconds = (
        seconds or 0
        for seconds in schedule.agg(
            F.min(time_bucket("mark", 1)), F.max(time_bucket("mark", 1))
        ).first()
    )
    bucket_seconds = max(
        _MIN_BUCKET_SECONDS, (max_seconds - min_seconds) // _MAX_BUCKETS
    )
    end_bucket = time_bucket("mark", bucket_seconds)
    start_bucket = time_bucket("after", bucket_seconds)
    min_bucket = lit(min_seconds // bucket_seconds)
    max_bucket = lit(max_seconds // bucket_seconds)
    end_sentinel = schedule.sparkSession.sql(
        "SELECT CAST(NULL AS TIMESTAMP_NTZ) AS mark"
    )
    overlapping_buckets = sequence(
        coalesce(start_bucket, min_bucket), coalesce(end_bucket, max_bucket)
    )
    intervals = (
        schedule.unionByName(end_sentinel, allowMissingColumns=True)
        .withColumn("after", lag("mark").over(Window.orderBy(asc_nulls_last("mark"))))
        .withColumn("slot", explode(overlapping_buckets))
    )
    row_bucket = least(
        greatest(time_bucket(time_col, bucket_seconds), min_bucket), max_bucket
    )
    bucketed_df = df.filter(f"{time_col} IS NOT NULL").withColumn("slot", row_bucket)
    return (
        skew_safe_left_join(bucketed_df, intervals, ["slot"], spread_by)
        .filter(
            f"(after IS NULL OR {time_col} > after) AND (mark IS NULL OR {time_col} <= mark)"
        )
        .drop("slot", "after")
    )


def aggregate_bucket_spans(
    df: DataFrame, group_col: str, time_col: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate rows into spans (``first_at`` to ``last_at``) that contain no gap longer than ``gap_seconds``.

    There is one span per group and time bucket of ``gap_seconds``, so even the largest group is reduced to a
    row count bounded by the time range.
    """
    buckets = df.groupBy(group_col, time_bucket(time_col, gap_seconds).alias("slot"))
    return buckets.agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *aggregates
    ).drop("slot")


def merge_spans(
    spans: DataFrame, group_col: str, gap_seconds: int, aggregates: Sequence[Column]
) -> DataFrame:
    """Merge the spans in each group that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(group_col).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = col("first_at") > max_previous_end + expr(
        f"INTERVAL {gap_seconds} SECONDS"
    )
    return (
        spans.withColumn("opens_run", is_session_start)
        .withColumn("run", count_if("opens_run").over(window))
        .groupBy(group_col, "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *aggregates,
        )
        .drop("run")
    )
