"""Ordering and completeness audits: missing offsets and ids, late records, and consumer lag.

None of the audits reads payloads or processes an entire topic partition in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    desc_nulls_last,
    expr,
    lit,
    shiftright,
    struct,
    to_date,
)

from wardwatch.functions.times import to_day
from wardwatch.operators.calendar import explode_days
from wardwatch.operators.redeliveries import distinct_records
from wardwatch.operators.sequences import find_gaps, with_preceding_max
from wardwatch.schemas import HEALTH_EVENTS, OFFSET_COMMITS, TOPIC_MESSAGES
from wardwatch.session import materialize
from wardwatch.sources.tables import read_table, read_tables

LATENESS_THRESHOLDS_SECONDS = (0, 60, 600, 3600, 21600)

_OFFSET_RANGE_BITS = 20


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between the records of each partition."""
    gaps = find_gaps(
        distinct_records(messages), "msg_offset", "sent_at", within=["partition_id"]
    )
    return gaps.withColumnsRenamed(
        {"value_before": "sent_before", "value_after": "sent_after"}
    )


def missing_ids(events: DataFrame) -> DataFrame:
    """Return the ranges of missing ids between the stored events."""
    gaps = find_gaps(events, "id", "ingested_at")
    return gaps.withColumnsRenamed(
        {"value_before": "stored_before", "value_after": "stored_after"}
    )


def late_records(
    messages: DataFrame, allowed_seconds: Sequence[int] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count late records per partition and lateness threshold.

    A record is late if its ``sent_at`` precedes that of a lower-offset record by more than the threshold.
    """
    records = messages.select("partition_id", "msg_offset", "sent_at")
    late_count_exprs = [
        f"struct({seconds} AS allowed_seconds,"
        f" count_if(earlier_max > sent_at + INTERVAL {seconds} SECONDS) AS late_records)"
        for seconds in allowed_seconds
    ]
    return (
        with_preceding_max(records, "msg_offset", "sent_at", within=["partition_id"])
        .groupBy("partition_id")
        .agg(
            count("*").alias("records"),
            expr(f"array({', '.join(late_count_exprs)}) AS choices"),
        )
        .selectExpr("partition_id", "records", "inline(choices)")
        .select("partition_id", "allowed_seconds", "records", "late_records")
        .selectExpr("*", "late_records / records AS late_share")
    )


def daily_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the pending records per consumer group and partition at the end of each day.

    Records are pre-aggregated into ranges between committed offsets. The lag at each offset is the sum of the
    ranges from that offset up, so each record is compared only with the few committed offsets near it.

    Only the days are collected to the driver. Groups and partitions are unbounded in number, so they are joined by day.
    """
    active_days = materialize(
        messages.select("partition_id", to_day("sent_at")).distinct()
    )
    days = active_days.agg(collect_set("day")).first()[0]
    partition_days = explode_days(active_days.select("partition_id").distinct(), days)
    group_days = explode_days(commits.select("group_name").distinct(), days)
    offsets = materialize(
        _with_committed_offset(partition_days.join(group_days, "day"), commits)
    )
    range_counts = explode_days(
        _count_by_offset_range(distinct_records(messages), offsets), days
    ).filter("sent_on <= day")
    # A null offset sorts last, so all records sent so far are pending for a group that has not committed.
    offset_window = Window.partitionBy("partition_id", "day").orderBy(
        desc_nulls_last("next_offset")
    )
    return (
        offsets.unionByName(
            range_counts.withColumnRenamed("start", "next_offset"),
            allowMissingColumns=True,
        )
        .select(
            *offsets.columns,
            coalesce(F.sum("records").over(offset_window), lit(0)).alias(
                "pending_records"
            ),
            F.min("oldest_at").over(offset_window).alias("oldest_pending_at"),
        )
        .filter("group_name IS NOT NULL")
    )


def _with_committed_offset(consumer_days: DataFrame, commits: DataFrame) -> DataFrame:
    """Add the end-of-day ``next_offset`` for each group and partition, or null before its first commit."""
    consumer_key = ["group_name", "partition_id"]
    daily_commits = commits.groupBy(*consumer_key, to_day("committed_at")).agg(
        F.max(struct("committed_at", "next_offset")).alias("last_commit")
    )
    latest_commit = F.max("last_commit").over(
        Window.partitionBy(*consumer_key).orderBy("day")
    )
    return (
        consumer_days.select(*consumer_key, "day")
        .unionByName(daily_commits, allowMissingColumns=True)
        .withColumn("next_offset", latest_commit["next_offset"])
        .filter("last_commit IS NULL")
        .drop("last_commit")
    )


def _count_by_offset_range(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Count records per partition, send date and offset range.

    Ranges are split at committed offsets and block boundaries, and identified by their ``start`` offset.
    """
    boundaries = offsets.groupBy(
        "partition_id", shiftright("next_offset", _OFFSET_RANGE_BITS).alias("block")
    ).agg(collect_set("next_offset").alias("cuts"))
    start_sql = f"coalesce(array_max(filter(cuts, cut -> cut <= msg_offset)), shiftleft(block, {_OFFSET_RANGE_BITS}))"
    return (
        records.withColumn("block", shiftright("msg_offset", _OFFSET_RANGE_BITS))
        .join(boundaries, ["partition_id", "block"], "left")
        .groupBy(
            "partition_id",
            expr(start_sql).alias("start"),
            to_date("sent_at").alias("sent_on"),
        )
        .agg(count("*").alias("records"), F.min("sent_at").alias("oldest_at"))
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges that the topic never delivered."""
    return missing_offsets(read_table(spark, data_dir, TOPIC_MESSAGES))


def event_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps that failed inserts leave in the events table's serial ids."""
    return missing_ids(read_table(spark, data_dir, HEALTH_EVENTS))


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records each allowed-lateness threshold would drop."""
    return late_records(read_table(spark, data_dir, TOPIC_MESSAGES))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end-of-day lag for each consumer group and partition."""
    return daily_lag(*read_tables(spark, data_dir, TOPIC_MESSAGES, OFFSET_COMMITS))
