"""Detect ingest faults caused by crashes and retries: outages, offset rewinds, resent payloads and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from wardwatch.functions.times import to_micros, seconds_between, time_bucket
from wardwatch.operators.redeliveries import distinct_records
from wardwatch.operators.sequences import with_preceding_max
from wardwatch.schemas import (
    EVENT_FIELDS,
    HEALTH_EVENTS,
    OFFSET_COMMITS,
    RECORD_KEY,
    TOPIC_MESSAGES,
)
from wardwatch.sources.tables import read_table

MIN_OUTAGE_MINUTES = 30
CATCH_UP_MINUTES = 10


def pauses(events: DataFrame, min_minutes: int = MIN_OUTAGE_MINUTES) -> DataFrame:
    """Find ingest gaps longer than ``min_minutes`` (30 by default) and count the catch-up events after each.

    ``catch_up_events`` covers the clock minute in which ingest resumed and the next nine. Events are
    pre-aggregated by minute, so the window holds at most about half a million rows per year at any volume.
    """
    minute_counts = (
        events.filter("ingested_at IS NOT NULL")
        .groupBy(time_bucket("ingested_at", 60).alias("minute"))
        .agg(
            F.min("ingested_at").alias("resumed_at"),
            F.max("ingested_at").alias("last_at"),
            count("*").alias("n"),
        )
    )
    minute_window = Window.orderBy("minute")
    return (
        minute_counts.withColumn("stopped_at", lag("last_at").over(minute_window))
        .withColumn(
            "catch_up_events",
            F.sum("n").over(minute_window.rangeBetween(0, CATCH_UP_MINUTES - 1)),
        )
        .withColumn("pause_seconds", seconds_between("stopped_at", "resumed_at"))
        .filter(col("pause_seconds") > min_minutes * 60)
        .select("stopped_at", "resumed_at", "pause_seconds", "catch_up_events")
    )


def rewinds(commits: DataFrame) -> DataFrame:
    """Find commits with a lower offset than an earlier commit for the same consumer group and partition.

    The records from ``next_offset`` up to ``reached_offset`` are reprocessed. If several commits share
    a timestamp, the highest offset is used.
    """
    consumer_key = ["group_name", "partition_id"]
    offsets = commits.groupBy(*consumer_key, "committed_at").agg(
        F.max("next_offset").alias("next_offset")
    )
    offsets_with_micros = offsets.withColumn("moment", to_micros("committed_at"))
    return (
        with_preceding_max(
            offsets_with_micros, "moment", "next_offset", within=consumer_key
        )
        .filter("next_offset < earlier_max")
        .selectExpr(
            *offsets.columns,
            "earlier_max AS reached_offset",
            "earlier_max - next_offset AS rewound_by"
        )
    )


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Find payloads duplicated across records, shuffling only their digests.

    Unlike a redelivery, each of these records has its own offset, so ingest stores its events again.
    """
    digests = messages.filter("payload IS NOT NULL").selectExpr(
        *RECORD_KEY,
        "sent_at",
        "sha2(payload, 256) AS payload_sha256",
        "bigint(length(payload)) AS payload_bytes"
    )
    return (
        distinct_records(digests)
        .groupBy("payload_sha256", "payload_bytes")
        .agg(
            count("*").alias("records"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .filter("records > 1")
    )


def repeated_events(events: DataFrame) -> DataFrame:
    """Find duplicate events stored under different ids with the same content and non-null ``ingested_at``."""
    return (
        events.filter("ingested_at IS NOT NULL")
        .groupBy(*EVENT_FIELDS, "ingested_at")
        .agg(
            count("*").alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter("copies > 1")
    )


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingest outages longer than 30 minutes and the catch-up volume after each."""
    return pauses(read_table(spark, data_dir, HEALTH_EVENTS))


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset rewinds that caused a consumer group to reprocess records in a partition."""
    return rewinds(read_table(spark, data_dir, OFFSET_COMMITS))


def resent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payloads that producers published more than once, at different offsets."""
    return repeated_payloads(read_table(spark, data_dir, TOPIC_MESSAGES))


def double_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events duplicated by retried inserts, which inflate every dashboard count."""
    return repeated_events(read_table(spark, data_dir, HEALTH_EVENTS))
