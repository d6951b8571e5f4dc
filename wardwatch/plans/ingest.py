"""Batch ingest: decode topic records, then store, route or quarantine their events.

The jobs are idempotent: they skip rows already in their tables, keyed by topic position. Any of them can be
rerun, including after a partial failure or against the tables that the streaming service writes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, desc, expr, greatest, lit, struct

from wardwatch.deployment import Deployment
from wardwatch.functions.reuse import evaluate_once
from wardwatch.functions.times import current_timestamp_literal, parse_strict_timestamp
from wardwatch.operators.joins import skew_safe_left_join
from wardwatch.operators.numbering import with_rank
from wardwatch.operators.payloads import explode_payloads
from wardwatch.operators.redeliveries import (
    MASK_KEY,
    distinct_items,
    distinct_records,
    build_offset_masks,
    exclude_seen_offsets,
)
from wardwatch.operators.routing import COPY_KEY, routed_copies
from wardwatch.operators.validation import rejections, get_storable_events
from wardwatch.schemas import (
    EVENT_FIELDS,
    EVENT_KEY,
    EXPIRED_COUNTS,
    HEALTH_EVENTS,
    OFFSET_COMMITS,
    PREDICTIONS,
    REJECTED_INPUT,
    TOPIC_MESSAGES,
    TableSchema,
)
from wardwatch.session import materialize, run_concurrently
from wardwatch.sources.tables import read_table

# Bitmap with one bit per processed record, which the streaming service uses to detect redeliveries.
INGESTED_OFFSETS = TableSchema(
    "ingested_offsets",
    "partition_id bigint, offset_block bigint, mask bigint",
    MASK_KEY,
)

_MAX_PUSHED_POSITIONS = 64


def unpack_for_storage(records: DataFrame) -> DataFrame:
    """Explode ``records`` into items, keeping the raw input and payload size for quarantine and the derived topics."""
    records_with_size = records.selectExpr(
        "*", "CAST(length(payload) AS BIGINT) AS payload_bytes"
    )
    return explode_payloads(records_with_size, keep_raw=True)


def with_event_time(items: DataFrame) -> DataFrame:
    """Add ``event_time``, the producer-reported timestamp, or null if it fails strict parsing."""
    return items.withColumn(
        "event_time", evaluate_once(parse_strict_timestamp(col("time_text")))
    )


def decoded_events(messages: DataFrame) -> DataFrame:
    """Return the topic's deduplicated events, valid or not, with their ``event_time``."""
    events = with_event_time(
        explode_payloads(distinct_records(messages)).filter("fault IS NULL")
    )
    return events.select(
        *EVENT_KEY, *EVENT_FIELDS, "has_nested", "event_time", "sent_at"
    )


def find_aborted_list_events(messages: DataFrame) -> DataFrame:
    """Return the storable events after the first non-object element of a list, where ingest stops parsing."""
    candidate_lists = messages.filter("contains(payload, CAST('[' AS BINARY))")
    return distinct_items(
        get_storable_events(explode_payloads(candidate_lists, aborted_tails=True))
    )


def get_start_offsets(commits: DataFrame, consumer_group: str) -> DataFrame:
    """Return the ``next_offset`` and ``committed_at`` of a consumer group's latest commit in each partition.

    The latest commit is used even if it rewinds the offset. Ties are broken by the highest offset.
    """
    latest_commit = F.max(struct("committed_at", "next_offset")).alias("last")
    group_commits = commits.filter(col("group_name") == consumer_group)
    return (
        group_commits.groupBy("partition_id")
        .agg(latest_commit)
        .select("partition_id", "last.*")
    )


def filter_uncommitted(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Return the records at or above their partition's start offset, joined with ``start_offsets``.

    The highest start offsets are also pushed down as predicates, so the scan can skip files below them.
    """
    highest_offsets = start_offsets.orderBy(desc("next_offset")).take(
        _MAX_PUSHED_POSITIONS
    )
    predicates = [
        f"(partition_id <> {row.partition_id} OR msg_offset >= {row.next_offset})"
        for row in highest_offsets
    ]
    candidates = messages.filter(" AND ".join(predicates) or "true")
    joined = skew_safe_left_join(
        candidates, start_offsets, ["partition_id"], spread_by="msg_offset"
    )
    return joined.filter("next_offset IS NULL OR msg_offset >= next_offset")


def next_event_id(deployment: Deployment) -> int:
    """Return the next id above all current and past event ids.

    A prediction can outlive its event, so reusing an id could attach it to the wrong event.
    """
    id_tables = [
        deployment.table(schema)
        for schema in (HEALTH_EVENTS, PREDICTIONS, EXPIRED_COUNTS)
    ]
    return 1 + max(
        (table.last_serial("id") for table in id_tables if not table.is_new()),
        default=0,
    )


def backfill(deployment: Deployment) -> DataFrame:
    """Ingest all retained topic records, using ``sent_at`` as ``ingested_at``, and return the new events."""
    return _write_to_sinks(
        deployment, _snapshot_decoded_items(deployment.messages()), col("sent_at")
    )


def resume(deployment: Deployment) -> DataFrame:
    """Ingest the consumer group's uncommitted records, commit their offsets, and return the new events."""
    consumer_group = deployment.settings.consumer_group
    commits = deployment.table(OFFSET_COMMITS)
    start_offsets = materialize(get_start_offsets(commits.read(), consumer_group))
    items = _snapshot_decoded_items(
        filter_uncommitted(deployment.messages(), start_offsets)
    )
    stored_events = _write_to_sinks(deployment, items, current_timestamp_literal())
    after_last_commit = expr("max(committed_at) + INTERVAL 1 MICROSECOND")
    new_commits = items.groupBy("partition_id").agg(
        lit(consumer_group).alias("group_name"),
        expr("max(msg_offset) + 1 AS next_offset"),
        greatest(current_timestamp_literal(), after_last_commit).alias("committed_at"),
    )
    commits.append(new_commits)
    return stored_events


def recover(deployment: Deployment) -> DataFrame:
    """Append the events dropped from aborted lists, using ``sent_at`` as ``ingested_at``, and return the new rows."""
    return _append_events(
        deployment, find_aborted_list_events(deployment.messages()), col("sent_at")
    )


def quarantine(deployment: Deployment) -> DataFrame:
    """Append all rejected topic input to the quarantine table and return the new rows."""
    rejected = rejections(unpack_for_storage(deployment.messages())).select(
        REJECTED_INPUT.columns
    )
    return deployment.table(REJECTED_INPUT).append_new(distinct_items(rejected))


def publish(deployment: Deployment) -> DataFrame:
    """Route the topic's events to the derived topics and return the published copies."""
    return deployment.derived_topics().publish(
        materialize(_build_routed_copies(deployment))
    )


def check_deliveries(deployment: Deployment) -> DataFrame:
    """Read the derived topics from the broker and report each routed copy's delivery status and partition.

    ``deliveries`` is 0 for a lost copy and greater than 1 for a duplicated one.
    """
    if not deployment.settings.kafka_sink:
        raise ValueError("delivery reports need a broker in the kafka_sink settings")
    by_copy = deployment.derived_topics().read().groupBy(*COPY_KEY, "topic")
    delivery_counts = by_copy.agg(
        count("*").alias("deliveries"),
        F.min("topic_partition").alias("topic_partition"),
    )
    report = _build_routed_copies(deployment).join(
        delivery_counts, [*COPY_KEY, "topic"], "left"
    )
    return report.selectExpr(
        *COPY_KEY,
        "topic",
        "deliveries IS NOT NULL AS delivered",
        "coalesce(deliveries, 0) AS deliveries",
        "topic_partition",
    )


def _build_routed_copies(deployment: Deployment) -> DataFrame:
    return routed_copies(
        explode_payloads(distinct_records(deployment.messages()), keep_raw=True)
    )


def _snapshot_decoded_items(messages: DataFrame) -> DataFrame:
    """Decode and materialize the records, so all sinks see the same snapshot of a growing topic."""
    return materialize(unpack_for_storage(distinct_records(messages)))


def _write_to_sinks(
    deployment: Deployment, items: DataFrame, ingested_at: Column
) -> DataFrame:
    """Write unprocessed ``items`` to every sink, marking their offsets as processed only after all writes succeed."""
    ingested_offsets = deployment.keyed_table(INGESTED_OFFSETS)
    if not ingested_offsets.is_new():
        items = materialize(exclude_seen_offsets(items, ingested_offsets.read()))
    writes = [
        lambda: _append_events(deployment, get_storable_events(items), ingested_at),
        lambda: deployment.table(REJECTED_INPUT).append_new(rejections(items)),
        lambda: deployment.derived_topics().publish(routed_copies(items)),
    ]
    stored_events, *_ = run_concurrently(deployment.spark, writes)
    ingested_offsets.accumulate(build_offset_masks(items), batch="", mask=bit_or)
    return stored_events


def _append_events(
    deployment: Deployment, events: DataFrame, ingested_at: Column
) -> DataFrame:
    """Append the events not yet in the table, assigning the next serial ids in ``sent_at`` order."""
    table = deployment.table(HEALTH_EVENTS).create()

    def with_serial_ids(new_events: DataFrame) -> DataFrame:
        return with_rank(
            new_events, ["sent_at", *EVENT_KEY], "id", start=next_event_id(deployment)
        )

    rows = events.select(
        *EVENT_KEY, *EVENT_FIELDS, "sent_at", ingested_at.alias("ingested_at")
    )
    return table.append_new(rows, key=EVENT_KEY, finish=with_serial_ids)


def parse_message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into one typed row per event, before any validation."""
    return decoded_events(read_table(spark, data_dir, TOPIC_MESSAGES))


def route_events_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events to the derived topics by type and severity, and return the contents of those topics."""
    deployment = Deployment.scratch(spark, data_dir, TOPIC_MESSAGES)
    topics = deployment.derived_topics()
    topics.publish(_build_routed_copies(deployment))
    return topics.read()


def quarantine_rejected_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every record, list element and event that ingest rejects, with the rejection reason."""
    return quarantine(Deployment.scratch(spark, data_dir, TOPIC_MESSAGES)).drop("raw")


def recover_aborted_list_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid events that are dropped when a malformed element aborts parsing of a list."""
    return recover(Deployment.scratch(spark, data_dir, TOPIC_MESSAGES)).select(
        *EVENT_KEY, *EVENT_FIELDS
    )


def resume_ingest_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingest from a stopped consumer's committed offsets and return the newly stored events."""
    deployment = Deployment.scratch(spark, data_dir, TOPIC_MESSAGES, OFFSET_COMMITS)
    return resume(deployment).select(*EVENT_KEY, *EVENT_FIELDS)


def backfill_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the existing events table from the retained topic records and return the new rows."""
    deployment = Deployment.scratch(spark, data_dir, TOPIC_MESSAGES, HEALTH_EVENTS)
    deployment.table(HEALTH_EVENTS).absorb_imported()
    return backfill(deployment).select("id", *EVENT_KEY, *EVENT_FIELDS, "ingested_at")
