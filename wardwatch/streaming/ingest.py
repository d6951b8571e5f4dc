"""Streaming services that consume the input topic.

A record can be redelivered at any time, so deduplication state cannot be expired by a watermark. Processed
offsets are stored in a table as bitmasks, one bit per offset, and a batch reads only the blocks that it affects.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from wardwatch.deployment import Deployment
from wardwatch.functions.literals import create_literal_df
from wardwatch.functions.times import current_timestamp_literal
from wardwatch.operators.numbering import with_row_numbers
from wardwatch.operators.redeliveries import (
    MASK_KEY,
    distinct_records,
    build_offset_masks,
    exclude_seen_offsets,
)
from wardwatch.operators.routing import DERIVED_TOPICS, routed_copies
from wardwatch.operators.validation import rejections, get_storable_events
from wardwatch.plans.ingest import INGESTED_OFFSETS, next_event_id, unpack_for_storage
from wardwatch.plans.scoring import deployed_tree
from wardwatch.schemas import (
    EVENT_FIELDS,
    EVENT_KEY,
    HEALTH_EVENTS,
    MODEL_NODES,
    PREDICTIONS,
    RECORD_KEY,
    REJECTED_INPUT,
    TOPIC_MESSAGES,
    TableSchema,
)
from wardwatch.session import cached, run_concurrently
from wardwatch.sources.tables import KeyedTable
from wardwatch.streaming.service import await_all, start

logger = logging.getLogger(__name__)

ROUTED_COUNTS = TableSchema(
    "routed_counts", "batch string, topic string, copies bigint"
)
UNIQUE_MESSAGES = TableSchema("unique_messages", TOPIC_MESSAGES.ddl, RECORD_KEY)
UNIQUE_OFFSETS = TableSchema("unique_offsets", INGESTED_OFFSETS.ddl, MASK_KEY)
ANOMALY_COUNTS = TableSchema(
    "anomaly_counts",
    "location string, severity string, event_count bigint, anomaly_count bigint, last_sent_at timestamp_ntz",
    key=("location", "severity"),
)


def start_ingest(deployment: Deployment) -> StreamingQuery:
    """Route the topic's events to the derived topics, store the valid ones and quarantine the rest."""
    deployment.table(HEALTH_EVENTS).create()
    return start(
        deployment,
        "ingest",
        deployment.message_stream(),
        partial(ingest_batch, deployment),
    )


def start_monitor(deployment: Deployment) -> StreamingQuery:
    """Ingest events, score each stored event using its ``sent_at`` time, and update the anomaly counts.

    The three stages run sequentially in one query, so they start, stop and resume together.
    """
    deployment.table(HEALTH_EVENTS).create()
    predictions_table = deployment.table(PREDICTIONS).create()
    counts_table = deployment.keyed_table(ANOMALY_COUNTS)

    def process_batch(messages: DataFrame, batch: str) -> None:
        tree = deployed_tree(deployment)
        stored_events = ingest_batch(deployment, messages, batch)
        is_anomaly = tree.flag("sent_at").alias("is_anomaly")
        with cached(
            stored_events.select("id", "location", "severity", "sent_at", is_anomaly)
        ) as scored_events:
            predictions_table.append_new(
                scored_events.withColumn("model_version", lit(tree.version)), batch
            )
            events_with_location = scored_events.filter("location IS NOT NULL")
            changes = events_with_location.groupBy(*ANOMALY_COUNTS.key).agg(
                F.count("*").alias("event_count"),
                F.sum("is_anomaly").alias("anomaly_count"),
                F.max("sent_at").alias("last_sent_at"),
            )
            counts_table.accumulate(
                changes,
                batch,
                event_count=F.sum,
                anomaly_count=F.sum,
                last_sent_at=F.max,
            )

    return start(deployment, "monitor", deployment.message_stream(), process_batch)


def start_deduplication(deployment: Deployment) -> StreamingQuery:
    """Write the topic's deduplicated records to a table, with their payloads unchanged."""
    unique_table = deployment.table(UNIQUE_MESSAGES).create()
    offsets = deployment.keyed_table(UNIQUE_OFFSETS)

    def process_batch(messages: DataFrame, batch: str) -> None:
        with _deduplicate_batch(messages, offsets) as records:
            written_records = unique_table.append(records, batch)
        offsets.accumulate(build_offset_masks(written_records), batch, mask=bit_or)

    return start(
        deployment, "deduplication", deployment.message_stream(), process_batch
    )


def ingest_batch(deployment: Deployment, messages: DataFrame, batch: str) -> DataFrame:
    """Decode a batch once, write it to every sink and return the stored events.

    Offsets are committed last. Until then, a retry of the batch sees the same records as new and writes only
    to the sinks that the first attempt missed. Another job may also have stopped before committing its
    offsets, so each sink also skips the keys already written by other writers.
    """
    events_table = deployment.table(HEALTH_EVENTS)
    offsets = deployment.keyed_table(INGESTED_OFFSETS)
    ingested_at = (
        col("sent_at")
        if deployment.settings.date_by_sender
        else current_timestamp_literal()
    )

    def add_ingest_metadata(new_events: DataFrame) -> DataFrame:
        return with_row_numbers(
            new_events, "id", start=next_event_id(deployment)
        ).withColumn("ingested_at", ingested_at)

    with _deduplicate_batch(messages, offsets) as records, cached(
        unpack_for_storage(records)
    ) as decoded_df:
        valid_events = get_storable_events(decoded_df).select(
            *EVENT_KEY, *EVENT_FIELDS, "sent_at"
        )
        stored_events, *_ = run_concurrently(
            deployment.spark,
            [
                lambda: events_table.append_new(
                    valid_events, batch, key=EVENT_KEY, finish=add_ingest_metadata
                ),
                lambda: deployment.table(REJECTED_INPUT).append_new(
                    rejections(decoded_df), batch
                ),
                lambda: _publish_routed_copies(
                    deployment, routed_copies(decoded_df), batch
                ),
            ],
        )
        offsets.accumulate(build_offset_masks(decoded_df), batch, mask=bit_or)
    return stored_events


@contextmanager
def _deduplicate_batch(messages: DataFrame, offsets: KeyedTable) -> Iterator[DataFrame]:
    """Yield the batch's distinct records, excluding offsets seen in earlier batches. Reads the topic only once."""
    if offsets.is_new():
        yield distinct_records(messages)
        return
    with cached(distinct_records(messages)) as records:
        yield exclude_seen_offsets(records, offsets.read())


def _publish_routed_copies(
    deployment: Deployment, copies: DataFrame, batch: str
) -> None:
    """Publish the routed copies and record the count per topic, which also marks the batch as published."""
    counts_table = deployment.table(ROUTED_COUNTS)
    if counts_table.has_batch(batch):
        return
    published_df = deployment.derived_topics().publish(copies, batch)
    counts = dict.fromkeys(DERIVED_TOPICS, 0) | dict(
        published_df.groupBy("topic").count().collect()
    )
    count_rows = [(batch, topic, count) for topic, count in counts.items()]
    counts_table.append(
        create_literal_df(deployment.spark, count_rows, ROUTED_COUNTS.ddl), batch
    )
    logger.info("batch %s routed %s", batch, counts)


def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest service over the whole topic and return the events table."""
    deployment = Deployment.scratch(spark, data_dir, TOPIC_MESSAGES)
    await_all(start_ingest(deployment))
    return deployment.read(HEALTH_EVENTS).select(
        *EVENT_KEY, *EVENT_FIELDS, "id", "ingested_at"
    )


def monitor_topic_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from the raw topic through ingestion and scoring, and return the anomaly counts."""
    deployment = Deployment.scratch(spark, data_dir, TOPIC_MESSAGES, MODEL_NODES)
    await_all(start_monitor(deployment))
    return deployment.keyed_table(ANOMALY_COUNTS).read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's redelivered messages and return one row per record."""
    deployment = Deployment.scratch(spark, data_dir, TOPIC_MESSAGES)
    await_all(start_deduplication(deployment))
    unique_messages = deployment.read(UNIQUE_MESSAGES)
    return unique_messages.selectExpr(
        *RECORD_KEY, "sent_at", "CAST(length(payload) AS BIGINT) AS payload_bytes"
    )
