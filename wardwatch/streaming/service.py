"""Helpers for starting, awaiting and stopping a service's streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardwatch.deployment import Deployment
from wardwatch.session import (
    LOCAL_FS_STREAMING_CONFIG,
    SHORT_LIVED_CACHE_CONFIG,
    default_settings,
)
from wardwatch.sources.commits import Folder
from wardwatch.sources.tables import KeyedTable

POLL_SECONDS = 1


def start(
    deployment: Deployment,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    *,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a checkpointed query that calls ``process_batch`` with each micro-batch and a unique batch key.

    On restart, Spark replays the unfinished batch with the same rows, and it gets the same key. Tables
    skip batches they have already committed, giving every sink exactly-once semantics.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch keys from a new checkpoint cannot collide with old ones.
        query_id = deployment.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    settings = deployment.settings
    trigger = (
        {"availableNow": True}
        if settings.drain
        else {"processingTime": interval or settings.interval}
    )
    checkpoint = Folder(
        deployment.spark, deployment.path(f"checkpoints/{checkpoint_name}")
    )
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    spark_config = {
        **SHORT_LIVED_CACHE_CONFIG,
        **(LOCAL_FS_STREAMING_CONFIG if checkpoint.is_on_plain_disk() else {}),
    }
    # A query copies the session config at startup, so it keeps these settings after the block exits.
    with default_settings(deployment.spark, spark_config):
        return writer.start(checkpointLocation=checkpoint.path)


def start_upserts(
    deployment: Deployment, aggregated_df: DataFrame, table: KeyedTable
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting each micro-batch's updated rows."""

    def upsert_batch(updates_df: DataFrame, batch_key: str) -> None:
        if table.has_batch(batch_key):
            # Force evaluation: Spark commits the state of a replayed batch only if its rows are recomputed.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch_key)

    return start(
        deployment, table.schema.name, aggregated_df, upsert_batch, output_mode="update"
    )


def await_all(
    *queries: StreamingQuery, should_stop: Callable[[], bool] = lambda: False
) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or ``should_stop`` returns True."""
    try:
        running = list(queries)
        while running and not should_stop():
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
