"""Synchronize a relational database with a deployment's tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, shiftright, xxhash64

from wardwatch.deployment import Deployment
from wardwatch.operators.joins import broadcast_if_small, prefilter_by_keys
from wardwatch.plans.scoring import deployed_tree, score_events, quarantine_undated
from wardwatch.schemas import EVENT_KEY, HEALTH_EVENTS, PREDICTIONS, TableSchema
from wardwatch.session import materialize
from wardwatch.sources.database import DATABASE_EVENTS, DATABASE_PREDICTIONS

BLOCK_BITS = 16

# Checkpoint: the count and checksum of each id block in the database at the start of the last successful mirror run.
MIRRORED_BLOCKS = TableSchema(
    "mirrored_blocks", "block bigint, id_count bigint, checksum bigint"
)


def compute_block_checksums(df: DataFrame) -> DataFrame:
    """Return the count and checksum of the ids in each ``block``."""
    by_block = df.groupBy(shiftright("id", BLOCK_BITS).alias("block"))
    return by_block.agg(
        count("*").alias("id_count"), bit_xor(xxhash64("id")).alias("checksum")
    )


def filter_changed_blocks(
    df: DataFrame, checksums: DataFrame, previous_checksums: DataFrame
) -> DataFrame:
    """Return the rows in blocks whose count or checksum changed, pushing their id range down to the scan.

    Serial ids are allocated before their transaction commits, so a new row can appear arbitrarily far below
    the high-water mark.
    """
    changed = materialize(checksums.subtract(previous_checksums).select("block"))
    min_block, max_block = (
        block or 0 for block in changed.agg(F.min("block"), F.max("block")).first()
    )
    in_range = df.filter(
        col("id").between(min_block << BLOCK_BITS, (max_block + 1 << BLOCK_BITS) - 1)
    )
    return in_range.join(
        broadcast_if_small(changed),
        shiftright("id", BLOCK_BITS) == col("block"),
        "left_semi",
    )


def mirror(deployment: Deployment) -> DataFrame:
    """Copy and score new database events, write the predictions back, and return those appended.

    Concurrent inserts are safe: the next run picks them up, and also retries the work of an interrupted run.
    Each run scans all ids but fetches full rows only for changed blocks.
    """
    checkpoint = deployment.table(MIRRORED_BLOCKS)
    null_topic_columns = [f"NULL AS {name}" for name in (*EVENT_KEY, "sent_at")]
    source = deployment.database_table(DATABASE_EVENTS).create().read()
    checksums = materialize(compute_block_checksums(source))
    fetched = materialize(filter_changed_blocks(source, checksums, checkpoint.read()))
    events = fetched.selectExpr("*", "timestamp AS ingested_at", *null_topic_columns)

    deployment.table(HEALTH_EVENTS).append_new(events)
    deployment.table(PREDICTIONS).append_new(
        score_events(events, deployed_tree(deployment))
    )
    quarantine_undated(deployment, events)
    predictions = prefilter_by_keys(
        deployment.read(PREDICTIONS), events, PREDICTIONS.key
    )
    appended = (
        deployment.database_table(DATABASE_PREDICTIONS).create().append_new(predictions)
    )
    checkpoint.replace(checksums)
    return appended


def export(deployment: Deployment) -> DataFrame:
    """Insert the events and predictions missing from the database, and return the inserted events."""
    events = deployment.read(HEALTH_EVENTS).withColumnRenamed(
        "ingested_at", "timestamp"
    )
    inserted = deployment.database_table(DATABASE_EVENTS).create().append_new(events)
    deployment.database_table(DATABASE_PREDICTIONS).create().append_new(
        deployment.read(PREDICTIONS)
    )
    return inserted
