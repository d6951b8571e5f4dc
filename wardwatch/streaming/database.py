"""Streaming services that export to a relational database for downstream dashboards and tools.

A replayed batch inserts only the IDs missing from the database, and limits the lookup to its own ID range.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardwatch.deployment import Deployment
from wardwatch.schemas import EVENT_FIELDS, HEALTH_EVENTS, PREDICTIONS, TableSchema
from wardwatch.sources.database import DATABASE_EVENTS, DATABASE_PREDICTIONS
from wardwatch.streaming.service import start


def start_event_export(deployment: Deployment) -> StreamingQuery:
    """Insert every stored event into the database's events table exactly once."""
    events = deployment.stream(
        HEALTH_EVENTS, "id", *EVENT_FIELDS, "ingested_at AS timestamp"
    )
    return _start_export(deployment, events, DATABASE_EVENTS)


def start_flag_export(deployment: Deployment) -> StreamingQuery:
    """Insert every anomaly flag into the database's predictions table exactly once."""
    return _start_export(
        deployment, deployment.stream(PREDICTIONS), DATABASE_PREDICTIONS
    )


def _start_export(
    deployment: Deployment, stream_df: DataFrame, schema: TableSchema
) -> StreamingQuery:
    table = deployment.database_table(schema).create()
    return start(
        deployment,
        f"export_{schema.name}",
        stream_df,
        lambda batch_df, _: table.append_new(batch_df),
    )
