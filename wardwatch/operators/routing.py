"""Fan-out of events to the derived topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardwatch.schemas import EVENT_KEY

# The derived topics: three named after event types and three after severities.
DERIVED_TOPICS = (
    "hospital_admission",
    "emergency_incident",
    "vaccination",
    "low",
    "medium",
    "high",
)

COPY_KEY = (*EVENT_KEY, "matched_on")


def explode_routing_fields(items: DataFrame) -> DataFrame:
    """Unpivot each item's two routing fields, with the JSON key as ``matched_on`` and the value as ``topic``."""
    return items.selectExpr(
        "*",
        "stack(2, 'EventType', event_type, 'Severity', severity) AS (matched_on, topic)",
    )


def fan_out_to_topics(items: DataFrame) -> DataFrame:
    """Return one row per routing field that matches a derived topic, with ``matched_on`` and ``topic``.

    Either field may match any topic, so an event can be routed to the same topic twice. Events are routed
    even if they fail validation for the events table.
    """
    return explode_routing_fields(items).filter(col("topic").isin(*DERIVED_TOPICS))


def routed_copies(items: DataFrame) -> DataFrame:
    """Return the messages to publish. ``event_json`` is the producer's original JSON, including unknown keys."""
    return fan_out_to_topics(items).selectExpr(
        *COPY_KEY, "topic", "CAST(raw AS STRING) AS event_json"
    )
