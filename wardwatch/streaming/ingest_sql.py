"""DuckDB SQL for the expected output of the ingest services after the whole topic is consumed."""

from wardwatch.plans.shared_sql import DECODED_CTES, tree_traversal_sql

# The events table without IDs and ingestion timestamps, which differ between runs.
STORED_EVENTS = f"""
    WITH {DECODED_CTES}
    SELECT partition_id, msg_offset, pos, event_type, severity, details, location FROM storable"""

MONITOR_TOPIC_END_TO_END = f"""
    WITH RECURSIVE {DECODED_CTES}, {tree_traversal_sql("storable", "sent_at")}
    SELECT location, severity, count(*) AS event_count, count(*) FILTER (prediction = 1) AS anomaly_count,
           max(sent_at) AS last_sent_at
    FROM scored WHERE location IS NOT NULL GROUP BY ALL"""

STREAM_DROP_REDELIVERIES = """
    SELECT DISTINCT partition_id, msg_offset, sent_at, octet_length(payload) AS payload_bytes FROM topic_messages"""
