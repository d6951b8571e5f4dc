"""DuckDB reference query for the post-migration event audit, assuming the backfill covers the entire topic."""

from wardwatch.plans.shared_sql import DECODED_CTES, tree_traversal_sql

TAKE_OVER_DEPLOYMENT = f"""
    WITH RECURSIVE {DECODED_CTES},
    routed AS (SELECT partition_id, msg_offset, pos, count(*) AS routes FROM copies GROUP BY ALL),
    final AS (FROM (
        SELECT id AS old_id, id, event_type, severity, details, location, ingested_at FROM health_events
        UNION ALL BY NAME
        SELECT coalesce(greatest((SELECT max(id) FROM health_events), (SELECT max(id) FROM predictions)), 0)
                   + row_number() OVER (ORDER BY sent_at, partition_id, msg_offset, pos) AS id,
               partition_id, msg_offset, pos, event_type, severity, details, location, sent_at AS ingested_at,
               coalesce(routes, 0) AS routes
        FROM storable LEFT JOIN routed USING (partition_id, msg_offset, pos))),
    {tree_traversal_sql("(FROM final WHERE ingested_at IS NOT NULL)", "ingested_at")},
    flags AS (
        SELECT id, if(old.id IS NULL, prediction, old.is_anomaly) AS is_anomaly
        FROM scored FULL JOIN predictions old USING (id))
    SELECT old_id, partition_id, msg_offset, pos, id, ingested_at, is_anomaly, routes AS copies,
           CAST(is_anomaly IS NOT DISTINCT FROM 1 AS BIGINT) AS alerts
    FROM final LEFT JOIN flags USING (id)"""
