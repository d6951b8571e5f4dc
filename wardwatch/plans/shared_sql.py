"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define the expected results as simply as possible and are not designed to scale. They
are used only in tests, to verify the Spark results.
"""

TOPIC_NAMES = "('hospital_admission', 'emergency_incident', 'vaccination', 'low', 'medium', 'high')"
NEWEST_FIRST = "ingested_at DESC NULLS LAST, id DESC"
COLOR = (
    "CASE severity WHEN 'high' THEN 'red' WHEN 'medium' THEN 'orange' ELSE 'green' END"
)
WEEK_START = "CAST(date_trunc('week', ingested_at) AS DATE)"


def strict_timestamp_sql(column: str) -> str:
    """Build an expression that strictly parses ``column`` as ``yyyy-MM-dd HH:mm:ss``, yielding null if invalid."""
    pattern = "'%Y-%m-%d %H:%M:%S'"
    parsed = f"try_strptime({column}, {pattern})"
    return f"CASE WHEN strftime({parsed}, {pattern}) = {column} AND year({parsed}) > 0 THEN {parsed} END"


def unpivot_categories_sql(relation: str) -> str:
    """Build a subquery that unpivots the categorical columns of ``relation`` into ``feature`` and ``category``."""
    return f"""(
        SELECT *, unnest(['event_type', 'location', 'severity', 'details']) AS feature,
               unnest([event_type, location, severity, details]) AS category
        FROM {relation})"""


def tree_traversal_sql(
    relation: str,
    time_column: str,
    cte_name: str = "scored",
    every_version: bool = False,
) -> str:
    """Build two CTEs that score ``relation`` by recursively traversing the latest tree, or every tree version.

    For each input row, ``<cte_name>_visits`` has one row per node on its path and ``<cte_name>`` has the terminal node.
    """
    version_filter = (
        "true"
        if every_version
        else "model_version = (SELECT max(model_version) FROM model_nodes)"
    )
    child_condition = f"""
        child.model_version = visit.model_version AND child.node_no = 2 * visit.node_no + CASE
            WHEN list_contains(node.left_values, CASE node.feature
                WHEN 'event_type' THEN event_type WHEN 'location' THEN location
                WHEN 'severity' THEN severity WHEN 'details' THEN details END) THEN 0
            WHEN node.threshold >= CASE node.feature
                WHEN 'year' THEN year({time_column}) WHEN 'month' THEN month({time_column})
                WHEN 'day' THEN day({time_column}) WHEN 'hour' THEN hour({time_column}) END THEN 0
            ELSE 1 END"""
    node_join = (
        f"{cte_name}_visits visit JOIN model_nodes node USING (model_version, node_no)"
    )
    return f"""
    {cte_name}_visits AS (
        SELECT walker.*, model_version, node_no, CAST([] AS VARCHAR[]) AS moves
        FROM {relation} walker JOIN model_nodes ON node_no = 1 AND {version_filter}
        UNION ALL
        SELECT visit.* REPLACE (
            child.node_no AS node_no,
            list_append(moves, concat(node.feature, if(child.node_no % 2 = 0, ':L', ':R'))) AS moves)
        FROM {node_join} JOIN model_nodes child ON {child_condition}),
    {cte_name} AS (
        SELECT visit.*, node.prediction, node.anomaly_share
        FROM {node_join} ANTI JOIN model_nodes child ON {child_condition})"""


DATED_CTES = """
    dated AS (SELECT *, CAST(ingested_at AS DATE) AS day FROM health_events WHERE ingested_at IS NOT NULL),
    days AS (SELECT DISTINCT day FROM dated)"""

USABLE_CTES = f"""
    timed_history AS (SELECT * REPLACE ({strict_timestamp_sql("event_time")} AS event_time) FROM training_events),
    usable AS (SELECT * FROM timed_history WHERE event_time IS NOT NULL AND is_anomaly IN (0, 1))"""

# DuckDB's JSON parser also accepts trailing commas and alternative spellings of NaN and Infinity; the regex rejects them.
DECODED_CTES = rf"""
    records AS (
        SELECT partition_id, msg_offset, sent_at, payload, try(decode(payload)) AS text, count(*) AS deliveries
        FROM topic_messages GROUP BY ALL),
    documents AS (
        SELECT *, CASE
            WHEN payload IS NULL THEN 'null_value'
            WHEN text IS NULL THEN 'bad_utf8'
            WHEN NOT json_valid(text) OR regexp_matches(
                regexp_replace(text, '"(?:[^"\\]|\\.)*"|NaN|-?Infinity|null', '#', 'g'), ',\s*[\]}}]|[iInN]|-#')
                THEN 'malformed_json'
            WHEN json_type(text) NOT IN ('OBJECT', 'ARRAY') THEN 'unsupported_shape' END AS fault
        FROM records),
    lists AS (
        SELECT *, CASE WHEN fault IS NOT NULL THEN NULL
                       WHEN json_type(text) = 'OBJECT' THEN [CAST(text AS JSON)]
                       ELSE json_extract(text, '$[*]') END AS items
        FROM documents),
    elements AS (
        SELECT *, min(pos) FILTER (json_type(element) <> 'OBJECT')
                      OVER (PARTITION BY partition_id, msg_offset) AS abort_pos
        FROM (SELECT partition_id, msg_offset, sent_at, unnest(items) AS element,
                     CAST(generate_subscripts(items, 1) - 1 AS INT) AS pos
              FROM lists)),
    members AS (
        SELECT partition_id, msg_offset, pos, key, type,
               CASE WHEN type NOT IN ('OBJECT', 'ARRAY') THEN value ->> '$' END AS text
        FROM (SELECT * FROM elements WHERE json_type(element) = 'OBJECT'), json_each(element)
        QUALIFY id = max(id) OVER (PARTITION BY partition_id, msg_offset, pos, key)),
    fields AS (
        SELECT partition_id, msg_offset, pos, sent_at, coalesce(pos > abort_pos, false) AS is_lost,
               max(text) FILTER (key = 'EventType') AS event_type,
               max(text) FILTER (key = 'Severity') AS severity,
               max(text) FILTER (key = 'Details') AS details,
               max(text) FILTER (key = 'Location') AS location,
               max({strict_timestamp_sql("text")}) FILTER (key = 'Timestamp') AS event_time,
               count(*) FILTER (key = 'EventType' AND type = 'VARCHAR') > 0 AS type_is_string,
               count(*) FILTER (key IN ('EventType', 'Severity', 'Details', 'Location')
                                AND type IN ('OBJECT', 'ARRAY')) > 0 AS has_nested
        FROM elements LEFT JOIN members USING (partition_id, msg_offset, pos)
        WHERE json_type(element) = 'OBJECT' GROUP BY ALL),
    objects AS (
        SELECT *, CASE
            WHEN has_nested THEN 'nested_field'
            WHEN event_type IS NULL THEN 'null_event_type'
            WHEN severity IS NULL THEN 'null_severity'
            WHEN length(rtrim(event_type, ' ')) > 50 OR length(rtrim(severity, ' ')) > 20
                OR length(rtrim(location, ' ')) > 100 THEN 'too_long' END AS reason
        FROM fields),
    topic_events AS (SELECT * FROM objects WHERE NOT is_lost),
    accepted AS (
        SELECT * REPLACE (event_type[:50] AS event_type, severity[:20] AS severity, location[:100] AS location)
        FROM objects WHERE reason IS NULL),
    storable AS (SELECT * FROM accepted WHERE NOT is_lost),
    rejections AS (
        SELECT partition_id, msg_offset, -1 AS pos, fault AS reason FROM documents WHERE fault IS NOT NULL
        UNION ALL
        SELECT partition_id, msg_offset, pos, 'non_object_element' FROM elements WHERE pos = abort_pos
        UNION ALL
        SELECT partition_id, msg_offset, pos, reason FROM topic_events WHERE reason IS NOT NULL),
    copies AS (
        SELECT *, 'EventType' AS matched_on, event_type AS topic FROM topic_events WHERE event_type IN {TOPIC_NAMES}
        UNION ALL
        SELECT *, 'Severity', severity FROM topic_events WHERE severity IN {TOPIC_NAMES})"""
