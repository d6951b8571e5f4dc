"""DuckDB SQL queries for the model quality reports."""

from wardwatch.plans.shared_sql import (
    DATED_CTES,
    USABLE_CTES,
    unpivot_categories_sql,
    tree_traversal_sql,
)

_LABELLED = (
    f"RECURSIVE {USABLE_CTES}, {tree_traversal_sql('usable', 'event_time', 'labelled')}"
)
_NODE_COUNTS = """
    nodes AS (
        SELECT node_no, feature, count(row_id) AS training_rows,
               count(*) FILTER (is_anomaly = 1) AS training_anomalies
        FROM model_nodes LEFT JOIN labelled_visits USING (model_version, node_no)
        WHERE model_version = (SELECT max(model_version) FROM model_nodes) GROUP BY ALL)"""

EVALUATE_SAVED_MODELS = f"""
    WITH RECURSIVE {USABLE_CTES}, {tree_traversal_sql("usable", "event_time", every_version=True)}
    SELECT model_version,
           count(*) FILTER (prediction = 1 AND is_anomaly = 1) AS tp,
           count(*) FILTER (prediction = 1 AND is_anomaly = 0) AS fp,
           count(*) FILTER (prediction = 0 AND is_anomaly = 1) AS fn,
           count(*) FILTER (prediction = 0 AND is_anomaly = 0) AS tn,
           (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
           tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate
    FROM (SELECT DISTINCT model_version FROM model_nodes) LEFT JOIN scored USING (model_version)
    GROUP BY model_version"""

MODEL_VERSION_DISAGREEMENT = f"""
    WITH RECURSIVE {DATED_CTES}, {tree_traversal_sql("dated", "ingested_at", every_version=True)},
    paired AS (
        SELECT *, lag(model_version) OVER versions AS previous_version, lag(prediction) OVER versions AS previous
        FROM scored WINDOW versions AS (PARTITION BY id ORDER BY model_version))
    SELECT model_version, event_type, previous_version, count(*) AS event_count,
           count(*) FILTER (prediction = 1 AND previous = 1) AS both_flagged,
           count(*) FILTER (prediction = 1 AND previous = 0) AS newly_flagged,
           count(*) FILTER (prediction = 0 AND previous = 1) AS no_longer_flagged
    FROM paired WHERE previous_version IS NOT NULL GROUP BY ALL"""

MODEL_ERROR_SLICES = f"""
    WITH {_LABELLED}
    SELECT feature, category, count(*) AS row_count,
           count(*) FILTER (prediction = 1 AND is_anomaly = 0) AS false_alarms,
           count(*) FILTER (prediction = 0 AND is_anomaly = 1) AS misses,
           (false_alarms + misses) / row_count AS error_rate
    FROM {unpivot_categories_sql("labelled")} GROUP BY feature, category"""

ALERT_THRESHOLD_CURVE = f"""
    WITH {_LABELLED}
    SELECT CAST(row_number() OVER (ORDER BY cutoff DESC) AS INT) AS cutoff_rank, cutoff, count(*) AS flagged,
           count(*) FILTER (is_anomaly = 1) AS true_positives, true_positives / flagged AS precision_rate,
           true_positives / (SELECT nullif(sum(is_anomaly), 0) FROM usable) AS recall_rate
    FROM (SELECT DISTINCT anomaly_share AS cutoff FROM labelled) JOIN labelled ON anomaly_share >= cutoff
    GROUP BY cutoff"""

TREE_NODE_TRAFFIC = f"""
    WITH {_LABELLED}, {_NODE_COUNTS}, {DATED_CTES}, {tree_traversal_sql("dated", "ingested_at", "live")}
    SELECT node_no, training_rows, training_anomalies, count(id) AS stored_events
    FROM nodes LEFT JOIN live_visits USING (node_no) GROUP BY ALL"""

TREE_FEATURE_IMPORTANCE = f"""
    WITH {_LABELLED}, {_NODE_COUNTS},
    impurities AS (
        SELECT *, 2 * training_anomalies * (training_rows - training_anomalies) / greatest(training_rows, 1) AS impurity
        FROM nodes),
    gains AS (
        SELECT node.feature, round(node.impurity - low.impurity - high.impurity, 11) AS gain
        FROM impurities node
        JOIN impurities low ON low.node_no = 2 * node.node_no
        JOIN impurities high ON high.node_no = 2 * node.node_no + 1),
    features AS (
        SELECT unnest(['event_type', 'location', 'severity', 'details', 'year', 'month', 'day', 'hour']) AS feature)
    SELECT feature, count(gain) AS split_count,
           coalesce(sum(gain) / (SELECT nullif(sum(gain), 0) FROM gains), 0) AS importance
    FROM features LEFT JOIN gains USING (feature) GROUP BY feature"""

MODEL_CALIBRATION = f"""
    WITH {_LABELLED}
    SELECT CAST(least(floor(anomaly_share * 10), 9) AS INT) AS band, count(*) AS row_count,
           avg(anomaly_share) AS claimed_share, avg(is_anomaly) AS observed_share
    FROM labelled GROUP BY ALL"""
