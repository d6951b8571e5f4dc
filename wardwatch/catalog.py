"""Registry of the batch jobs, streaming services and reports that can be run on a deployment by name."""

import inspect
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardwatch.deployment import Deployment
from wardwatch.plans import (
    anomalies,
    archive,
    dashboard,
    database,
    drift,
    ingest,
    ingest_faults,
    log_audits,
    maps,
    model_quality,
    model_selection,
    offsets,
    outbreaks,
    place_profiles,
    retention,
    scoring,
    scoring_audits,
    topic_reports,
    training,
    training_data,
)
from wardwatch.schemas import (
    HEALTH_EVENTS,
    MODEL_NODES,
    OFFSET_COMMITS,
    PREDICTIONS,
    SCORING_RUNS,
    TRAINING_EVENTS,
)
from wardwatch.streaming.dashboard import (
    start_hourly_counts,
    start_live_counts,
    start_live_dashboard,
    start_live_markers,
)
from wardwatch.streaming.database import start_event_export, start_flag_export
from wardwatch.streaming.episodes import start_episodes, start_silences
from wardwatch.streaming.ingest import start_deduplication, start_ingest, start_monitor
from wardwatch.streaming.retraining import start_retraining, start_self_updating_scoring
from wardwatch.streaming.scoring import start_alerts, start_anomaly_rates, start_scoring
from wardwatch.streaming.takeover import start_takeover

# Batch jobs take the deployment, write to its tables and return a DataFrame of their results.
JOBS = {
    "backfill": ingest.backfill,
    "resume": ingest.resume,
    "recover": ingest.recover,
    "quarantine": ingest.quarantine,
    "publish": ingest.publish,
    "check-deliveries": ingest.check_deliveries,
    "reset-offsets": offsets.reset_offsets,
    "expire": retention.expire,
    "archive": archive.update_archive,
    "mirror-database": database.mirror,
    "export-database": database.export,
    "dashboard": dashboard.publish_panels,
    "load-csv": training_data.load_labelled_lines,
    "vocabulary": training_data.save_vocabulary,
    "feature-vectors": training_data.save_feature_vectors,
    "split": training_data.save_split,
    "train": training.train,
    "evaluate": training.evaluate,
    "tune": model_selection.tune_depth,
    "compare": model_selection.pick_classifier,
    "deploy-model": training.deploy_model,
    "retrain-and-rescore": training.retrain_and_rescore,
    "score-recent": scoring.score_recent,
    "score-unscored": scoring.score_unscored,
    "score-runs": scoring.score_runs,
    "rescore": scoring.rescore_all,
    "extract": scoring.extract_recent,
}

# Services take the deployment and return a running StreamingQuery, or a list of them.
SERVICES = {
    "ingest": start_ingest,
    "takeover": start_takeover,
    "monitor": start_monitor,
    "deduplication": start_deduplication,
    "scoring": start_scoring,
    "retraining": start_retraining,
    "self-updating-scoring": start_self_updating_scoring,
    "alerts": start_alerts,
    "anomaly-rates": start_anomaly_rates,
    "live-dashboard": start_live_dashboard,
    "live-counts": start_live_counts,
    "live-markers": start_live_markers,
    "hourly-counts": start_hourly_counts,
    "episodes": start_episodes,
    "silences": start_silences,
    "export-events": start_event_export,
    "export-flags": start_flag_export,
}

# Reports are read-only. Their inputs are injected from REPORT_INPUTS by parameter name.
REPORTS = {
    "decoded-events": ingest.decoded_events,
    "topic-traffic": topic_reports.hourly_topic_traffic,
    "rejections": topic_reports.daily_rejections,
    "partition-accounts": topic_reports.partition_accounts,
    "field-profile": topic_reports.field_profile,
    "reporting-lags": topic_reports.reporting_lags,
    "reporting-triangle": topic_reports.reporting_triangle,
    "nowcast": topic_reports.nowcast,
    "missed-topics": topic_reports.missed_topics,
    "missing-offsets": log_audits.missing_offsets,
    "missing-ids": log_audits.missing_ids,
    "late-records": log_audits.late_records,
    "consumer-lag": log_audits.daily_lag,
    "consumer-positions": offsets.consumer_positions,
    "outages": ingest_faults.pauses,
    "rewinds": ingest_faults.rewinds,
    "repeated-payloads": ingest_faults.repeated_payloads,
    "repeated-events": ingest_faults.repeated_events,
    "locations": dashboard.ranked_locations,
    "severities": dashboard.location_severities,
    "types": dashboard.ranked_types,
    "newest-event": dashboard.newest_event,
    "latest-state": dashboard.latest_state,
    "count-cube": dashboard.count_cube,
    "markers": maps.markers,
    "marker-history": maps.marker_history,
    "heat-cells": maps.heat_cells,
    "unknown-places": maps.unknown_places,
    "column-types": training_data.column_types,
    "backtest": model_selection.quarterly_backtest,
    "unseen-events": scoring_audits.unseen_events,
    "run-loads": scoring_audits.run_loads,
    "flag-delays": scoring_audits.flag_delays,
    "prediction-states": scoring_audits.prediction_states,
    "anomaly-rates": anomalies.anomaly_rates,
    "latest-anomalies": anomalies.latest_anomalies,
    "explanations": anomalies.explanations,
    "patterns": anomalies.frequent_patterns,
    "outliers": anomalies.rarity_ranking,
    "version-quality": model_quality.version_quality,
    "version-changes": model_quality.version_changes,
    "error-slices": model_quality.error_slices,
    "threshold-curve": model_quality.threshold_curve,
    "calibration": model_quality.calibration,
    "node-traffic": model_quality.node_traffic,
    "feature-importance": model_quality.feature_importance,
    "unseen-values": drift.unseen_values,
    "weekly-stability": drift.weekly_stability,
    "flags-by-clock": drift.flags_by_clock,
    "distinct-details": drift.distinct_details,
    "frequent-details": drift.frequent_details,
    "daily-curves": outbreaks.daily_curves,
    "sudden-rises": outbreaks.sudden_rises,
    "lasting-rises": outbreaks.lasting_rises,
    "spreading-rises": outbreaks.spreading_rises,
    "forecast": place_profiles.last_week_forecast,
    "peer-groups": place_profiles.peer_groups,
}

REPORT_INPUTS = {
    "messages": Deployment.messages,
    "lines": Deployment.training_lines,
    "places": Deployment.places,
    "commits": partial(Deployment.read, schema=OFFSET_COMMITS),
    "events": partial(Deployment.read, schema=HEALTH_EVENTS),
    "predictions": partial(Deployment.read, schema=PREDICTIONS),
    "runs": partial(Deployment.read, schema=SCORING_RUNS),
    "training_events": partial(Deployment.read, schema=TRAINING_EVENTS),
    "tree": scoring.deployed_tree,
    "model_nodes": partial(Deployment.read, schema=MODEL_NODES),
}


def start_services(
    names: Iterable[str], deployment: Deployment
) -> list[StreamingQuery]:
    """Start the named ``SERVICES`` and return a flat list of their streaming queries."""
    started = [SERVICES[name](deployment) for name in names]
    return [
        query
        for service in started
        for query in (service if isinstance(service, list) else [service])
    ]


def compute_report(name: str, deployment: Deployment) -> DataFrame:
    """Compute the named report from ``REPORTS`` on the current contents of the deployment's topic and tables."""
    report = REPORTS[name]
    report_params = inspect.signature(report).parameters
    return report(
        **{
            param: read(deployment)
            for param, read in REPORT_INPUTS.items()
            if param in report_params
        }
    )
