"""Tests for batch scoring: event selection and idempotency across overlapping or interrupted runs."""

from datetime import UTC, datetime, timedelta, timezone

import pytest

from tests.odd_tables import EDGE_CASE_ROWS, odd
from tests.support import (
    append_parquet_file,
    assert_results_equal,
    at,
    event,
    create_df,
    collect_sorted_rows,
    run_sql,
    stopped_at,
)
from wardwatch.models import tree
from wardwatch.plans import model_quality, model_quality_sql, scoring, scoring_sql
from wardwatch.schemas import (
    HEALTH_EVENTS,
    MODEL_NODES,
    PREDICTIONS,
    SCORING_RUNS,
    UNDATED_EVENTS,
)


def test_lookback_has_inclusive_start_and_no_upper_bound(deploy):
    timestamps = [
        at(minutes=-10, microseconds=-1),
        at(minutes=-10),
        at(),
        at(days=1),
        None,
    ]
    run_time = at(hours=2).replace(tzinfo=timezone(timedelta(hours=2)))
    events = [event(id_, timestamp) for id_, timestamp in enumerate(timestamps)]
    deployment = deploy(
        {HEALTH_EVENTS: events, PREDICTIONS: [(2, None)], **odd(MODEL_NODES)},
        run_time=run_time,
    )
    assert collect_sorted_rows(scoring.score_recent(deployment)) == [
        (1, 0, 7),
        (3, 0, 7),
    ]
    assert scoring.score_recent(deployment).isEmpty()
    assert collect_sorted_rows(deployment.read(PREDICTIONS)) == [
        (1, 0, 7),
        (2, None, None),
        (3, 0, 7),
    ]


def test_lookback_is_relative_to_wall_clock_not_latest_event(deploy):
    now = datetime.now(UTC).replace(tzinfo=None)
    events = [
        event(1, now - timedelta(hours=1)),
        event(2, now),
        event(3, now + timedelta(days=9)),
    ]
    deployment = deploy({HEALTH_EVENTS: events, **odd(MODEL_NODES)})
    assert collect_sorted_rows(scoring.score_recent(deployment).select("id")) == [
        (2,),
        (3,),
    ]


def test_first_run_creates_predictions_table(deploy):
    deployment = deploy(
        {HEALTH_EVENTS: [event(1, severity="high")], **odd(MODEL_NODES)}, run_time=at()
    )
    scoring.score_recent(deployment)
    assert collect_sorted_rows(deployment.read(PREDICTIONS)) == [(1, 1, 7)]


def test_score_unscored_preserves_existing_predictions_and_quarantines_undated_events(
    deploy,
):
    deployment = deploy(odd(HEALTH_EVENTS, PREDICTIONS, MODEL_NODES))
    appended = collect_sorted_rows(
        scoring.score_unscored(deployment).drop("model_version")
    )
    assert scoring.score_unscored(deployment).isEmpty()
    assert collect_sorted_rows(
        deployment.read(PREDICTIONS).drop("model_version")
    ) == sorted(EDGE_CASE_ROWS[PREDICTIONS] + appended)
    unscored_ids = {row[0] for row in EDGE_CASE_ROWS[HEALTH_EVENTS]} - {
        row[0] for row in EDGE_CASE_ROWS[PREDICTIONS] + appended
    }
    assert (
        collect_sorted_rows(deployment.read(UNDATED_EVENTS).select("id"))
        == sorted(zip(unscored_ids))
        != []
    )


def test_scheduled_runs_resume_after_failure(deploy, inbox):
    runs = sorted(EDGE_CASE_ROWS[SCORING_RUNS], key=lambda run: (run[1], run[0]))
    deployment = deploy({SCORING_RUNS: runs[:500], **odd(HEALTH_EVENTS, MODEL_NODES)})
    scoring.score_runs(deployment)
    append_parquet_file(inbox, SCORING_RUNS, runs[500:])
    with stopped_at(scoring.FINISHED_RUNS.name):
        scoring.score_runs(deployment)
    predictions = scoring.score_runs(deployment).drop("model_version")
    assert_results_equal(
        predictions, run_sql(inbox, scoring_sql.SCORE_SCHEDULED_WINDOWS)
    )
    assert deployment.read(scoring.FINISHED_RUNS).count() == len(runs)


def test_rescore_is_atomic_and_idempotent(deploy):
    deployment = deploy(odd(HEALTH_EVENTS, PREDICTIONS, MODEL_NODES))
    with stopped_at(PREDICTIONS.name):
        scoring.rescore_all(deployment)
    assert collect_sorted_rows(
        deployment.read(PREDICTIONS).drop("model_version")
    ) == sorted(EDGE_CASE_ROWS[PREDICTIONS])
    scoring.rescore_all(deployment)
    merged = collect_sorted_rows(deployment.read(PREDICTIONS))
    assert collect_sorted_rows(
        scoring.rescore_all(deployment).select("action").distinct()
    ) == [("kept",), ("unchanged",)]
    assert collect_sorted_rows(deployment.read(PREDICTIONS)) == merged


def test_extract_uses_training_file_column_names(deploy):
    deployment = deploy(
        {HEALTH_EVENTS: [event(1, at(hours=-25)), event(2, at(hours=-24)), event(3)]},
        run_time=at(),
    )
    scoring.extract_recent(deployment)
    written_df = deployment.read(scoring.RECENT_EVENTS).select(
        "id", "EventType", "Timestamp", "Day", "in_lookback"
    )
    assert collect_sorted_rows(written_df) == [
        (2, "vaccination", at(hours=-24), 1, False),
        (3, "vaccination", at(), 2, True),
    ]


def test_load_latest_tree_rejects_oversized_or_missing_model(spark, monkeypatch):
    nodes = create_df(spark, MODEL_NODES.ddl, EDGE_CASE_ROWS[MODEL_NODES])
    monkeypatch.setattr(tree, "MAX_TREE_NODES", 15)
    assert len(tree.load_latest_tree(nodes).nodes) == 15
    monkeypatch.setattr(tree, "MAX_TREE_NODES", 14)
    with pytest.raises(ValueError, match="more than 14 nodes"):
        tree.load_latest_tree(nodes)
    with pytest.raises(ValueError, match="no model"):
        tree.load_latest_tree(nodes.limit(0))


def test_model_versions_compared_in_groups_match_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(tree, "MAX_TREE_NODES", 15)
    monkeypatch.setattr(tree, "VERSIONS_PER_GROUP", 2)
    for query in (
        model_quality.evaluate_saved_models,
        model_quality.model_version_disagreement,
    ):
        assert_results_equal(
            query(spark, odd_dir),
            run_sql(odd_dir, getattr(model_quality_sql, query.__name__.upper())),
        )
