"""Physical plan properties that queries need in order to scale to large tables."""

import re

import pytest

from tests.odd_tables import EDGE_CASE_ROWS
from tests.support import at, create_df, get_physical_plan, collect_sorted_rows
from wardwatch.operators import sequences
from wardwatch.operators.joins import prefilter_by_keys
from wardwatch.plans import (
    anomalies,
    archive,
    dashboard,
    drift,
    ingest,
    log_audits,
    maps,
    outbreaks,
    scoring,
    scoring_audits,
)
from wardwatch.schemas import HEALTH_EVENTS, MODEL_NODES, PREDICTIONS, TOPIC_MESSAGES
from wardwatch.session import materialize
from wardwatch.sources.tables import read_table, read_tables


def _columns_read(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.fixture
def whole_plan(monkeypatch):
    """Return a function that combines a DataFrame's physical plan with those materialized by sequence operators."""
    materialized_plans = []
    monkeypatch.setattr(
        sequences,
        "materialize",
        lambda df: materialized_plans.append(get_physical_plan(df)) or materialize(df),
    )
    return lambda result: "\n".join([*materialized_plans, get_physical_plan(result)])


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (dashboard.severity_by_location, {"location", "severity"}),
        (anomalies.anomaly_rate_report, {"id", "location", "severity", "is_anomaly"}),
        (log_audits.offset_gap_audit, {"partition_id", "msg_offset", "sent_at"}),
        (log_audits.event_id_gaps, {"id", "ingested_at"}),
        (log_audits.late_record_audit, {"partition_id", "msg_offset", "sent_at"}),
        (scoring_audits.prediction_completeness, {"id", "ingested_at", "is_anomaly"}),
    ],
)
def test_unused_columns_are_pruned(spark, odd_dir, whole_plan, query, columns):
    assert _columns_read(whole_plan(query(spark, odd_dir))) == columns


@pytest.mark.parametrize(
    "query",
    [
        log_audits.consumer_group_lag,
        maps.daily_map_history,
        maps.unmapped_locations,
        outbreaks.daily_event_curve,
        scoring_audits.scoring_coverage_gaps,
        scoring_audits.scoring_run_overlaps,
    ],
)
def test_range_grid_and_fuzzy_joins_avoid_nested_loops(spark, odd_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_physical_plan(query(spark, odd_dir))
    )


def test_scoring_avoids_shuffles_and_python_udfs(spark, odd_dir):
    events, nodes = read_tables(spark, odd_dir, HEALTH_EVENTS, MODEL_NODES)
    plan = get_physical_plan(
        scoring.score_events(events, scoring.load_latest_tree(nodes))
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_latest_anomalies_applies_window_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(anomalies.latest_anomalies_per_location(spark, odd_dir)),
    )


def test_highest_committed_offsets_are_pushed_down_and_join_filters_the_rest(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(ingest, "_MAX_PUSHED_POSITIONS", 1)
    start_offsets = {0: 20, 1: 2**16}
    messages = read_table(spark, odd_dir, TOPIC_MESSAGES)
    pending = ingest.filter_uncommitted(
        messages,
        create_df(
            spark, "partition_id bigint, next_offset bigint", start_offsets.items()
        ),
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,65536\)",
        get_physical_plan(pending),
    )
    expected = sorted(
        row
        for row in EDGE_CASE_ROWS[TOPIC_MESSAGES]
        if row[1] >= start_offsets.get(row[0], 0)
    )
    assert collect_sorted_rows(pending.select(messages.columns)) == expected


def test_prefilter_pushes_down_batch_key_range(spark, odd_dir):
    filtered_df = prefilter_by_keys(
        read_table(spark, odd_dir, PREDICTIONS),
        create_df(spark, "id bigint", [(5,), (9,)]),
        ["id"],
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,5\), LessThanOrEqual\(id,9\)",
        get_physical_plan(filtered_df),
    )


def test_scoring_run_and_day_filters_push_down_time_range(spark, odd_dir):
    events = read_table(spark, odd_dir, HEALTH_EVENTS)
    assigned_df = scoring.assign_scoring_runs(
        events,
        create_df(
            spark, "run_id bigint, started_at timestamp_ntz", [(1, at(minutes=10))]
        ),
    )
    for df, end in [
        (assigned_df, "02T00:10"),
        (archive.filter_by_days(events, ["2024-12-02", "2024-12-03"]), "04T00:00"),
    ]:
        bounds = rf"GreaterThanOrEqual\(ingested_at,2024-12-02T00:00\), LessThan\w*\(ingested_at,2024-12-{end}\)"
        assert re.search(f"PushedFilters: .*{bounds}", get_physical_plan(df))


def test_late_records_are_scanned_and_shuffled_once(spark, odd_dir):
    plan = get_physical_plan(log_audits.late_record_audit(spark, odd_dir))
    assert plan.count("ReadSchema") == 1
    assert not re.search(r"Arguments: hashpartitioning\([^)]*msg_offset", plan)


@pytest.mark.parametrize("query", [log_audits.event_id_gaps, drift.train_serve_skew])
def test_events_are_scanned_once(spark, odd_dir, whole_plan, query):
    assert (
        len(re.findall("ReadSchema: .*ingested_at", whole_plan(query(spark, odd_dir))))
        == 1
    )
