"""Tests that streaming services match batch results regardless of batch boundaries, arrival order and restarts."""

import random
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import EDGE_CASE_ROWS, odd
from tests.support import (
    append_parquet_file,
    assert_results_equal,
    at,
    event,
    collect_sorted_rows,
    run_sql,
    stopped_at,
)
from wardwatch.deployment import Deployment
from wardwatch.operators.numbering import with_row_numbers
from wardwatch.plans.dashboard import union_published_panels
from wardwatch.plans.ingest import INGESTED_OFFSETS, recover
from wardwatch.plans.ingest_sql import QUARANTINE_REJECTED_INPUT, ROUTED_COPIES
from wardwatch.schemas import (
    EVENT_FIELDS,
    EVENT_KEY,
    HEALTH_EVENTS,
    LOCATION_COORDINATES,
    MODEL_NODES,
    PREDICTIONS,
    REJECTED_INPUT,
    TOPIC_MESSAGES,
    UNDATED_EVENTS,
    TableSchema,
)
from wardwatch.streaming import (
    dashboard,
    dashboard_sql,
    episodes,
    episodes_sql,
    ingest,
    ingest_sql,
    scoring,
    scoring_sql,
)
from wardwatch.streaming.service import await_all


@pytest.fixture
def run_roughly(deploy, inbox) -> Callable[..., Deployment]:
    """Return a runner that feeds a service shuffled edge-case rows in batches, with fault injection.

    The first batch runs normally. Two more follow for each of ``sinks``: one fails just before
    committing to the sink and the other just after. The service is restarted after each failure.
    """

    def run(
        start_service: Callable, source_schemas: Sequence[TableSchema], *sinks: str
    ) -> Deployment:
        failure_points = [
            (sink, after_commit) for sink in sinks for after_commit in (False, True)
        ]
        num_batches = len(failure_points) + 1
        shuffled = {
            schema: random.Random(3).sample(rows, len(rows))
            for schema, rows in odd(*source_schemas).items()
        }
        first_batch = {schema: rows[::num_batches] for schema, rows in shuffled.items()}
        deployment = deploy(first_batch | odd(MODEL_NODES, LOCATION_COORDINATES))
        await_all(start_service(deployment))
        for batch_index, (sink, after_commit) in enumerate(failure_points, 1):
            for schema, rows in shuffled.items():
                append_parquet_file(inbox, schema, rows[batch_index::num_batches])
            with stopped_at(sink, after_commit=after_commit):
                await_all(start_service(deployment))
            await_all(start_service(deployment))
        return deployment

    return run


def test_ingest_writes_to_every_sink_exactly_once(run_roughly, inbox):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    deployment = run_roughly(
        ingest.start_ingest,
        [TOPIC_MESSAGES],
        HEALTH_EVENTS.name,
        "topics",
        INGESTED_OFFSETS.name,
    )

    events = deployment.read(HEALTH_EVENTS)
    assert_results_equal(
        events.select(*EVENT_KEY, *EVENT_FIELDS),
        run_sql(inbox, ingest_sql.STORED_EVENTS),
    )
    ids, ingest_times = zip(*collect_sorted_rows(events.select("id", "ingested_at")))
    assert len(set(ids) - {None}) == len(ids)
    assert (
        started_at
        <= min(ingest_times)
        <= max(ingest_times)
        <= datetime.now(UTC).replace(tzinfo=None)
    )
    assert_results_equal(
        deployment.read(REJECTED_INPUT).drop("raw"),
        run_sql(inbox, QUARANTINE_REJECTED_INPUT),
    )
    expected_copies = run_sql(inbox, ROUTED_COPIES)
    assert_results_equal(
        deployment.derived_topics().read().select(expected_copies.column_names),
        expected_copies,
    )
    topic_counts = deployment.read(ingest.ROUTED_COUNTS).groupBy("topic").sum("copies")
    assert dict(collect_sorted_rows(topic_counts)) == Counter(
        expected_copies["topic"].to_pylist()
    )


def test_ingest_fails_on_concurrent_write_instead_of_reusing_ids(deploy, monkeypatch):
    deployment = deploy(odd(TOPIC_MESSAGES))

    def recover_then_number_rows(*args, **kwargs):
        recover(deployment)
        return with_row_numbers(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ConcurrentWriteError"
    ):
        patch.setattr(ingest, "with_row_numbers", recover_then_number_rows)
        await_all(ingest.start_ingest(deployment))
    await_all(ingest.start_ingest(deployment))
    ids = collect_sorted_rows(deployment.read(HEALTH_EVENTS).select("id"))
    assert ids == list(zip(range(1, len(ids) + 1)))


def test_monitor_scores_and_counts_each_stored_event_once(run_roughly, inbox):
    deployment = run_roughly(
        ingest.start_monitor,
        [TOPIC_MESSAGES],
        PREDICTIONS.name,
        ingest.ANOMALY_COUNTS.name,
    )
    counts = deployment.keyed_table(ingest.ANOMALY_COUNTS).read()
    assert_results_equal(counts, run_sql(inbox, ingest_sql.MONITOR_TOPIC_END_TO_END))
    assert collect_sorted_rows(
        deployment.read(PREDICTIONS).select("id")
    ) == collect_sorted_rows(deployment.read(HEALTH_EVENTS).select("id"))


def test_deduplication_keeps_each_record_once_and_unchanged(run_roughly):
    deployment = run_roughly(
        ingest.start_deduplication, [TOPIC_MESSAGES], ingest.UNIQUE_OFFSETS.name
    )
    assert collect_sorted_rows(deployment.read(ingest.UNIQUE_MESSAGES)) == sorted(
        set(EDGE_CASE_ROWS[TOPIC_MESSAGES])
    )


def test_scoring_scores_dated_events_and_quarantines_undated_events(run_roughly, inbox):
    deployment = run_roughly(scoring.start_scoring, [HEALTH_EVENTS], PREDICTIONS.name)
    assert_results_equal(
        deployment.read(PREDICTIONS).drop("model_version"),
        run_sql(inbox, scoring_sql.SCORE_EVENT_STREAM),
    )
    undated = sorted(
        row[:-1] for row in EDGE_CASE_ROWS[HEALTH_EVENTS] if row[-1] is None
    )
    assert collect_sorted_rows(deployment.read(UNDATED_EVENTS)) == undated


def test_alert_join_buffers_unmatched_rows_until_both_sides_arrive(run_roughly, inbox):
    deployment = run_roughly(
        scoring.start_alerts, [HEALTH_EVENTS, PREDICTIONS], scoring.UNMATCHED_ROWS.name
    )
    assert_results_equal(
        deployment.read(scoring.ALERTS),
        run_sql(inbox, scoring_sql.STREAM_ANOMALY_ALERTS),
    )
    unmatched_ids = {row[0] for row in EDGE_CASE_ROWS[HEALTH_EVENTS]} ^ {
        row[0] for row in EDGE_CASE_ROWS[PREDICTIONS]
    }
    assert collect_sorted_rows(
        deployment.keyed_table(scoring.UNMATCHED_ROWS).read().select("id")
    ) == sorted(zip(unmatched_ids))


def test_sliding_window_rates_include_late_rows(run_roughly, inbox):
    deployment = run_roughly(
        scoring.start_anomaly_rates, [HEALTH_EVENTS], scoring.ANOMALY_RATES.name
    )
    assert_results_equal(
        scoring.get_current_anomaly_rates(deployment),
        run_sql(inbox, scoring_sql.STREAM_SLIDING_ANOMALY_RATE),
    )


@pytest.mark.parametrize(
    ("start", "table", "statement"),
    [
        (
            dashboard.start_live_counts,
            dashboard.LIVE_COUNTS,
            dashboard_sql.STREAM_DASHBOARD_COUNTS,
        ),
        (
            dashboard.start_live_markers,
            dashboard.LIVE_MARKERS,
            dashboard_sql.STREAM_MAP_MARKERS,
        ),
        (
            dashboard.start_hourly_counts,
            dashboard.HOURLY_COUNTS,
            dashboard_sql.STREAM_WINDOWED_SEVERITY_COUNTS,
        ),
        (
            episodes.start_episodes,
            episodes.EPISODES,
            episodes_sql.STREAM_HIGH_SEVERITY_EPISODES,
        ),
    ],
    ids=["counts", "markers", "hourly_counts", "episodes"],
)
def test_live_table_matches_batch_result(run_roughly, inbox, start, table, statement):
    deployment = run_roughly(start, [HEALTH_EVENTS], table.name)
    assert_results_equal(
        deployment.keyed_table(table).read(), run_sql(inbox, statement)
    )


def test_live_dashboard_matches_batch_result(run_roughly, inbox):
    deployment = run_roughly(
        dashboard.start_live_dashboard, [HEALTH_EVENTS], "dashboard"
    )
    assert_results_equal(
        union_published_panels(deployment),
        run_sql(inbox, dashboard_sql.SERVE_LIVE_DASHBOARD),
    )


@pytest.mark.parametrize("sizing", ["spark", "as_if_large"])
def test_late_arriving_location_includes_earlier_events_at_any_table_size(
    deploy, inbox, request, sizing
):
    request.getfixturevalue(sizing)
    deployment = deploy(
        {
            HEALTH_EVENTS: [event(1, severity="high")],
            LOCATION_COORDINATES: [("Oslo", 60.0, 11.0)],
        }
    )
    await_all(dashboard.start_live_markers(deployment))
    append_parquet_file(inbox, LOCATION_COORDINATES, [("Paris", 49.0, 2.0)])
    append_parquet_file(inbox, HEALTH_EVENTS, [event(3, at(hours=-1))])
    await_all(dashboard.start_live_markers(deployment))
    assert collect_sorted_rows(
        deployment.keyed_table(dashboard.LIVE_MARKERS).read().select("id", "color")
    ) == [(1, "red")]


def test_late_rows_shorten_split_and_remove_inactivity_gaps(run_roughly, inbox):
    deployment = run_roughly(
        episodes.start_silences, [HEALTH_EVENTS], episodes.SILENCES.name
    )
    assert_results_equal(
        episodes.get_current_silences(deployment),
        run_sql(inbox, episodes_sql.STREAM_SILENT_LOCATIONS),
    )


def test_running_service_merges_episodes_when_late_row_fills_gap(deploy, inbox):
    first_event, late_event, last_event = (
        event(minutes, at(minutes=minutes), severity="high") for minutes in (0, 30, 60)
    )
    deployment = deploy(
        {HEALTH_EVENTS: [first_event, last_event]},
        drain=False,
        interval="100 milliseconds",
    )
    table = deployment.keyed_table(episodes.EPISODES)
    query = episodes.start_episodes(deployment)
    try:
        query.processAllAvailable()
        assert table.read().count() == 2
        append_parquet_file(inbox, HEALTH_EVENTS, [late_event])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(table.read()) == [
        ("Paris", at(minutes=0), at(minutes=60), 3, 0)
    ]


def test_scoring_consumes_events_written_by_ingest(deploy, inbox):
    messages = EDGE_CASE_ROWS[TOPIC_MESSAGES]
    deployment = deploy({TOPIC_MESSAGES: [], **odd(MODEL_NODES)})
    await_all(scoring.start_scoring(deployment))
    for batch in (messages[::2], messages[1::2]):
        append_parquet_file(inbox, TOPIC_MESSAGES, batch)
        await_all(ingest.start_ingest(deployment))
        await_all(scoring.start_scoring(deployment))
    stored_ids = collect_sorted_rows(deployment.read(HEALTH_EVENTS).select("id"))
    assert (
        collect_sorted_rows(deployment.read(PREDICTIONS).select("id"))
        == stored_ids
        != []
    )
