"""Recovery across jobs that share a deployment: any job may run after another was interrupted."""

import json

import pytest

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
from wardwatch.plans import (
    dashboard,
    dashboard_sql,
    ingest,
    ingest_sql,
    offsets,
    retention,
    retention_sql,
    scoring,
)
from wardwatch.schemas import (
    EVENT_FIELDS,
    EVENT_KEY,
    EXPIRED_COUNTS,
    HEALTH_EVENTS,
    LOCATION_COORDINATES,
    MODEL_NODES,
    OFFSET_COMMITS,
    PREDICTIONS,
    REJECTED_INPUT,
    TOPIC_MESSAGES,
)
from wardwatch.streaming.ingest import start_ingest
from wardwatch.streaming.ingest_sql import STORED_EVENTS
from wardwatch.streaming.scoring import ALERTS, start_alerts
from wardwatch.streaming.service import await_all

# Synthetic payload: a storable event, an event that is routed but not stored, and a rejected element.
PAYLOAD = json.dumps(
    [{"EventType": "vaccination", "Severity": "low"}, {"Severity": "high"}, 0]
).encode()
JOBS = {
    "backfill": ingest.backfill,
    "resume": ingest.resume,
    "service": lambda deployment: await_all(start_ingest(deployment)),
}


@pytest.mark.parametrize(
    ("stopped", "following"),
    [("resume", "service"), ("service", "backfill"), ("backfill", "resume")],
)
def test_next_job_completes_each_sink_exactly_once_while_imported_table_grows(
    deploy, inbox, stopped, following
):
    deployment = deploy({TOPIC_MESSAGES: [], HEALTH_EVENTS: [event(1)]})
    sinks = [
        HEALTH_EVENTS.name,
        "topics",
        REJECTED_INPUT.name,
        ingest.INGESTED_OFFSETS.name,
    ]
    for offset, sink in enumerate(sinks):
        append_parquet_file(inbox, TOPIC_MESSAGES, [(0, offset, at(), PAYLOAD)])
        with stopped_at(sink):
            JOBS[stopped](deployment)
        JOBS[following](deployment)
        append_parquet_file(inbox, HEALTH_EVENTS, [event(2 * offset + 3)])

    events = deployment.read(HEALTH_EVENTS)
    assert collect_sorted_rows(events.select("id")) == list(
        zip(range(1, 2 * len(sinks) + 2))
    )
    assert_results_equal(
        events.filter("pos IS NOT NULL").select(*EVENT_KEY, *EVENT_FIELDS),
        run_sql(inbox, STORED_EVENTS),
    )
    assert_results_equal(
        deployment.derived_topics().read().drop("event_json"),
        run_sql(inbox, ingest_sql.ROUTED_COPIES),
    )
    assert_results_equal(
        deployment.read(REJECTED_INPUT).drop("raw"),
        run_sql(inbox, ingest_sql.QUARANTINE_REJECTED_INPUT),
    )


def test_anomalies_upserted_by_rescore_raise_one_alert_each(deploy):
    events = [event(id_, severity="high") for id_ in (1, 2, 3)] + [event(4)]
    deployment = deploy(
        {HEALTH_EVENTS: events, PREDICTIONS: [(1, 1), (2, 0)], **odd(MODEL_NODES)}
    )
    await_all(start_alerts(deployment))
    assert collect_sorted_rows(deployment.read(ALERTS).select("id")) == [(1,)]
    for _ in range(2):
        scoring.rescore_all(deployment)
        await_all(start_alerts(deployment))
        assert collect_sorted_rows(
            deployment.read(ALERTS).select("id", "severity")
        ) == [(1, "high"), (2, "high"), (3, "high")]


def test_interrupted_expiry_keeps_dashboard_correct_and_completes_on_rerun(
    deploy, inbox
):
    old_events = [
        event(2**62 + i, at(days=-400), ("Paris", "Atlantis Minor", None)[i % 3])
        for i in range(6)
    ]
    tables = {
        HEALTH_EVENTS: EDGE_CASE_ROWS[HEALTH_EVENTS] + old_events,
        PREDICTIONS: [*EDGE_CASE_ROWS[PREDICTIONS], (2**62, 1)],
    }
    deployment = deploy(tables | odd(LOCATION_COORDINATES)).as_of_newest_event()
    expected_panels = run_sql(inbox, dashboard_sql.REFRESH_DASHBOARD)
    for sink in (EXPIRED_COUNTS, HEALTH_EVENTS, PREDICTIONS):
        with stopped_at(sink.name):
            retention.expire(deployment)
        assert_results_equal(dashboard.publish_panels(deployment), expected_panels)
    for _ in range(2):
        assert_results_equal(
            retention.expire(deployment),
            run_sql(inbox, retention_sql.EXPIRE_OLD_EVENTS),
        )
    assert collect_sorted_rows(
        deployment.read(HEALTH_EVENTS).filter(f"id >= {2**62}").select("id")
    ) == [(2**62 + 4,)]
    assert deployment.read(PREDICTIONS).filter(f"id >= {2**62}").isEmpty()
    assert ingest.next_event_id(deployment) == 2**62 + 6


def test_expired_offsets_reset_only_when_enabled_and_data_loss_is_recorded_once(deploy):
    messages = [
        (partition, offset, at(), PAYLOAD)
        for partition in (0, 1)
        for offset in (10, 12)
    ]
    commits = [("readers", 0, 4, at()), ("readers", 1, 14, at())]
    deployment = deploy(
        {TOPIC_MESSAGES: messages, OFFSET_COMMITS: commits}, consumer_group="readers"
    )
    with pytest.raises(
        offsets.ExpiredOffsetError,
        match="offset 4 of group 'readers' in partition 0 is expired",
    ):
        offsets.reset_offsets(deployment)
    assert (
        deployment.table(offsets.OFFSET_RESETS).is_new()
        and collect_sorted_rows(deployment.read(OFFSET_COMMITS)) == commits
    )

    deployment = deployment.with_settings(reset_expired_offsets=True)
    with stopped_at(OFFSET_COMMITS.name):
        offsets.reset_offsets(deployment)
    offsets.reset_offsets(deployment)
    resets = deployment.read(offsets.OFFSET_RESETS).select(
        "partition_id", "state", "first_lost", "start_offset"
    )
    assert collect_sorted_rows(resets) == [
        (0, "expired", 4, 10),
        (1, "ahead", None, 10),
    ]
    assert ingest.resume(deployment).count() == len(messages)
