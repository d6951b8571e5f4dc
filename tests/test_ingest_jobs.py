"""Batch ingest jobs: their output, and their idempotency after an interruption or a rerun."""

import json

import pytest

from tests.odd_tables import EDGE_CASE_ROWS, odd
from tests.support import assert_results_equal, collect_sorted_rows, run_sql, stopped_at
from wardwatch.plans import ingest, ingest_sql
from wardwatch.schemas import (
    EVENT_FIELDS,
    EVENT_KEY,
    HEALTH_EVENTS,
    OFFSET_COMMITS,
    REJECTED_INPUT,
    TOPIC_MESSAGES,
)
from wardwatch.sources.topics import FolderTopics
from wardwatch.streaming.ingest import start_ingest
from wardwatch.streaming.ingest_sql import STORED_EVENTS
from wardwatch.streaming.service import await_all

STORED_COLUMNS = ["id", *EVENT_FIELDS, "ingested_at"]
PAYLOADS = {
    (partition, offset): payload
    for partition, offset, _, payload in EDGE_CASE_ROWS[TOPIC_MESSAGES]
}


def _get_source_event(partition: int, offset: int, pos: int) -> dict:
    value = json.loads(PAYLOADS[partition, offset], parse_constant=str)
    return value[pos] if isinstance(value, list) else value


def test_routed_copies_contain_full_source_event(spark, odd_dir):
    copies = ingest.route_events_to_topics(spark, odd_dir)
    assert_results_equal(
        copies.drop("event_json"), run_sql(odd_dir, ingest_sql.ROUTED_COPIES)
    )
    for *key, matched_on, topic, event_json in collect_sorted_rows(copies):
        event = json.loads(event_json, parse_constant=str)
        assert event == _get_source_event(*key)
        assert event[matched_on] == topic


def test_republish_sends_only_missing_copies(deploy, inbox, monkeypatch):
    deployment = deploy(odd(TOPIC_MESSAGES))
    original_publish = FolderTopics.publish
    with monkeypatch.context() as patch:
        patch.setattr(
            FolderTopics,
            "publish",
            lambda topics, copies: original_publish(
                topics, copies.filter("topic <> 'low'")
            ),
        )
        ingest.publish(deployment)
    assert collect_sorted_rows(
        ingest.publish(deployment).select("topic").distinct()
    ) == [("low",)]
    assert_results_equal(
        deployment.derived_topics().read().drop("event_json"),
        run_sql(inbox, ingest_sql.ROUTED_COPIES),
    )
    with pytest.raises(ValueError, match="need a broker"):
        ingest.check_deliveries(deployment)


def test_quarantine_stores_raw_input_exactly_once(deploy):
    deployment = deploy(odd(TOPIC_MESSAGES))
    ingest.quarantine(deployment)
    assert ingest.quarantine(deployment).isEmpty()
    for row in deployment.read(REJECTED_INPUT).collect():
        if row.pos < 0 or row.reason == "non_object_element":
            assert row.raw == PAYLOADS[row.partition_id, row.msg_offset]
        else:
            assert json.loads(row.raw, parse_constant=str) == _get_source_event(
                row.partition_id, row.msg_offset, row.pos
            )


@pytest.mark.parametrize("sink", [REJECTED_INPUT.name, ingest.INGESTED_OFFSETS.name])
def test_interrupted_backfill_completes_on_rerun(deploy, inbox, sink):
    deployment = deploy(odd(TOPIC_MESSAGES, HEALTH_EVENTS))
    with stopped_at(sink):
        ingest.backfill(deployment)
    assert ingest.backfill(deployment).isEmpty()

    events = deployment.read(HEALTH_EVENTS)
    assert collect_sorted_rows(
        events.filter("pos IS NULL").select(STORED_COLUMNS)
    ) == sorted(EDGE_CASE_ROWS[HEALTH_EVENTS])
    expected = run_sql(inbox, ingest_sql.BACKFILL_EVENTS_TABLE)
    assert_results_equal(
        events.filter("pos IS NOT NULL").select(expected.column_names), expected
    )
    assert_results_equal(
        deployment.read(REJECTED_INPUT).drop("raw"),
        run_sql(inbox, ingest_sql.QUARANTINE_REJECTED_INPUT),
    )


def test_offsets_are_committed_only_after_events_are_stored(deploy, inbox):
    deployment = deploy(odd(TOPIC_MESSAGES, OFFSET_COMMITS))
    for sink in (HEALTH_EVENTS, OFFSET_COMMITS):
        with stopped_at(sink.name):
            ingest.resume(deployment)
        assert collect_sorted_rows(deployment.read(OFFSET_COMMITS)) == sorted(
            EDGE_CASE_ROWS[OFFSET_COMMITS]
        )
    ingest.resume(deployment)

    end_offsets = {partition: offset + 1 for partition, offset in sorted(PAYLOADS)}
    start_offsets = ingest.get_start_offsets(
        deployment.read(OFFSET_COMMITS), deployment.settings.consumer_group
    )
    assert (
        dict(collect_sorted_rows(start_offsets.select("partition_id", "next_offset")))
        == end_offsets
    )
    assert ingest.resume(deployment).isEmpty()
    stored = deployment.read(HEALTH_EVENTS).select(*EVENT_KEY, *EVENT_FIELDS)
    assert_results_equal(stored, run_sql(inbox, ingest_sql.RESUME_INGEST_FROM_COMMITS))
    copies = collect_sorted_rows(
        deployment.derived_topics().read().select(*EVENT_KEY, "matched_on")
    )
    assert len(copies) == len(set(copies)) > 0


def test_backfill_recovery_and_streaming_share_table_without_duplicates(deploy, inbox):
    deployment = deploy(odd(TOPIC_MESSAGES))
    ingest.backfill(deployment)
    assert not ingest.recover(deployment).isEmpty()
    assert ingest.recover(deployment).isEmpty()
    await_all(start_ingest(deployment))

    events = deployment.read(HEALTH_EVENTS)
    stored, recovered = (
        collect_sorted_rows(run_sql(inbox, sql))
        for sql in (STORED_EVENTS, ingest_sql.RECOVER_ABORTED_LIST_EVENTS)
    )
    assert sorted(
        collect_sorted_rows(events.select(*EVENT_KEY, *EVENT_FIELDS))
    ) == sorted(stored + recovered)
    assert collect_sorted_rows(events.select("id")) == list(
        zip(range(1, len(stored + recovered) + 1))
    )
