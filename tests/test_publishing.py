"""Tests for dashboard panel publishing and the day-partitioned archive."""

import pytest

from tests.support import (
    append_parquet_file,
    at,
    event,
    collect_sorted_rows,
    stopped_at,
)
from wardwatch.plans import archive, dashboard
from wardwatch.schemas import HEALTH_EVENTS, PREDICTIONS


def test_panels_publish_atomically_and_survive_failed_refresh(deploy, inbox):
    deployment = deploy({HEALTH_EVENTS: [event(1), event(2, location="Atlantis")]})

    def collect_panels() -> dict[str, list]:
        return {
            name: collect_sorted_rows(panel)
            for name, panel in dashboard.read_published_panels(deployment).items()
        }

    with pytest.raises(FileNotFoundError):
        collect_panels()
    dashboard.publish_panels(deployment)
    before = collect_panels()
    popup = "Location: Paris<br>Severity: low<br>Timestamp: 2024-12-02 00:00:00"
    assert before["map"] == [("Paris", "low", at(), 48.8566, 2.3522, "green", 1, popup)]

    append_parquet_file(
        inbox,
        HEALTH_EVENTS,
        [event(3, at(hours=1), "Paris", "high", "emergency_incident")],
    )
    with stopped_at("dashboard"):
        dashboard.publish_panels(deployment)
    assert collect_panels() == before
    dashboard.publish_panels(deployment)
    assert [
        name for name, rows in collect_panels().items() if rows != before[name]
    ] == list(dashboard.PANELS)


def test_archive_rewrites_only_days_with_new_events_or_predictions(
    spark, deploy, inbox
):
    events = [
        event(1, at(days=0)),
        event(2, at(days=1)),
        event(3, at(days=2)),
        event(4, None),
    ]
    deployment = deploy({HEALTH_EVENTS: events, PREDICTIONS: [(1, 1), (99, 1)]})
    daily_archive = archive.Archive(spark, deployment.path("archive"))

    def update() -> list[str]:
        return daily_archive.update(
            deployment.read(HEALTH_EVENTS), deployment.read(PREDICTIONS)
        )

    assert update() == ["2024-12-02", "2024-12-03", "2024-12-04", archive.UNDATED]
    initial_folders = daily_archive.folders()
    assert update() == []

    events.append(event(5, at(days=2, hours=5)))
    append_parquet_file(inbox, HEALTH_EVENTS, events[-1:])
    append_parquet_file(inbox, PREDICTIONS, [(4, 0)])
    with stopped_at("archive"):
        update()
    assert daily_archive.folders() == initial_folders
    assert update() == ["2024-12-04", archive.UNDATED]
    assert [
        day
        for day, path in daily_archive.folders().items()
        if path == initial_folders[day]
    ] == ["2024-12-02", "2024-12-03"]
    assert collect_sorted_rows(daily_archive.read().drop("day")) == [
        (*row, {1: 1, 4: 0}.get(row[0])) for row in events
    ]


def test_archive_is_not_published_on_source_mismatch(spark, deploy):
    deployment = deploy({HEALTH_EVENTS: [event(1)], PREDICTIONS: [(1, 0), (1, 1)]})
    with pytest.raises(archive.ArchiveMismatchError):
        archive.update_archive(deployment)
    assert archive.Archive(spark, deployment.path("archive")).read().isEmpty()
