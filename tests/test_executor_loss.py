"""Jobs produce the same results when executors lose all cached blocks and shuffle outputs before each write."""

import pytest
from pyspark.sql import SparkSession

from tests.support import assert_results_equal, collect_sorted_rows, run_sql
from wardwatch.plans import (
    dashboard,
    dashboard_sql,
    ingest,
    ingest_sql,
    scoring,
    scoring_sql,
)
from wardwatch.sources.commits import CommitSnapshot
from wardwatch.streaming.ingest import ingest_event_stream
from wardwatch.streaming.ingest_sql import STORED_EVENTS
from wardwatch.streaming.scoring import stream_anomaly_alerts
from wardwatch.streaming.scoring_sql import STREAM_ANOMALY_ALERTS

pytestmark = pytest.mark.usefixtures("as_if_large", "unreliable_executors")


def _simulate_executor_loss(spark: SparkSession) -> None:
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.fixture
def unreliable_executors(spark, monkeypatch):
    original_add = CommitSnapshot.add

    def add_after_executor_loss(*args, **kwargs):
        _simulate_executor_loss(spark)
        return original_add(*args, **kwargs)

    monkeypatch.setattr(CommitSnapshot, "add", add_after_executor_loss)
    # Run writes sequentially, because two threads cannot remove the same block concurrently.
    monkeypatch.setattr("wardwatch.session.MAX_CONCURRENT_JOBS", 1)


def test_streaming_ingest_assigns_unique_sequential_ids(spark, odd_dir):
    events = ingest_event_stream(spark, odd_dir)
    expected = run_sql(odd_dir, STORED_EVENTS)
    assert_results_equal(events.select(expected.column_names), expected)
    assert collect_sorted_rows(events.select("id")) == list(
        zip(range(1, expected.num_rows + 1))
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (ingest.backfill_events_table, ingest_sql.BACKFILL_EVENTS_TABLE),
        (scoring.score_unscored_events, scoring_sql.SCORE_UNSCORED_EVENTS),
        (stream_anomaly_alerts, STREAM_ANOMALY_ALERTS),
        (dashboard.location_counts, dashboard_sql.LOCATION_COUNTS),
    ],
    ids=["backfill", "scoring", "alerts", "ranking"],
)
def test_result_is_unchanged_after_executor_loss(spark, odd_dir, query, statement):
    result = query(spark, odd_dir)
    _simulate_executor_loss(spark)
    assert_results_equal(result, run_sql(odd_dir, statement))
