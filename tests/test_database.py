"""Tests for the JDBC jobs, using the embedded in-memory Derby database bundled with Spark."""

import uuid
from dataclasses import replace

import pytest

from tests.odd_tables import EDGE_CASE_ROWS, odd
from tests.support import (
    append_parquet_file,
    assert_results_equal,
    at,
    event,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    stopped_at,
)
from wardwatch.plans import database
from wardwatch.plans.scoring_sql import SCORE_UNSCORED_EVENTS
from wardwatch.schemas import EVENT_FIELDS, HEALTH_EVENTS, MODEL_NODES, PREDICTIONS
from wardwatch.sources.database import (
    DATABASE_EVENTS,
    DATABASE_PREDICTIONS,
    DatabaseTable,
)
from wardwatch.streaming.database import start_event_export, start_flag_export
from wardwatch.streaming.service import await_all


@pytest.fixture
def options():
    return {
        "url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        "numPartitions": "3",
    }


@pytest.fixture
def insert(spark, options):
    table = DatabaseTable(spark, options, DATABASE_EVENTS).create()
    return lambda *events: table.append_new(
        create_df(spark, DATABASE_EVENTS.ddl, events)
    )


def test_read_is_partitioned_pushes_down_filter_and_excludes_later_inserts(
    spark, options, insert
):
    insert(*map(event, range(30)))
    events_df = DatabaseTable(spark, options, DATABASE_EVENTS).read(above_id=9)
    insert(event(30))
    assert events_df.rdd.getNumPartitions() == 3
    assert "GreaterThanOrEqual(id,10)" in get_physical_plan(events_df)
    assert collect_sorted_rows(events_df) == [event(id_) for id_ in range(10, 30)]


def test_mirror_imports_exported_tables_and_appends_missing_predictions(
    spark, deploy, inbox, options
):
    source = deploy(odd(HEALTH_EVENTS, PREDICTIONS, MODEL_NODES), database=options)
    database.export(source)
    assert database.export(source).isEmpty()

    model_inputs = {MODEL_NODES.name: source.settings.inputs[MODEL_NODES.name]}
    replica = replace(
        source,
        settings=replace(
            source.settings, output_dir=source.path("copy"), inputs=model_inputs
        ),
    )
    missing_predictions = run_sql(inbox, SCORE_UNSCORED_EVENTS)
    assert_results_equal(database.mirror(replica), missing_predictions)
    mirrored_df = replica.read(HEALTH_EVENTS).select("id", *EVENT_FIELDS, "ingested_at")
    assert collect_sorted_rows(mirrored_df) == sorted(EDGE_CASE_ROWS[HEALTH_EVENTS])
    predictions_df = DatabaseTable(spark, options, DATABASE_PREDICTIONS).read()
    assert collect_sorted_rows(predictions_df) == sorted(
        EDGE_CASE_ROWS[PREDICTIONS] + collect_sorted_rows(missing_predictions)
    )


def test_mirror_detects_late_inserts_and_resumes_after_failure(deploy, options, insert):
    deployment = deploy(odd(MODEL_NODES), database=options)
    assert database.mirror(deployment).isEmpty()
    insert(event(1), event(100))
    with stopped_at(PREDICTIONS.name, after_commit=True):
        database.mirror(deployment)
    assert collect_sorted_rows(database.mirror(deployment).select("id")) == [
        (1,),
        (100,),
    ]
    insert(event(98, at(hours=1)), event(101))
    assert collect_sorted_rows(database.mirror(deployment).select("id")) == [
        (98,),
        (101,),
    ]


def test_block_checksums_detect_late_ids_far_below_high_water_mark(spark):
    ids = [-5, 1, 10**6, 10**12]
    previous_checksums_df = database.compute_block_checksums(
        create_df(spark, "id bigint", zip(ids))
    )
    ids_df = create_df(spark, "id bigint", zip([*ids, 2, 2**63 - 1]))
    assert collect_sorted_rows(
        database.filter_changed_blocks(
            ids_df, database.compute_block_checksums(ids_df), previous_checksums_df
        )
    ) == [(1,), (2,), (2**63 - 1,)]
    assert database.filter_changed_blocks(
        ids_df, previous_checksums_df, previous_checksums_df
    ).isEmpty()


def test_ddl_includes_primary_key_and_length_constraints(spark):
    # Dummy URL; the test never opens a connection.
    options = {"url": "jdbc:postgresql://database.invalid/health"}
    assert DatabaseTable(spark, options, DATABASE_EVENTS).definition() == (
        'CREATE TABLE health_events ("id" BIGINT NOT NULL, "event_type" VARCHAR(50) NOT NULL, '
        '"severity" VARCHAR(20) NOT NULL, "details" TEXT, "location" TEXT CHECK (LENGTH("location") <= 100), '
        '"timestamp" TIMESTAMP, PRIMARY KEY ("id"))'
    )
    assert DatabaseTable(spark, options, DATABASE_PREDICTIONS).definition() == (
        'CREATE TABLE predictions ("id" BIGINT NOT NULL, "is_anomaly" INTEGER, PRIMARY KEY ("id"))'
    )


def test_export_services_skip_previously_inserted_rows(deploy, inbox, options, insert):
    events = [event(1), event(2, None, None), event(3), event(4)]
    deployment = deploy(
        {HEALTH_EVENTS: events[:2], PREDICTIONS: [(1, 0), (2, None)]}, database=options
    )
    await_all(start_event_export(deployment), start_flag_export(deployment))
    append_parquet_file(inbox, HEALTH_EVENTS, events[2:])
    insert(events[2])
    await_all(start_event_export(deployment))
    assert (
        collect_sorted_rows(deployment.database_table(DATABASE_EVENTS).read()) == events
    )
    assert collect_sorted_rows(
        deployment.database_table(DATABASE_PREDICTIONS).read()
    ) == [(1, 0), (2, None)]


def test_database_settings_require_url(deploy):
    with pytest.raises(ValueError, match="url"):
        database.mirror(deploy({}))
