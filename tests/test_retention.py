"""Tests that retention deletes exactly the rows listed for expiry, without shuffling the event rows."""

import random

import pytest

from tests.support import (
    assert_results_equal,
    at,
    event,
    create_df,
    recorded_stages,
    collect_sorted_rows,
    run_sql,
    stopped_at,
)
from wardwatch.operators.id_sets import difference, build_id_set, with_membership
from wardwatch.plans import retention, retention_sql
from wardwatch.schemas import HEALTH_EVENTS, PREDICTIONS
from wardwatch.session import default_settings


def test_expire_shuffles_fewer_bytes_than_raw_event_ids(spark, deploy, inbox):
    rng, ids = random.Random(3), range(20_000)
    # Use random details so that compression cannot hide a shuffle of the event rows.
    events = [
        event(event_id, at(days=event_id % 90), details=rng.randbytes(20).hex())
        for event_id in ids
    ]
    predictions = [
        (event_id, int(event_id % 7 == 0)) for event_id in ids if event_id % 10
    ]
    deployment = deploy(
        {HEALTH_EVENTS: events, PREDICTIONS: predictions}
    ).as_of_newest_event()
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_stages(spark) as stages:
        summary = retention.expire(deployment).toArrow()
    assert_results_equal(summary, run_sql(inbox, retention_sql.EXPIRE_OLD_EVENTS))
    assert [row[:6] for row in collect_sorted_rows(deployment.read(HEALTH_EVENTS))] == [
        row for row in events if row[0] % 90 >= 59
    ]
    assert [row[:2] for row in collect_sorted_rows(deployment.read(PREDICTIONS))] == [
        row for row in predictions if row[0] % 90 >= 59
    ]
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 8 * len(ids)


@pytest.mark.usefixtures("as_if_large")
def test_expire_retry_counts_old_events_appended_after_listing(spark, deploy):
    events = [
        event(1, at(days=-90)),
        event(3, None),
        event(4),
        event(5, at(days=-95), "Berlin"),
    ]
    deployment = deploy(
        {HEALTH_EVENTS: events, PREDICTIONS: [(1, 0), (2, 1), (4, 1), (9, 1)]}
    ).as_of_newest_event()
    with stopped_at(HEALTH_EVENTS.name):
        retention.expire(deployment)
    deployment.table(HEALTH_EVENTS).append(
        create_df(spark, HEALTH_EVENTS.ddl, [event(2, at(days=-99))])
    )
    summary = retention.expire(deployment).drop(
        "event_type", "severity", "oldest_kept_at"
    )
    assert collect_sorted_rows(summary) == [
        ("Berlin", 1, 0, 0, 0),
        ("Paris", 2, 2, 1, 1),
    ]
    assert collect_sorted_rows(deployment.read(PREDICTIONS).select("id")) == [
        (4,),
        (9,),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_id_set_membership_is_exact_for_arbitrary_ids(spark):
    rng = random.Random(5)
    ids = [
        None,
        -(2**63),
        2**63 - 1,
        *range(-130, 130),
        *(rng.randrange(-(2**63), 2**63) for _ in range(50)),
    ]
    left_ids = ids[:3] + rng.choices(ids, k=300)
    right_ids = rng.choices(ids[3:], k=150)
    df, left_df, right_df = (
        create_df(spark, "id bigint", zip(values))
        for values in (ids * 2, left_ids, right_ids)
    )
    actual = with_membership(
        df, difference(build_id_set(left_df), build_id_set(right_df)), "is_in"
    ).collect()
    members = {*left_ids} - {None, *right_ids}
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((id_, id_ in members) for id_ in ids * 2), key=str
    )
