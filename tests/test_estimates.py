"""Check sketches, forecasts, clusters and outlier ranks against exact results."""

import math
import random

import numpy as np
import pytest

from tests.odd_tables import EDGE_CASE_ROWS
from tests.support import (
    append_parquet_file,
    assert_results_equal,
    at,
    event,
    create_df,
    collect_sorted_rows,
    run_sql,
)
from wardwatch.plans import anomalies, drift, place_profiles, topic_reports
from wardwatch.plans.drift_sql import EXACT_DETAILS_COUNTS, EXACT_DISTINCT_DETAILS
from wardwatch.plans.place_profiles_sql import LAST_WEEK_COUNTS, LOCATION_PROFILES
from wardwatch.plans.topic_reports_sql import EXACT_REPORTING_LAGS
from wardwatch.schemas import HEALTH_EVENTS, LOCATION_COORDINATES


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory) -> str:
    """Write events whose ``details`` cardinality far exceeds sketch capacity and return their directory."""
    rng = random.Random(5)
    phrases = [
        f"phrase {index}" for index in range(30) for _ in range(500 + 40 * index)
    ]
    details = rng.sample(
        phrases + [f"note {index}" for index in range(70_000)], 100_000
    )
    data_dir = tmp_path_factory.mktemp("wordy")
    append_parquet_file(
        data_dir,
        HEALTH_EVENTS,
        [
            event(id_, at(days=id_ % 21), details=text)
            for id_, text in enumerate(details)
        ],
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["odd_dir", "wordy_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = collect_sorted_rows(drift.approx_distinct_details(spark, data_dir))
    for estimated, exact in zip(
        estimates,
        collect_sorted_rows(run_sql(data_dir, EXACT_DISTINCT_DETAILS)),
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05)


@pytest.mark.parametrize("tables", ["odd_dir", "wordy_dir", "empty_dir"])
def test_frequent_details_include_all_above_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = collect_sorted_rows(run_sql(data_dir, EXACT_DETAILS_COUNTS))
    counts = {row[:2]: row[2] for row in exact}
    totals = {row[0]: row[3] for row in exact}
    estimates = collect_sorted_rows(drift.approx_frequent_details(spark, data_dir))
    assert {key for key, count in counts.items() if count >= 0.01 * totals[key[0]]} <= {
        row[:2] for row in estimates
    }
    for severity, details, estimate, total in estimates:
        assert total == totals[severity]
        assert counts[severity, details] >= 0.008 * total
        assert abs(estimate - counts[severity, details]) <= 0.002 * total


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir", "empty_dir"])
def test_lag_quantiles_are_observed_values_within_rank_error_bound(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    estimates = collect_sorted_rows(
        topic_reports.approx_reporting_lag_quantiles(spark, data_dir)
    )
    for row, (event_type, lags) in zip(
        estimates,
        collect_sorted_rows(run_sql(data_dir, EXACT_REPORTING_LAGS)),
        strict=True,
    ):
        assert row[:4] == (event_type, len(lags), lags[0], lags[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = [rank for rank, lag in enumerate(lags, 1) if lag == estimate]
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= 0.005 * len(lags) + 1
            )


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    forecast_df = place_profiles.forecast_daily_counts(spark, medium_dir)
    assert_results_equal(
        forecast_df.drop("forecast"), run_sql(medium_dir, LAST_WEEK_COUNTS)
    )
    rows = forecast_df.collect()
    assert all(0 <= row.forecast < math.inf for row in rows)
    forecast_error = sum(abs(row.forecast - row.actual_count) for row in rows)
    assert forecast_error < sum(
        abs(row.week_before_count - row.actual_count) for row in rows
    )


def test_forecast_has_no_leakage_from_holdout_week(spark):
    locations_df = create_df(
        spark, LOCATION_COORDINATES.ddl, EDGE_CASE_ROWS[LOCATION_COORDINATES]
    )
    surge_events = [event(2**61 + index, at(days=38)) for index in range(500)]
    baseline_rows, surge_rows = (
        collect_sorted_rows(
            place_profiles.last_week_forecast(
                create_df(spark, HEALTH_EVENTS.ddl, events), locations_df
            )
        )
        for events in (
            EDGE_CASE_ROWS[HEALTH_EVENTS],
            EDGE_CASE_ROWS[HEALTH_EVENTS] + surge_events,
        )
    )
    assert sum(row[2] for row in surge_rows) - sum(
        row[2] for row in baseline_rows
    ) == len(surge_events)
    assert [row[4] for row in surge_rows] == pytest.approx(
        [row[4] for row in baseline_rows]
    )


def test_forecast_is_zero_without_history(spark):
    locations_df = create_df(spark, LOCATION_COORDINATES.ddl, [("Paris", 0.0, 0.0)])
    rows = collect_sorted_rows(
        place_profiles.last_week_forecast(
            create_df(spark, HEALTH_EVENTS.ddl, [event(1)]), locations_df
        )
    )
    assert [row[2:] for row in rows] == [(0, 0, 0.0)] * 6 + [(1, 0, 0.0)]


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_location_clusters_have_low_within_cluster_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clustered_df = place_profiles.cluster_location_profiles(spark, data_dir)
    assert_results_equal(
        clustered_df.drop("cluster"), run_sql(data_dir, LOCATION_PROFILES)
    )
    rows = collect_sorted_rows(clustered_df)
    points = np.array([row[2:6] for row in rows])
    clusters = np.array([row[6] for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_rarity_equals_negative_log_probability(spark, odd_dir):
    events = {row[0]: row for row in EDGE_CASE_ROWS[HEALTH_EVENTS]}

    def count_matches(id_: int, *columns: int) -> int:
        return sum(
            all(other[index] == events[id_][index] for index in columns)
            for other in events.values()
        )

    ranked = (
        anomalies.detect_unlabelled_outliers(spark, odd_dir)
        .orderBy("outlier_rank")
        .collect()
    )
    assert [row.outlier_rank for row in ranked] == list(range(1, len(events) + 1))
    assert ranked == sorted(ranked, key=lambda row: (-row.rarity, row.id))
    for id_, rarity, *_ in ranked[::20]:
        probability = (
            count_matches(id_, 4)
            * count_matches(id_, 1, 2)
            * count_matches(id_, 1, 3)
            / count_matches(id_, 1)
            / len(events) ** 2
        )
        assert rarity == pytest.approx(-math.log(probability))


def test_rarity_ignores_case_numbers_and_ranks_rare_severity_first(spark):
    events = [event(id_, details=f"case A{id_} closed") for id_ in range(50)]
    events.append(event(50, severity="high", details="case 7 closed"))
    ranked = (
        anomalies.rarity_ranking(create_df(spark, HEALTH_EVENTS.ddl, events))
        .orderBy("outlier_rank")
        .collect()
    )
    assert (ranked[0].id, ranked[0].rarest_feature) == (50, "severity")
    assert len({row.rarity for row in ranked[1:]}) == 1


@pytest.mark.parametrize(
    "query",
    [
        anomalies.detect_unlabelled_outliers,
        place_profiles.cluster_location_profiles,
        place_profiles.forecast_daily_counts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []
