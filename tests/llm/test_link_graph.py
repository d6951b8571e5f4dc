"""Test URL rules on example pages, and score propagation against a dense power iteration."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import row_multiset, table
from wardwatch.llm import link_graph
from wardwatch.llm.link_graph import (
    UrlPolicy,
    classify_urls,
    extract_page_links,
    score_hosts,
)
from wardwatch.llm.queries import URL_POLICY

PAGES_SCHEMA = "page_id bigint, url string, html string"
POLICY = replace(URL_POLICY, steps=3)


def test_applies_longest_matching_rule_and_falls_back_to_link_scores(spark):
    # Hosts are fictional. Each case has a URL and its HTML, followed by the expected host, path, rule and verdict.
    cases = [
        (
            "HTTP://A.Example.ORG/es/x?q=/#f",
            None,
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://notexample.org/es/",
            "<a href='//friend.test/'>",
            "notexample.org",
            "/es/",
            "org/",
            "allow",
        ),
        ("http://bare.org?x=/", "", "bare.org", "", None, "allow"),
        ("http://É.com/fr/://x", "", "É.com", "/fr/://x", "com/fr/", "allow"),
        ("http://shop.com:80/de/", "", "shop.com:80", "/de/", None, "allow"),
        ("example.org/es/", '<a href="http://casino.test">', "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
        (
            "http://casino.test/",
            '<a href="http://victim.test">',
            "casino.test",
            "/",
            None,
            "block",
        ),
        (
            "http://victim.test/",
            '<a data-href="http://casino.test"><a href="/x">',
            "victim.test",
            "/",
            None,
            "allow",
        ),
        (
            "http://tout.test/",
            "x" * 10**6 + "<A\nHREF=https://CASINO.test/x>" * 2,
            "tout.test",
            "/",
            None,
            "block",
        ),
        (
            "http://far.test/",
            '<a class="x" href="http://tout.test">',
            "far.test",
            "/",
            None,
            "block",
        ),
        (
            "http://friend.test/",
            '<a href="http://tout.test">',
            "friend.test",
            "/",
            None,
            "allow",
        ),
        ("http://listed.test/", "", "listed.test", "/", None, "block"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = table(
        spark, [(page_id, *case[:2]) for page_id, case in cases_with_ids], PAGES_SCHEMA
    )
    seeds_df = table(
        spark,
        [("listed.test", None, 1.0), (None, 1.0, 1.0)],
        "host string, trust double, distrust double",
    )
    result_df = classify_urls(pages_df, extract_page_links(pages_df), POLICY, seeds_df)
    expected = Counter((page_id, *case[2:]) for page_id, case in cases_with_ids)
    assert (
        row_multiset(result_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_scores_match_dense_power_iteration_when_hubs_are_split(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(link_graph, "EDGES_PER_PIECE", 4)
    rng = random.Random(4)
    n_hosts = 30
    policy = UrlPolicy(steps=7)
    edges = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(50)} | {
        (0, host) for host in range(1, n_hosts)
    }
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges))] = 1

    def expected_scores(matrix, seed_host):
        ranks = restart = (1 - policy.damping) * (np.arange(n_hosts) == seed_host)
        for _ in range(policy.steps):
            ranks = (
                restart
                + policy.damping * (ranks / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        return pytest.approx(ranks)

    edges_df = table(
        spark,
        [(str(source), str(target)) for source, target in edges],
        "source string, target string",
    )
    seeds_df = table(
        spark, [("0", 1, 0), ("7", 0, 1)], "host string, trust int, distrust int"
    )
    scores = sorted(
        score_hosts(edges_df, seeds_df, policy).collect(), key=lambda row: int(row.host)
    )
    assert np.array([row.trust for row in scores]) == expected_scores(adjacency, 0)
    assert np.array([row.distrust for row in scores]) == expected_scores(adjacency.T, 7)


def test_scores_and_verdicts_converge_near_threshold(spark):
    edges_df = table(spark, [("a", "b"), ("b", "a")], "source string, target string")
    seeds_df = table(
        spark, [("a", 0.0, 0.022)], "host string, trust double, distrust double"
    )
    policy = UrlPolicy()
    expected_distrust = [
        0.022 / (1 + policy.damping),
        0.022 * policy.damping / (1 + policy.damping),
    ]
    scores = sorted(score_hosts(edges_df, seeds_df, policy).collect())
    assert [row.blocked for row in scores] == [True, True]
    assert [row.distrust for row in scores] == pytest.approx(
        expected_distrust, abs=1e-6
    )


@pytest.mark.parametrize("setting", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_rejects_non_convergent_policy(setting):
    with pytest.raises(ValueError):
        UrlPolicy(**setting)


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, [], PAGES_SCHEMA)
    assert classify_urls(
        pages_df, extract_page_links(pages_df), UrlPolicy(blocked_words=(), steps=1)
    ).isEmpty()
