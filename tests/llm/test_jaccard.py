"""Test the sketch-based Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    row_multiset,
    ascii_lower,
    random_text,
    runs,
    whitespace_words,
    table,
    words,
)
from wardwatch.llm import verification
from wardwatch.llm.components import find_component_roots
from wardwatch.llm.jaccard import group_near_duplicates, find_similar_pairs
from wardwatch.llm.sketches import Similarity, build_bitmap_sketches


def shingles(text):
    tokens = whitespace_words(ascii_lower(text))
    return frozenset(runs(tokens, min(len(tokens), 5)) if tokens else ())


def are_similar(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def expected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.fixture(scope="module")
def texts():
    """Generate edits around the threshold, a near-duplicate chain, cross-band pairs, boilerplate and edge cases."""
    rng = random.Random(10)
    samples = [
        None,
        "",
        " \n",
        "",
        "one",
        "ONE\t",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "x " * 900,
    ]
    for length, n_copies in [(8, 10), (20, 10), (68, 20), (150, 80)]:
        base_words = words(rng, length)
        for _ in range(n_copies):
            edited_words = base_words[: length - rng.randint(0, length // 8)]
            for _ in range(rng.randint(0, length // 25)):
                edited_words[rng.randrange(len(edited_words))] = words(rng, 1)[0]
            samples.append(" ".join(edited_words))
    chain_words = words(rng, 400)
    boilerplate = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    samples += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)
    ]
    samples += [
        " ".join(base_words[:length])
        for base_words in [words(rng, 90)]
        for length in (63, 64, 84, 85)
    ]
    samples += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 60))}" for _ in range(30)
    ] + [long_text, f"{long_text} more", *samples[20:30]]
    return dict(enumerate(rng.sample(samples, len(samples))))


@pytest.fixture(scope="module")
def links(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if are_similar(shingle_sets[a], shingle_sets[b])
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_SHINGLES", 4000)


def test_groups_match_connected_components_with_tiled_verification(
    spark, texts, links, small_blocks
):
    roots = expected_components(texts, links)
    group_sizes = Counter(roots.values())
    expected = Counter(
        (doc_id, len(shingles(text)), roots[doc_id], group_sizes[roots[doc_id]])
        for doc_id, text in texts.items()
    )
    groups_df = group_near_duplicates(table(spark, texts.items()))
    assert (
        row_multiset(groups_df, "doc_id", "n_shingles", "component_id", "group_size")
        == expected
    )


def test_join_returns_each_similar_pair_of_distinct_sets_once(
    spark, texts, links, small_blocks, as_if_large
):
    pairs_df, membership_df = find_similar_pairs(table(spark, texts.items()))
    shingles_by_hash = {
        bytes(row.set_hash): shingles(texts[row.doc_id])
        for row in membership_df.collect()
    }
    actual = [
        (
            shingles_by_hash[bytes(row.set_a)],
            shingles_by_hash[bytes(row.set_b)],
            row.jaccard,
        )
        for row in pairs_df.collect()
    ]
    expected = {frozenset([shingles(texts[a]), shingles(texts[b])]) for a, b in links}
    assert Counter(frozenset([a, b]) for a, b, _ in actual) == Counter(
        pair for pair in expected if len(pair) == 2
    )
    assert all(jaccard == len(a & b) / len(a | b) for a, b, jaccard in actual)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (4, "A"),
        (4, "A"),
        (4, "b"),
        (2, "b"),
        (None, "c"),
        (None, None),
        (7, ""),
        (7, ""),
    ]
    expected = [
        (None, 4, 3),
        (4, 4, 3),
        (4, 4, 3),
        (4, 2, 2),
        (2, 2, 2),
        *[(None, None, 1), (7, 7, 2)] * 2,
    ]
    assert row_multiset(
        group_near_duplicates(table(spark, rows)),
        "doc_id",
        "component_id",
        "group_size",
    ) == Counter(expected)


@pytest.mark.parametrize("percent", [70, 75, 90, 100])
def test_similar_set_signatures_differ_within_tolerance_even_with_few_occupied_segments(
    percent,
):
    rng = np.random.default_rng(percent)
    similarity = Similarity(percent=percent)
    for size in [*range(1, 300), 5000]:
        for hash_limit in (2**64, 2**60):
            superset = np.unique(rng.integers(0, hash_limit, size, np.uint64))
            subset = np.sort(rng.permutation(superset)[: -(-size * percent // 100)])
            band = similarity.bands(len(subset))[-1]
            assert band in similarity.bands(size)
            signatures = [
                set(similarity.signatures(shingle_set, band).tolist())
                for shingle_set in (superset, subset)
            ]
            assert signatures[0] & signatures[1]
            assert len(signatures[0] - signatures[1] - {band}) <= similarity.tolerance(
                size, band
            )
            assert len(signatures[1] - signatures[0] - {band}) <= similarity.tolerance(
                len(subset), band
            )


def test_hamming_distance_never_exceeds_symmetric_difference(texts):
    shingle_sets = [
        shingle_set
        for shingle_set in Similarity().shingle_sets(pa.array(texts.values()))
        if len(shingle_set) < 1000
    ]
    for (a, a_bits), (b, b_bits) in combinations(
        zip(shingle_sets, build_bitmap_sketches(shingle_sets)), 2
    ):
        assert np.bitwise_count(a_bits ^ b_bits).sum() <= len(
            np.setxor1d(a, b, assume_unique=True)
        )


def test_finds_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(11).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 300) for node in range(100, 200)),
        (500, 500),
        (100, 300),
    ]
    expected_roots = expected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = find_component_roots(table(spark, edges, "source bigint, target bigint"))
    assert row_multiset(roots_df, "node", "root") == Counter(
        (node, root) for node, root in expected_roots.items() if node != root
    )
