"""Test winnowing-based decontamination against a brute-force lookup of every n-gram in every document."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    row_multiset,
    normalized_words,
    random_text,
    runs,
    span_positions,
    table,
    words,
)
from wardwatch.llm.decontamination import flag_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def expected_overlap(text, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        for ngram in runs(
            item_words := normalized_words(item_text), min(len(item_words), 13) or 1
        ):
            item_ids_by_ngram[ngram].add(item_id)
    doc_words, hit_positions, matched_ids = normalized_words(text), set(), set()
    for length in {len(ngram) for ngram in item_ids_by_ngram}:
        for start, ngram in enumerate(runs(doc_words, length)):
            if ngram in item_ids_by_ngram:
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[ngram]
    sorted_ids = tuple(sorted(str(item_id) for item_id in matched_ids - {None}))
    return (
        len(doc_words),
        len(hit_positions),
        frozenset(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("sizing", ["spark", "as_if_large"])
def test_finds_all_benchmark_ngram_occurrences(spark, request, sizing):
    request.getfixturevalue(sizing)
    rng = random.Random(12)
    items = [
        (length, random_text(rng, length))
        for length in (1, 2, 3, 5, 8, 12, 13, 14, 40, 100)
    ]
    items += [
        (200, "la " * 20),
        (201, " ".join(rng.choices("ab", k=60))),
        (202, "Été à Paris"),
        (203, ""),
        (204, None),
    ]
    items += [
        (None, random_text(rng, 15)),
        (40, random_text(rng, 15)),
        (205, items[6][1]),
        items[7],
    ]
    texts = [
        None,
        "",
        "?!",
        "LA, " * 50,
        "ÉTé à PARIS",
        "été à paris",
        " ".join(rng.choices("ab", k=3000)),
    ]
    texts += [
        f"{items[6][1]} {random_text(rng, n_filler_words)}"
        for n_filler_words in (247, 248)
    ] + [f"{random_text(rng, 50_000)} {items[8][1]}"]
    for _ in range(150):
        excerpt = normalized_words(rng.choice(items)[1])[rng.choice([0, 0, 1, 7]) :][
            : rng.choice([8, 12, 13, 14, 30])
        ]
        texts.append(
            rng.choice([" ", ",\n", "_"]).join(
                words(rng, rng.randint(0, 9)) + excerpt * rng.randint(1, 2)
            )
        )
    rows = [*enumerate(texts), (None, items[8][1]), (3, texts[3]), (3, "clean")]

    actual = flag_contamination(
        table(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            frozenset(span_positions(row.spans)),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in actual
    ) == Counter((doc_id, *expected_overlap(text, items)) for doc_id, text in rows)


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_empty_benchmark_flags_no_documents(spark, rows):
    result_df = flag_contamination(
        table(spark, rows), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert row_multiset(
        result_df, "doc_id", "n_words", "n_hit", "contaminated"
    ) == Counter([(1, 2, 0, False)] * len(rows))
