"""Test winnowing-based line deduplication against a brute-force reference that tracks every window of lines."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    row_multiset,
    random_text,
    whitespace_words,
    span_positions,
    table,
)
from wardwatch.llm.repeated_lines import delete_repeated_lines


def expected_deduplicated_texts(texts, min_lines, min_words, min_copies=7):
    line_counts = Counter(
        tuple(whitespace_words(line)) for text in texts for line in text.split("\n")
    )
    boilerplate = {
        (line,)
        for line, count in line_counts.items()
        if min_copies and count >= min_copies
    }
    seen_windows = set()
    for text in texts:
        lines, deleted_indices = text.split("\n"), set()
        nonblank_lines = [
            (index, tuple(whitespace_words(line)))
            for index, line in enumerate(lines)
            if whitespace_words(line)
        ]
        for start in range(len(nonblank_lines)):
            for stop in range(
                start + 1, min(start + min_lines, len(nonblank_lines)) + 1
            ):
                line_indices, window = zip(*nonblank_lines[start:stop])
                if (
                    len(window) == min_lines
                    or sum(map(len, window)) >= min_words
                    or window in boilerplate
                ):
                    if window in seen_windows:
                        deleted_indices.update(
                            range(line_indices[0], line_indices[-1] + 1)
                        )
                    seen_windows.add(window)
        yield "\n".join(
            line for index, line in enumerate(lines) if index not in deleted_indices
        ), len(deleted_indices), deleted_indices


@pytest.mark.parametrize("min_copies", [None, 7])
@pytest.mark.parametrize(
    "min_lines, min_words, sizing", [(3, 50, "spark"), (5, 10**6, "as_if_large")]
)
def test_deletes_exactly_the_lines_in_repeated_windows(
    spark, request, min_lines, min_words, sizing, min_copies
):
    request.getfixturevalue(sizing)
    rng = random.Random(min_lines)
    line_pool = [random_text(rng, length) for length in (1, 2, 3, 24, 25, 49, 50)] + [
        "",
        " \r",
    ]
    line_pool.append(f"  {line_pool[1]}\r")
    texts = [
        "\n".join(rng.choices([*line_pool, random_text(rng, 4)], k=rng.randint(0, 25)))
        for _ in range(120)
    ]
    long_text = "\n".join(random_text(rng, 2) for _ in range(10_000))
    texts += [long_text, f"new\n{long_text}\nend", "same\n" * 50]
    actual = sorted(
        delete_repeated_lines(
            table(spark, enumerate(texts)), min_lines, min_words, min_copies
        ).collect()
    )
    expected = list(
        expected_deduplicated_texts(texts, min_lines, min_words, min_copies)
    )
    assert [
        (row.text, row.n_deleted, span_positions(row.deleted)) for row in actual
    ] == expected


def test_deduplicates_short_lines_at_frequency_threshold(spark):
    frequent_line_rows = [
        (doc_id, f"text {doc_id}\nshare this page") for doc_id in range(7)
    ]
    rare_line_rows = [
        (doc_id, f"text {doc_id}\nthank you") for doc_id in range(10, 16)
    ] * 2
    expected = [
        frequent_line_rows[0],
        *((doc_id, f"text {doc_id}") for doc_id in range(1, 7)),
        *rare_line_rows,
    ]
    assert row_multiset(
        delete_repeated_lines(table(spark, frequent_line_rows + rare_line_rows)),
        "doc_id",
        "text",
    ) == Counter(expected)


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (None, "a\nb\nc"),
        (2, None),
        (3, "x\ny\nz"),
        (3, "x\ny\nz"),
        (4, "x\ny\nz"),
    ]
    expected = [
        (1, "d"),
        (None, "a\nb\nc"),
        (2, None),
        (3, "x\ny\nz"),
        (3, "x\ny\nz"),
        (4, ""),
    ]
    assert row_multiset(
        delete_repeated_lines(table(spark, rows)), "doc_id", "text"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_lines(table(spark, [])).isEmpty()
