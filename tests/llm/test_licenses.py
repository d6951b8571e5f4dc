"""Test the filtered containment join against a brute-force comparison of every text block with every template."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import normalized_words, random_text, runs, table, words
from wardwatch.llm.licenses import load_builtin_templates, scan_licenses

TEMPLATES_SCHEMA = "label string, text string"


def matches(text, templates, min_percent):
    block_matches = set()
    for block_index, block in enumerate(
        re.split(r"(?:(?<=[.!?\n])|(?<=[.!?\n]\r))\n", text or "")
    ):
        for label, template in templates:
            template_bigrams = set(runs(normalized_words(template), 2))
            shared_bigrams = template_bigrams & set(runs(normalized_words(block), 2))
            if (
                label
                and template_bigrams
                and 100 * len(shared_bigrams) >= min_percent * len(template_bigrams)
            ):
                block_matches.add(
                    (block_index, label, len(shared_bigrams) / len(template_bigrams))
                )
    return tuple(sorted(block_matches))


@pytest.mark.parametrize("percent, sizing", [(50, "spark"), (80, "as_if_large")])
def test_candidate_filters_preserve_all_matching_blocks(
    spark, request, percent, sizing
):
    request.getfixturevalue(sizing)
    rng = random.Random(percent)
    vocabulary = words(rng, 7)
    templates = [
        (f"t{length}", " ".join(rng.choices(vocabulary, k=length)))
        for length in (4, 5, 6, 6, 11, 16, 30)
    ]
    templates += [
        ("one", "word"),
        ("none", None),
        (None, templates[0][1]),
        templates[1],
    ]

    def generate_block():
        edited_words = [
            word if rng.random() < 0.9 else "other"
            for word in rng.choice(templates[:7])[1].split()
        ]
        return " ".join(
            rng.choices(vocabulary, k=rng.randint(0, 25)) + edited_words
        ) + rng.choice([".\n", "\n", "\n\r\n"])

    rows = [
        (doc_id, "".join(generate_block() for _ in range(rng.randint(0, 4))))
        for doc_id in range(120)
    ]
    rows += [(None, generate_block()), (1, generate_block()), (200, None), *rows[:3]]
    actual = scan_licenses(
        table(spark, rows), table(spark, templates, TEMPLATES_SCHEMA), (), percent
    ).collect()
    expected = Counter(
        (doc_id, matches(text, templates, percent)) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.matches))) for row in actual)
        == expected
    )


def test_labels_common_notices_and_locates_exact_phrases(spark):
    cases = [
        ("Released under the MIT License.", [(1, "mit")], {"mit"}),
        ("Released under the Apache License.", [], set()),
        ("cc by nc; CC_BY.\nNC, cc by", [(0, "cc-by-nc"), (3, "cc-by-nc")], set()),
        (
            " * Licensed under the Apache\n * License, Version 2.0",
            [(3, "apache-2")],
            {"apache-2"},
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            [],
            {"gpl"},
        ),
        (
            f"{random_text(random.Random(13), 100_000)} All rights reserved",
            [],
            {"all-rights-reserved"},
        ),
        ("All of the rights are reserved.", [], set()),
        ("", [], set()),
        (None, [], set()),
    ]
    docs = table(spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)])
    actual = sorted(scan_licenses(docs, load_builtin_templates(spark)).collect())
    assert [
        (row.n_words, row.places, {match.label for match in row.matches})
        for row in actual
    ] == [
        (len(normalized_words(text)), phrase_positions, labels)
        for text, phrase_positions, labels in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, []), table(spark, [], TEMPLATES_SCHEMA)).isEmpty()
