"""Check chat snapshot deduplication against a brute-force pairwise comparison. All turns are synthetic."""

import random
import re
from collections import Counter

from tests.llm.corpus import row_multiset, table
from tests.support import get_physical_plan
from wardwatch.llm.snapshots import find_maximal_conversations, render_conversations

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_removes_duplicate_and_prefix_conversations(spark, as_if_large):
    rng = random.Random(5)
    choices = [("user", "a"), ("user", "b"), ("usera", ""), ("assistant", "a")]
    conversations = {
        conv_id: tuple(rng.choices(choices, k=rng.randint(1, 5)))
        for conv_id in range(300)
    }
    rows = [
        (conv_id, 10 * index + conv_id % 7, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    counts = Counter(conversations.values())
    maximal = [
        turns
        for turns in counts
        if not any(other != turns and other[: len(turns)] == turns for other in counts)
    ]
    expected = Counter(
        (
            min(
                conv_id for conv_id in conversations if conversations[conv_id] == turns
            ),
            counts[turns],
        )
        for turns in maximal
    )
    assert (
        row_multiset(
            find_maximal_conversations(table(spark, rows + rows[:50], TURNS_SCHEMA)),
            "conv_id",
            "n_copies",
        )
        == expected
    )


def test_renders_edge_case_turns_with_assistant_spans(spark):
    long_text = "😀 " * 300_000
    rows = [
        (1, 0, "user", "hi"),
        (2, 5, "user", "hi"),
        (2, 6, "assistant", long_text),
        (2, 6, "assistant", long_text),
    ]
    rows += [(2, None, "assistant", None), (2, 7, None, ""), (None, 0, "user", "stray")]
    rows += [
        (3, 0, "user", "x"),
        (3, 0, "user", "y"),
        (4, 0, "user", "y"),
        (4, 0, "user", "x"),
    ]
    rendered = {
        row.conv_id: row
        for row in render_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    }
    assert {
        conv_id: (row.n_turns, row.n_copies) for conv_id, row in rendered.items()
    } == {2: (4, 1), 3: (2, 2)}
    expected_turns = [
        ("user", "hi"),
        ("assistant", long_text),
        ("", ""),
        ("assistant", ""),
    ]
    assert rendered[2].text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in expected_turns
    )
    span_texts = [
        rendered[2].text[start:stop] for start, stop in rendered[2].trained_spans
    ]
    assert span_texts == [f"{long_text}<|im_end|>\n", "<|im_end|>\n"]
    assert rendered[3].trained_spans == []


def test_rendering_shuffles_text_once(spark):
    rendered_df = render_conversations(
        table(spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")], TURNS_SCHEMA)
    )
    assert (
        len(
            re.findall(
                r"Arguments: hashpartitioning\(conv_id", get_physical_plan(rendered_df)
            )
        )
        == 1
    )


def test_empty_input_returns_no_conversations(spark):
    assert render_conversations(table(spark, [], TURNS_SCHEMA)).isEmpty()
