"""Test the parallel source schedule against a sequential reference, and check its deviation from the target mix."""

import random
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from tests.llm.corpus import table
from wardwatch.llm import deadlines
from wardwatch.llm.mixing import schedule_sources, compute_temperature_weights

DOCS_SCHEMA = "doc_id bigint, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def corpus(spark, doc_counts):
    return table(spark, enumerate(Counter(doc_counts).elements()), DOCS_SCHEMA)


def expected_schedule(shares, block_counts):
    """Yield the source for each slot, earliest deadline first, until the selected source has no blocks left."""
    scheduled_counts = Counter()
    while True:
        eligible_sources = [
            source
            for source in shares
            if floor(scheduled_counts[source] / shares[source])
            <= scheduled_counts.total()
        ]
        source = min(
            eligible_sources,
            key=lambda source: (
                ceil((scheduled_counts[source] + 1) / shares[source]),
                source,
            ),
        )
        if scheduled_counts[source] == block_counts[source]:
            return
        scheduled_counts[source] += 1
        yield source


@pytest.mark.parametrize("block_docs, sizing", [(1, "spark"), (3, "as_if_large")])
def test_sources_deviate_from_target_by_less_than_one_block(
    spark, request, block_docs, sizing
):
    request.getfixturevalue(sizing)
    # Ordering by deadline alone would schedule the high-weight source far ahead of the many low-weight sources.
    weights = {"a": 23, "b": 7, "c": 3, **dict.fromkeys("defghijklm", 1)}
    doc_counts = {"a": 900, "b": 131, "c": 200, **dict.fromkeys("defghijklm", 30)}
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    actual = schedule_sources(
        corpus(spark, doc_counts),
        table(spark, weights.items(), WEIGHTS_SCHEMA),
        block_docs,
    ).collect()
    assert (
        len({row.position for row in actual})
        == len({row.row.doc_id for row in actual})
        == sum(doc_counts.values())
    )

    mixed_rows = sorted(
        (row for row in actual if row.in_mix), key=lambda row: row.position
    )
    expected = expected_schedule(
        shares, {source: n_docs // block_docs for source, n_docs in doc_counts.items()}
    )
    assert [row.row.source for row in mixed_rows] == [
        source for source in expected for _ in range(block_docs)
    ]
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    assert all(row.release <= row.slot < row.deadline for row in actual)
    scheduled_counts = Counter()
    for row in mixed_rows[::block_docs]:
        scheduled_counts[row.row.source] += 1
        assert all(
            abs(scheduled_counts[source] - share * scheduled_counts.total()) < 1
            for source, share in shares.items()
        )


def test_handles_null_small_and_unweighted_sources(spark):
    rows = (
        [(None, None)] * 3
        + [(1, None)] * 3
        + [(2, "tiny"), (3, "wee"), (4, "zero"), (5, "unlisted"), (6, "nan")]
    )
    weights = [
        (None, 0.5),
        (None, 0.25),
        ("tiny", 0.125),
        ("wee", 0.125),
        ("zero", 0),
        ("nan", float("nan")),
    ]
    schedule_df = schedule_sources(
        table(spark, rows, DOCS_SCHEMA),
        table(spark, [*weights, ("wee", None)], WEIGHTS_SCHEMA),
    )
    assert Counter(
        (row.row.source, row.weight, row.in_mix, row.position is None)
        for row in schedule_df.collect()
    ) == {
        (None, 0.75, True, False): 6,
        **{(source, 0.125, True, False): 1 for source in ("tiny", "wee")},
        **{(source, None, False, True): 1 for source in ("zero", "unlisted", "nan")},
    }


def test_null_id_row_order_depends_on_seed_not_input_order(spark):
    rows = [(None, "a", str(i)) for i in range(50)]
    weights_df = table(spark, [("a", 1)], WEIGHTS_SCHEMA)

    def collect_schedule(input_rows, seed):
        schedule_df = schedule_sources(
            table(spark, input_rows, f"{DOCS_SCHEMA}, text string"),
            weights_df,
            seed=seed,
        )
        return sorted(schedule_df.select("position", "row.text").collect())

    assert (
        collect_schedule(rows, seed=0)
        == collect_schedule(rows[::-1], seed=0)
        != collect_schedule(rows[::-1], seed=1)
    )


def test_temperature_scaling_caps_upweighting_of_small_sources(spark):
    weights = dict(
        compute_temperature_weights(
            corpus(spark, {"large": 900, "middle": 400, None: 1})
        ).collect()
    )
    assert weights == pytest.approx(
        {"large": 30 / 51, "middle": 20 / 51, None: 1.5 / 1301}
    )


def test_mix_preserves_temperature_weights_with_skewed_sources(spark):
    docs = corpus(spark, {"hot": 2500, **{f"s{i:03}": 8 + i % 5 for i in range(500)}})
    weights_df = compute_temperature_weights(docs)
    target_weights = dict(weights_df.collect())
    total_weight = sum(target_weights.values())
    mixed_rows = (
        schedule_sources(docs, weights_df)
        .filter("in_mix")
        .orderBy("position")
        .collect()
    )
    scheduled_counts = Counter()
    for prefix_length, row in enumerate(mixed_rows, 1):
        scheduled_counts[row.row.source] += 1
        assert (
            max(
                abs(scheduled_counts[source] - weight / total_weight * prefix_length)
                for source, weight in target_weights.items()
            )
            < 1
        )
    assert len(mixed_rows) > 4000 and [row.position for row in mixed_rows] == list(
        range(len(mixed_rows))
    )
    assert [row.weight for row in mixed_rows] == pytest.approx(
        [target_weights[row.row.source] / total_weight for row in mixed_rows], rel=1e-12
    )


def test_small_slot_ranges_match_sequential_schedule(spark, monkeypatch):
    monkeypatch.setattr(deadlines, "RANGE_SLOTS", 1)
    rng = random.Random(3)
    weights = {f"s{i:02}": 10 ** rng.uniform(-3, 0) for i in range(25)} | {
        "trace": 1e-12
    }
    doc_counts = {
        source: ceil(weight * rng.uniform(500, 1500)) + 2
        for source, weight in weights.items()
    }
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    shares = {
        source: weight / sum(exact_weights.values())
        for source, weight in exact_weights.items()
    }
    actual = (
        schedule_sources(
            corpus(spark, doc_counts), table(spark, weights.items(), WEIGHTS_SCHEMA)
        )
        .orderBy("slot")
        .collect()
    )
    assert [row.row.source for row in actual if row.in_mix] == list(
        expected_schedule(shares, doc_counts)
    )
    assert len(actual) == len({row.slot for row in actual}) == sum(doc_counts.values())
    assert all(row.release <= row.slot < row.deadline for row in actual)


@pytest.mark.parametrize("weight", [1e-30, float("inf")])
def test_rejects_weights_with_unrepresentable_positions(spark, weight):
    with pytest.raises(ValueError):
        schedule_sources(
            corpus(spark, {"a": 2, "b": 2}),
            table(spark, [("a", 1.0), ("b", weight)], WEIGHTS_SCHEMA),
        )
