"""Test each pipeline stage with injected bad records, edge cases and empty input."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import row_multiset, random_text, table
from wardwatch.llm.documents import stored

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a test corpus and return its directory, its rows and the rows each of the first three stages must drop."""
    rng = random.Random(14)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_rows = [
        (doc_id, random_text(rng, 80), "en", "hot" if doc_id % 4 else None)
        for doc_id in range(400)
    ]
    clean_rows += [
        (None, random_text(rng, 80), None, None),
        (7, random_text(rng, 20_000), "en", "hot"),
    ]
    low_quality_rows = [
        (500 + i, random_text(rng, 80).replace(" ", "### "), "en", "hot")
        for i in range(40)
    ]
    low_quality_rows += [
        (600, None, None, None),
        (601, "", "en", "hot"),
        (602, "again and " * 80, "en", "hot"),
    ]
    duplicate_rows = [
        clean_rows[0],
        (700, clean_rows[1][1], "en", "hot"),
        (701, f"{clean_rows[2][1]} and so on", "en", "hot"),
    ]
    benchmark_text = random_text(rng, 30)
    contaminated_rows = [(800, f"{random_text(rng, 80)} {benchmark_text}", "en", "hot")]
    labels = [(row[0], 1) for row in clean_rows[:300]] + [
        (row[0], 0) for row in low_quality_rows[:20]
    ]
    rows = clean_rows + low_quality_rows + duplicate_rows + contaminated_rows
    table(spark, rows, DOCS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, [(1, benchmark_text)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir), rows, [low_quality_rows, duplicate_rows, contaminated_rows]


def test_each_stage_drops_only_expected_rows(spark, planted, monkeypatch):
    data_dir, rows, dropped_by_stage = planted
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda docs: stage_outputs.append(stored(docs)) or stage_outputs[-1],
    )
    sharded_df = corpus_pipeline.run(spark, data_dir)
    columns = ["doc_id", "text", "lang", "source"]
    assert [docs.columns for docs in stage_outputs[:-1]] == [
        table(spark, [], DOCS_SCHEMA).columns
    ] * 4

    remaining_rows = Counter(rows)
    for docs, dropped_rows in zip(stage_outputs, dropped_by_stage):
        remaining_rows -= Counter(dropped_rows)
        assert row_multiset(docs, *columns) == remaining_rows
    mixed_rows = row_multiset(stage_outputs[3], *columns)
    source_counts = Counter(row[3] for row in mixed_rows)
    assert mixed_rows <= remaining_rows and source_counts[None] == 101
    assert source_counts["hot"] == pytest.approx(101 * (301 / 101) ** 0.5, abs=2)
    assert row_multiset(sharded_df, *columns) == mixed_rows
    assert set(row_multiset(sharded_df, "shard")) == {(shard,) for shard in range(40)}


def test_mixing_and_sharding_retain_rare_source(spark, planted):
    source_counts = Counter({"hot": 2000, "b": 1500, "c": 1500, "rare": 2})
    docs = table(
        spark,
        [
            (doc_id, "text", "en", source)
            for doc_id, source in enumerate(source_counts.elements())
        ],
        DOCS_SCHEMA,
    )
    mixed_df = stored(corpus_pipeline.mix(spark, docs, planted[0]))
    assert (
        row_multiset(corpus_pipeline.shard(spark, mixed_df, planted[0]), "source")[
            ("rare",)
        ]
        == 2
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, planted, name, stage):
    assert stored(stage(spark, table(spark, [], DOCS_SCHEMA), planted[0])).isEmpty()
