"""Check that the corpus queries match their reference SQL in DuckDB, on the provided tables and on edge cases."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import random_text
from tests.support import create_arrow_table, collect_sorted_rows
from wardwatch.llm import queries, queries_sql

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
SQL_BY_QUERY = {
    queries.document_duplicates: queries_sql.DOCUMENT_DUPLICATES,
    queries.document_contamination: queries_sql.DOCUMENT_CONTAMINATION,
    queries.training_conversations: queries_sql.TRAINING_CONVERSATIONS,
    queries.document_licenses: queries_sql.LICENSE_PHRASES,
    queries.page_verdicts: queries_sql.PAGE_RULES,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    """Write edge-case corpus tables and return their directory. All texts, URLs and chat turns are synthetic."""
    rng = random.Random(21)
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    base_text = random_text(rng, 120)
    benchmark_text = random_text(rng, 15)
    texts = [
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "É",
        "é",
        base_text,
        f"{base_text} {benchmark_text.upper()}",
        f"{benchmark_text}, {benchmark_text}",
    ]
    texts += [
        f"{random_text(rng, 38)} yes no",
        f"{random_text(rng, 39)} yes no",
        "Under the MIT-License; CC BY NC, cc by ncx",
    ]
    urls = [
        None,
        "",
        "no.scheme.org/",
        "http://ORG",
        "http://A.Example.ORG/en/12?x",
        "http://notexample.org/es/#y",
    ]
    urls += ["http://a.com/fr/", "http://a.com?/de/", "x://b.com/de/://c.org/"]
    turns = [
        (1, 0, "user", "hi"),
        (2, 3, "user", "hi"),
        (2, None, "assistant", None),
        (2, 4, None, "😀"),
    ]
    turns += [
        (None, 0, "user", "stray"),
        *((conv_id, 0, "assistant", text) for conv_id in (3, 4) for text in "xy"),
    ]
    tables = {
        "documents": [
            *enumerate(texts),
            (None, base_text),
            (None, None),
            (3, base_text),
        ],
        "benchmark": [
            (9, benchmark_text),
            (10, benchmark_text),
            (None, "a b"),
            (11, "Yes, no!"),
            (12, None),
            (13, "?"),
        ],
        "pages": [*enumerate(urls), (None, urls[-1])],
        "conversations": turns,
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(TABLE_SCHEMAS[name], rows + rows[1::2]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert expected.num_rows
    assert collect_sorted_rows(
        query(spark, data_dir).select(expected.column_names)
    ) == collect_sorted_rows(expected)
