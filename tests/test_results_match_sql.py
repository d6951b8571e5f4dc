"""Check each query that has reference SQL in a ``*_sql`` module against DuckDB's result for that SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Iterator

import pytest

from tests.support import assert_results_equal, run_sql
from wardwatch import plans, streaming


def _discover_query_pairs() -> Iterator:
    """Yield pytest parameters pairing ``x.some_query`` with its reference SQL, ``x_sql.SOME_QUERY``."""
    for package in (plans, streaming):
        modules = {
            module.name
            for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        }
        for module in sorted(name for name in modules if f"{name}_sql" in modules):
            statements = vars(importlib.import_module(f"{module}_sql"))
            for name, query in inspect.getmembers(
                importlib.import_module(module), inspect.isfunction
            ):
                if (
                    name.upper() in statements
                    and "data_dir" in inspect.signature(query).parameters
                ):
                    yield pytest.param(query, statements[name.upper()], id=name)


pytestmark = pytest.mark.parametrize(
    ("query", "statement"), list(_discover_query_pairs())
)


def test_matches_sql_on_edge_case_tables(spark, odd_dir, query, statement):
    expected = run_sql(odd_dir, statement)
    assert expected.num_rows, "the odd tables must give every query something to find"
    assert_results_equal(query(spark, odd_dir), expected)


def test_matches_sql_on_typical_data_with_large_table_plans(
    spark, small_dir, as_if_large, query, statement
):
    assert_results_equal(query(spark, small_dir), run_sql(small_dir, statement))


def test_matches_sql_on_empty_tables(spark, empty_dir, query, statement):
    assert_results_equal(query(spark, empty_dir), run_sql(empty_dir, statement))
