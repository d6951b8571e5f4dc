"""Embed small literals in a query plan with a single call, regardless of the number of values."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# A dollar sign is escaped because Spark substitutes ${...} even inside a string literal.
_SQL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def sql_string(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return f"'{text.translate(_SQL_ESCAPES)}'"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a literal array column from ``values``."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def inline_rows(rows: Iterable[Sequence], ddl: str) -> Column:
    """Build a generator expression that cross joins each input row with a small set of literal ``rows``."""
    column_names = [column_def.split()[0] for column_def in ddl.split(",")]
    return inline(
        array_literal(
            (dict(zip(column_names, row, strict=True)) for row in rows),
            f"struct<{ddl}>",
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without using a Python worker."""
    return spark.sql("SELECT 1").select(inline_rows(rows, ddl))
