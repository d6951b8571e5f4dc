"""Test helpers for generating synthetic documents and comparing results."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators also use.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "words",
    "lines",
    "count",
    "size",
    "kept",
    "slot",
    "position",
    "shard",
    "salt",
    "weight",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding extra columns whose names collide with those the operators use."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(arrow_table, schema).withColumns(extra_columns)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def whitespace_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def runs(items: Sequence, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def span_positions(spans: Iterable) -> set[int]:
    return {position for span in spans for position in range(span.start, span.stop)}
