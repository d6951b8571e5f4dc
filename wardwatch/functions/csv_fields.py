"""Strict parsing of a single CSV line.

Spark's CSV reader repairs unclosed quotes and text after a closing quote. These lines must be
rejected instead, so that truncated or misaligned records do not end up in the training data.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_extract_all, split, when

# Matches a quoted ("" escapes a quote), unquoted or empty field. Possessive quantifiers avoid regex recursion.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'


def split_fields(line: Column, n_fields: int) -> Column:
    """Split ``line`` into fields, keeping quotes. Only a valid line of ``n_fields`` fields yields that many elements."""
    is_well_formed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{n_fields - 1}}}\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def unquote(field: str) -> Column:
    """Unquote and unescape the CSV field given by the SQL expression ``field``. Empty fields become null."""
    return expr(f"""CASE WHEN {field} IN ('', '""') THEN NULL
                 WHEN startswith({field}, '"')
                     THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
                 ELSE {field} END""")
