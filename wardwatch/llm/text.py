"""Column expressions for word-level text processing. All run in O(n) or O(n log n) in the text length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

# Words are delimited by ASCII whitespace.
WHITESPACE_WORD_PATTERN = r"\S+"
# Words consist of ASCII letters, digits and non-ASCII characters. The negated class is nine times slower in Java.
NORMALIZED_WORD_PATTERN = r"[a-z0-9A-Z\x80-\x{10FFFF}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` uses it, even inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_words(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, or an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def normalized_words(text: Column) -> Column:
    """Split ``text`` into ASCII-lowercased words, dropping ASCII punctuation."""
    return extract_words(ascii_lower(text), NORMALIZED_WORD_PATTERN)


def count_normalized_words(text: Column) -> Column:
    """Count the ``normalized_words`` in ``text``."""
    return size(extract_words(text, NORMALIZED_WORD_PATTERN)).cast("bigint")


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def slice_elements(array: Column, start: Column, count: int) -> list[Column]:
    """Return ``count`` consecutive elements. Avoids ``slice``, which copies the whole array per call in a lambda."""
    return [
        array[start + offset] if offset else array[start] for offset in range(count)
    ]


def map_sliding_windows(
    array: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` elements in ``array``."""

    def map_windows(items: Column) -> Column:
        starts = index_range(size(items) - (width - 1))
        return transform(
            starts, lambda start: combine(*slice_elements(items, start, width))
        )

    return let(array, map_windows)


def spans_to_positions(spans: Column) -> Column:
    """Expand non-empty ``spans`` (``start``, exclusive ``stop``) into the sorted, distinct positions they cover."""
    covered_positions = transform(
        spans, lambda span: sequence(span["start"], span["stop"] - 1)
    )
    return sort_array(array_distinct(flatten(covered_positions)))


def positions_to_spans(sorted_positions: Column) -> Column:
    """Merge consecutive positions in an ascending array into maximal spans of ``start`` and exclusive ``stop``."""

    def to_spans(positions: Column) -> Column:
        run_starts = F.filter(
            positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
        )
        run_ends = F.filter(
            positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda first, last: struct(first.alias("start"), (last + 1).alias("stop")),
        )

    return let(sorted_positions, to_spans)
