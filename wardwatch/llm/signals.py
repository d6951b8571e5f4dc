"""Text statistics used by the quality rules, computed over each full text without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    ifnull,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from wardwatch.functions.reuse import evaluate_once
from wardwatch.llm.text import (
    WHITESPACE_WORD_PATTERN,
    slice_elements,
    let,
    index_range,
    extract_words,
)

REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"

_LOW_32_BITS_MASK = 2**32 - 1


def count_signals(docs: DataFrame, **passthrough_cols: Column) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts for each row's ``text``. All counts are 0 for null text.

    ``n_words`` and ``word_chars`` (code points in words); ``n_symbols``, ``n_letters`` and ``n_capitals``;
    ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line); and ``n_repeat_words``
    (words covered by a trigram that occurs more than once).
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    parsed = (
        docs.select(
            *[column.alias(name) for name, column in passthrough_cols.items()],
            ifnull(text, lit("")).alias("text"),
        )
        # Strip whitespace and lowercase ASCII letters so that character classes are counted on a much shorter string.
        .withColumn("remarkable", evaluate_once(regexp_replace(text, r"[a-z\s]+", "")))
        .withColumn(
            "lines",
            evaluate_once(
                F.filter(
                    split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
                )
            ),
        )
        .withColumn(
            "words", evaluate_once(extract_words(text, WHITESPACE_WORD_PATTERN))
        )
        .withColumn("by_hash", _windows_by_hash(words))
    )

    def count_remaining_chars(exclude_pattern: str) -> Column:
        return length(regexp_replace("remarkable", exclude_pattern, ""))

    word_chars = length(array_join(words, ""))
    counts = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_remaining_chars(f"[^{SYMBOLS}]+"),
        "n_letters": word_chars - count_remaining_chars(r"\p{L}+"),
        "n_capitals": count_remaining_chars(r"\P{Lu}+"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, col("by_hash")),
    }
    return parsed.select(
        *passthrough_cols,
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )


def _windows_by_hash(words: Column) -> Column:
    """Return a sorted array with one long per window: its hash in the high 32 bits and its position in the low 32."""

    def pack_window(start: Column) -> Column:
        return shiftleft(
            xxhash64(*slice_elements(words, start, REPEAT_WINDOW)), 32
        ).bitwiseOR(start)

    return sort_array(
        transform(index_range(size(words) - (REPEAT_WINDOW - 1)), pack_window)
    )


def _count_repeated_words(words: Column, sorted_by_hash: Column) -> Column:
    """Count the words covered by a window that occurs more than once in the text.

    Only windows with matching hashes are re-sorted and compared by their words, so collisions do not affect the result.
    """

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return struct(
            concat_ws(" ", *slice_elements(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    candidates = _filter_to_duplicate_keys(
        sorted_by_hash, lambda packed: shiftright(packed, 32)
    )
    sorted_by_words = sort_array(transform(candidates, unpack_window))
    duplicates = let(
        sorted_by_words,
        lambda windows: _filter_to_duplicate_keys(
            windows, lambda window: window["words"]
        ),
    )
    covered_positions = transform(
        duplicates["start"], lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_to_duplicate_keys(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that share a key with an adjacent element."""

    def has_duplicate_key(item: Column, index: Column) -> Column:
        return (key(item) == key(get(sorted_items, index + 1))) | (
            key(item) == key(get(sorted_items, index - 1))
        )

    return F.filter(sorted_items, has_duplicate_key)
