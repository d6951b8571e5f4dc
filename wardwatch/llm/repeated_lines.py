"""Line-level deduplication across a corpus, using winnowing over line hashes.

A window is ``min_lines`` consecutive lines, or fewer if they contain at least ``min_words`` words. Its fingerprint is
its minimum line hash, so identical windows share a fingerprint: no duplicate is missed and few windows are compared.
When a fingerprint occurs more than once, the match is expanded in both directions to the surrounding windows. Each
candidate window is compared only with the first occurrence of its content, so a passage in a million documents produces
a million rows and no pairwise comparisons. Overlapping duplicate windows are then merged into maximal spans.

A line that occurs at least ``min_copies`` times is boilerplate and counts as a window on its own, regardless of length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    col,
    collect_set,
    concat,
    count,
    element_at,
    flatten,
    greatest,
    ifnull,
    inline,
    least,
    lit,
    md5,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from wardwatch.functions.reuse import evaluate_once
from wardwatch.llm.documents import doc_key, join_findings
from wardwatch.llm.text import (
    WHITESPACE_WORD_PATTERN,
    positions_to_spans,
    spans_to_positions,
    let,
    index_range,
    extract_words,
)
from wardwatch.operators.joins import skew_safe_left_join
from wardwatch.session import materialize

MIN_LINES = 3
MIN_WORDS = 50
MIN_COPIES = 7


def find_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_copies: int | None = MIN_COPIES,
) -> DataFrame:
    """Return each ``doc`` that duplicates an earlier window, with the sorted, 0-based line numbers in ``repeated``."""
    lines = col("lines")
    hashed = materialize(
        docs.select(doc_key(), _hash_lines(col("text")).alias("lines"))
    )
    windows = _line_windows(lines, min_lines, min_words)

    def fingerprint_at(index: Column) -> Column:
        return struct(
            lines[index]["digest"].alias("fingerprint"), index.alias("anchor")
        )

    fingerprints = hashed.select(
        "doc", inline(transform(array_distinct(windows["anchor"]), fingerprint_at))
    )
    duplicate_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").count().filter("count > 1")
    )
    matches = skew_safe_left_join(
        fingerprints, duplicate_fingerprints, ["fingerprint"], spread_by="doc"
    ).filter("count IS NOT NULL")
    anchors = matches.groupBy("doc").agg(collect_set("anchor").alias("anchors"))

    def windows_for_anchor(anchor: Column) -> Column:
        starts = sequence(greatest(anchor - (min_lines - 1), lit(0)), anchor)
        anchored_windows = F.filter(
            _line_windows(lines, min_lines, min_words, starts),
            lambda window: window["anchor"] == anchor,
        )
        return transform(
            anchored_windows, lambda window: _describe_window(lines, window["members"])
        )

    exploded_windows = inline(flatten(transform("anchors", windows_for_anchor)))
    candidates = materialize(
        hashed.join(anchors, "doc").select("doc", exploded_windows)
    )
    position = struct("doc", "start")
    first_occurrences = candidates.groupBy("content").agg(
        F.min(position).alias("earliest"), count("*").alias("count")
    )
    with_earliest = skew_safe_left_join(
        candidates,
        materialize(first_occurrences.filter("count > 1")),
        ["content"],
        spread_by="doc",
    )
    duplicates = with_earliest.filter(position > col("earliest")).select(
        "doc", "start", "stop"
    )
    if min_copies is not None:
        duplicates = duplicates.union(_find_boilerplate_duplicates(hashed, min_copies))
    spans = collect_set(struct("start", "stop"))
    return duplicates.groupBy("doc").agg(spans_to_positions(spans).alias("repeated"))


def delete_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_copies: int | None = MIN_COPIES,
) -> DataFrame:
    """Remove duplicate lines, returning ``doc_id``, ``text``, ``n_deleted`` and the ``deleted`` spans per input row.

    Reads ``doc_id`` and ``text``. A line is removed if it is in a window that also occurs earlier, either in a document
    with a lower id or in the same document, so the first occurrence of every line is kept. Null ids sort first, and
    different texts with the same id are ordered by hash. Duplicate rows are treated as one document: they are not
    deduplicated against each other and count once towards ``min_copies``. Set it to None to keep short boilerplate.

    Lines are split on line feeds and compared by their words. Blank lines neither count towards a window nor break it,
    and are removed with an enclosing window. Spans are line numbers from ``start`` to an exclusive ``stop``. A text
    with no removals, including a null or empty one, is unchanged. A text with every line removed becomes empty.
    """
    lines = col("lines")
    repeated = col("repeated")
    remaining_lines = transform(
        array_except(index_range(size(lines)), repeated),
        lambda line_number: lines[line_number],
    )
    deleted_positions = ifnull(repeated, array().cast("array<int>"))
    return (
        join_findings(docs, find_repeated_lines(docs, min_lines, min_words, min_copies))
        .withColumn(
            "lines", evaluate_once(when(repeated.isNotNull(), split("text", "\n")))
        )
        .select(
            "doc.doc_id",
            when(repeated.isNull(), col("text"))
            .otherwise(array_join(remaining_lines, "\n"))
            .alias("text"),
            size(deleted_positions).cast("bigint").alias("n_deleted"),
            positions_to_spans(deleted_positions).alias("deleted"),
        )
    )


def _find_boilerplate_duplicates(hashed: DataFrame, min_copies: int) -> DataFrame:
    """Return ``doc``, ``start`` and ``stop`` for all but the first copy of lines seen at least ``min_copies`` times."""
    lines = hashed.select("doc", inline("lines")).select(
        "digest", "doc", col("number").alias("start")
    )
    # Count by digest only to keep the shuffle small. Duplicate rows inflate this count, so candidates are recounted.
    frequent_digests = materialize(
        lines.groupBy("digest").count().filter(col("count") >= min_copies)
    )
    candidates = skew_safe_left_join(
        lines, frequent_digests, ["digest"], spread_by="doc"
    ).filter("count IS NOT NULL")
    occurrences = materialize(candidates.drop("count").distinct())
    position = struct("doc", "start")
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min(position).alias("earliest"), count("*").alias("count")
    )
    with_earliest = skew_safe_left_join(
        occurrences,
        materialize(first_occurrences.filter(col("count") >= min_copies)),
        ["digest"],
        spread_by="doc",
    )
    return with_earliest.filter(position > col("earliest")).selectExpr(
        "doc", "start", "start + 1 AS stop"
    )


def _hash_lines(text: Column) -> Column:
    """Return the ``number``, 128-bit ``digest`` and ``n_words`` of each non-blank line."""

    def hash_line(words: Column, line_number: Column) -> Column:
        digest = unhex(md5(array_join(words, " ")))
        return struct(
            line_number.alias("number"),
            digest.alias("digest"),
            size(words).alias("n_words"),
        )

    lines = split(ifnull(text, lit("")), "\n")
    hashed_lines = transform(
        transform(lines, lambda line: extract_words(line, WHITESPACE_WORD_PATTERN)),
        hash_line,
    )
    return F.filter(hashed_lines, lambda line: line["n_words"] > 0)


def _line_windows(
    lines: Column, min_lines: int, min_words: int, starts: Column | None = None
) -> Column:
    """Return the ``members`` and ``anchor`` of each window beginning at ``starts`` (by default, at any line)."""

    def runs_from(start: Column) -> Column:
        last_indices = sequence(start, least(start + min_lines, size(lines)) - 1)
        return transform(last_indices, lambda last: sequence(start, last))

    def is_window(run: Column) -> Column:
        n_words = aggregate(run, lit(0), lambda acc, i: acc + lines[i]["n_words"])
        return (size(run) == min_lines) | (n_words >= min_words)

    def add_anchor(run: Column) -> Column:
        min_hash_line = array_min(
            transform(run, lambda i: struct(lines[i]["digest"], i.alias("at")))
        )
        return struct(run.alias("members"), min_hash_line["at"].alias("anchor"))

    runs = flatten(
        transform(index_range(size(lines)) if starts is None else starts, runs_from)
    )
    return transform(F.filter(runs, is_window), add_anchor)


def _describe_window(lines: Column, line_indices: Column) -> Column:
    """Return a window's ``content`` digest and its line range, from ``start`` to an exclusive ``stop``."""

    def to_struct(window_lines: Column) -> Column:
        digests = aggregate(
            window_lines["digest"], lit(b""), lambda acc, digest: concat(acc, digest)
        )
        content_hash = unhex(md5(digests))
        stop = element_at(window_lines, -1)["number"] + 1
        return struct(
            content_hash.alias("content"),
            window_lines[0]["number"].alias("start"),
            stop.alias("stop"),
        )

    return let(transform(line_indices, lambda i: lines[i]), to_struct)
