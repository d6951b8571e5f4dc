"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's fingerprint is the minimum hash of its word k-grams. Identical windows have identical fingerprints, so there
are no false negatives. Adjacent windows usually share a fingerprint, leaving about one per five words of a document.
Only these are joined to the benchmark fingerprints. Each hit is then expanded to the full windows with that
fingerprint, which are matched on their words. This avoids join fan-out when many items share a fingerprint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    get,
    ifnull,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardwatch.functions.reuse import evaluate_once
from wardwatch.llm.documents import doc_key, join_findings, exclude_documents
from wardwatch.llm.text import (
    positions_to_spans,
    normalized_words,
    count_normalized_words,
    spans_to_positions,
    let,
    index_range,
    map_sliding_windows,
)
from wardwatch.operators.joins import skew_safe_left_join
from wardwatch.session import materialize

WINDOW_WORDS = 13
GRAM_WORDS = 5
CONTAMINATED_PERCENT = 5

_EMPTY_SPANS_SQL = "CAST(array() AS ARRAY<STRUCT<start: INT, stop: INT>>)"


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each ``doc`` containing a benchmark window.

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter. ``spans`` are the
    word ranges covered by any match, from ``start`` to an exclusive ``stop``, and ``n_hit`` counts those words.
    """
    windows = materialize(_benchmark_windows(benchmark, window_size))
    guarantees = [
        row.guarantee for row in windows.select("guarantee").distinct().collect()
    ]
    benchmark_fingerprints = materialize(
        windows.select("fingerprint", "length").distinct()
    )

    winnowed = let(
        normalized_words(col("text")),
        lambda words: _winnow_fingerprints(words, guarantees or [window_size]),
    )
    doc_fingerprints = docs.select(
        evaluate_once(doc_key()).alias("doc"), "text"
    ).select("doc", inline(winnowed))
    hits = skew_safe_left_join(
        doc_fingerprints, benchmark_fingerprints, ["fingerprint"], spread_by="doc"
    ).filter("length IS NOT NULL")
    hits_by_doc = hits.groupBy("doc").agg(
        collect_set(struct("first", "last", "length")).alias("hits")
    )

    candidates = (
        join_findings(docs, hits_by_doc, "inner")
        .select(
            "doc", "hits", evaluate_once(normalized_words(col("text"))).alias("words")
        )
        .withColumn("n_words", size("words").cast("bigint"))
        .select("doc", "n_words", inline(_expand_matches(col("words"), col("hits"))))
    )
    benchmark_passages = materialize(
        windows.select("passage", "item_id").distinct().withColumn("matched", lit(True))
    )
    matches = skew_safe_left_join(
        candidates, benchmark_passages, ["passage"], spread_by="doc"
    ).filter("matched")
    matches_by_doc = matches.groupBy("doc", "n_words").agg(
        spans_to_positions(collect_set(struct("start", "stop"))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_hit = size("hit_words").cast("bigint")
    spans = positions_to_spans(col("hit_words"))
    return matches_by_doc.select(
        "doc", "n_words", n_hit.alias("n_hit"), spans.alias("spans"), "item_ids"
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, the ``find_overlaps`` results and a ``contaminated`` flag for every row of ``docs``.

    Reads ``doc_id`` and ``text`` from ``docs``, and ``item_id`` and ``text`` from ``benchmark``. Matching ignores ASCII
    case and punctuation. A document is contaminated if it has a match and at least ``threshold_percent`` percent of its
    words are matched. Null and empty texts have no words and produce no matches; neither does an empty benchmark.
    ``item_ids`` are distinct and sorted as strings. Items with a null id count towards matches but are not listed.
    """
    overlaps = join_findings(docs, find_overlaps(docs, benchmark, window_size))
    return overlaps.select(
        "doc.doc_id",
        coalesce("n_words", count_normalized_words(col("text"))).alias("n_words"),
        ifnull("n_hit", lit(0)).alias("n_hit"),
        ifnull("spans", expr(_EMPTY_SPANS_SQL)).alias("spans"),
        ifnull("item_ids", array().cast("array<string>")).alias("item_ids"),
        ifnull(_is_contaminated(threshold_percent), lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contamination`` would flag, leaving the rest unchanged."""
    return exclude_documents(
        docs,
        find_overlaps(docs, benchmark, window_size).filter(
            _is_contaminated(threshold_percent)
        ),
    )


def _is_contaminated(threshold_percent: int) -> Column:
    return 100 * col("n_hit") >= threshold_percent * col("n_words")


def _window_fingerprints(words: Column, guarantee: int) -> Column:
    """Compute the fingerprint of each sliding window of ``guarantee`` words."""
    gram_size = min(guarantee, GRAM_WORDS)
    hashes = map_sliding_windows(
        words, gram_size, lambda *gram: xxhash64(lit(guarantee), *gram)
    )
    return (
        hashes
        if gram_size == guarantee
        else map_sliding_windows(hashes, guarantee - gram_size + 1, least)
    )


def _winnow_fingerprints(words: Column, guarantees: Sequence[int]) -> Column:
    """Return each ``fingerprint`` with the ``first`` and ``last`` positions of the consecutive windows that share it."""

    def encode_runs(min_hashes: Column) -> Column:
        run_starts = F.filter(
            index_range(size(min_hashes)),
            lambda i: ~get(min_hashes, i - 1).eqNullSafe(min_hashes[i]),
        )

        def build_run(starts: Column, first: Column, index: Column) -> Column:
            last = coalesce(get(starts, index + 1), size(min_hashes)) - 1
            return struct(
                min_hashes[first].alias("fingerprint"),
                first.alias("first"),
                last.alias("last"),
            )

        return let(
            run_starts,
            lambda starts: transform(
                starts, lambda first, index: build_run(starts, first, index)
            ),
        )

    return concat(
        *[
            let(_window_fingerprints(words, guarantee), encode_runs)
            for guarantee in sorted(guarantees)
        ]
    )


def _passage(words: Column, start: Column, length: Column) -> Column:
    return array_join(
        transform(sequence(start, start + length - 1), lambda i: words[i]), " "
    )


def _expand_matches(words: Column, hits: Column) -> Column:
    """Expand ``hits`` to the ``start``, ``stop`` and ``passage`` of every candidate window that fits in the text."""

    def expand_hit(hit: Column) -> Column:
        def build_window(start: Column) -> Column:
            passage = _passage(words, start, hit["length"])
            return struct(
                start.alias("start"),
                (start + hit["length"]).alias("stop"),
                passage.alias("passage"),
            )

        starts = sequence(hit["first"], hit["last"])
        return transform(
            F.filter(starts, lambda start: start + hit["length"] <= size(words)),
            build_window,
        )

    return flatten(transform(hits, expand_hit))


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window of each benchmark item, with its ``passage``, ``length`` in words and ``fingerprint``.

    A short item is fingerprinted on its first ``guarantee`` words, where this guarantee threshold is its length rounded
    down to a power of two. Documents are then winnowed once per distinct threshold instead of once per item length.
    """
    words, length = col("words"), col("length")
    guarantees = sorted(
        {window_size, *(2**power for power in range(window_size.bit_length()))},
        reverse=True,
    )
    fingerprints = coalesce(
        *[
            when(length >= guarantee, _window_fingerprints(words, guarantee))
            for guarantee in guarantees
        ]
    )
    passages = transform(
        index_range(size(words) - length + 1),
        lambda start: _passage(words, start, length),
    )
    return (
        benchmark.select(
            col("item_id").cast("string"),
            evaluate_once(normalized_words(col("text"))).alias("words"),
        )
        .withColumn("length", least(size(words), lit(window_size)))
        .filter(length > 0)
        .withColumn(
            "guarantee",
            coalesce(
                *[when(length >= guarantee, guarantee) for guarantee in guarantees]
            ),
        )
        .withColumn("passage", passages)
        .withColumn("fingerprint", fingerprints)
        .select(
            "item_id",
            "length",
            "guarantee",
            inline(arrays_zip("passage", "fingerprint")),
        )
        .filter("passage IS NOT NULL")
    )
