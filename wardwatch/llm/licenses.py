"""Detect license notices in documents using an exact set containment join against templates.

Each text is split into blocks, and blocks and templates are tokenized into distinct word bigrams. A block matches a
template if it contains at least a given percentage of the template's tokens. Tokens are sorted by ascending block
frequency across the corpus, and the PPJoin filters (Xiao et al., 2008) then prune candidate pairs with no false
negatives:

- prefix: a match must share a token with the template's prefix, which avoids joining on frequent tokens;
- length: the block must contain enough template tokens to reach the minimum overlap;
- position: enough tokens must follow the shared token on both sides to reach the minimum overlap.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    ifnull,
    inline,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from wardwatch.functions.literals import create_literal_df
from wardwatch.functions.reuse import evaluate_once
from wardwatch.llm.documents import doc_key, join_findings
from wardwatch.llm.license_templates import PHRASES, TEMPLATES
from wardwatch.llm.text import normalized_words, slice_elements, index_range
from wardwatch.operators.joins import skew_safe_left_join
from wardwatch.session import materialize

CONTAINMENT_PERCENT = 80

# Split only after a blank line or a line that ends a sentence, so a line-wrapped notice stays in one block.
BLOCK_END_PATTERN = r"\n(?<=[.!?\n]\r?\n)"


def load_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``label`` and ``text`` columns."""
    return create_literal_df(spark, TEMPLATES, "label string, text string")


def match_templates(
    docs: DataFrame, templates: DataFrame, min_percent: int = CONTAINMENT_PERCENT
) -> DataFrame:
    """Find the blocks that contain at least ``min_percent`` percent of a template's tokens.

    Returns ``doc``, ``block`` (zero-based), ``label``, ``template`` (a hash) and ``containment``. Templates are
    deduplicated; those with a null label or fewer than two words never match.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    keyed_templates = templates.filter("label IS NOT NULL").select(
        "label", md5(to_json(struct("label", "text"))).alias("template"), "text"
    )
    template_tokens = materialize(
        _extract_bigrams(keyed_templates, ["label", "template"]).distinct()
    )
    vocabulary = materialize(
        template_tokens.select("token").distinct().withColumn("known", lit(True))
    )

    # Drop block tokens outside the template vocabulary, since they cannot contribute to any overlap.
    keyed_docs = docs.select(evaluate_once(doc_key()).alias("doc"), "text")
    block_texts = keyed_docs.select(
        "doc", posexplode(split("text", BLOCK_END_PATTERN)).alias("block", "text")
    )
    known_tokens = skew_safe_left_join(
        _extract_bigrams(block_texts, ["doc", "block"]),
        vocabulary,
        ["token"],
        spread_by="doc",
    ).filter("known")
    block_tokens = materialize(known_tokens.select("doc", "block", "token").distinct())

    occurrences = block_tokens.selectExpr("token", "1L AS n").union(
        vocabulary.selectExpr("token", "0L")
    )
    frequencies = materialize(
        occurrences.groupBy("token").agg(F.sum("n").alias("frequency"))
    )
    template_sets = materialize(
        _sort_tokens_by_frequency(
            template_tokens, frequencies, ["template", "label"], "wanted"
        ).withColumn(
            "needed", expr(f"CAST((size(wanted) * {min_percent}L + 99) DIV 100 AS INT)")
        )
    )
    min_overlap = template_sets.agg(F.min("needed")).first()[0] or 1
    block_sets = materialize(
        _sort_tokens_by_frequency(
            block_tokens, frequencies, ["doc", "block"], "held"
        ).filter(size("held") >= min_overlap)
    )

    candidates = _find_candidate_pairs(block_sets, template_sets, min_overlap).join(
        block_sets, ["doc", "block"]
    )
    return (
        skew_safe_left_join(candidates, template_sets, ["template"], spread_by="doc")
        .withColumn("shared", size(array_intersect("held", "wanted")))
        .filter("shared >= needed")
        .selectExpr(
            "doc", "block", "label", "template", "shared / size(wanted) AS containment"
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    min_percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Scan documents for license notices by exact phrase and by template.

    Reads ``doc_id`` and ``text`` from ``docs``, and ``label`` and ``text`` from ``templates``. ``phrases`` contains
    (label, lowercase phrase) pairs. Matching ignores ASCII case and punctuation.

    Returns one row per input row with ``doc_id``, ``n_words``, ``places`` and ``matches``. ``places`` lists the
    zero-based ``word`` offset and ``label`` of each exact phrase match. ``matches`` lists the ``block``, ``label`` and
    ``containment`` of each ``match_templates`` result, including ties. Both arrays are sorted, and are empty for null
    or empty text.
    """
    sorted_matches = sort_array(collect_set(struct("block", "label", "containment")))
    matches = (
        match_templates(docs, templates, min_percent)
        .groupBy("doc")
        .agg(sorted_matches.alias("matches"))
    )
    empty_positions = array().cast("array<struct<word: int, label: string>>")
    positions = concat(
        empty_positions,
        *[
            _find_phrase_positions(col("words"), label, phrase.split())
            for label, phrase in phrases
        ],
    )
    return (
        join_findings(docs, matches)
        .withColumn("words", evaluate_once(normalized_words(col("text"))))
        .select(
            "doc.doc_id",
            size("words").cast("bigint").alias("n_words"),
            evaluate_once(sort_array(positions)).alias("places"),
            ifnull("matches", array().cast(matches.schema["matches"].dataType)).alias(
                "matches"
            ),
        )
    )


def _find_phrase_positions(words: Column, label: str, phrase: Sequence[str]) -> Column:
    def matches_at(start: Column) -> Column:
        return reduce(
            and_,
            [
                actual == expected
                for actual, expected in zip(
                    slice_elements(words, start, len(phrase)), phrase
                )
            ],
        )

    contains_all_words = reduce(and_, [array_contains(words, word) for word in phrase])
    starts = F.filter(
        index_range(when(contains_all_words, size(words) - len(phrase) + 1)), matches_at
    )
    return transform(
        starts, lambda start: struct(start.alias("word"), lit(label).alias("label"))
    )


def _extract_bigrams(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per word bigram in ``text``, with ``key_cols`` and the bigram as ``token``."""
    words = texts.select(
        *key_cols, evaluate_once(normalized_words(col("text"))).alias("word")
    )
    shifted = words.withColumn("following", F.slice("word", 2, size("word")))
    bigrams = shifted.select(*key_cols, inline(arrays_zip("word", "following"))).filter(
        "following IS NOT NULL"
    )
    return bigrams.select(*key_cols, concat_ws(" ", "word", "following").alias("token"))


def _sort_tokens_by_frequency(
    tokens: DataFrame, frequencies: DataFrame, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Collect each key's tokens into ``output_col``, in the global order shared by blocks and templates."""
    sorted_tokens = sort_array(collect_list(struct("frequency", "token")))["token"]
    return (
        skew_safe_left_join(tokens, frequencies, ["token"], spread_by=key_cols[0])
        .groupBy(*key_cols)
        .agg(sorted_tokens.alias(output_col))
    )


def _find_candidate_pairs(
    block_sets: DataFrame, template_sets: DataFrame, min_overlap: int
) -> DataFrame:
    """Return the (block, template) pairs that pass the prefix, length and positional filters."""
    prefix_index = template_sets.withColumn("n_wanted", size("wanted")).selectExpr(
        "template",
        "needed",
        "n_wanted",
        "posexplode(slice(wanted, 1, n_wanted - needed + 1)) AS (wanted_at, token)",
    )
    probes = block_sets.withColumn("n_held", size("held")).selectExpr(
        "doc",
        "block",
        "n_held",
        f"posexplode(slice(held, 1, n_held - {min_overlap} + 1)) AS (held_at, token)",
    )
    return (
        skew_safe_left_join(probes, prefix_index, ["token"], spread_by="doc")
        .filter("n_held >= needed")
        .filter("least(n_held - held_at, n_wanted - wanted_at) >= needed")
        .select("doc", "block", "template")
        .distinct()
    )
