"""Quality filtering with cutoffs calibrated to bound the false rejection rate.

The labelled texts in each stratum are split into tuning and holdout sets. The tuning set yields a few candidate cutoff
sets, from lenient to strict. Each candidate's false rejections are counted on the holdout set, and an exact binomial
bound determines whether it is certified. The significance level is divided equally across strata (Bonferroni
correction), and within a stratum testing stops at the first failing candidate (fixed-sequence testing). All bounds
therefore hold simultaneously, so it is valid to select the best certified candidate.

This implements "Learn then Test" (Angelopoulos et al., 2021).
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    ifnull,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from wardwatch.functions.reuse import evaluate_once
from wardwatch.llm.binomial import clopper_pearson_upper_bound
from wardwatch.llm.documents import doc_key, group_key, exclude_documents
from wardwatch.llm.signals import count_signals
from wardwatch.operators.joins import skew_safe_left_join
from wardwatch.session import materialize

# Each rule is a SQL expression over the signals that returns a score from 0 to 1, where higher is worse.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "non_letters": "1 - try_divide(n_letters, word_chars)",
    "capitals": "try_divide(n_capitals, n_letters)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}

# One cost per candidate: the number of bad documents it must reject to justify one false rejection.
_FALSE_REJECTION_COSTS = (300, 100, 30, 10)
_CUTOFF_STEPS = 200
_TUNING_SPLIT_MODULUS = 3


@dataclass(frozen=True)
class QualityPolicy:
    """Base check thresholds and calibration settings for the quality rules.

    With probability ``confidence``, the false rejection rate among good texts that pass the base checks is at most
    ``max_false_rejection`` in all strata simultaneously. The labelled texts must be a random sample of their stratum.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    # Cost of rejecting a good document relative to keeping a bad one. Used to select among certified cutoffs.
    false_rejection_cost: float = 10
    strata: tuple[str, ...] = ("lang",)
    rules: Mapping[str, str] = field(default_factory=RULES.copy)


def compute_quality_signals(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the materialized quality signals for each row, with ``doc``, ``stratum`` and a ``base_failed`` flag."""
    too_short = col("n_words") < policy.min_words
    too_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    signals = materialize(
        count_signals(docs, doc=doc_key(), stratum=group_key(*policy.strata))
    )
    return signals.withColumn("base_failed", too_short | too_repetitive)


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return one row per ``stratum`` that has certified ``cutoffs``, listed in the same order as the policy's rules.

    A null cutoff disables its rule. Holdout metrics are reported in ``holdout_good``, ``false_rejections``,
    ``missed_bad`` and ``false_rejection_bound``.
    """
    examples = materialize(_split_labelled_examples(signals, labels, policy))
    alpha = (1 - policy.confidence) / max(
        examples.select("stratum").distinct().count(), 1
    )
    candidates = materialize(
        _propose_cutoffs(examples.filter("tuning"), len(policy.rules))
    )
    holdout = skew_safe_left_join(
        examples.filter("NOT tuning"), candidates, ["stratum"], "text_hash"
    ).filter("price IS NOT NULL")
    is_good = col("good")
    is_rejected = array_contains(_exceeds_cutoffs(col("scores")), True)
    holdout_metrics = holdout.groupBy("stratum", "price", "cutoffs").agg(
        count_if(is_good).alias("holdout_good"),
        count_if(is_good & is_rejected).alias("false_rejections"),
        count_if(~is_good & ~is_rejected).alias("missed_bad"),
    )
    upper_bound = clopper_pearson_upper_bound(
        col("false_rejections"), col("holdout_good"), alpha
    )
    stratum_window = Window.partitionBy("stratum")
    cost = col("missed_bad") + policy.false_rejection_cost * col("false_rejections")
    return (
        holdout_metrics.withColumn("false_rejection_bound", evaluate_once(upper_bound))
        .withColumn(
            "worst_so_far",
            F.max("false_rejection_bound").over(stratum_window.orderBy(desc("price"))),
        )
        .filter(col("worst_so_far") <= policy.max_false_rejection)
        .withColumn("choice", row_number().over(stratum_window.orderBy(cost, "price")))
        .filter("choice = 1")
        .drop("price", "worst_so_far", "choice")
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the quality signals, ``base_failed``, ``broken_rules`` and ``kept`` for each row of ``docs``.

    Reads ``doc_id``, ``text`` and the stratification columns from ``docs``, and ``doc_id`` and ``quality`` (1 = good,
    0 = bad) from ``labels``. Labels with any other value or a null ID are ignored. Duplicate texts count as one
    example, which is good if any of its labels is good.

    Null or empty text fails the base checks. Null is treated as a separate stratum. A score equal to its cutoff passes.
    If a stratum has too few labels to certify any cutoffs, only the base checks apply and ``false_rejection_bound`` is
    null.
    """
    signals = compute_quality_signals(docs, policy)
    certified_cutoffs = materialize(calibrate_cutoffs(signals, labels, policy)).select(
        "stratum", "cutoffs", "false_rejection_bound"
    )
    failed_rules = zip_with(
        _exceeds_cutoffs(_rule_scores(policy)),
        lit(list(policy.rules)),
        lambda exceeded, name: when(exceeded, name),
    )
    return (
        skew_safe_left_join(signals, certified_cutoffs, ["stratum"], "doc")
        .withColumn("broken_rules", array_compact(failed_rules))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .select("doc.doc_id", "*")
        .drop("cutoffs")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    return exclude_documents(
        docs, evaluate_quality(docs, labels, policy).filter("NOT kept")
    )


def _rule_scores(policy: QualityPolicy) -> Column:
    return array(
        *[
            expr(f"coalesce(CAST({rule} AS DOUBLE), 0)")
            for rule in policy.rules.values()
        ]
    )


def _exceeds_cutoffs(scores: Column) -> Column:
    """Return a boolean array indicating whether each rule's score exceeds its entry in the row's ``cutoffs``."""
    return transform(
        scores,
        lambda score, rule_index: ifnull(
            score > col("cutoffs")[rule_index], lit(False)
        ),
    )


def _split_labelled_examples(
    signals: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Deduplicate the labelled texts that pass the base checks and split them into tuning and holdout sets.

    Splitting by text hash prevents leakage between the two sets.
    """
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(quality) = 1").alias("good"))
    )
    eligible_docs = signals.filter("NOT base_failed").select(
        "doc.*", "stratum", _rule_scores(policy).alias("scores")
    )
    examples = (
        eligible_docs.join(doc_labels, "doc_id")
        .groupBy("stratum", "text_hash", "scores")
        .agg(F.max("good").alias("good"))
    )
    return examples.withColumn(
        "tuning", pmod("text_hash", lit(_TUNING_SPLIT_MODULUS)) == 0
    )


def _propose_cutoffs(tuning_examples: DataFrame, n_rules: int) -> DataFrame:
    """Return the ``cutoffs`` that maximize gain for each ``stratum`` and false rejection cost (``price``).

    Each cutoff lies in a gap between two non-empty score bins. Unseen good texts are likely to cross a narrow gap, so
    it is penalized by up to one extra false rejection. The strictest candidate uses the midpoint of the gap; the others
    place the cutoff closer to the bad examples, so they can be certified with few labels.
    """
    histogram = (
        tuning_examples.select(
            "stratum", "good", posexplode("scores").alias("rule", "score")
        )
        .groupBy("stratum", "rule", ceil(col("score") * _CUTOFF_STEPS).alias("step"))
        .agg(count_if("good").alias("n_good"), count_if(~col("good")).alias("n_bad"))
    )
    score_desc_window = Window.partitionBy("stratum", "rule").orderBy(desc("step"))
    next_bin = lead("step").over(score_desc_window)
    split_points = histogram.withColumns(
        {
            "gap": col("step") - 1 - next_bin,
            "lost": F.sum("n_good").over(score_desc_window)
            + F.pow(col("step") - next_bin, -2),
            "caught": F.sum("n_bad").over(score_desc_window),
        }
    )
    best_cutoffs = (
        split_points.withColumn("price", explode(lit(list(_FALSE_REJECTION_COSTS))))
        .withColumn(
            "cutoff",
            expr(
                f"(step - 1 - gap / 2 * {min(_FALSE_REJECTION_COSTS)} / price) / {_CUTOFF_STEPS}"
            ),
        )
        .withColumn("gain", expr("caught - price * lost"))
        .filter("gain > 0 AND cutoff IS NOT NULL")
        .groupBy("stratum", "rule", "price")
        .agg(F.max(struct("gain", "cutoff"))["cutoff"].alias("cutoff"))
    )
    cutoffs = array(
        *[
            F.max(when(col("rule") == rule_index, col("cutoff")))
            for rule_index in range(n_rules)
        ]
    )
    return best_cutoffs.groupBy("stratum", "price").agg(cutoffs.alias("cutoffs"))
