"""Test quality signals against a pure-Python reference, and the false rejection bound on held-out documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    row_multiset,
    random_text,
    runs,
    whitespace_words,
    table,
    words,
)
from wardwatch.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from wardwatch.llm.quality import (
    QualityPolicy,
    calibrate_cutoffs,
    evaluate_quality,
    compute_quality_signals,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def expected_signals(text):
    tokens = whitespace_words(text)
    lines = [line for line in (text or "").split("\n") if whitespace_words(line)]
    trigram_counts = Counter(runs(tokens, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(runs(tokens, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
        not base_failed,
    )


def exact_binomial_cdf(events, trials, rate):
    log_probs = (
        math.lgamma(trials + 1)
        - math.lgamma(k + 1)
        - math.lgamma(trials - k + 1)
        + k * math.log(rate)
        + (trials - k) * math.log1p(-rate)
        for k in range(events + 1)
    )
    return math.fsum(map(math.exp, log_probs))


def test_computes_edge_case_signals_and_applies_only_base_checks_without_labels(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n\t\x0b\x0c\r",
        "a",
        "a a a a",
        "a b c a b c",
        "x\n\nx\n \n \nx\r",
        "é 😀 <#> \x00 |",
    ]
    texts += [
        random_text(rng, 49),
        random_text(rng, 50),
        "x " * 25 + random_text(rng, 25),
        "x " * 26 + random_text(rng, 24),
    ]
    texts += [" ".join(rng.choices(words(rng, 80), k=200_000))]
    texts += ["".join(rng.choices("ab \n", k=rng.randint(0, 80))) for _ in range(40)]
    rows = (
        [(doc_id, text, None) for doc_id, text in enumerate(texts)]
        + [(None, "a b", "en")] * 2
        + [(1, "z", "en")]
    )
    result_df = evaluate_quality(
        table(spark, rows, DOCS_SCHEMA), table(spark, [], LABELS_SCHEMA)
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    assert row_multiset(result_df, "doc_id", *columns) == Counter(
        (doc_id, *expected_signals(text)) for doc_id, text, _ in rows
    )


def test_binomial_cdf_and_upper_bound_match_reference(spark):
    cases = [(0, 1), (0, 59), (3, 200), (50, 50), (480, 10_000), (49_700, 1_000_000)]
    events, trials = col("events"), col("trials")
    result_df = table(spark, [*cases, (0, 0)], "events bigint, trials bigint").select(
        binomial_cdf(events, trials, lit(0.05)),
        clopper_pearson_upper_bound(events, trials, 0.01),
    )
    *result_rows, zero_trials_row = result_df.collect()
    for case, (tail_prob, upper_bound) in zip(cases, result_rows, strict=True):
        assert tail_prob == pytest.approx(exact_binomial_cdf(*case, 0.05), rel=1e-6)
        assert (
            upper_bound == 1
            if case[0] == case[1]
            else exact_binomial_cdf(*case, upper_bound) == pytest.approx(0.01, rel=1e-4)
        )
    assert tuple(zero_trials_row) == (1, 1)


@pytest.fixture(scope="module")
def labelled(spark):
    """Build three language strata with 20% low-quality documents. One is all uppercase; another has few labels."""
    rng, rows, is_good = random.Random(2), [], {}
    for doc_id in range(1500):
        lang = ("en", None, "rare")[doc_id % 3]
        text = random_text(rng, 60)
        is_good[doc_id] = doc_id % 5 > 0
        if not is_good[doc_id]:
            text = text.upper() if lang and doc_id % 2 else text.replace(" ", " | ")
        rows.append((doc_id, text if lang else text.upper(), lang))
    labels = [
        (doc_id, int(is_good[doc_id]))
        for doc_id, _, lang in rows
        if doc_id < (30 if lang == "rare" else 1000)
    ]
    labels += [(None, 1), (1001, None), (1002, 7), (9999, 0), *labels[:20]]
    return table(spark, rows, DOCS_SCHEMA), table(spark, labels, LABELS_SCHEMA), is_good


def test_calibrated_cutoffs_classify_unlabelled_documents_per_stratum(labelled):
    docs, labels_df, is_good = labelled
    actual = evaluate_quality(docs, labels_df).filter("doc_id >= 1000").collect()
    assert len(actual) == 500
    for row in actual:
        if row.doc_id % 3 == 2:
            assert row.kept and row.false_rejection_bound is None
        else:
            assert row.kept == is_good[row.doc_id] == (not row.broken_rules)
            assert 0 < row.false_rejection_bound <= 0.05


def test_calibration_applies_bonferroni_correction_and_requires_enough_labels(labelled):
    docs, labels_df, _ = labelled
    signals_df = compute_quality_signals(docs)
    cutoffs = calibrate_cutoffs(signals_df, labels_df).collect()
    assert len(cutoffs) == 2
    for row in cutoffs:
        tail_prob = exact_binomial_cdf(
            row.false_rejections, row.holdout_good, row.false_rejection_bound
        )
        assert tail_prob == pytest.approx(0.05 / 3, rel=1e-4)
    assert calibrate_cutoffs(
        signals_df, labels_df, QualityPolicy(max_false_rejection=0.005)
    ).isEmpty()


def test_duplicate_labelled_texts_do_not_inflate_sample_size(spark):
    rng = random.Random(3)
    texts = [random_text(rng, 60) for _ in range(20)] + [
        random_text(rng, 60).upper() for _ in range(20)
    ]
    docs = table(
        spark,
        [(doc_id, texts[doc_id % 40], "en") for doc_id in range(2000)],
        DOCS_SCHEMA,
    )
    labels_df = table(
        spark,
        [(doc_id, int(doc_id % 40 < 20)) for doc_id in range(2000)],
        LABELS_SCHEMA,
    )
    assert calibrate_cutoffs(compute_quality_signals(docs), labels_df).isEmpty()
