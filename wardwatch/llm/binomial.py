"""Exact binomial tail probabilities and confidence bounds as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    when,
)

from wardwatch.llm.text import let

# Terms more than this many standard deviations from the mean are negligible at double precision.
_MAX_STD_DEVIATIONS = 12
_BISECTION_STEPS = 40


def _log_add_exp(a: Column, b: Column) -> Column:
    return greatest(a, b) + log1p(exp(-F.abs(a - b)))


def binomial_cdf(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the probability of at most ``successes`` in ``trials``, for a ``rate`` strictly between 0 and 1.

    Terms are computed by recurrence in log space and normalized by their sum.
    """
    half_width = _MAX_STD_DEVIATIONS * (sqrt(trials * rate * (1 - rate)) + 3)
    min_k = greatest(floor(trials * rate - half_width), lit(0))
    max_k = least(ceil(trials * rate + half_width), trials)

    def add_term(acc: Column, k: Column) -> Column:
        log_total = _log_add_exp(acc["total"], acc["term"])
        next_log_term = acc["term"] + log((trials - k) / (k + 1) * rate / (1 - rate))
        log_tail = when(k <= successes, log_total).otherwise(acc["tail"])
        return struct(
            next_log_term.alias("term"),
            log_tail.alias("tail"),
            log_total.alias("total"),
        )

    log_zero = lit(float("-inf"))
    initial_acc = struct(
        lit(0.0).alias("term"), log_zero.alias("tail"), log_zero.alias("total")
    )
    return aggregate(
        sequence(min_k, max_k),
        initial_acc,
        add_term,
        lambda acc: exp(acc["tail"] - acc["total"]),
    )


def clopper_pearson_upper_bound(
    successes: Column, trials: Column, alpha: float
) -> Column:
    """Return the one-sided Clopper-Pearson upper bound at confidence ``1 - alpha``, or 1 if there are no trials."""

    def bisect_step(bound: Column, step: Column) -> Column:
        midpoint = bound - F.pow(lit(0.5), step)
        return let(
            midpoint,
            lambda rate: when(
                binomial_cdf(successes, trials, rate) <= alpha, rate
            ).otherwise(bound),
        )

    return aggregate(sequence(lit(1), lit(_BISECTION_STEPS)), lit(1.0), bisect_step)
