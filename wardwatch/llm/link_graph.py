"""Classify URLs by propagating trust and distrust through the host link graph.

Trust propagates forward from trusted seed hosts, as in TrustRank (Gyöngyi et al., 2004). Distrust propagates backward
from blocked seeds to the hosts that link to them (Krishnan and Raj, 2006). Both use personalised PageRank. Seed
weights are not normalized to sum to 1, so thresholds are independent of graph size.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    split,
    when,
    xxhash64,
)

from wardwatch.functions.reuse import evaluate_once
from wardwatch.llm.urls import UrlRule, extract_host, match_longest_rule, extract_path
from wardwatch.operators.joins import broadcast_if_small, skew_safe_left_join
from wardwatch.session import default_settings, materialize

# To limit skew, the edges of a high-degree host are salted into buckets of roughly this size.
EDGES_PER_PIECE = 100_000
# An iteration uses more tasks than cores only if each task gets at least this many rows (hosts plus edges).
ROWS_PER_TASK = 100_000

_STEPS_PER_CHECKPOINT = 5
# Iterations before a checkpoint are never recomputed, so their shuffle files can be cleaned up immediately.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_LINK_WITH_HOST = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*=\s*["']?(?:https?:)?(//[^\s"'<>]+)"""
)


@dataclass(frozen=True)
class UrlPolicy:
    """URL rules, seed criteria and score thresholds for blocking a host. Rules take precedence over scores."""

    rules: tuple[UrlRule, ...] = ()
    # A host is a blocked seed if its name, split on dots and hyphens, contains one of these words.
    blocked_words: tuple[str, ...] = (
        "adult",
        "bets",
        "casino",
        "pills",
        "porn",
        "spam",
        "xxx",
    )
    damping: float = 0.85
    # Maximum number of hops to propagate scores. If None, iterate until convergence.
    steps: int | None = None
    # A host is blocked if distrust >= min_distrust and distrust > distrust_ratio * trust. A blocked seed that
    # receives no propagated score has a distrust of 1 - damping.
    min_distrust: float = 0.01
    distrust_ratio: float = 1.0
    # Convergence threshold on the total remaining (L1) error across all scores.
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "scores converge only with 0 <= damping < 1 and a positive tolerance"
            )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the page ``url`` and link ``target`` for each anchor in ``html`` whose href includes a host."""
    anchors = pages.select(
        "url", explode(regexp_extract_all("html", lit(_LINK_WITH_HOST))).alias("target")
    )
    return anchors.withColumn("target", concat(lit("https:"), "target"))


def build_host_edges(links: DataFrame) -> DataFrame:
    """Return distinct (``source``, ``target``) host edges, excluding self-loops and empty hosts."""
    edges = links.select(
        extract_host(col("url")).alias("source"),
        extract_host(col("target")).alias("target"),
    )
    return edges.distinct().filter("source <> target AND source <> '' AND target <> ''")


def score_hosts(
    edges: DataFrame, seeds: DataFrame, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` per ``host`` to the policy's tolerance, along with a ``blocked`` flag.

    ``edges`` is the output of ``build_host_edges``. ``seeds`` has a ``host`` column and ``trust`` and ``distrust``
    weights; null weights count as zero and duplicate rows are summed. Dangling hosts do not propagate their scores.
    Hosts unreachable from any seed are omitted or score 0.
    """
    forward_edges = edges.selectExpr(
        "true AS trusting", "source AS host", "target AS heir"
    )
    reverse_edges = edges.selectExpr(
        "false AS trusting", "target AS host", "source AS heir"
    )
    seed_weights = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (trusting, weight)",
    )
    ranks = _personalised_pagerank(
        forward_edges.union(reverse_edges), seed_weights.filter("weight > 0"), policy
    )
    trust = col("trust")
    distrust = col("distrust")
    return (
        ranks.groupBy("host")
        .agg(
            expr("sum(if(trusting, rank, 0)) AS trust"),
            expr("sum(if(trusting, 0, rank)) AS distrust"),
        )
        .withColumn(
            "blocked",
            (distrust >= policy.min_distrust)
            & (distrust > policy.distrust_ratio * trust),
        )
    )


def classify_urls(
    pages: DataFrame,
    links: DataFrame,
    policy: UrlPolicy,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, falling back to its host's scores.

    Reads ``page_id`` and ``url`` from ``pages``; ``links`` is the output of ``extract_page_links``. Returns one row per
    input row with ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    A host's seed weight is the fraction of its pages allowed by rules minus the fraction blocked, or -1 if its name
    contains a blocked word. Curated ``seeds`` (see ``score_hosts``) are added to these weights.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Hosts with no distrust or with tied
    scores are also allowed. Links are deduplicated.
    """
    rule_results = materialize(
        pages.select(
            "page_id",
            evaluate_once(extract_host(col("url"))).alias("host"),
            extract_path(col("url")).alias("path"),
        )
        .withColumn(
            "decision", match_longest_rule(col("host"), col("path"), policy.rules)
        )
        .select("page_id", "host", "path", "decision.*")
    )
    all_seeds = _seeds_from_rules(rule_results, policy)
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("host", "trust", "distrust"))
    scores = materialize(
        score_hosts(materialize(build_host_edges(links)), all_seeds, policy)
    )
    verdict = coalesce("verdict", when(col("blocked"), "block").otherwise("allow"))
    scored_pages = skew_safe_left_join(
        rule_results, scores, ["host"], spread_by="page_id"
    ).fillna(0.0, ["trust", "distrust"])
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def _seeds_from_rules(rule_results: DataFrame, policy: UrlPolicy) -> DataFrame:
    verdict_score = expr(
        "CASE verdict WHEN 'allow' THEN 1 WHEN 'block' THEN -1 ELSE 0 END"
    )
    has_blocked_word = arrays_overlap(
        split("host", "[.-]"), lit(list(policy.blocked_words)).cast("array<string>")
    )
    seed_weight = when(has_blocked_word, -1.0).otherwise(avg(verdict_score))

    def clip_at_zero(weight: Column) -> Column:
        return greatest(weight, lit(0.0))

    return rule_results.groupBy("host").agg(
        clip_at_zero(seed_weight).alias("trust"),
        clip_at_zero(-seed_weight).alias("distrust"),
    )


def _personalised_pagerank(
    edges: DataFrame, seed_weights: DataFrame, policy: UrlPolicy
) -> DataFrame:
    """Compute the trust and distrust ranks together by power iteration.

    In each iteration, a ``host`` distributes its ``rank`` evenly across its outgoing edges. Ranks never decrease, and
    each iteration adds at most ``damping`` times the previous increase, so the growth between two checkpoints bounds
    the remaining error.

    Convergence takes about 100 iterations, and every task in every iteration writes files. The task count is therefore
    based on graph size rather than the session's shuffle partitions, which are tuned for the much larger pages table.
    """
    node_keys = ["trusting", "host"]
    nodes = materialize(
        edges.select(*node_keys, lit(1).alias("degree"), lit(0.0).alias("rank"))
        .union(
            seed_weights.select(
                *node_keys, lit(0), (1 - policy.damping) * col("weight")
            )
        )
        .groupBy(*node_keys)
        .agg(F.sum("degree").alias("degree"), F.sum("rank").alias("rank"))
        .withColumn("pieces", ceil(col("degree") / EDGES_PER_PIECE))
    )
    n_partitions = _tasks_per_step(nodes)
    weighted_edges = skew_safe_left_join(
        edges, nodes, node_keys, spread_by="heir"
    ).select(
        *node_keys,
        pmod(xxhash64("heir"), "pieces").alias("piece"),
        "heir",
        (policy.damping / col("degree")).alias("share"),
    )
    weighted_edges = broadcast_if_small(
        materialize(weighted_edges.coalesce(n_partitions))
    )
    ranks = restart_ranks = materialize(
        nodes.select(*node_keys, "rank", "pieces").coalesce(n_partitions)
    )
    current_total = _total_rank(ranks)
    decay = policy.damping**_STEPS_PER_CHECKPOINT
    for step in count(1) if policy.steps is None else range(1, policy.steps + 1):
        salted_ranks = ranks.filter("rank > 0 AND pieces > 0").withColumn(
            "piece", expr("explode(sequence(0, pieces - 1))")
        )
        contributions = weighted_edges.join(
            salted_ranks, [*node_keys, "piece"]
        ).selectExpr("trusting", "heir", "rank * share", "0L")
        contributions_by_node = restart_ranks.union(
            contributions.coalesce(n_partitions)
        ).groupBy(*node_keys)
        ranks = contributions_by_node.agg(
            F.sum("rank").alias("rank"), F.max("pieces").alias("pieces")
        ).coalesce(n_partitions)
        if step % _STEPS_PER_CHECKPOINT == 0:
            with default_settings(edges.sparkSession, _FREE_SHUFFLES):
                ranks = materialize(ranks)
                previous_total, current_total = current_total, _total_rank(ranks)
            if (current_total - previous_total) * decay / (
                1 - decay
            ) <= policy.tolerance:
                break
    return ranks


def _tasks_per_step(nodes: DataFrame) -> int:
    n_rows = nodes.agg(F.sum(col("degree") + 1)).first()[0] or 0
    return max(
        nodes.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK
    )


def _total_rank(ranks: DataFrame) -> float:
    total = ranks.agg(F.sum("rank")).first()[0] or 0.0
    if not math.isfinite(total):
        raise ValueError("the weights of seeds must be finite")
    return total
