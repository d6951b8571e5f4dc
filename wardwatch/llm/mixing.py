"""Interleave sources so that every prefix of the corpus matches the target mixture weights.

Uses proportionate-fair scheduling (Baruah et al., 1996). Block j (zero-based) of a source with weight w is released at
slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is assigned the released block with the earliest
deadline. After any t slots, each source's block count differs from w * t by less than one.

Every source is scheduled at its own weight, however small, across the entire mix.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnan,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from wardwatch.llm.deadlines import schedule_earliest_deadline_first
from wardwatch.llm.documents import group_key
from wardwatch.operators.joins import broadcast_if_small, skew_safe_left_join
from wardwatch.session import materialize

# Each source is split into this many buckets for row numbering, so no single task processes an entire large source.
_SHUFFLE_BUCKETS = 4096
# Weights are scaled to integers whose sum has this many digits, five more than a 64-bit position.
_WEIGHT_DIGITS = 24


def compute_temperature_weights(
    docs: DataFrame, temperature: float = 2.0, max_boost: float = 1.5
) -> DataFrame:
    """Compute a sampling ``weight`` per ``source`` from its document count raised to the power 1 / ``temperature``.

    Weights are capped at ``max_boost`` times the source's share of documents, so that a tiny source does not run out
    and end the mix early.
    """
    source_sizes = materialize(docs.groupBy("source").agg(count("*").alias("size")))
    scaled_size = F.pow("size", lit(1 / temperature))
    total_docs, scaled_total = source_sizes.agg(
        F.sum("size"), F.sum(scaled_size)
    ).first()
    weight = least(
        scaled_size / lit(scaled_total), max_boost * col("size") / lit(total_docs)
    )
    return source_sizes.select("source", weight.alias("weight"))


def schedule_sources(
    docs: DataFrame, weights: DataFrame, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Assign each document a position in the weighted mix.

    Reads ``doc_id`` and ``source`` from ``docs``, and ``source`` and ``weight`` from ``weights``. Returns one row per
    input row with the original ``row`` as a struct, plus ``lane``, ``weight``, ``slot``, ``position`` and ``in_mix``.
    ``lane`` is the grouping key of a source with a positive weight, and ``weight`` is its normalized target weight.

    Each source's documents are shuffled using ``seed`` and split into blocks of ``block_size`` documents, each with a
    ``release`` and a ``deadline``. The mix ends at the first slot whose source has no full block left. Before that
    slot, ``in_mix`` is true and positions are contiguous from 0. The remaining documents are scheduled the same way,
    with gaps where no block is released.

    A null source is treated like any other, and duplicate weights for a source are summed. Rows whose source has no
    positive weight get a null position and are excluded from the mix. Duplicate rows and rows with the same ID are
    adjacent within their source, in arbitrary order. Rows with a null ID are hashed by content to avoid skew.

    Raises ``ValueError`` if the weights are infinite or so skewed that positions would overflow 64 bits.
    """
    quotas = materialize(_compute_quotas(weights))
    total_quota, n_sources = quotas.agg(F.sum("quota"), count("*")).first()
    total_quota = f"{int(total_quota or 1)}BD"

    hashed_docs = docs.select(
        struct("*").alias("row"),
        group_key("source").alias("lane"),
        xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), group_key("*"))).alias(
            "draw"
        ),
    ).withColumn("piece", pmod("draw", lit(_SHUFFLE_BUCKETS)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("lane").orderBy("piece")
    ) - col("count")
    buckets = materialize(
        hashed_docs.groupBy("lane", "piece")
        .count()
        .withColumn("earlier", bucket_offset)
    )

    source_sizes = buckets.groupBy("lane").agg(F.sum("count").alias("size"))
    source_stats = materialize(
        quotas.join(source_sizes, "lane", "left").fillna(0, ["size"])
    )
    if not source_stats.filter(
        f"(size + {block_size}) * double({total_quota}) / double(quota) >= {2**62}"
    ).isEmpty():
        raise ValueError("the weights are so uneven that positions would overflow")
    slots = materialize(
        schedule_earliest_deadline_first(
            _compute_block_deadlines(buckets, source_stats, total_quota, block_size),
            n_sources,
        )
    )
    incomplete_blocks = source_stats.selectExpr(
        "lane", f"size DIV {block_size} AS block"
    )
    end_slot = (
        slots.join(incomplete_blocks, ["lane", "block"]).agg(F.min("slot")).first()[0]
        or 0
    )

    index_in_bucket = (
        row_number().over(Window.partitionBy("lane", "piece").orderBy("draw")) - 1
    )
    return (
        skew_safe_left_join(hashed_docs, quotas, ["lane"], spread_by="draw")
        .withColumn("in_piece", index_in_bucket)
        .join(buckets, ["lane", "piece"])
        .withColumn("block", expr(f"(earlier + in_piece) DIV {block_size}"))
        .join(broadcast_if_small(slots), ["lane", "block"], "left")
        .selectExpr(
            "row",
            "if(quota IS NULL, NULL, lane) AS lane",
            "weight",
            "release",
            "deadline",
            "slot",
            f"slot * {block_size} + (earlier + in_piece) % {block_size} AS position",
            f"ifnull(slot < {end_slot}, false) AS in_mix",
        )
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` that ``schedule_sources`` includes in the mix, unchanged and sorted by position."""
    return (
        schedule_sources(docs, weights, block_size, seed)
        .filter("in_mix")
        .orderBy("position")
        .select("row.*")
    )


def _compute_quotas(weights: DataFrame) -> DataFrame:
    """Compute the normalized ``weight`` per ``lane``, plus an integer ``quota`` for exact releases and deadlines."""
    weight = col("weight")
    positive_weights = weights.select(
        group_key("source").alias("lane"), weight.cast("double")
    ).filter((weight > 0) & ~isnan(weight))
    total_weight = positive_weights.agg(F.sum(weight)).first()[0] or 1
    if math.isinf(total_weight):
        raise ValueError("the weights must have a finite sum")
    # Shift the exponent in the string representation, since multiplying a double would lose precision.
    exponent_shift = _WEIGHT_DIGITS - 1 - math.floor(math.log10(total_weight))
    scaled_weight_sql = (
        f"concat(parts[0], 'E', ifnull(int(get(parts, 1)), 0) + {exponent_shift})"
    )
    quota = expr(f"greatest(sum(CAST({scaled_weight_sql} AS DECIMAL(38, 0))), 1)")
    return (
        positive_weights.withColumn("parts", split(weight.cast("string"), "E"))
        .groupBy("lane")
        .agg((F.sum(weight) / total_weight).alias("weight"), quota.alias("quota"))
    )


def _compute_block_deadlines(
    buckets: DataFrame, source_stats: DataFrame, total_quota: str, block_size: int
) -> DataFrame:
    """Compute ``release`` and ``deadline`` for each full ``block`` of a ``lane`` and for its first incomplete block."""
    row_numbers = buckets.repartition("lane", "piece").selectExpr(
        "lane", "explode(sequence(earlier + 1, earlier + count)) AS number"
    )
    subsequent_blocks = row_numbers.filter(f"number % {block_size} = 0").selectExpr(
        "lane", f"number DIV {block_size} AS block"
    )
    blocks = source_stats.selectExpr("lane", "0L AS block").union(subsequent_blocks)
    return (
        skew_safe_left_join(blocks, source_stats, ["lane"], spread_by="block")
        .filter("quota IS NOT NULL")
        .selectExpr(
            "lane",
            "block",
            f"(block * {total_quota}) DIV quota AS release",
            f"((block + 1) * {total_quota} + quota - 1) DIV quota AS deadline",
        )
    )
