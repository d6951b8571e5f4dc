"""Gap detection and running maxima over a 64-bit sequence number, such as an offset or a serial id.

A window over a whole sequence would run in a single task. Instead, the numbers are partitioned into
blocks that are processed independently, and the same step is then applied to the block summaries.
No window partition exceeds 2**24 rows, however dense or sparse the numbers are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    lag,
    lead,
    shiftright,
    struct,
)

from wardwatch.session import materialize

# Sequence number bits consumed by each level except the last.
_LEVEL_BITS = (16, 24)
_BEFORE_GAP = "next_low - 1 > high"


def find_gaps(
    rows: DataFrame, number: str, value: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the ranges of missing numbers in each sequence. Numbers must be unique within a sequence.

    ``value_before`` and ``value_after`` come from the rows on either side of a gap. The input is read and shuffled
    once: only rows before a gap or at a block boundary are passed to higher levels.
    """
    spans = rows.selectExpr(
        *within,
        f"{number} AS place",
        f"{number} AS low",
        f"{number} AS high",
        f"{value} AS low_value",
        f"{value} AS high_value",
    )
    first_level_bits, *upper_level_bits = _LEVEL_BITS
    candidates = level_spans = materialize(
        _find_boundary_spans(spans, within, first_level_bits)
    )
    for bits in (*upper_level_bits, None):
        blocks = level_spans.groupBy(*within, "place").agg(
            expr("min(low) AS low"),
            expr("max(high) AS high"),
            expr("min_by(low_value, low) AS low_value"),
            expr("max_by(high_value, high) AS high_value"),
        )
        level_spans = _find_boundary_spans(blocks, within, bits)
        candidates = candidates.unionByName(level_spans)
    return candidates.filter(_BEFORE_GAP).selectExpr(
        *within,
        "high + 1 AS first_missing",
        "next_low - 1 AS last_missing",
        "next_low - 1 - high AS missing_count",
        "high_value AS value_before",
        "value_after",
    )


def _find_boundary_spans(
    spans: DataFrame, within: Sequence[str], bits: int | None
) -> DataFrame:
    """Return the spans that precede a gap or are first or last in their block of ``bits`` bits.

    If ``bits`` is None, each sequence is a single block.
    """
    if bits:
        spans = spans.withColumn("place", shiftright("place", bits))
    window = Window.partitionBy([*within, "place"] if bits else [*within]).orderBy(
        "low"
    )
    lead_lag_exprs = {
        "next_low": lead("low"),
        "value_after": lead("low_value"),
        "last_high": lag("high"),
    }
    with_neighbours = spans.withColumns(
        {name: column.over(window) for name, column in lead_lag_exprs.items()}
    )
    return with_neighbours.filter(
        f"last_high IS NULL OR next_low IS NULL OR {_BEFORE_GAP}"
    )


def with_preceding_max(
    rows: DataFrame,
    number: str,
    value: str,
    within: Sequence[str],
    level_bits: Sequence[int] = _LEVEL_BITS,
) -> DataFrame:
    """Add ``earlier_max``, the maximum ``value`` over all lower sequence numbers.

    Rows with the same number must be exact duplicates and are deduplicated. A single shuffle by block serves
    both the deduplication, which starts map-side, and the window.
    """
    preceding_window = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    if not level_bits:
        return rows.withColumn(
            "earlier_max", F.max(value).over(preceding_window.partitionBy(*within))
        )
    block_key = [*within, "block"]
    with_block = rows.withColumn("block", shiftright(number, level_bits[0]))
    summaries = materialize(
        with_block.groupBy(*within, col("block").alias(number)).agg(
            F.max(value).alias(value)
        )
    )
    prefix_maxima = with_preceding_max(
        summaries, number, value, within, level_bits[1:]
    ).selectExpr(*within, f"{number} AS block", "earlier_max AS carried_max")
    distinct_rows = collect_set(
        struct(*(name for name in rows.columns if name not in within))
    )
    return (
        with_block.groupBy(*block_key)
        .agg(distinct_rows.alias("members"))
        .select(*block_key, inline("members"))
        .withColumn(
            "block_max", F.max(value).over(preceding_window.partitionBy(*block_key))
        )
        .join(prefix_maxima, block_key)
        .selectExpr(*rows.columns, "greatest(block_max, carried_max) AS earlier_max")
    )
