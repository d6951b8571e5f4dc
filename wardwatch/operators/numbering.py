"""Assign consecutive row numbers without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from wardwatch.functions.literals import array_literal
from wardwatch.operators.joins import skew_safe_left_join
from wardwatch.session import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def with_row_numbers(rows: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Number ``rows`` in their current order. They must be cached or materialized so their partitioning is stable.

    Only one count per partition is collected. Each partition is then offset by the row count of those before it.
    """
    partition_sizes = dict(rows.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    partition_offset = array_literal(offsets, "bigint")[spark_partition_id()]
    return rows.withColumn(output_col, partition_offset + expr(_ROW_IN_PARTITION))


def with_rank(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Number ``rows`` using a range-partitioned sort on ``order_by``, which must have no ties."""
    return with_row_numbers(materialize(rows.orderBy(*order_by)), output_col, start)


def with_rank_within(
    rows: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Number the rows within each group, sorted by ``order_by``. Large groups are spread across partitions."""
    ranked_df = with_rank(rows, [group_col, *order_by], output_col)
    group_offsets = ranked_df.groupBy(group_col).agg(
        F.min(output_col).alias("group_first")
    )
    joined_df = skew_safe_left_join(
        ranked_df, group_offsets, [group_col], spread_by=output_col
    )
    return joined_df.withColumn(
        output_col, expr(f"{output_col} - group_first + {start}")
    ).drop("group_first")
