"""ID sets stored as bitmaps, for testing membership in a large set without shuffling the input rows.

A set has one row per non-empty ``id_block`` of 64 consecutive IDs. It is exact for any IDs, and sequential IDs
need up to 64 times fewer rows than a plain list. A null ID is never a member.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardwatch.operators.joins import broadcast_if_small
from wardwatch.session import materialize

_BLOCK_INDEX_SQL = "shiftright(id, 6)"
_BIT_MASK_SQL = "shiftleft(1L, int(id & 63))"


def build_id_set(df: DataFrame) -> DataFrame:
    """Build an ID set from the non-null values of the ``id`` column."""
    blocks = df.filter("id IS NOT NULL").groupBy(
        expr(f"{_BLOCK_INDEX_SQL} AS id_block")
    )
    return blocks.agg(expr(f"bit_or({_BIT_MASK_SQL}) AS id_mask"))


def difference(id_set: DataFrame, other_set: DataFrame) -> DataFrame:
    """Return the set of IDs that are in ``id_set`` but not in ``other_set``."""
    joined_df = id_set.join(
        other_set.withColumnRenamed("id_mask", "other_mask"), "id_block", "left"
    )
    return joined_df.selectExpr(
        "id_block", "id_mask & ~coalesce(other_mask, 0L) AS id_mask"
    ).filter("id_mask <> 0")


def with_membership(df: DataFrame, id_set: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean ``output_col`` for whether each row's ``id`` is in ``id_set``. The set is materialized eagerly."""
    joined_df = df.join(
        broadcast_if_small(materialize(id_set)),
        expr(f"{_BLOCK_INDEX_SQL} = id_block"),
        "left",
    )
    return joined_df.withColumn(
        output_col, expr(f"coalesce((id_mask & {_BIT_MASK_SQL}) <> 0, false)")
    ).drop("id_block", "id_mask")
