"""Deduplicate redelivered topic records so that each is counted once.

Duplicates are removed map-side before any shuffle, so a record costs one shuffled row per task
regardless of how often it was delivered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, lit, pmod

from wardwatch.schemas import EVENT_KEY, RECORD_KEY

MASK_KEY = ("partition_id", "offset_block")

_MAX_SCAN_RANGES = 64
_OFFSET_BLOCK = "shiftright(msg_offset, 6) AS offset_block"
_OFFSET_BIT = "shiftleft(1L, CAST(msg_offset & 63 AS INT))"


def distinct_records(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by record key."""
    return messages.dropDuplicates(list(RECORD_KEY))


def distinct_items(items: DataFrame) -> DataFrame:
    """Deduplicate parsed items by event key. Only columns used downstream are shuffled."""
    return items.dropDuplicates(list(EVENT_KEY))


def build_offset_masks(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Encode the offsets of ``records`` as a bitmap, with one 64-bit ``mask`` per partition and offset block."""
    offset_bits = records.selectExpr(
        *RECORD_KEY, _OFFSET_BLOCK, f"{_OFFSET_BIT} AS mask"
    )
    return offset_bits.groupBy(*MASK_KEY).agg(bit_or("mask").alias("mask"), *aggregates)


def count_offsets_from(start_col: str) -> Column:
    """Return an aggregate that counts the offsets in the masks at or above ``start_col``."""
    return expr(
        f"""sum(CASE WHEN offset_block > shiftright({start_col}, 6) THEN bit_count(mask)
                               WHEN offset_block < shiftright({start_col}, 6) THEN 0
                               ELSE bit_count(shiftrightunsigned(mask, CAST({start_col} & 63 AS INT))) END)"""
    )


def exclude_seen_offsets(records: DataFrame, masks: DataFrame) -> DataFrame:
    """Filter already deduplicated ``records`` to those whose offset bit is not set in ``masks``.

    Each topic partition's block range is pushed down to the scan of ``masks``. The number of ranges is capped at
    ``_MAX_SCAN_RANGES``, so several partitions may share one.
    """
    with_block = records.selectExpr("*", _OFFSET_BLOCK)
    bounds = [agg_fn(name) for name in MASK_KEY for agg_fn in (F.min, F.max)]
    ranges = (
        with_block.groupBy(pmod("partition_id", lit(_MAX_SCAN_RANGES)))
        .agg(*bounds)
        .collect()
    )
    predicates = [
        "partition_id BETWEEN {} AND {} AND offset_block BETWEEN {} AND {}".format(
            *row[1:]
        )
        for row in ranges
    ]
    with_mask = with_block.join(
        masks.filter(" OR ".join(predicates) or "false"), list(MASK_KEY), "left"
    )
    return with_mask.filter(f"(coalesce(mask, 0) & {_OFFSET_BIT}) = 0").select(
        records.columns
    )
