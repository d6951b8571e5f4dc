"""Join helpers that salt skewed keys and broadcast small tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

MAX_BROADCAST_BYTES = 32 * 2**20
HOT_KEY_SHARE = 0.001

_FIXED_BYTES_PER_VALUE = 16


def _value_bytes(value: str, data_type: DataType) -> str:
    """Return SQL that estimates the in-memory size of the expression ``value``, in bytes."""
    variable_sizes = []
    if isinstance(data_type, StringType | BinaryType):
        variable_sizes = [f"coalesce(octet_length({value}), 0)"]
    elif isinstance(data_type, StructType):
        variable_sizes = [
            _value_bytes(f"{value}.{field.name}", field.dataType) for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        item_bytes = _value_bytes("item", data_type.elementType)
        variable_sizes = [
            f"coalesce(aggregate({value}, 0L, (total, item) -> total + {item_bytes}), 0)"
        ]
    return " + ".join([f"{_FIXED_BYTES_PER_VALUE}L", *variable_sizes])


def _total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``rows``, in bytes."""
    column_sizes = [_value_bytes(field.name, field.dataType) for field in rows.schema]
    return expr(
        f"coalesce(sum({' + '.join([f'{_FIXED_BYTES_PER_VALUE}L', *column_sizes])}), 0)"
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size of ``rows`` is within the broadcast threshold."""
    return rows.agg(_total_bytes(rows)).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough. The size check evaluates it, so materialize it first."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def skew_safe_left_join(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``dimension`` to ``facts``, whose join keys may be heavily skewed or null.

    A small dimension is broadcast. Otherwise, hot keys are salted with a hash of the ``spread_by`` column to spread
    their facts across the shuffle partitions, and only the dimension rows for those keys are replicated.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(key), "left")
    key_hash = xxhash64(*key)
    hot_key_hashes = (
        facts.select(key_hash.alias("key_hash"))
        .freqItems(["key_hash"], HOT_KEY_SHARE)
        .first()[0]
    )
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(key_hash.isin(hot_key_hashes), num_partitions).otherwise(1)
    salted_facts = facts.withColumn("salt", pmod(F.hash(spread_by), num_salts))
    replicated_dimension = dimension.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [*key, "salt"], "left").drop("salt")


def prefilter_by_keys(
    existing_df: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter the large ``existing_df`` to a superset of its records that share a key with ``rows``, without a shuffle.

    Each key column's min/max range is pushed down to the scan. If the keys are small enough, a broadcast semi-join
    is applied too. As in a join, null keys never match.
    """
    keys_df = rows.select(*key)
    range_exprs = [
        expr(f"CAST(array(min({name}), max({name})) AS ARRAY<STRING>)") for name in key
    ]
    key_bytes, *ranges = keys_df.agg(_total_bytes(keys_df), *range_exprs).first()
    for (name, data_type), (low, high) in zip(keys_df.dtypes, ranges):
        existing_df = existing_df.filter(
            col(name).between(lit(low).cast(data_type), lit(high).cast(data_type))
        )
    if key_bytes > MAX_BROADCAST_BYTES:
        return existing_df
    return existing_df.join(broadcast(keys_df), list(key), "left_semi")


def without_known(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` on ``key`` against ``existing_df``, which may be much larger."""
    return rows.join(
        prefilter_by_keys(existing_df.select(*key), rows, key), list(key), "left_anti"
    )
