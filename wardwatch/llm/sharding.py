"""Size-balanced sharding that can be rebalanced with little data movement.

Each document id hashes permanently to one of a fixed number of virtual slots, and a small map assigns slots to shards.
When the corpus grows unevenly or the shard count changes, a few slots are reassigned and the map is saved as a new
version. Only per-slot totals are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    ifnull,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from wardwatch.functions.literals import array_literal, create_literal_df
from wardwatch.sources.commits import Commit, CommitSnapshot, Folder

VIRTUAL_SLOTS = 8192
# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean size.
TOLERANCE = 0.01
ROW_OVERHEAD_BYTES = 16

_SLOT_MAP_SCHEMA = "virtual_slot int, shard int"


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slot to shard at a given ``version``."""

    version: int
    shard_of: tuple[int, ...]


def row_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-row overhead."""
    return ifnull(octet_length("text"), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES


def virtual_slot(n_slots: int) -> Column:
    """Hash a row to a slot by id, which spreads out duplicate texts, or by text if the id is null."""
    row_hash = when(col("doc_id").isNull(), xxhash64("text")).otherwise(
        xxhash64("doc_id")
    )
    return pmod(row_hash, lit(n_slots)).cast("int")


def rebalance(
    slot_to_shard: Sequence[int | None], slot_bytes: Sequence[int], n_shards: int
) -> tuple[int, ...]:
    """Return an updated slot map in which shards 0 to ``n_shards`` - 1 are nearly equal in bytes.

    Slots without a valid shard are assigned to the least loaded one, largest first. Slots then move to the least loaded
    shard from the most loaded one with a movable slot, until the shards are within ``TOLERANCE`` or no move helps.
    """
    if not 0 < n_shards <= len(slot_bytes):
        raise ValueError(
            f"the number of shards must lie between 1 and the {len(slot_bytes)} virtual slots"
        )
    shards = range(n_shards)
    shard_slots = [
        {slot for slot, owner in enumerate(slot_to_shard) if owner == shard}
        for shard in shards
    ]
    loads = [sum(slot_bytes[slot] for slot in slots) for slots in shard_slots]

    def least_loaded_shard() -> int:
        return min(shards, key=lambda shard: (loads[shard], len(shard_slots[shard])))

    def assign_slot(slot: int, shard: int) -> None:
        shard_slots[shard].add(slot)
        loads[shard] += slot_bytes[slot]

    def find_best_move(target: int) -> tuple[int, int] | None:
        for source in sorted(shards, key=loads.__getitem__, reverse=True):
            imbalance = loads[source] - loads[target]
            movable_slots = [
                slot for slot in shard_slots[source] if 0 < slot_bytes[slot] < imbalance
            ]
            if movable_slots and imbalance > TOLERANCE * sum(loads) / n_shards:
                return source, min(
                    movable_slots,
                    key=lambda slot: (abs(imbalance - 2 * slot_bytes[slot]), slot),
                )
        return None

    unassigned_slots = [
        slot for slot, owner in enumerate(slot_to_shard) if owner not in shards
    ]
    for slot in sorted(unassigned_slots, key=slot_bytes.__getitem__, reverse=True):
        # Balance empty slots by slot count, because they will fill at the same rate.
        assign_slot(
            slot,
            (
                least_loaded_shard()
                if slot_bytes[slot]
                else min(shards, key=lambda shard: len(shard_slots[shard]))
            ),
        )
    while move := find_best_move(target := least_loaded_shard()):
        source, slot = move
        shard_slots[source].remove(slot)
        loads[source] -= slot_bytes[slot]
        assign_slot(slot, target)
    assignments = {slot: shard for shard in shards for slot in shard_slots[shard]}
    return tuple(assignments[slot] for slot in range(len(slot_bytes)))


class SlotMapStore:
    """Stores the versions of a corpus's slot map in a directory. Versions are immutable and written atomically."""

    def __init__(self, spark: SparkSession, path: str, n_slots: int = VIRTUAL_SLOTS):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.n_slots = n_slots

    def history(self) -> list[SlotMap]:
        """Return all versions, oldest first."""
        return [self._load(commit) for commit in CommitSnapshot(self._folder).all]

    def balanced_for(self, slot_bytes: Sequence[int], n_shards: int) -> SlotMap:
        """Return the latest map if it is balanced for ``slot_bytes``; otherwise rebalance and commit a new version."""
        commits = CommitSnapshot(self._folder)
        latest_map = self._load(commits.all[-1]) if commits.all else None
        slot_to_shard = rebalance(
            latest_map.shard_of if latest_map else [None] * self.n_slots,
            slot_bytes,
            n_shards,
        )
        if latest_map and latest_map.shard_of == slot_to_shard:
            return latest_map
        slot_map_df = create_literal_df(
            self._spark, enumerate(slot_to_shard), _SLOT_MAP_SCHEMA
        )
        return SlotMap(
            commits.add(slot_map_df.write.parquet, replaces=True).number, slot_to_shard
        )

    def _load(self, commit: Commit) -> SlotMap:
        rows = self._spark.read.schema(_SLOT_MAP_SCHEMA).parquet(commit.path).collect()
        if len(rows) != self.n_slots:
            raise ValueError(
                f"the stored map has {len(rows)} virtual slots, and that number cannot change"
            )
        return SlotMap(commit.number, tuple(shard for _, shard in sorted(rows)))


def assign_shards(docs: DataFrame, store: SlotMapStore, n_shards: int) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``position`` within the shard and ``map_version`` to every row of ``docs``.

    Reads ``doc_id`` and ``text``; the input must be deterministic. Existing columns with the new names are replaced.
    Positions are consecutive from 0, ordered by slot, id and text; duplicate rows are kept and are adjacent. The result
    is range-partitioned by shard and slot, so a large shard can span multiple tasks.
    """
    slot = virtual_slot(store.n_slots)
    slot_rows = [0] * store.n_slots
    slot_bytes = [0] * store.n_slots
    for index, n_rows, n_bytes in (
        docs.groupBy(slot).agg(count("*"), F.sum(row_size())).collect()
    ):
        slot_rows[index], slot_bytes[index] = n_rows, n_bytes
    slot_map = store.balanced_for(slot_bytes, n_shards)

    slot_offsets, shard_rows = [], [0] * n_shards
    for shard, n_rows in zip(slot_map.shard_of, slot_rows):
        slot_offsets.append(shard_rows[shard])
        shard_rows[shard] += n_rows
    position_in_slot = (
        row_number().over(
            Window.partitionBy("shard", "virtual_slot").orderBy("doc_id", "text")
        )
        - 1
    )
    return (
        docs.withColumn("virtual_slot", slot)
        .withColumn(
            "shard", array_literal(slot_map.shard_of, "int")[col("virtual_slot")]
        )
        .repartitionByRange("shard", "virtual_slot")
        .withColumn(
            "position",
            array_literal(slot_offsets, "bigint")[col("virtual_slot")]
            + position_in_slot,
        )
        .withColumn("map_version", lit(slot_map.version))
    )


def write_shards(
    docs: DataFrame, path: str, store: SlotMapStore, n_shards: int
) -> DataFrame:
    """Write ``assign_shards`` output to a new ``path``, one subdirectory per non-empty shard, and read it back."""
    sharded = assign_shards(docs, store, n_shards)
    sharded.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
