"""Check that shards contain every row exactly once, are balanced by size, and rebalance with little data movement."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import row_multiset, table
from wardwatch.llm.sharding import SlotMapStore, assign_shards, rebalance, write_shards


def compute_shard_sizes(slot_to_shard, slot_bytes):
    totals = Counter()
    for shard, size in zip(slot_to_shard, slot_bytes):
        totals[shard] += size
    return totals


def test_write_shards_preserves_rows_with_contiguous_positions_and_balanced_sizes(
    spark, tmp_path, as_if_large
):
    rng = random.Random(6)
    rows = [
        (doc_id, "copy" * 50 if doc_id % 3 == 0 else "é" * rng.randint(0, 300))
        for doc_id in range(3000)
    ]
    rows += [
        (None, None),
        (None, "x"),
        (None, ""),
        (1, "other"),
        (5000, "long " * 10_000),
        *rows[:5],
    ]
    sharded_df = write_shards(
        table(spark, rows),
        f"{tmp_path}/shards",
        SlotMapStore(spark, f"{tmp_path}/maps"),
        7,
    )
    assert row_multiset(sharded_df, "doc_id", "text", "slot") == Counter(
        (*row, "extra") for row in rows
    )
    rows_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(7))
    for shard_rows in rows_by_shard.values():
        assert sorted(row.position for row in shard_rows) == list(
            range(len(shard_rows))
        )
    sizes = [
        sum(len((row.text or "").encode()) + 16 for row in shard_rows)
        for shard_rows in rows_by_shard.values()
    ]
    assert max(sizes) < 1.02 * min(sizes)


def test_balanced_slot_map_is_reused_and_adding_shard_creates_new_version(
    spark, tmp_path
):
    docs_df = table(spark, [(doc_id, "text") for doc_id in range(5000)])
    store = SlotMapStore(spark, str(tmp_path), 512)
    initial_df, rerun_df, resharded_df = (
        assign_shards(docs_df, store, n_shards) for n_shards in (4, 4, 5)
    )
    assert row_multiset(initial_df, "doc_id", "shard", "map_version") == row_multiset(
        rerun_df, "doc_id", "shard", "map_version"
    )
    assert [slot_map.version for slot_map in store.history()] == [0, 1]
    assert (
        900
        < (
            row_multiset(resharded_df, "doc_id", "shard")
            - row_multiset(initial_df, "doc_id", "shard")
        ).total()
        < 1150
    )
    with pytest.raises(ValueError, match="cannot change"):
        assign_shards(docs_df, SlotMapStore(spark, str(tmp_path), 256), 5)


@pytest.mark.parametrize("n_shards", [30, 40, 41])
def test_rebalance_moves_near_minimal_bytes(n_shards):
    rng = random.Random(7)
    before = rebalance([None] * 4096, [rng.randint(0, 1000) for _ in range(4096)], 40)
    skewed_bytes = [rng.randint(0, 1000) * (3 if shard < 4 else 1) for shard in before]
    after = rebalance(before, skewed_bytes, n_shards)
    mean = sum(skewed_bytes) / n_shards
    assert sorted(compute_shard_sizes(after, skewed_bytes)) == list(range(n_shards))
    assert all(
        abs(load - mean) <= 0.01 * mean
        for load in compute_shard_sizes(after, skewed_bytes).values()
    )
    excess_bytes = sum(
        load if shard >= n_shards else max(load - mean, 0)
        for shard, load in compute_shard_sizes(before, skewed_bytes).items()
    )
    assert (
        sum(size for size, old, new in zip(skewed_bytes, before, after) if old != new)
        < 1.2 * excess_bytes
    )


def test_empty_input_produces_uniform_slot_map_and_no_rows(spark, tmp_path):
    store = SlotMapStore(spark, f"{tmp_path}/maps", 64)
    assert write_shards(table(spark, []), f"{tmp_path}/shards", store, 4).isEmpty()
    assert Counter(store.history()[0].shard_of) == dict.fromkeys(range(4), 16)
