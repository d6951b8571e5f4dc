"""Tests that table writes are atomic and idempotent per batch."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import (
    append_parquet_file,
    create_df,
    collect_sorted_rows,
    stopped_at,
)
from wardwatch.schemas import TableSchema
from wardwatch.sources import tables
from wardwatch.sources.commits import ConcurrentWriteError, Folder
from wardwatch.sources.tables import read_table

COUNTS = TableSchema("counts", "id bigint, n bigint", key=("id",))


@pytest.fixture
def counts(spark):
    return lambda *rows: create_df(spark, COUNTS.ddl, rows)


def test_folder_glob_handles_names_with_commas_and_spaces(spark, tmp_path):
    names = ["a,b", "c, d", "é"]
    for name in names:
        (tmp_path / name).mkdir()
    assert Folder(spark, str(tmp_path)).glob("*") == [
        f"file:{tmp_path}/{name}" for name in names
    ]
    assert Folder(spark, f"{tmp_path}/absent").glob("*") == []


def test_new_table_is_empty_with_declared_schema(deploy):
    table = deploy({}).table(COUNTS).create()
    assert table.is_new()
    assert table.read().dtypes == [("id", "bigint"), ("n", "bigint")]
    assert collect_sorted_rows(table.read()) == []
    assert table.last_serial("id") == 0


def test_sparse_table_writes_many_partitions_to_single_file(spark, deploy):
    df = spark.range(0, 40, numPartitions=20).withColumn("n", lit(1))
    written_df = deploy({}).table(replace(COUNTS, sparse=True)).append(df)
    assert (len(written_df.inputFiles()), written_df.count()) == (1, 40)


def test_append_is_idempotent_per_batch(deploy, counts):
    table = deploy({}).table(COUNTS)
    table.append(counts((1, 10)), batch="query-1")
    assert collect_sorted_rows(table.append(counts((1, 99)), batch="query-1")) == [
        (1, 10)
    ]
    table.append(counts((2, 20)), batch="query-11")
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]


def test_stream_deduplicates_keys_only_against_other_writers(
    deploy, counts, monkeypatch
):
    table = deploy({}).table(COUNTS)
    with monkeypatch.context() as patch:
        patch.delattr(tables, "without_known")
        table.append_new(counts((1, 10)), batch="first-0")
        table.append_new(counts((2, 20)), batch="first-1")
    table.append_new(counts((2, 21), (3, 30)))
    table.append_new(counts((1, 11), (4, 40)), batch="second-0")
    table.append_new(counts((3, 31), (4, 41), (5, 50)), batch="first-2")
    assert collect_sorted_rows(table.read()) == [
        (1, 10),
        (2, 20),
        (3, 30),
        (4, 40),
        (5, 50),
    ]


def test_imported_rows_are_read_in_place_and_never_modified(
    spark, deploy, inbox, counts
):
    table = deploy({COUNTS: [(1, 10), (7, None)]}).table(COUNTS)
    assert collect_sorted_rows(table.append_new(counts((7, 70), (8, 80)))) == [(8, 80)]
    assert collect_sorted_rows(table.append_new(counts((8, 81)))) == []
    assert collect_sorted_rows(table.read()) == [(1, 10), (7, None), (8, 80)]
    assert table.last_serial("id") == 8
    table.replace(counts((2, 20)))
    assert collect_sorted_rows(table.read()) == [(2, 20)]
    assert collect_sorted_rows(read_table(spark, str(inbox), COUNTS)) == [
        (1, 10),
        (7, None),
    ]


def test_read_snapshot_is_isolated_from_later_writes(deploy, inbox, counts):
    table = deploy({COUNTS: [(1, 10)]}).table(COUNTS)
    snapshot_df = table.read()
    append_parquet_file(inbox, COUNTS, [(2, 20)])
    table.replace(counts((3, 30)))
    assert collect_sorted_rows(snapshot_df) == [(1, 10)]


def test_failed_replace_preserves_existing_rows(deploy, counts):
    table = deploy({}).table(COUNTS)
    table.append(counts((1, 10)))
    with stopped_at(COUNTS.name):
        table.replace(counts((2, 20)))
    assert collect_sorted_rows(table.read()) == [(1, 10)]


def test_rewrite_fails_on_concurrent_append_without_losing_rows(deploy, counts):
    table = deploy({COUNTS: [(1, 10)]}).table(COUNTS)

    def transform_with_concurrent_append(df):
        table.append(counts((2, 20)))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(transform_with_concurrent_append)
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]


def test_keyed_table_keeps_latest_change_per_key_across_compaction(
    deploy, counts, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    table = deploy({}).keyed_table(COUNTS)
    table.accumulate(counts((1, 1), (2, 1), (3, 1)), "a", n=F.sum)
    table.upsert(counts((2, None)).withColumn("is_removed", lit(True)), "b")
    assert collect_sorted_rows(table.read()) == [(1, 1), (3, 1)]
    for batch in "ccd":
        table.accumulate(counts((1, 10), (2, 10)), batch, n=F.sum)
    assert collect_sorted_rows(table.read()) == [(1, 21), (2, 20), (3, 1)]


def test_commit_number_conflict_fails_one_writer(deploy, counts, monkeypatch):
    table = deploy({COUNTS: [(1, 10)]}).table(COUNTS)
    original_publish = Folder.publish

    def publish_after_concurrent_append(*args):
        monkeypatch.undo()
        table.append(counts((2, 20)), batch="stream-0")
        return original_publish(*args)

    monkeypatch.setattr(Folder, "publish", publish_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(lambda df: df)
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]


def test_last_serial_is_max_across_commits_and_newly_imported_files(
    deploy, inbox, counts
):
    table = deploy({COUNTS: [(1, 0)]}).table(COUNTS)
    table.append(counts((9, 0)))
    table.append(counts((2, 0)))
    assert table.last_serial("id") == 9
    append_parquet_file(inbox, COUNTS, [(30, 0)])
    assert table.last_serial("id") == 30


def test_small_batches_avoid_full_commit_listing_and_table_rewrite(
    spark, deploy, counts, monkeypatch, as_if_large
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 3)
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 10_000)
    table = deploy({}).keyed_table(COUNTS)
    table.upsert(spark.range(100_000).withColumn("n", lit(1)), "stream-0")
    for batch_id in range(1, 10):
        table.upsert(counts((100_000 + batch_id, 1)), f"stream-{batch_id}")
    files_before = set(table.read().inputFiles())
    original_glob = Folder.glob
    glob_patterns = []

    def recording_glob(folder, pattern):
        glob_patterns.append(pattern)
        return original_glob(folder, pattern)

    monkeypatch.setattr(Folder, "glob", recording_glob)
    for batch_id in range(10, 13):
        table.accumulate(counts((5, 1)), f"stream-{batch_id}", n=F.sum)
    new_files = set(table.read().inputFiles()) - files_before
    assert not any(pattern.startswith("commit=*") for pattern in glob_patterns)
    assert (
        all("write=all" in file for file in new_files)
        and spark.read.parquet(*new_files).count() < 40_000
    )
    assert collect_sorted_rows(table.read().filter("n <> 1")) == [(5, 4)]
    assert table.read().count() == 100_009
