"""Tests for loading labelled CSV files and preparing the training tables."""

import math

import pytest
from pyspark.sql.functions import col, substring_index

from tests.odd_tables import EDGE_CASE_ROWS, odd
from tests.support import collect_sorted_rows
from wardwatch.models.features import with_split
from wardwatch.operators.labelled_csv import parse_lines
from wardwatch.plans import training_data
from wardwatch.schemas import (
    HEALTH_EVENTS,
    TRAINING_EVENTS,
    TRAINING_LINES,
    UNDATED_EVENTS,
)
from wardwatch.session import default_settings
from wardwatch.sources.csv_files import read_lines


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, line_end):
    for file_name, _, text in EDGE_CASE_ROWS[TRAINING_LINES]:
        with (tmp_path / file_name).open("a", encoding="utf-8", newline="") as file:
            file.write(text + line_end)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = read_lines(spark, str(tmp_path)).withColumn(
            "file_name", substring_index("file_name", "/", -1)
        )
        assert collect_sorted_rows(lines_df) == EDGE_CASE_ROWS[TRAINING_LINES]


def test_every_line_is_loaded_or_quarantined(deploy):
    deployment = deploy(odd(TRAINING_LINES))
    training_data.load_labelled_lines(deployment)
    parsed_df = parse_lines(deployment.training_lines())
    valid_df = deployment.read(training_data.LABELLED_EVENTS)
    assert collect_sorted_rows(valid_df) == collect_sorted_rows(
        parsed_df.filter("status = 'ok'").select(valid_df.columns)
    )
    rejected_lines = collect_sorted_rows(
        deployment.read(training_data.REJECTED_LINES).select(
            *TRAINING_LINES.columns, "status"
        )
    )
    assert valid_df.count() + len(rejected_lines) == parsed_df.count()
    assert {line[:3] for line in rejected_lines} < set(EDGE_CASE_ROWS[TRAINING_LINES])
    assert {line[3] for line in rejected_lines} == {
        "bad_fields",
        "bad_timestamp",
        "bad_label",
    }


def test_feature_vectors_contain_all_eight_columns_in_order(deploy):
    deployment = deploy(odd(HEALTH_EVENTS, TRAINING_EVENTS))
    vectors = training_data.save_feature_vectors(deployment).collect()
    assert all(list(row.features) == list(row[1:9]) for row in vectors)
    ids = [row.id for row in vectors + deployment.read(UNDATED_EVENTS).collect()]
    assert sorted(ids) == sorted(row[0] for row in EDGE_CASE_ROWS[HEALTH_EVENTS])


def test_train_split_is_about_80_percent_overall_and_per_subset(spark, medium_dir):
    rows = collect_sorted_rows(training_data.train_validation_split(spark, medium_dir))
    rows_by_label = [
        [row for row in rows if row[1] == label] for label in {row[1] for row in rows}
    ]
    for subset in (
        rows,
        rows[: len(rows) // 2],
        rows[len(rows) // 2 :],
        *rows_by_label,
    ):
        train_fraction = sum(split == "train" for *_, split in subset) / len(subset)
        assert abs(train_fraction - 0.8) <= 2 / math.sqrt(len(subset))


def test_split_preserves_all_rows_and_is_independent_of_order_and_partitioning(deploy):
    deployment = deploy(odd(TRAINING_EVENTS))
    written_df = training_data.save_split(deployment)
    assert (
        collect_sorted_rows(written_df.drop("split")) == EDGE_CASE_ROWS[TRAINING_EVENTS]
    )
    repartitioned_df = with_split(
        deployment.read(TRAINING_EVENTS).repartition(7), TRAINING_EVENTS.key
    )
    for split, table in training_data.SPLIT_TABLES.items():
        assert collect_sorted_rows(deployment.read(table)) == collect_sorted_rows(
            repartitioned_df.filter(col("split") == split).drop("split")
        )
