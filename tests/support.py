"""Test helpers for building small tables, injecting job failures, and comparing Spark and DuckDB results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wardwatch.schemas import INPUT_TABLES, TableSchema
from wardwatch.sources.commits import Folder
from wardwatch.sources.tables import table_path

# A Monday.
START = datetime(2024, 12, 2)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def event(
    id_,
    time=START,
    location="Paris",
    severity="low",
    event_type="vaccination",
    details=None,
) -> tuple:
    """Build a ``health_events`` row."""
    return id_, event_type, severity, details, location, time


def create_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows, filling missing trailing columns with nulls."""
    column_types = TableSchema("rows", ddl).types
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    return pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def append_parquet_file(
    data_dir: Path | str, schema: TableSchema, rows: Iterable[Sequence]
) -> None:
    """Atomically add one Parquet file to a table in ``data_dir``, so streaming readers never see a partial file."""
    table_dir = Path(table_path(str(data_dir), schema))
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / f"_{uuid.uuid4().hex}"
    pq.write_table(create_arrow_table(schema.ddl, rows), staging_path)
    staging_path.rename(table_dir / f"part{staging_path.name}.parquet")


@contextmanager
def stopped_at(sink: str, *, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure when the job in the ``with`` block commits to the table or directory named ``sink``."""
    original_publish = Folder.publish

    def publish_with_failure(folder: Folder, staged: str, name: str) -> str:
        if Path(folder.path).stem != sink:
            return original_publish(folder, staged, name)
        if after_commit:
            original_publish(folder, staged, name)
        raise OSError("stopped by the test")

    with mock.patch.object(Folder, "publish", publish_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and floating-point columns as the last sort keys."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in column_order
        ],
    )


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for schema in INPUT_TABLES:
            path = Path(table_path(str(data_dir), schema))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(schema.name)
        return connection.sql(statement).to_arrow_table()


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert actual.num_rows == expected.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as text."""
    return df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {rows}", rows=df
    ).first()[0]


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the ``with`` block."""
    spark_context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    stages = []
    spark_context.addJobTag(tag)
    try:
        yield stages
    finally:
        spark_context.removeJobTag(tag)
    spark_context.listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    # Spark evicts skipped stages first when the status store reaches its retention limit.
    retained_ids = [
        stage_id
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id).isDefined()
    ]
    attempts = map(spark_context.statusStore().lastStageAttempt, retained_ids)
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
