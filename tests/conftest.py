"""Shared fixtures for the Spark session, test data directories and deployments."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import EDGE_CASE_ROWS
from tests.support import append_parquet_file
from wardwatch.deployment import Deployment
from wardwatch.operators import joins
from wardwatch.schemas import LOCATION_COORDINATES, MODEL_NODES, TableSchema
from wardwatch.session import default_settings, create_local_session
from wardwatch.settings import Settings
from wardwatch.sources.tables import table_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={spark_dir / 'derby.log'}",
        # Use a zone with a large UTC offset and daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_local_session("wardwatch-tests", 4, config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _test_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset with enough labelled rows for the model to reach its expected accuracy."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for schema, rows in EDGE_CASE_ROWS.items():
        append_parquet_file(data_dir, schema, rows[::2])
        append_parquet_file(data_dir, schema, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create the dataset of a new deployment: all tables are empty except model nodes and location coordinates."""
    data_dir = tmp_path_factory.mktemp("empty")
    for schema, rows in EDGE_CASE_ROWS.items():
        append_parquet_file(
            data_dir,
            schema,
            rows if schema in (MODEL_NODES, LOCATION_COORDINATES) else [],
        )
    return str(data_dir)


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Simulate large inputs by disabling broadcast joins and shuffle partition coalescing."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    """Return the per-test directory for input tables."""
    return tmp_path / "in"


@pytest.fixture
def deploy(
    spark: SparkSession, tmp_path: Path, inbox: Path
) -> Callable[..., Deployment]:
    """Return a factory that builds a deployment whose input tables contain the given rows."""

    def build_deployment(
        tables: Mapping[TableSchema, Sequence[tuple]], **settings
    ) -> Deployment:
        for schema, rows in tables.items():
            append_parquet_file(inbox, schema, rows)
        input_paths = {schema.name: table_path(str(inbox), schema) for schema in tables}
        return Deployment(
            spark,
            Settings(str(tmp_path / "out"), input_paths, **{"drain": True, **settings}),
        )

    return build_deployment
