"""Tests for session helpers: shared storage for intermediate results, config defaults and concurrent actions."""

from unittest import mock

import pytest

from wardwatch.session import (
    default_settings,
    materialize,
    run_concurrently,
    scratch_dir,
    shared_dir,
)
from wardwatch.sources.commits import Folder


def _mock_cluster_session(checkpoint_dir: str | None) -> mock.Mock:
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(_mock_cluster_session(None))
    cluster_session = _mock_cluster_session("hdfs:///shared")
    shared_dir(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_materialize_computes_once_and_writes_to_shared_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_dir(spark)
    folder = Folder(spark, shared_dir(spark))
    paths_before = set(folder.glob("*"))
    df = materialize(
        spark.range(3).selectExpr(
            "java_method('java.util.UUID', 'randomUUID') AS token"
        )
    )
    assert set(folder.glob("*")) - paths_before
    assert df.collect() == df.select("*").collect()


def test_default_settings_preserve_session_config_and_reset_on_exit(spark):
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.minPartitionNum": "3",
    }
    original_values = [spark.conf.get(name, None) for name in defaults]
    with default_settings(spark, defaults):
        assert [spark.conf.get(name) for name in defaults] == [original_values[0], "3"]
    assert [spark.conf.get(name, None) for name in defaults] == original_values


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(1).count]) == [
        2,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
