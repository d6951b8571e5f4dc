"""Spark session setup, the shared checkpoint directory, and helpers for reusing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# A cached batch is read a few times and unpersisted, so compression is not worth the cost. Coalescing its small
# partitions reduces the number of files that a small batch writes.
SHORT_LIVED_CACHE_CONFIG = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

SESSION_DEFAULTS = {
    **SHORT_LIVED_CACHE_CONFIG,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column costs more than planning a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On a local file system, Hadoop without its native library forks a process for every file it creates and several
# for every rename by a streaming query. These settings minimize that overhead.
LOCAL_FS_STREAMING_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
LOCAL_FS_CONFIG = {
    **LOCAL_FS_STREAMING_CONFIG,
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def build_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended configuration. The jobs also run on any other session."""
    options = {**SESSION_DEFAULTS, **(config or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def create_local_session(
    app_name: str, cores: int, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session for development and tests."""
    local_config = {
        **LOCAL_FS_CONFIG,
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Opening a local file is cheap, so even a table of a few megabytes is worth several tasks.
        "spark.sql.files.openCostInBytes": "1m",
    }
    return build_session(app_name, {**local_config, **(config or {})})


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to any unset SQL config keys for the duration of a ``with`` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wardwatch-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder, where losing an executor cannot change them."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    if rows.storageLevel.useMemory:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
