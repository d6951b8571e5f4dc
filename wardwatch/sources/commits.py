"""Atomic writes to a directory.

A write goes to a hidden staging directory that is renamed into place on completion, so readers never see
partial output. Like Structured Streaming checkpoints, this requires a file system with atomic renames.
Nothing is ever deleted or modified in place: newer commits supersede older ones.

A commit is stored at ``commit=<number>/write=<add|all>[-<batch>]``. The rename targets the outer directory, whose
name is the same for every writer, so when two writers race for a commit number exactly one succeeds.
"""

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

APPEND_COMMITS_GLOB = "commit=*/write=add*"
OVERWRITE_COMMITS_GLOB = "commit=*/write=all*"

_METADATA_FILE = "_note.json"


class ConcurrentWriteError(RuntimeError):
    """Another run committed first. No data from this write is visible, so the job is safe to retry."""


class Folder:
    """A path on any Hadoop-compatible file system.

    Commits are immutable, so each instance caches their metadata. A service that reuses an instance only has to
    load the new commits in each batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.known_commits: list[Commit] = []
        # Maps a column name to the paths already scanned and the maximum value found in them.
        self.known_serials: dict[str, tuple[frozenset[str], int | None]] = {}

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path(self.path))

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path(self.path))

    def is_on_plain_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path(self.path))

    def size_of(self, path: str) -> int:
        return self._files.getFileStatus(self._hadoop_path(path)).getLen()

    def write_note(self, path: str, metadata: Any) -> None:
        """Write a small JSON metadata file alongside the data in the directory ``path``."""
        stream = self._files.create(
            self._hadoop_path(f"{path}/{_METADATA_FILE}"), False
        )
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self, path: str) -> Any:
        stream = self._files.open(self._hadoop_path(f"{path}/{_METADATA_FILE}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``."""
        statuses = self._files.globStatus(self._hadoop_path(f"{self.path}/{pattern}"))
        if not statuses:
            return []
        # Fetch the paths as a single string, "{uri,uri}", to avoid one JVM round trip per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return sorted(re.split(r",(?=[\w+.-]+:/)", listing))

    def staging_path(self) -> str:
        """Return a unique staging path under this directory, hidden from Spark readers."""
        return f"{self.path}/_staging-{uuid.uuid4().hex}"

    def publish(self, staging_dir: str, name: str) -> str:
        """Rename ``staging_dir`` to ``name`` under this directory. The target must not already exist."""
        path = f"{self.path}/{name}"
        source = self._hadoop_path(staging_dir)
        target = self._hadoop_path(path)
        renamed = not self._files.exists(target) and self._files.rename(source, target)
        # If the target was created between the check and the rename, Hadoop moved the staging directory inside it.
        if not renamed or self._files.exists(
            self._hadoop_path(target, source.getName())
        ):
            raise ConcurrentWriteError(f"another run has written {path}")
        return path


@dataclass(frozen=True)
class Commit:
    """A completed write."""

    path: str
    number: int
    replaces: bool
    batch: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        number, _, write_spec = path.rpartition("/commit=")[2].partition("/write=")
        mode, _, batch = write_spec.partition("-")
        return cls(path, int(number), mode == "all", batch)

    def shares_stream_with(self, batch: str) -> bool:
        """Return whether this commit is from the same stream as ``batch``. Batches are named ``<stream>-<number>``."""
        stream = batch.rpartition("-")[0]
        return bool(stream) and self.batch.rpartition("-")[0] == stream


class CommitSnapshot:
    """A point-in-time snapshot of the commits in a directory."""

    def __init__(self, folder: Folder):
        self._folder = folder
        commits = folder.known_commits or [
            Commit.at(path) for path in folder.glob("commit=*/write=*")
        ]
        while commits and (
            next_paths := folder.glob(
                f"{_commit_folder_name(commits[-1].number + 1)}/write=*"
            )
        ):
            commits = [*commits, Commit.at(next_paths[0])]
        self.all = folder.known_commits = commits

    @property
    def next_number(self) -> int:
        return self.all[-1].number + 1 if self.all else 0

    @property
    def current(self) -> list[Commit]:
        """The latest overwrite commit, if any, and all subsequent append commits."""
        start = max(
            (index for index, commit in enumerate(self.all) if commit.replaces),
            default=0,
        )
        return self.all[start:]

    def of_batch(self, batch: str) -> Commit | None:
        return next(
            (
                commit
                for commit in reversed(self.all)
                if batch and commit.batch == batch
            ),
            None,
        )

    def add(
        self, write_fn: Callable[[str], object], *, replaces: bool, batch: str = ""
    ) -> Commit:
        """Call ``write_fn`` with a staging path and commit its output, unless ``batch`` is already committed."""
        if existing_commit := self.of_batch(batch):
            return existing_commit
        staging_dir = self._folder.staging_path()
        name = "-".join(filter(None, ["write=all" if replaces else "write=add", batch]))
        write_fn(f"{staging_dir}/{name}")
        return Commit.at(
            f"{self._folder.publish(staging_dir, _commit_folder_name(self.next_number))}/{name}"
        )


def _commit_folder_name(number: int) -> str:
    return f"commit={number:010d}"
