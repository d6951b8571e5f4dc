"""Parquet tables with idempotent writes.

Every write is one commit. A write with a ``batch`` ID is committed only once, however often it is retried,
which makes it safe to replay a micro-batch.
"""

import dataclasses
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from wardwatch.operators.joins import prefilter_by_keys, without_known
from wardwatch.schemas import INPUT_TABLES, TableSchema
from wardwatch.session import cached
from wardwatch.sources.commits import (
    APPEND_COMMITS_GLOB,
    OVERWRITE_COMMITS_GLOB,
    Commit,
    CommitSnapshot,
    Folder,
)

MAX_CHANGE_SETS = 32
# Compaction also rewrites files below this size, so that small files do not accumulate.
SMALL_FILE_BYTES = 4 * 2**20


def table_path(folder: str, schema: TableSchema) -> str:
    return f"{folder}/{schema.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read a plain Parquet table from ``data_dir``."""
    return _read_parquet(spark, [table_path(data_dir, schema)], schema)


def read_tables(
    spark: SparkSession, data_dir: str, *schemas: TableSchema
) -> list[DataFrame]:
    return [read_table(spark, data_dir, schema) for schema in schemas]


def list_input_tables(spark: SparkSession, folder: str) -> list[TableSchema]:
    """Return the schemas of the input tables that exist in ``folder``."""
    existing_schemas = [
        schema
        for schema in INPUT_TABLES
        if Folder(spark, table_path(folder, schema)).exists()
    ]
    if not existing_schemas:
        raise FileNotFoundError(f"{folder} holds none of the input tables")
    return existing_schemas


def _read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: TableSchema
) -> DataFrame:
    if not paths:
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in schema.types.items()
        ]
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
    return spark.read.schema(schema.ddl).parquet(*paths).selectExpr(*schema.columns)


def _cast_to_schema(rows: DataFrame, schema: TableSchema) -> DataFrame:
    return rows.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.types.items()
        )
    )


@dataclasses.dataclass(frozen=True)
class ParquetTable:
    """A table that supports appends and full overwrites.

    ``imported`` is the path of plain Parquet files that hold the table's initial rows. They are read in place and
    never modified, so a large table can be imported without copying it.
    """

    spark: SparkSession
    folder: Folder
    schema: TableSchema
    imported: str | None = None
    as_of: CommitSnapshot | None = None

    def commits(self) -> CommitSnapshot:
        return self.as_of or CommitSnapshot(self.folder)

    def pinned(self) -> "ParquetTable":
        """Return the table pinned to its current snapshot for one read-modify-write, which fails on a concurrent commit."""
        return dataclasses.replace(self, as_of=self.commits())

    def create(self) -> "ParquetTable":
        """Create the table if it does not exist, so that readers can find it before its first write."""
        self.folder.create()
        return self

    def is_new(self) -> bool:
        """Return True if nothing has been imported or written yet."""
        return not self.imported and not self.commits().all

    def has_batch(self, batch: str) -> bool:
        return self.commits().of_batch(batch) is not None

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not change the returned DataFrame."""
        return self._rows_of(*self._parts())

    def last_serial(self, column: str) -> int:
        """Return the maximum value of ``column`` across all writers, or 0 if the table is empty.

        Only the imported files and commits added since the last call are scanned.
        """
        imported, commits = self._parts()
        paths = {commit.path for commit in commits}
        if imported:
            paths.update(
                map(
                    unquote,
                    _read_parquet(self.spark, imported, self.schema).inputFiles(),
                )
            )
        scanned_paths, max_value = self.folder.known_serials.get(
            column, (frozenset(), None)
        )
        if new_paths := sorted(paths - scanned_paths):
            max_value = (
                _read_parquet(self.spark, new_paths, self.schema)
                .agg(greatest(F.max(column), lit(max_value)))
                .first()[0]
            )
            self.folder.known_serials[column] = (scanned_paths | paths, max_value)
        return max_value or 0

    def stream(self, max_batch_bytes: int) -> DataFrame:
        """Stream the imported rows and all appended rows."""
        appended_df = self._follow(
            f"{self.folder.path}/{APPEND_COMMITS_GLOB}", max_batch_bytes
        )
        if not self.imported:
            return appended_df
        # The streaming file source accepts a single file only as a glob pattern.
        parent, separator, name = self.imported.rpartition("/")
        is_single_file = Folder(self.spark, self.imported).is_file()
        pattern = f"{parent}{separator}{{{name}}}" if is_single_file else self.imported
        return self._follow(pattern, max_batch_bytes).union(appended_df)

    def stream_replacements(self, max_batch_bytes: int) -> DataFrame:
        """Stream all rows of every overwrite commit. Keys repeat across overwrites."""
        return self._follow(
            f"{self.folder.path}/{OVERWRITE_COMMITS_GLOB}", max_batch_bytes
        )

    def append(self, rows: DataFrame, batch: str = "") -> DataFrame:
        """Append ``rows`` and return the committed rows."""
        return self._write(rows, replaces=False, batch=batch)

    def append_new(
        self,
        rows: DataFrame,
        batch: str = "",
        *,
        key: Sequence[str] = (),
        finish: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append and return the rows whose key is not yet in the table, applying ``finish`` before the write.

        A stream delivers each key once, so its own earlier batches are not scanned. Otherwise the cost would
        grow with every batch. If ``rows`` is cached, ``finish`` may rely on its partitioning.
        """
        table = self.pinned()
        imported, commits = table._parts()
        other_writer_commits = [
            commit for commit in commits if not commit.shares_stream_with(batch)
        ]
        if not imported and not other_writer_commits:
            return table.append(finish(rows) if finish else rows, batch)
        with cached(rows):
            new_df = without_known(
                rows,
                self._rows_of(imported, other_writer_commits),
                key or self.schema.key,
            )
            if not finish:
                return table.append(new_df, batch)
            with cached(new_df):
                return table.append(finish(new_df), batch)

    def replace(self, rows: DataFrame, batch: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return the committed rows."""
        return self._write(rows, replaces=True, batch=batch)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], batch: str = ""
    ) -> DataFrame:
        """Overwrite the table with ``transform(rows)``. Fails rather than lose concurrently appended rows."""
        table = self.pinned()
        return table.replace(transform(table.read()), batch)

    def absorb_imported(self) -> None:
        """Copy the imported rows into the table's own folder, once, to make the table self-contained."""
        imported, _ = self._parts()
        if imported:
            self.rewrite(lambda rows: rows)

    def _follow(self, pattern: str, max_batch_bytes: int) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema.ddl).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return reader.parquet(pattern).selectExpr(*self.schema.columns)

    def _parts(self) -> tuple[list[str], list[Commit]]:
        """Return the imported paths (unless overwritten) and the commits that make up the current snapshot."""
        current_commits = self.commits().current
        is_overwritten = any(commit.replaces for commit in current_commits)
        return (
            [self.imported] if self.imported and not is_overwritten else []
        ), current_commits

    def _rows_of(self, imported: list[str], commits: list[Commit]) -> DataFrame:
        commit_paths = [commit.path for commit in commits]
        if imported and commit_paths:
            return _read_parquet(self.spark, imported, self.schema).union(
                _read_parquet(self.spark, commit_paths, self.schema)
            )
        return _read_parquet(self.spark, imported or commit_paths, self.schema)

    def _write(self, rows: DataFrame, *, replaces: bool, batch: str) -> DataFrame:
        typed_df = _cast_to_schema(rows, self.schema)
        output_df = typed_df.hint("rebalance") if self.schema.sparse else typed_df
        commit = self.commits().add(
            output_df.write.parquet, replaces=replaces, batch=batch
        )
        return _read_parquet(self.spark, [commit.path], self.schema)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by a stream.

    An upsert writes only the changed rows, and a read takes the latest change for each key. Every
    ``MAX_CHANGE_SETS`` upserts the changes are compacted into files sorted by key, which keeps reads cheap.
    Compaction rewrites only small files and those that contain a changed key, and records which files it retains.
    """

    def __init__(self, spark: SparkSession, folder: Folder, schema: TableSchema):
        self.schema = schema
        changelog_schema = TableSchema(
            schema.name, f"{schema.ddl}, change_no bigint, is_removed boolean"
        )
        self._log = ParquetTable(spark, folder, changelog_schema)

    def is_new(self) -> bool:
        return self._log.is_new()

    def has_batch(self, batch: str) -> bool:
        return self._log.has_batch(batch)

    def read(self) -> DataFrame:
        """Read the current rows. Filters on key columns are pushed down to the Parquet scan."""
        return self._current(self._log.pinned())

    def upsert(self, rows: DataFrame, batch: str) -> None:
        """Insert or update ``rows`` by key. A row whose optional ``is_removed`` is true deletes its key."""
        self._record(self._log.pinned(), rows, batch)

    def accumulate(
        self, rows: DataFrame, batch: str, **agg_funcs: Callable[[str], Column]
    ) -> None:
        """Merge ``rows`` with the stored rows using each column's aggregate function, and upsert the result."""
        changelog = self._log.pinned()
        if changelog.is_new():
            self._record(changelog, rows, batch)
            return
        with cached(rows):
            combined_df = rows.unionByName(
                prefilter_by_keys(self._current(changelog), rows, self.schema.key)
            )
            agg_exprs = [
                agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
            ]
            self._record(
                changelog, combined_df.groupBy(*self.schema.key).agg(*agg_exprs), batch
            )

    def _current(self, changelog: ParquetTable) -> DataFrame:
        changes = _read_parquet(
            changelog.spark,
            [*self._folded_files(changelog), *self._change_sets(changelog)],
            changelog.schema,
        )
        if len(changelog.commits().current) > 1:
            changes = self._last_changes(changes)
        return changes.filter("NOT is_removed").selectExpr(*self.schema.columns)

    def _record(self, changelog: ParquetTable, rows: DataFrame, batch: str) -> None:
        changes = rows.withColumn("change_no", lit(changelog.commits().next_number))
        if "is_removed" not in rows.columns:
            changes = changes.withColumn("is_removed", lit(False))
        if len(changelog.commits().current) < MAX_CHANGE_SETS:
            changelog.append(changes, batch)
        else:
            uncompacted_df = _read_parquet(
                changelog.spark, self._change_sets(changelog), changelog.schema
            ).union(_cast_to_schema(changes, changelog.schema))
            changelog.commits().add(
                lambda path: self._fold(changelog, uncompacted_df, path),
                replaces=True,
                batch=batch,
            )

    def _fold(self, changelog: ParquetTable, changes: DataFrame, path: str) -> None:
        base_files = self._folded_files(changelog)
        large_files = [
            file
            for file in base_files
            if changelog.folder.size_of(file) >= SMALL_FILE_BYTES
        ]
        with cached(changes):
            retained_files = self._untouched(changelog, large_files, changes)
            rewrite_df = _read_parquet(
                changelog.spark,
                sorted({*base_files} - {*retained_files}),
                changelog.schema,
            ).union(changes)
            self._last_changes(rewrite_df).filter("NOT is_removed").orderBy(
                *self.schema.key
            ).write.parquet(path)
        changelog.folder.write_note(
            path, [file[file.rindex("commit=") :] for file in retained_files]
        )

    def _untouched(
        self, changelog: ParquetTable, files: list[str], changes: DataFrame
    ) -> list[str]:
        """Return the ``files`` that are guaranteed to contain none of the keys in ``changes``."""
        if not files:
            return []
        key = self.schema.key
        stored_keys = (
            changelog.spark.read.schema(changelog.schema.ddl)
            .parquet(*files)
            .select(*key, "_metadata.file_name")
        )
        null_keys = stored_keys.filter(" OR ".join(f"{name} IS NULL" for name in key))
        affected_files_df = (
            prefilter_by_keys(stored_keys, changes, key)
            .union(null_keys)
            .select("file_name")
            .distinct()
        )
        affected_file_names = {row.file_name for row in affected_files_df.collect()}
        return [
            file for file in files if file.rpartition("/")[2] not in affected_file_names
        ]

    @staticmethod
    def _folded_files(changelog: ParquetTable) -> list[str]:
        compaction_path = next(
            (commit.path for commit in changelog.commits().current if commit.replaces),
            None,
        )
        if not compaction_path:
            return []
        retained_files = [
            f"{changelog.folder.path}/{file}"
            for file in changelog.folder.read_note(compaction_path)
        ]
        return retained_files + Folder(changelog.spark, compaction_path).glob(
            "*.parquet"
        )

    @staticmethod
    def _change_sets(changelog: ParquetTable) -> list[str]:
        return [
            commit.path for commit in changelog.commits().current if not commit.replaces
        ]

    def _last_changes(self, changes: DataFrame) -> DataFrame:
        value_columns = [
            name for name in changes.columns if name not in self.schema.key
        ]
        latest_exprs = [
            expr(f"max_by({name}, change_no) AS {name}") for name in value_columns
        ]
        return changes.groupBy(*self.schema.key).agg(*latest_exprs)
