"""Archive of events and their anomaly flags, partitioned by day so downstream jobs can prune partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, expr, lit, to_date, xxhash64

from wardwatch.deployment import Deployment
from wardwatch.functions.literals import create_literal_df
from wardwatch.functions.times import to_day
from wardwatch.operators.joins import prefilter_by_keys
from wardwatch.schemas import HEALTH_EVENTS, PREDICTIONS, TableSchema
from wardwatch.sources.commits import CommitSnapshot, Folder

ARCHIVED_EVENTS = TableSchema(
    "archive",
    "id bigint, event_type string, severity string, details string, location string, "
    "ingested_at timestamp_ntz, is_anomaly int, day string",
)
UNDATED = "undated"


class ArchiveMismatchError(RuntimeError):
    """Raised when the written data does not match the source. The archive is left unchanged."""


class Archive:
    """Partitions ``day=<date or 'undated'>`` stored in commits. The latest commit with a day has its current rows.

    Each commit records a fingerprint of every day, so an update does not need to scan archived data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def folders(self) -> dict[str, str]:
        """Return the current partition path for each archived day."""
        return {
            path.rpartition("day=")[2]: path
            for path in self._folder.glob("commit=*/write=*/day=*")
        }

    def read(self) -> DataFrame:
        """Read the archived rows. Filtering on ``day`` prunes partitions."""
        partition_paths = self.folders().values()
        if not partition_paths:
            return create_literal_df(self._spark, [], ARCHIVED_EVENTS.ddl)
        reader = self._spark.read.schema(ARCHIVED_EVENTS.ddl).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*partition_paths).select(ARCHIVED_EVENTS.columns)

    def update(self, events: DataFrame, predictions: DataFrame) -> list[str]:
        """Rewrite each day whose events or flags differ from the archive, and return those days.

        The new partitions are validated against the source row counts, then committed atomically.
        """
        commits = CommitSnapshot(self._folder)
        with_day = events.withColumn("day", _day_partition_value())
        if commits.all:
            archived_stats = self._folder.read_note(commits.all[-1].path)
            source_stats = _fingerprint_by_day(with_day.join(predictions, "id", "left"))
            expected_counts = {
                day: stats[0]
                for day, stats in source_stats.items()
                if stats != archived_stats.get(day)
            }
            pending_events = filter_by_days(with_day, list(expected_counts))
            predictions = prefilter_by_keys(
                predictions, pending_events, PREDICTIONS.key
            )
        else:
            archived_stats, expected_counts, pending_events = (
                {},
                _count_by_day(with_day),
                with_day,
            )

        def write_and_verify(path: str) -> None:
            with_flags = pending_events.join(predictions, "id", "left").select(
                ARCHIVED_EVENTS.columns
            )
            # Rebalance to write a small partition as one file and split a large one across tasks.
            with_flags.hint("rebalance", "day").write.partitionBy("day").parquet(path)
            written_stats = _fingerprint_by_day(
                self._spark.read.schema(ARCHIVED_EVENTS.ddl).parquet(path)
            )
            if {
                day: count for day, (count, _) in written_stats.items()
            } != expected_counts:
                raise ArchiveMismatchError(
                    f"the rows written to {path} do not match the source"
                )
            self._folder.write_note(path, archived_stats | written_stats)

        if expected_counts:
            commits.add(write_and_verify, replaces=False)
        return sorted(expected_counts)


def filter_by_days(events: DataFrame, days: Sequence[str]) -> DataFrame:
    """Filter events to ``days``. The date range is pushed down to the scan as bounds on ``ingested_at``."""
    predicates = ["ingested_at IS NULL"] if UNDATED in days else []
    if dates := sorted({*days} - {UNDATED}):
        end_exclusive = f"TIMESTAMP_NTZ '{dates[-1]}' + INTERVAL 1 DAY"
        predicates.append(
            f"ingested_at >= TIMESTAMP_NTZ '{dates[0]}' AND ingested_at < {end_exclusive}"
        )
    return events.filter(" OR ".join(predicates) or "false").filter(
        _day_partition_value().isin(list(days))
    )


def _day_partition_value() -> Column:
    return coalesce(to_date("ingested_at").cast("string"), lit(UNDATED))


def _count_by_day(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("day").count().collect())


def _fingerprint_by_day(df: DataFrame) -> dict[str, list[int]]:
    """Return each day's row count and checksum of ids and flags. Events are immutable, so nothing else can change."""
    by_day = df.groupBy("day").agg(F.count("*"), bit_xor(xxhash64("id", "is_anomaly")))
    return {day: fingerprint for day, *fingerprint in by_day.collect()}


def update_archive(deployment: Deployment) -> DataFrame:
    """Update the archive, then read it back and return a daily summary."""
    archive = Archive(deployment.spark, deployment.path(ARCHIVED_EVENTS.name))
    archive.update(deployment.read(HEALTH_EVENTS), deployment.read(PREDICTIONS))
    return (
        archive.read()
        .drop("day")
        .groupBy(to_day("ingested_at"))
        .agg(
            expr("count(*) AS event_count"),
            expr("min(id) AS min_id"),
            expr("max(id) AS max_id"),
            expr("count_if(is_anomaly = 1) AS anomaly_count"),
            expr("count_if(details IS NULL) AS null_details"),
            expr("coalesce(sum(length(details)), 0) AS details_chars"),
        )
    )


def archive_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the events and their flags into an archive partitioned by day, and return a daily summary."""
    return update_archive(
        Deployment.scratch(spark, data_dir, HEALTH_EVENTS, PREDICTIONS)
    )
