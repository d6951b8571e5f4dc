"""Kafka source for the input topic, and Kafka and Parquet sinks for the derived topics.

Kafka requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, lit, struct, to_json

from wardwatch.functions.literals import create_literal_df
from wardwatch.operators.joins import without_known
from wardwatch.operators.routing import COPY_KEY, DERIVED_TOPICS
from wardwatch.session import cached
from wardwatch.sources.commits import Commit, CommitSnapshot, Folder

# The two limits split a hot partition across tasks and a backlog across micro-batches.
KAFKA_SOURCE_DEFAULTS = {
    "subscribe": "health_events",
    "startingOffsets": "earliest",
    "maxRecordsPerPartition": "1000000",
}
KAFKA_STREAM_DEFAULTS = {**KAFKA_SOURCE_DEFAULTS, "maxOffsetsPerTrigger": "250000000"}

_COPY_KEY_DDL = "partition_id bigint, msg_offset bigint, pos int, matched_on string"
_ORIGIN_HEADER = "origin"


def read_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read all retained records of the input topic, in the ``topic_messages`` schema."""
    return _to_topic_messages(
        spark.read.load(format="kafka", **{**KAFKA_SOURCE_DEFAULTS, **options})
    )


def stream_kafka(
    spark: SparkSession, options: Mapping[str, str], skip_expired: bool = False
) -> DataFrame:
    """Stream the input topic, in the ``topic_messages`` schema.

    The connector retries transient broker errors. A persistent error fails the query, which resumes on restart.
    Records that expired before being read fail it on every restart. With ``skip_expired`` the connector instead
    logs a warning that identifies them and continues.
    """
    data_loss_options = {"failOnDataLoss": "false" if skip_expired else "true"}
    return _to_topic_messages(
        spark.readStream.load(
            format="kafka", **{**KAFKA_STREAM_DEFAULTS, **data_loss_options, **options}
        )
    )


def _to_topic_messages(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "CAST(`partition` AS BIGINT) AS partition_id",
        "`offset` AS msg_offset",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros(`timestamp`) * INTERVAL 1 MICROSECOND AS sent_at",
        "value AS payload",
    )


class KafkaTopics:
    """Derived topics stored in Kafka.

    Spark's Kafka sink has at-least-once delivery. Each record therefore carries an origin header, which
    consumers can use to drop the duplicates sent by a retried task.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self._spark = spark
        self._options = dict(options)

    def publish(self, copies: DataFrame, batch: str = "") -> DataFrame:
        """Publish each routed copy to its topic without a message key and return ``copies``. ``batch`` is ignored."""
        origin = to_json(struct(*COPY_KEY)).cast("binary")
        header = struct(lit(_ORIGIN_HEADER).alias("key"), origin.alias("value"))
        records = copies.select(
            "topic", col("event_json").alias("value"), array(header).alias("headers")
        )
        records.write.save(format="kafka", mode="append", **self._options)
        return copies

    def read(self) -> DataFrame:
        """Read the routed copies from all derived topics, each with its ``topic_partition``."""
        options = {
            **self._options,
            "subscribe": ",".join(DERIVED_TOPICS),
            "includeHeaders": "true",
        }
        origin = expr(
            f"CAST(get(filter(headers, h -> h.key = '{_ORIGIN_HEADER}'), 0).value AS STRING)"
        )
        records = self._spark.read.load(format="kafka", **options)
        return records.withColumn(
            "origin", from_json(origin, _COPY_KEY_DDL)
        ).selectExpr(
            "origin.*",
            "topic",
            "CAST(value AS STRING) AS event_json",
            "`partition` AS topic_partition",
        )


class FolderTopics:
    """Derived topics stored as Parquet partitions, ``<path>/*/*/topic=<name>``. Each routed copy is written once."""

    _DDL = f"{_COPY_KEY_DDL}, topic string, value string"

    def __init__(self, spark: SparkSession, folder: Folder):
        self._spark = spark
        self._folder = folder

    def publish(self, copies: DataFrame, batch: str = "") -> DataFrame:
        """Write the routed copies partitioned by topic, skipping existing batches and keys; return those written.

        A stream delivers each key once, so only the commits of other writers are scanned for duplicates.
        """
        commits = CommitSnapshot(self._folder)
        other_writer_commits = [
            commit for commit in commits.all if not commit.shares_stream_with(batch)
        ]
        if not other_writer_commits:
            return self._write(commits, copies, batch)
        with cached(copies):
            return self._write(
                commits,
                without_known(copies, self._copies_in(other_writer_commits), COPY_KEY),
                batch,
            )

    def read(self) -> DataFrame:
        """Read the routed copies from all derived topics."""
        return self._copies_in(CommitSnapshot(self._folder).all)

    def _copies_in(self, commits: list[Commit]) -> DataFrame:
        paths = [commit.path for commit in commits]
        reader = self._spark.read.schema(self._DDL).option(
            "basePath", self._folder.path
        )
        records = (
            reader.parquet(*paths)
            if paths
            else create_literal_df(self._spark, [], self._DDL)
        )
        return records.selectExpr(*COPY_KEY, "topic", "value AS event_json")

    def _write(
        self, commits: CommitSnapshot, copies: DataFrame, batch: str
    ) -> DataFrame:
        records = copies.selectExpr(*COPY_KEY, "topic", "event_json AS value")
        return self._copies_in(
            [
                commits.add(
                    records.write.partitionBy("topic").parquet,
                    replaces=False,
                    batch=batch,
                )
            ]
        )
