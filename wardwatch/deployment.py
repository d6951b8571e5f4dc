"""Bind settings to a Spark session and provide the sources and sinks for all jobs."""

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.times import current_timestamp_literal, timestamp_literal
from wardwatch.schemas import (
    HEALTH_EVENTS,
    LOCATION_COORDINATES,
    TOPIC_MESSAGES,
    TRAINING_LINES,
    TableSchema,
)
from wardwatch.session import scratch_dir
from wardwatch.settings import Settings
from wardwatch.sources.commits import Folder
from wardwatch.sources.csv_files import read_lines
from wardwatch.sources.database import DatabaseTable
from wardwatch.sources.places import get_default_locations
from wardwatch.sources.tables import KeyedTable, ParquetTable, table_path
from wardwatch.sources.topics import FolderTopics, KafkaTopics, read_kafka, stream_kafka


@dataclass(frozen=True)
class Deployment:
    """Provides access to the tables, topics and folders configured in ``settings``."""

    spark: SparkSession
    settings: Settings
    _folders: dict[str, Folder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str, *input_schemas: TableSchema
    ) -> "Deployment":
        """Create a temporary deployment whose only inputs are the given tables in ``data_dir``."""
        input_paths = {
            schema.name: table_path(data_dir, schema) for schema in input_schemas
        }
        return cls(
            spark,
            Settings(output_dir=scratch_dir(spark), inputs=input_paths, drain=True),
        )

    def with_settings(self, **overrides: object) -> "Deployment":
        return Deployment(self.spark, replace(self.settings, **overrides))

    def as_of_newest_event(self) -> "Deployment":
        """Return a copy with the run time set to the latest event's ``ingested_at``, for processing historical data."""
        return self.with_settings(
            run_time=self.read(HEALTH_EVENTS).agg(F.max("ingested_at")).first()[0]
        )

    def run_time(self) -> Column:
        """Return the configured run time, or the current time if unset, as a literal so Spark can prune scans."""
        return (
            timestamp_literal(self.settings.run_time)
            if self.settings.run_time
            else current_timestamp_literal()
        )

    def folder(self, name: str) -> Folder:
        """Return a folder under ``output_dir``. Instances are cached to preserve their commit state."""
        return self._folders.get(name) or self._folders.setdefault(
            name, Folder(self.spark, self.path(name))
        )

    def path(self, name: str) -> str:
        return f"{self.settings.output_dir}/{name}"

    @property
    def model_dir(self) -> str:
        return self.settings.model_dir or self.path("model")

    def table(self, schema: TableSchema) -> ParquetTable:
        return ParquetTable(
            self.spark,
            self._folder_of(schema),
            schema,
            imported=self.settings.inputs.get(schema.name),
        )

    def keyed_table(self, schema: TableSchema) -> KeyedTable:
        return KeyedTable(self.spark, self._folder_of(schema), schema)

    def database_table(self, schema: TableSchema) -> DatabaseTable:
        return DatabaseTable(self.spark, self.settings.database, schema)

    def read(self, schema: TableSchema) -> DataFrame:
        return self.table(schema).read()

    def stream(self, schema: TableSchema, *columns: str) -> DataFrame:
        """Read a table as a stream. Pass the required ``columns``, as micro-batches get no downstream column pruning."""
        return (
            self.table(schema)
            .stream(self.settings.max_batch_bytes)
            .selectExpr(*columns or schema.columns)
        )

    def messages(self) -> DataFrame:
        """Read the current contents of the input topic as a batch."""
        kafka_config = self.settings.kafka_source
        return (
            read_kafka(self.spark, kafka_config)
            if kafka_config
            else self.read(TOPIC_MESSAGES)
        )

    def message_stream(self) -> DataFrame:
        """Stream the input topic from the earliest offset."""
        kafka_config = self.settings.kafka_source
        if not kafka_config:
            return self.stream(TOPIC_MESSAGES)
        return stream_kafka(
            self.spark, kafka_config, skip_expired=self.settings.reset_expired_offsets
        )

    def derived_topics(self) -> KafkaTopics | FolderTopics:
        kafka_config = self.settings.kafka_sink
        return (
            KafkaTopics(self.spark, kafka_config)
            if kafka_config
            else FolderTopics(self.spark, self.folder("topics"))
        )

    def training_lines(self) -> DataFrame:
        """Read the labelled training data, one row per CSV line."""
        csv_files = self.settings.training_csv
        return (
            read_lines(self.spark, csv_files)
            if csv_files
            else self.read(TRAINING_LINES)
        )

    def places(self) -> DataFrame:
        """Read the deployment's location coordinates, falling back to the built-in cities."""
        table = self.table(LOCATION_COORDINATES)
        return get_default_locations(self.spark) if table.is_new() else table.read()

    def _folder_of(self, schema: TableSchema) -> Folder:
        return self.folder(f"{schema.name}.parquet")
