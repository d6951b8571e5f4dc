"""Deployment configuration: sources, sinks and service trigger intervals."""

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import datetime
from pathlib import Path

from wardwatch.schemas import INPUT_TABLES

_CONNECTIONS = ("kafka_source", "kafka_sink", "database")
_ENV_VAR_PATTERN = re.compile(r"\$\{(\w+)\}")


@dataclass(frozen=True)
class Settings:
    """Settings for a single deployment.

    Attributes:
        output_dir: Shared directory for all tables and streaming checkpoints that the jobs write.
        inputs: Existing Parquet tables by name. They are read-only: rows appended to such a table are
            written under ``output_dir``, and readers see the union of both.
        training_csv: Labelled CSV files, read instead of the ``training_lines`` table.
        model_dir: Directory of the saved model. Defaults to ``<output_dir>/model``.
        run_time: Reference time for the scoring and retention lookback windows. Defaults to the current time.
        retention_days: Number of days before the date of ``run_time`` for which events are retained.
        date_by_sender: Have the ingest service timestamp events with their ``sent_at`` instead of processing time.
        reset_expired_offsets: Reset a consumer whose offset is no longer retained to the earliest available
            record. Otherwise it stops, to prevent silent data loss.
        consumer_group: Consumer group whose committed offsets a batch ingest resumes from.
        drain: Stop each service once it has processed the input available at startup.
        interval: Trigger interval between a service's micro-batches.
        scoring_interval: Trigger interval for the training and scoring services.
        retrain_growth: Fractional growth in labelled rows required to trigger retraining.
        max_batch_bytes: Maximum bytes of input files per micro-batch; the rest is deferred to later batches.
        kafka_source: Kafka options for the input topic, read instead of the ``topic_messages`` table.
        kafka_sink: Kafka options for the derived topics, written instead of Parquet directories.
        database: JDBC options for the database that holds a copy of the events and predictions.
    """

    output_dir: str
    inputs: Mapping[str, str] = field(default_factory=dict)
    training_csv: str | None = None
    model_dir: str | None = None
    run_time: datetime | None = None
    retention_days: int = 30
    date_by_sender: bool = False
    reset_expired_offsets: bool = False
    consumer_group: str = "health_events_consumer_group"
    drain: bool = False
    interval: str = "10 seconds"
    scoring_interval: str = "10 minutes"
    retrain_growth: float = 0.1
    max_batch_bytes: int = 64 * 2**30
    kafka_source: Mapping[str, str] = field(default_factory=dict, repr=False)
    kafka_sink: Mapping[str, str] = field(default_factory=dict, repr=False)
    database: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Read settings from a TOML file whose keys are the attribute names.

        In connection options, ``${NAME}`` expands to an environment variable, which keeps secrets out of the file.
        """
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = config.keys() - {setting.name for setting in fields(cls)}
        unknown_keys |= config.get("inputs", {}).keys() - {
            schema.name for schema in INPUT_TABLES
        }
        if unknown_keys:
            raise ValueError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        if "output_dir" not in config:
            raise ValueError(f"{path} must set output_dir")
        for connection in _CONNECTIONS:
            config[connection] = {
                name: _expand_env_vars(value)
                for name, value in config.get(connection, {}).items()
            }
        return cls(**config)


def _expand_env_vars(value: object) -> str:
    if missing_vars := [
        name for name in _ENV_VAR_PATTERN.findall(str(value)) if name not in os.environ
    ]:
        raise ValueError(
            f"the settings need the environment variables {', '.join(missing_vars)}"
        )
    return _ENV_VAR_PATTERN.sub(lambda match: os.environ[match[1]], str(value))
