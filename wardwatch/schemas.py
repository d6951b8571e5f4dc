"""Table schemas shared across jobs. All timestamps are UTC, stored without a time zone."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A table's name, DDL schema string and primary key columns.

    A ``sparse`` table receives a few rows from each of many tasks. Its partitions are merged before writing,
    to avoid producing one small file per task.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    sparse: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


RECORD_KEY = ("partition_id", "msg_offset")
EVENT_KEY = (*RECORD_KEY, "pos")
EVENT_FIELDS = ("event_type", "severity", "details", "location")

TOPIC_MESSAGES = TableSchema(
    "topic_messages",
    "partition_id bigint, msg_offset bigint, sent_at timestamp_ntz, payload binary",
)
OFFSET_COMMITS = TableSchema(
    "offset_commits",
    "group_name string, partition_id bigint, next_offset bigint, committed_at timestamp_ntz",
)
# The last four columns trace an event to its source topic record. They are null in imported rows.
HEALTH_EVENTS = TableSchema(
    "health_events",
    "id bigint, event_type string, severity string, details string, location string, "
    "ingested_at timestamp_ntz, partition_id bigint, msg_offset bigint, pos int, sent_at timestamp_ntz",
    key=("id",),
)
# model_version is null in imported rows.
PREDICTIONS = TableSchema(
    "predictions", "id bigint, is_anomaly int, model_version bigint", key=("id",)
)
TRAINING_LINES = TableSchema(
    "training_lines",
    "file_name string, line_no bigint, line_text string",
    key=("file_name", "line_no"),
)
TRAINING_EVENTS = TableSchema(
    "training_events",
    "row_id bigint, event_type string, event_time string, location string, severity string, "
    "details string, is_anomaly int",
    key=("row_id",),
)
MODEL_NODES = TableSchema(
    "model_nodes",
    "model_version bigint, node_no bigint, feature string, threshold double, "
    "left_values array<string>, prediction int, anomaly_share double",
    key=("model_version", "node_no"),
)
LOCATION_COORDINATES = TableSchema(
    "location_coordinates", "location string, lat double, lon double", key=("location",)
)
SCORING_RUNS = TableSchema(
    "scoring_runs",
    "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, status string",
    key=("run_id",),
)
INPUT_TABLES = (
    TOPIC_MESSAGES,
    OFFSET_COMMITS,
    HEALTH_EVENTS,
    PREDICTIONS,
    TRAINING_LINES,
    TRAINING_EVENTS,
    MODEL_NODES,
    LOCATION_COORDINATES,
    SCORING_RUNS,
)

REJECTED_INPUT = TableSchema(
    "rejected_input",
    "partition_id bigint, msg_offset bigint, pos int, reason string, sent_at timestamp_ntz, "
    "payload_bytes bigint, raw binary",
    key=EVENT_KEY,
    sparse=True,
)
UNDATED_EVENTS = TableSchema(
    "undated_events",
    "id bigint, event_type string, severity string, details string, location string",
    key=("id",),
    sparse=True,
)
# Counts of the rows deleted by each retention run. The maximum id is kept to prevent id reuse.
EXPIRED_COUNTS = TableSchema(
    "expired_counts",
    "batch string, location string, severity string, event_type string, expired_events bigint, "
    "expired_anomalies bigint, id bigint",
    sparse=True,
)
