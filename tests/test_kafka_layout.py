"""Mapping between rows and Kafka records. Connector reads and writes are mocked, so no broker is needed."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import at, create_df, collect_sorted_rows
from wardwatch.schemas import TOPIC_MESSAGES

# Placeholder broker address.
BROKER_OPTIONS = {"kafka.bootstrap.servers": "broker.invalid:9092"}


def test_input_topic_is_read_from_earliest_offset_with_utc_timestamps(spark, deploy):
    records = spark.sql(
        "SELECT 3 AS `partition`, 9L AS `offset`, TIMESTAMP '2024-12-02 02:00:00.000001+02:00' AS `timestamp`,"
        " X'ff' AS value"
    )
    with mock.patch.object(DataFrameReader, "load", return_value=records) as mock_load:
        messages = deploy({}, kafka_source=BROKER_OPTIONS).messages()
    mock_load.assert_called_once_with(
        format="kafka",
        subscribe="health_events",
        startingOffsets="earliest",
        maxRecordsPerPartition="1000000",
        **BROKER_OPTIONS,
    )
    assert dict(messages.dtypes) == TOPIC_MESSAGES.types
    assert collect_sorted_rows(messages) == [(3, 9, at(microseconds=1), b"\xff")]


@pytest.mark.parametrize(
    ("settings", "fails"), [({}, "true"), ({"reset_expired_offsets": True}, "false")]
)
def test_stream_fails_on_data_loss_unless_offset_reset_is_enabled(
    deploy, settings, fails
):
    with mock.patch.object(DataStreamReader, "load") as mock_load:
        deploy({}, kafka_source=BROKER_OPTIONS, **settings).message_stream()
    expected = {
        "format": "kafka",
        "startingOffsets": "earliest",
        "failOnDataLoss": fails,
        **BROKER_OPTIONS,
    }
    assert mock_load.call_args.kwargs.items() >= expected.items()


def test_copies_are_published_without_key_and_header_identifies_source(spark, deploy):
    copy = (2**33, 2**40, 1, "Severity", "low", '{"Severity":"low"}')
    ddl = "partition_id bigint, msg_offset bigint, pos int, matched_on string, topic string, event_json string"
    topics = deploy({}, kafka_sink=BROKER_OPTIONS).derived_topics()
    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        topics.publish(create_df(spark, ddl, [copy]))
    published_df = mock_save.call_args.args[0]._df
    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "mode": "append",
        **BROKER_OPTIONS,
    }
    assert published_df.columns == ["topic", "value", "headers"]

    with mock.patch.object(
        DataFrameReader,
        "load",
        return_value=published_df.selectExpr("*", "4 AS `partition`"),
    ):
        assert collect_sorted_rows(topics.read()) == [(*copy, 4)]
