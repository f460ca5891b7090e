"""Tests for topics, the SQL serving table and their settings. All addresses and credentials are fake."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from logweir.operators.records import decode_messages, encode_logs
from logweir.plans.level_counts import WINDOWED_LEVEL_COUNTS_SQL
from logweir.settings import Settings, SettingsError
from logweir.sources.tables import RECORD_SCHEMA
from logweir.sources.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka,
    to_kafka,
)
from logweir.streaming.routing import forward_errors, publish_records
from tests.made_up import (
    MIDNIGHT,
    append_messages,
    message,
    collect_sorted_rows,
    records,
    serving,
)


def to_kafka_source_rows(messages):
    metadata_exprs = [
        "3 AS partition",
        "17L AS offset",
        f"timestamp_seconds({MIDNIGHT}) AS timestamp",
    ]
    return to_kafka(messages).selectExpr("*", *metadata_exprs)


def test_messages_round_trip_through_kafka_rows(spark):
    sent = encode_logs(
        records(spark, [(4_800_000_017, 0, "INFO", "a"), (None, 1, "WARN", "b")])
    )
    received = from_kafka(to_kafka_source_rows(sent))
    assert ", ".join(map(" ".join, received.dtypes)) == MESSAGE_SCHEMA
    assert collect_sorted_rows(received) == [
        (key, value, 3, 17, 0, server)
        for key, value, server in collect_sorted_rows(sent)
    ]
    assert collect_sorted_rows(
        from_kafka(to_kafka_source_rows(sent.drop("server_id"))).select("server_id")
    ) == [(None,), (None,)]


@pytest.mark.parametrize(
    "reader, read, bound",
    [
        (DataStreamReader, "subscribe", {}),
        (DataFrameReader, "replay", {"endingOffsets": "latest"}),
    ],
)
def test_kafka_source_reads_from_earliest_offset(spark, reader, read, bound):
    kafka_df = to_kafka_source_rows(encode_logs(records(spark, [(1, 0, "INFO", "a")])))
    with patch.object(reader, "format") as source:
        source.return_value.options.return_value.load.return_value = kafka_df
        assert (
            getattr(
                KafkaTopic(spark, "b.invalid:9092", "logs", {"minPartitions": "9"}),
                read,
            )().count()
            == 1
        )
    source.assert_called_once_with("kafka")
    assert source.return_value.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "b.invalid:9092",
        "subscribe": "logs",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": "9",
        **bound,
    }


def test_publish_uses_brokers_and_topic_from_environment(spark):
    topic = Settings.from_environment(
        {"BOOTSTRAP_SERVERS": "b.invalid:9092", "KAFKA_TOPIC": ""}
    ).topic(spark)
    with patch.object(DataFrameWriter, "format") as sink:
        publish_records(records(spark, [(1, 0, "INFO", "a")]), topic)
    sink.assert_called_once_with("kafka")
    options = sink.return_value.options.call_args.kwargs
    assert options == {
        "kafka.bootstrap.servers": "b.invalid:9092",
        "topic": "server-logs",
    }


def test_settings_report_missing_variables_and_redact_password(spark):
    db_env = {
        "MARIADB_URL": "jdbc:mysql://db.invalid/logs",
        "MARIADB_USER": "u",
        "MARIADB_PASSWORD": "made-up",
    }
    settings = Settings.from_environment(db_env)
    assert (
        settings.database().spark_options().items()
        >= {"user": "u", "password": "made-up"}.items()
    )
    assert "made-up" not in repr(settings) + repr(settings.database())
    with pytest.raises(SettingsError, match="BOOTSTRAP_SERVERS and TOPIC_FOLDER"):
        settings.topic(spark)


def test_streaming_records_are_published_exactly_once(spark, progress, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    lines = [(1, 0, "INFO", "a"), (2, 1, "WARN", "b")]
    for line in lines:
        records(spark, [line]).write.mode("append").parquet(str(tmp_path / "records"))
        stream = spark.readStream.schema(RECORD_SCHEMA).parquet(
            str(tmp_path / "records")
        )
        publish_records(stream, topic, progress, every=None).awaitTermination()
    assert collect_sorted_rows(
        decode_messages(topic.replay()).select("server_id", "message")
    ) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError, match="filled by a stream"):
        publish_records(records(spark, lines), topic)


def test_forwarding_resumes_from_checkpoint(spark, topic, progress, tmp_path):
    destination = FolderTopic(spark, str(tmp_path / "errors"))
    for offset in (0, 2):
        append_messages(
            topic, [message(0, "ERROR", offset), message(0, "ERROR ", offset + 1)]
        )
        forward_errors(
            topic.subscribe(), destination, progress, every=None
        ).awaitTermination()
    assert collect_sorted_rows(destination.replay().select("msg_offset")) == [
        (0,),
        (2,),
    ]


def test_stream_is_published_to_kafka_as_key_value_and_headers(spark, topic):
    kafka_topic = KafkaTopic(spark, "b.invalid:9092", "errors", {"kafka.acks": "all"})
    with patch.object(DataStreamWriter, "format", autospec=True) as sink:
        kafka_topic.stream_writer(topic.subscribe())
    writer, format_name = sink.call_args.args
    assert (format_name, writer._df.isStreaming, writer._df.columns) == (
        "kafka",
        True,
        ["key", "value", "headers"],
    )
    options = sink.return_value.options.call_args.kwargs
    assert options == {
        "kafka.bootstrap.servers": "b.invalid:9092",
        "topic": "errors",
        "kafka.acks": "all",
    }
