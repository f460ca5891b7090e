"""Topics of keyed messages, backed by either Kafka or a Parquet directory.

Both implementations return rows of `MESSAGE_SCHEMA`, so every job runs unchanged on either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logweir.sources import storage

MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, partition_id bigint, msg_offset bigint, "
    "broker_time timestamp, server_id bigint"
)

# Keep row groups small for parallelism: they cannot be split across tasks, and payload decoding dominates read time.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 * 2**20)}

# By default, the file stream source silently skips files modified over a week before the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


class UnusableMessages(ValueError):
    """Raised when messages lack required broker metadata, such as offsets."""


class Topic(Protocol):
    """The topic interface used by jobs."""

    def subscribe(self) -> DataFrame:
        """Return a streaming DataFrame starting from the earliest retained message."""

    def replay(self) -> DataFrame:
        """Return all currently retained messages as a batch DataFrame."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages. Requires the `msg_key` and `msg_value` columns."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that publishes a stream of messages."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package on the classpath.

    `options` are passed through to Spark's connector, for example `kafka.security.protocol`, `minPartitions` to
    split a hot partition across tasks, or `maxOffsetsPerTrigger` to rate-limit a backlog. When publishing,
    `server_id` and any other extra columns are sent as message headers.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka").options(**self._read_options()).load()
        )

    def replay(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **{"endingOffsets": "latest", **self._read_options()}
        )
        return from_kafka(reader.load())

    def publish(self, messages: DataFrame) -> None:
        to_kafka(messages).write.format("kafka").options(**self._write_options()).mode(
            "append"
        ).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self._write_options())
        )

    def _read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }

    def _write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    server_id = F.get(
        F.filter("headers", lambda header: header["key"] == "server_id"), 0
    )["value"]
    return df.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        server_id.cast("string").try_cast("long").alias("server_id"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in ("msg_key", "msg_value")
    ]
    return messages.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(*headers)
        .cast("array<struct<key:string,value:binary>>")
        .alias("headers"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory or a single Parquet file. Missing columns are read as null.

    `options` are passed to Spark's file stream source, for example `maxFilesPerTrigger` or `maxBytesPerTrigger`.
    Files of any age are read. Setting `maxFileAge` limits how many file names a stream tracks, but skips older files.
    When publishing, `broker_time` defaults to the current timestamp; no partition or offset is assigned.

    A directory must be written either by batch writes or by a single stream: Spark reads streaming output
    through its `_spark_metadata` log and would silently ignore any other files.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self) -> DataFrame:
        path = self.path.rstrip("/")
        if storage.is_file(self.spark, path):
            # The file stream source accepts a single file only as a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        options = {**UNLIMITED_FILE_AGE_OPTIONS, **self.options}
        return (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(path)
        )

    def replay(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        if self._filled_by_stream():
            raise ValueError(
                f"{self.path} is filled by a stream and cannot take a table"
            )
        _ensure_broker_time(messages).write.mode("append").options(
            **SMALL_ROW_GROUP_OPTIONS
        ).parquet(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        if not self._filled_by_stream() and storage.get_last_matching_name(
            self.spark, f"{self.path}/*.parquet"
        ):
            raise ValueError(
                f"{self.path} is filled by tables and cannot take a stream"
            )
        return (
            _ensure_broker_time(messages)
            .writeStream.format("parquet")
            .options(path=self.path, **SMALL_ROW_GROUP_OPTIONS)
        )

    def _filled_by_stream(self) -> bool:
        return storage.exists(self.spark, f"{self.path}/_spark_metadata")


def _ensure_broker_time(messages: DataFrame) -> DataFrame:
    return (
        messages
        if "broker_time" in messages.columns
        else messages.withColumn("broker_time", F.current_timestamp())
    )
