"""A long-term archive of valid logs, with a quarantine for invalid messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.levels import LEVELS, is_level
from logweir.functions.payloads import payload_size
from logweir.functions.times import MAX_FUTURE_SKEW, Duration, utc_date
from logweir.operators.records import is_future_dated, parse_logs
from logweir.sources.stored import StoredTable
from logweir.sources.topics import UnusableMessages
from logweir.streaming.sinks import start_query

ACCEPTED = "accepted"
_QUARANTINE = "quarantine"
_SOURCE_COLUMNS = (
    "partition_id",
    "msg_offset",
    "broker_time",
    "server_id",
    "payload_bytes",
)
_DECODED_COLUMNS = ("event_time", "log_level", "message")
_REJECTED_COLUMNS = ("msg_key", "msg_value", "reason")
_SCHEMA = (
    "partition_id bigint, msg_offset bigint, broker_time timestamp, server_id bigint, payload_bytes bigint, "
    "event_time timestamp, log_level string, message string, msg_key binary, msg_value binary, reason string"
)


def rejection_reason(lead: Duration = MAX_FUTURE_SKEW) -> Column:
    """Return the first validation rule that a parsed message fails, or null if it is valid."""
    return (
        F.when(payload_size("msg_value") == 0, "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(is_future_dated(lead), "future")
        .when(~is_level(*LEVELS), "bad_level")
    )


class LogArchive:
    """Stores decoded logs partitioned by event date, and raw rejected messages in a quarantine partition.

    Both outputs are written in one pass and committed atomically with the processed offsets, so payloads are
    decoded once and each message appears exactly once, in exactly one output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = StoredTable(
            spark, path, _SCHEMA, "event_time", undated=_QUARANTINE
        )

    def follow(
        self,
        messages: DataFrame,
        checkpoint: str,
        every: Duration | None = None,
        lead: Duration = MAX_FUTURE_SKEW,
    ) -> StreamingQuery:
        """Stream a subscribed topic into the archive. Each run resumes from the checkpoint and reads only new messages."""
        return start_query(
            messages.writeStream.foreachBatch(lambda batch, _: self.add(batch, lead)),
            checkpoint,
            every,
        )

    def add(self, messages: DataFrame, lead: Duration = MAX_FUTURE_SKEW) -> None:
        """Validate and store the messages whose partition and offset are not yet archived, in whatever order they come.

        The archive itself is read only if a partition offers offsets at or below its greatest so far.
        """
        base_version = self.stored.version()
        # Collects one row per topic partition, as in a streaming checkpoint.
        offset = F.col("msg_offset")
        offset_ranges = (
            messages.groupBy("partition_id")
            .agg(F.min(offset), F.max(offset), F.max(offset.isNull()))
            .collect()
        )
        if any(
            partition is None or has_null_offset
            for partition, _, _, has_null_offset in offset_ranges
        ):
            raise UnusableMessages(
                "the archive tells messages apart by partition and offset, and some have none"
            )
        if not offset_ranges:
            return
        high_water_marks = {
            partition: base_version.marks.get(
                _partition_marker_key(partition), min_offset - 1
            )
            for partition, min_offset, _, _ in offset_ranges
        }
        if overlapping_ranges := [
            (partition, min_offset, max_offset)
            for partition, min_offset, max_offset, _ in offset_ranges
            if min_offset <= high_water_marks[partition]
        ]:
            partitions, min_offsets, max_offsets = zip(*overlapping_ranges)
            in_offset_range = F.col("partition_id").isin(*partitions) & offset.between(
                min(min_offsets), max(max_offsets)
            )
            messages = messages.join(
                self.stored.read().filter(in_offset_range),
                ["partition_id", "msg_offset"],
                "left_anti",
            )
        logs = parse_logs(messages)
        validated_df = logs.withColumns(
            {
                "reason": rejection_reason(lead),
                "payload_bytes": payload_size("msg_value"),
            }
        )
        is_valid = F.col("reason").isNull()
        output_df = validated_df.withColumns(
            {
                **{name: F.when(is_valid, F.col(name)) for name in _DECODED_COLUMNS},
                **{name: F.when(~is_valid, F.col(name)) for name in _REJECTED_COLUMNS},
            }
        )
        offset_markers = {
            _partition_marker_key(partition): max(
                max_offset, high_water_marks[partition]
            )
            for partition, _, max_offset, _ in offset_ranges
        }
        self.stored.append(
            output_df, marks=offset_markers, base=base_version, gather=True
        )

    def logs(self) -> DataFrame:
        """Return the accepted records."""
        return self.stored.read(
            set(self.stored.version().days()) - {_QUARANTINE}
        ).select(*_SOURCE_COLUMNS, *_DECODED_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their raw bytes and rejection `reason`."""
        return self.stored.read({_QUARANTINE}).select(
            *_SOURCE_COLUMNS, *_REJECTED_COLUMNS
        )

    def outcomes(self) -> DataFrame:
        """Count messages and bytes per arrival date and outcome ('accepted' or a rejection reason)."""
        accepted_df = self.logs().select(
            "broker_time", "payload_bytes", F.lit(ACCEPTED).alias("outcome")
        )
        rejected_df = self.quarantine().select(
            "broker_time", "payload_bytes", F.col("reason").alias("outcome")
        )
        return (
            accepted_df.unionByName(rejected_df)
            .groupBy(utc_date("broker_time").alias("arrival_date"), "outcome")
            .agg(
                F.count("*").alias("messages"),
                F.sum("payload_bytes").alias("payload_bytes"),
            )
        )


def _partition_marker_key(partition: int) -> str:
    return f"partition-{partition}"
