"""Conversions between messages and logs. A *log* is a row with `event_time`, `log_level` and `message`.

All functions support both batch and streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import payloads
from logweir.functions.times import (
    MAX_FUTURE_SKEW,
    Duration,
    event_time,
    is_valid_epoch,
    add_seconds,
    to_seconds,
)

# Maps each application event type to a log level.
EVENT_LEVELS = {
    "click": "DEBUG",
    "view": "INFO",
    "purchase": "INFO",
    "signup": "WARN",
    "error": "ERROR",
}


def decode_messages(messages: DataFrame, with_message: bool = True) -> DataFrame:
    """Parse each message's payload and add `epoch_seconds`, `log_level` and `message` columns.

    All fields are null unless `msg_value` is a JSON object. A log with invalid bytes inside a string is still
    counted, but `well_formed` is true only for valid UTF-8. Count-only jobs can pass `with_message=False`
    so the parser skips the message text.
    """
    field_mapping = {
        "timestamp": "epoch_seconds",
        "level": "log_level",
        **({"message": "message"} if with_message else {}),
    }
    raw_json = F.col("msg_value").cast("string")
    payload = F.col("payload")
    # The parser can return partial results for malformed JSON, so revalidate payloads flagged as corrupt.
    corrupt_record = payload[payloads.CORRUPT_RECORD_FIELD]
    is_object = payload.isNotNull() & (
        corrupt_record.isNull() | payloads.is_json_object(corrupt_record)
    )
    fields = {
        column: F.when(is_object, payload[field])
        for field, column in field_mapping.items()
    }
    # Wrap the parser in a generator so predicate pushdown does not duplicate it into downstream filters.
    exploded = messages.withColumn(
        "payload",
        F.explode(F.array(payloads.decode_json(raw_json, list(field_mapping)))),
    )
    return exploded.withColumns(
        {**fields, "well_formed": is_object & F.is_valid_utf8(raw_json)}
    ).drop("payload")


def with_event_time(records: DataFrame) -> DataFrame:
    """Add `event_time`, which is null where `epoch_seconds` is not a valid timestamp."""
    return records.withColumn("event_time", event_time(F.col("epoch_seconds")))


def parse_logs(messages: DataFrame, with_message: bool = True) -> DataFrame:
    """Parse each message into a log, keeping the input columns. Fields that cannot be decoded are null."""
    return with_event_time(decode_messages(messages, with_message))


def to_timestamped_logs(records: DataFrame) -> DataFrame:
    """Return records with a valid timestamp as logs. For stored records, the filter is pushed down to the scan."""
    return with_event_time(records.filter(is_valid_epoch(F.col("epoch_seconds"))))


def server_logs(records: DataFrame) -> DataFrame:
    """Return records with a valid timestamp and a non-null `server_id` as logs."""
    return to_timestamped_logs(records).filter(F.col("server_id").isNotNull())


def timed_messages(messages: DataFrame) -> DataFrame:
    """Return messages whose payload has a valid timestamp, with `event_time` and `log_level` added."""
    return to_timestamped_logs(decode_messages(messages, with_message=False))


def is_future_dated(max_skew: Duration = MAX_FUTURE_SKEW) -> Column:
    """Check whether a message's event time is more than `max_skew` after the broker received it."""
    return F.coalesce(
        F.col("event_time") > add_seconds("broker_time", to_seconds(max_skew)),
        F.lit(False),
    )


def encode_logs(records: DataFrame) -> DataFrame:
    """Serialize each record as a message with a UTF-8 encoded key and payload, keeping `server_id` if present."""
    epoch_seconds = F.col("epoch_seconds")
    return records.select(
        payloads.encode_key(epoch_seconds).cast("binary").alias("msg_key"),
        payloads.encode_json(epoch_seconds, F.col("log_level"), F.col("message"))
        .cast("binary")
        .alias("msg_value"),
        *(["server_id"] if "server_id" in records.columns else []),
    )


def to_readable_messages(messages: DataFrame) -> DataFrame:
    """Decode message keys and payloads to strings for inspection. Invalid UTF-8 becomes null."""
    return messages.select(
        "partition_id",
        "msg_offset",
        "broker_time",
        payloads.decode_utf8(F.col("msg_key")).alias("key_text"),
        payloads.decode_utf8(F.col("msg_value")).alias("value_text"),
        F.octet_length("msg_value").cast("long").alias("value_bytes"),
    )


def events_to_logs(
    events: DataFrame, level_mapping: Mapping[str, str] = EVENT_LEVELS
) -> DataFrame:
    """Convert application events (`ts`, `event_type`) to logs. Unmapped event types get a null level."""
    level_lookup = F.create_map(
        *(F.lit(text) for pair in level_mapping.items() for text in pair)
    )
    return events.filter(F.col("ts").isNotNull()).select(
        F.col("ts").alias("event_time"),
        F.try_element_at(level_lookup, "event_type").alias("log_level"),
    )
