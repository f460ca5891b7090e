"""Publish encoded records to the log topic and route errors to a dedicated topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.levels import is_level
from logweir.functions.times import TRIGGER_INTERVAL, Duration
from logweir.operators.records import decode_messages, encode_logs
from logweir.sources.topics import Topic
from logweir.streaming.sinks import start_query


def publish_records(
    records: DataFrame,
    topic: Topic,
    checkpoint: str | None = None,
    every: Duration | None = TRIGGER_INTERVAL,
) -> StreamingQuery | None:
    """Publish records as keyed JSON: immediately for batch input, or via a query (checkpoint required) for a stream."""
    if not records.isStreaming:
        return topic.publish(encode_logs(records))
    if checkpoint is None:
        raise ValueError("publishing a stream needs a checkpoint")
    return start_query(topic.stream_writer(encode_logs(records)), checkpoint, every)


def forward_errors(
    messages: DataFrame,
    destination: Topic,
    checkpoint: str,
    every: Duration | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Forward every message of level ERROR byte for byte, with its partition and offset in the source."""
    payload = F.col("msg_value").cast("string")
    # Pre-filter to avoid parsing most payloads: ERROR can only appear literally or with Unicode escapes.
    candidates = messages.filter(payload.contains("ERROR") | payload.contains("\\u00"))
    errors = decode_messages(candidates, with_message=False).filter(is_level("ERROR"))
    output_df = errors.select("partition_id", "msg_offset", "msg_key", "msg_value")
    return start_query(destination.stream_writer(output_df), checkpoint, every)
