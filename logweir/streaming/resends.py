"""Deduplicate messages that a producer sent more than once."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.functions.payloads import message_fingerprint
from logweir.functions.times import Duration
from logweir.streaming.sinks import with_watermark


def deduplicate_messages(
    logs: DataFrame, watermark_delay: Duration | None
) -> DataFrame:
    """Return `event_time` and `log_level` for the first delivery of each distinct message in a stream.

    Duplicates have the same producer, key and payload. A hash of these is kept in state until `watermark_delay`
    has passed. Spark's streaming deduplication shuffles all copies of a message to one task, so duplicates
    within each Arrow batch are dropped first to keep a heavily repeated message from causing skew.
    """
    fingerprinted_df = logs.select(
        message_fingerprint().alias("fingerprint"), "event_time", "log_level"
    )
    locally_deduped_df = fingerprinted_df.mapInArrow(
        _distinct_per_batch, fingerprinted_df.schema
    )
    return with_watermark(locally_deduped_df, watermark_delay).dropDuplicates(
        ["fingerprint", "event_time"]
    )


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
