"""Helpers for starting streaming queries and writing each micro-batch to multiple sinks."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.functions.times import (
    WATERMARK_DELAY,
    TRIGGER_INTERVAL,
    Duration,
    to_interval_string,
)
from logweir.sources.stored import WriteTransaction

logger = logging.getLogger(__name__)

Sink = Callable[[DataFrame, WriteTransaction], None]
"""Takes a micro-batch and its transaction ID. A batch retried after a restart has the same transaction ID."""

ERROR_POLICIES = ("raise", "skip")

# For queries whose state grows with server count or traffic: store state off-heap in RocksDB, checkpoint
# only the changelog, and disable row count tracking, which costs an extra lookup per write.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def with_watermark(
    logs: DataFrame, delay: Duration | None = WATERMARK_DELAY
) -> DataFrame:
    """Set a watermark `delay` behind the latest event time. Older windows are evicted and their late data dropped.

    If `delay` is None, no data is dropped and state is retained indefinitely.
    """
    return (
        logs
        if delay is None
        else logs.withWatermark("event_time", to_interval_string(delay))
    )


def start_query(
    writer: DataStreamWriter, checkpoint: str, every: Duration | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start or resume a streaming query. With `every=None`, it processes all available data and then stops."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": to_interval_string(every)}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def fan_out(
    stream_df: DataFrame,
    sinks: Sequence[Sink],
    checkpoint: str,
    every: Duration | None = TRIGGER_INTERVAL,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a query that writes each batch's updated rows to all sinks, applying `summarize` first if given.

    The sinks share one source read and one state, so they see the same data, and a failure in one stops them
    all. Sinks are skipped for empty batches; `after_batch` is called for every batch.
    """
    # The query ID is tied to the checkpoint, so it distinguishes a resumed query from a fresh one.
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = (summarize(batch_df) if summarize else batch_df).persist()
        try:
            # count() also commits the batch's state, which Spark requires even if every sink skips the batch.
            if output_df.count():
                for sink in sinks:
                    sink(output_df, WriteTransaction(query_id.result(), batch_id))
        finally:
            output_df.unpersist()
        if after_batch:
            after_batch()

    query = start_query(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        every,
    )
    query_id.set_result(query.id)
    return query


def console_sink(num_rows: int = 20) -> Sink:
    """Return a sink that prints up to `num_rows` rows of each batch without truncating values."""

    def show_batch(batch_df: DataFrame, txn: WriteTransaction) -> None:
        print(f"Batch {txn.number}", flush=True)
        batch_df.show(num_rows, truncate=False)

    return show_batch


def with_error_policy(sink: Sink, on_error: str = "raise") -> Sink:
    """Apply a write failure policy to a sink. 'raise' stops the query, which retries the batch on restart.

    'skip' logs the failure and continues. Running counts remain correct, but an affected window stays stale
    or missing in the sink unless a later batch updates it.
    """
    if on_error not in ERROR_POLICIES:
        raise ValueError(f"on_error must be one of {ERROR_POLICIES}, got {on_error!r}")

    def write_or_skip(batch_df: DataFrame, txn: WriteTransaction) -> None:
        try:
            sink(batch_df, txn)
        except Exception as error:
            logger.error("skipped the write of batch %d: %s", txn.number, error)

    return write_or_skip if on_error == "skip" else sink


def await_any(queries: Sequence[StreamingQuery]) -> None:
    """Block until any query terminates, then stop the others. If it failed, propagate its exception."""
    try:
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()
