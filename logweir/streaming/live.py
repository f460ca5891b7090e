"""Streaming job that counts log levels in sliding event-time windows and writes updates to the serving layer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.levels import LEVELS
from logweir.functions.times import (
    WATERMARK_DELAY,
    TRIGGER_INTERVAL,
    WINDOW_LENGTH,
    WINDOW_SLIDE,
    Duration,
)
from logweir.operators.counts import windowed_level_counts
from logweir.operators.records import is_future_dated, timed_messages
from logweir.session import session_settings
from logweir.sources.serving import WINDOW_COLUMNS, ServingTable, with_default_counts
from logweir.sources.stored import WriteTransaction, StoredTable
from logweir.sources.topics import Topic
from logweir.streaming.resends import deduplicate_messages
from logweir.streaming.sinks import (
    LARGE_STATE_CONF,
    Sink,
    console_sink,
    fan_out,
    with_error_policy,
    start_query,
    with_watermark,
)

STREAMED = "streamed"


@dataclass(frozen=True)
class LiveJob:
    """Configures the windowed aggregation of a message stream and starts queries that write its results.

    length, slide: window duration and slide interval.
    levels: log levels to count.
    lateness: watermark delay; None keeps windows open indefinitely.
    every: trigger interval; None processes all available data and then stops.
    lead: exclude messages whose event time is more than this far ahead of their arrival time. Without it,
        one fast clock advances the watermark past every current window, and later valid logs are dropped as late.
    deduplicate: count each message once, even if its producer sent it multiple times.
    on_error: policy for a failed write to the serving table, either 'raise' or 'skip'.
    console_rows: number of updated windows to print per batch; 0 disables console output.
    state_partitions: number of state store partitions, fixed when the checkpoint is created. Each writes
        a file per batch and receives pre-aggregated counts, so the default is 1/16 of the session's shuffle
        partitions. Deduplication state grows with traffic, so it defaults to all of them.
    """

    length: Duration = WINDOW_LENGTH
    slide: Duration = WINDOW_SLIDE
    levels: Sequence[str] = LEVELS
    lateness: Duration | None = WATERMARK_DELAY
    every: Duration | None = TRIGGER_INTERVAL
    lead: Duration | None = None
    deduplicate: bool = False
    on_error: str = "raise"
    console_rows: int = 0
    state_partitions: int | None = None

    def counts(self, messages: DataFrame) -> DataFrame:
        """Return running level counts per window, skipping payloads without a valid timestamp."""
        logs = timed_messages(messages)
        if self.lead is not None:
            logs = logs.filter(~is_future_dated(self.lead))
        logs = (
            deduplicate_messages(logs, self.lateness)
            if self.deduplicate
            else with_watermark(logs, self.lateness)
        )
        return windowed_level_counts(logs, self.length, self.slide, self.levels)

    def append_to(
        self,
        messages: DataFrame,
        serving_table: ServingTable,
        checkpoint: str,
        after_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Append a new revision of every updated window to the serving table."""
        return self._start(messages, serving_table.append, checkpoint, after_batch)

    def upsert_into(
        self, messages: DataFrame, target_table: StoredTable, checkpoint: str
    ) -> StreamingQuery:
        """Upsert updated windows into a table with one row per window, setting their outcome to 'streamed'."""

        def upsert_batch(batch_df: DataFrame, txn: WriteTransaction) -> None:
            target_table.upsert(
                with_default_counts(batch_df).withColumn("outcome", F.lit(STREAMED)),
                WINDOW_COLUMNS,
                txn,
            )

        return self._start(messages, upsert_batch, checkpoint)

    def write_closed(
        self, messages: DataFrame, output_dir: str, checkpoint: str
    ) -> StreamingQuery:
        """Write each window to Parquet exactly once, when it closes. Open windows remain in checkpointed state."""
        if self.lateness is None:
            raise ValueError("without a lateness limit no window ever closes")
        writer = (
            self.counts(messages)
            .writeStream.outputMode("append")
            .format("parquet")
            .option("path", output_dir)
        )
        # A final no-data micro-batch is needed to emit the windows closed by the last input.
        spark = messages.sparkSession
        flush_conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
        with session_settings(spark, {**self._state_settings(spark), **flush_conf}):
            return start_query(writer, checkpoint, self.every)

    def quarantine_future(
        self, messages: DataFrame, quarantine_topic: Topic, checkpoint: str
    ) -> StreamingQuery:
        """Publish the future-dated messages excluded by `lead`, unchanged, for inspection and replay."""
        if self.lead is None:
            raise ValueError("without an allowed lead no message is set aside")
        future_dated_df = (
            timed_messages(messages)
            .filter(is_future_dated(self.lead))
            .select(messages.columns)
        )
        return start_query(
            quarantine_topic.stream_writer(future_dated_df), checkpoint, self.every
        )

    def _start(
        self,
        messages: DataFrame,
        table_sink: Sink,
        checkpoint: str,
        after_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        sinks = [console_sink(self.console_rows)] if self.console_rows else []
        sinks.append(with_error_policy(table_sink, self.on_error))
        with session_settings(
            messages.sparkSession, self._state_settings(messages.sparkSession)
        ):
            return fan_out(
                self.counts(messages),
                sinks,
                checkpoint,
                self.every,
                after_batch=after_batch,
            )

    def _state_settings(self, spark: SparkSession) -> dict[str, str]:
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        default_partitions = (
            shuffle_partitions
            if self.deduplicate
            else max(shuffle_partitions // 16, min(shuffle_partitions, 4))
        )
        partition_conf = {
            "spark.sql.shuffle.partitions": str(
                self.state_partitions or default_partitions
            )
        }
        return (
            {**partition_conf, **LARGE_STATE_CONF}
            if self.deduplicate
            else partition_conf
        )
