"""Replay retained messages through the live job in arrival order, one day per micro-batch.

Micro-batch boundaries determine which records are dropped as late and which revisions are served. A replay
uses fixed boundaries, so settings can be tested on historical traffic with reproducible results.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import utc_date
from logweir.sources import storage
from logweir.sources.serving import ServingTable
from logweir.sources.stored import WriteTransaction
from logweir.sources.topics import SMALL_ROW_GROUP_OPTIONS, FolderTopic
from logweir.streaming.live import LiveJob


@dataclass(frozen=True)
class OutageSimulator:
    """A serving table wrapper that fails writes for the given batches, to measure the impact of skipping them."""

    serving: ServingTable
    batches: Collection[int]

    def append(self, counts: DataFrame, txn: WriteTransaction | None = None) -> None:
        if txn and txn.number in self.batches:
            raise ConnectionError("the serving table is down for a rehearsed outage")
        self.serving.append(counts, txn)

    def read(self) -> DataFrame:
        return self.serving.read()


def replay_by_day(
    job: LiveJob,
    messages: DataFrame,
    serving_table: ServingTable,
    after_day: Callable[[], None] = lambda: None,
) -> list[date]:
    """Stream messages through `job`, one batch per UTC arrival date, and return the date of each batch."""

    def start_stream(
        stream_df: DataFrame, checkpoint: str, after_batch: Callable[[], None]
    ) -> StreamingQuery:
        return replace(job, every=0).append_to(
            stream_df, serving_table, checkpoint, after_batch
        )

    required_columns = (
        messages.columns if job.deduplicate else ["msg_value", "broker_time"]
    )
    return feed_daily_batches(
        messages.select(required_columns), start_stream, after_day
    )


def feed_daily_batches(
    messages: DataFrame,
    start_stream: Callable[..., StreamingQuery],
    after_day: Callable[[], None] = lambda: None,
) -> list[date]:
    """Feed one batch per UTC arrival date to the query from `start_stream(messages, checkpoint, after_batch=)`."""
    spark = messages.sparkSession
    temp_dir = storage.create_temp_dir(spark, "replay")
    writer = messages.withColumn("day", utc_date("broker_time")).write.partitionBy(
        "day"
    )
    writer.options(**SMALL_ROW_GROUP_OPTIONS).parquet(f"{temp_dir}/waiting")
    days = [
        name.removeprefix("day=")
        for name in storage.list_matching_names(spark, f"{temp_dir}/waiting/day=*")
    ]
    topic = FolderTopic(spark, f"{temp_dir}/topic", {"recursiveFileLookup": "true"})
    pending_days = iter(days)

    def publish_next_day() -> None:
        if day := next(pending_days, None):
            storage.move(spark, f"{temp_dir}/waiting/day={day}", f"{topic.path}/{day}")

    def on_batch_complete() -> None:
        after_day()
        publish_next_day()

    # Publish each day as the previous batch completes, so every trigger finds exactly one full day of input.
    if days:
        publish_next_day()
        query = start_stream(
            topic.subscribe(), f"{temp_dir}/progress", after_batch=on_batch_complete
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return [date.fromisoformat(day) for day in days]


def batch_date(days: Sequence[date]) -> Column:
    """Map the `batch_id` of a `FolderServingTable` row to the date of the replayed batch that wrote it."""
    return F.get(
        F.lit(list(days)).cast("array<date>"), F.col("batch_id").cast("int")
    ).alias("batch_date")
