"""Watermarked window counts that capture late messages instead of discarding them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions import times
from logweir.functions.levels import COUNT_COLUMNS
from logweir.functions.times import (
    WATERMARK_DELAY,
    MICROS_PER_SECOND,
    TRIGGER_INTERVAL,
    WINDOW_LENGTH,
    WINDOW_SLIDE,
    Duration,
)
from logweir.operators.changelog import get_latest_revisions
from logweir.operators.counts import windowed_level_counts
from logweir.operators.records import parse_logs
from logweir.sources.serving import WINDOW_COLUMNS, FolderServingTable
from logweir.sources.stored import WriteTransaction, StoredTable
from logweir.sources.topics import MESSAGE_SCHEMA
from logweir.streaming.sinks import fan_out

_NEWEST = "newest_micros"
_NEWEST_BEFORE = "newest_micros_before"
_MIN_TIME_SENTINEL = -(2**50)


class LateMessageCapture:
    """A table at `path` of messages that arrived too late for a window, and the streaming query that populates it.

    Spark does not expose the rows its watermark drops, so this query applies the same rule itself: the cutoff for
    batch N is the maximum event time through batch N-2, minus `lateness`. Running counts are kept in the serving
    table and the watermark state in the late-message table. Both writes are idempotent per batch, so a restart neither
    loses nor duplicates data. A new checkpoint requires a new serving table and a new late-message table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        serving: FolderServingTable,
        lateness: Duration = WATERMARK_DELAY,
    ):
        schema = f"{MESSAGE_SCHEMA}, event_time timestamp, cutoff timestamp, windows_missed int"
        self.stored = StoredTable(
            spark, path, schema, "broker_time", grace=serving.stored.grace
        )
        self.serving = serving
        self.lateness = times.to_seconds(lateness)

    def follow(
        self,
        messages: DataFrame,
        checkpoint: str,
        every: Duration | None = TRIGGER_INTERVAL,
        after_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Start a query that appends updated windows to the serving table and late messages to this table."""
        return fan_out(
            messages,
            [self._take],
            checkpoint,
            every,
            lambda batch_df: parse_logs(batch_df, False),
            after_batch,
        )

    def read(self) -> DataFrame:
        """Return the original late messages with their `event_time`, watermark `cutoff` and `windows_missed` count."""
        return self.stored.read()

    def _take(self, batch_df: DataFrame, load: WriteTransaction) -> None:
        snapshot = self.stored.version()
        logs = batch_df.filter(F.col("event_time").isNotNull())
        if snapshot.holds(load):
            return
        cutoff = F.timestamp_micros(
            F.lit(
                snapshot.marks.get(_NEWEST_BEFORE, _MIN_TIME_SENTINEL)
                - self.lateness * MICROS_PER_SECOND
            )
        )
        batch_counts = windowed_level_counts(logs).filter(F.col("window_end") > cutoff)
        revisions = self.serving.stored.read(
            self.serving.stored.days_in(batch_counts)
        ).filter(F.col("window_end") > cutoff)
        prev_counts = get_latest_revisions(revisions).select(
            *WINDOW_COLUMNS, F.struct(*COUNT_COLUMNS).alias("served")
        )
        totals = [
            (F.col(name) + F.zeroifnull(f"served.{name}")).alias(name)
            for name in COUNT_COLUMNS
        ]
        self.serving.append(
            batch_counts.join(prev_counts, list(WINDOW_COLUMNS), "left").select(
                *WINDOW_COLUMNS, *totals
            ),
            load,
        )

        last_window_start = times.floor_time("event_time", WINDOW_SLIDE)
        window_ends = (
            times.add_seconds(last_window_start, seconds)
            for seconds in range(WINDOW_LENGTH, 0, -WINDOW_SLIDE)
        )
        annotated_logs = logs.withColumns(
            {
                "cutoff": cutoff,
                "windows_missed": sum(
                    (end <= cutoff).cast("int") for end in window_ends
                ),
            }
        )
        prev_max_micros = snapshot.marks.get(_NEWEST, _MIN_TIME_SENTINEL)
        max_micros = logs.agg(
            F.greatest(F.unix_micros(F.max("event_time")), F.lit(prev_max_micros))
        ).first()[0]
        self.stored.append(
            annotated_logs.filter("windows_missed > 0"),
            load,
            {_NEWEST: max_micros, _NEWEST_BEFORE: prev_max_micros},
        )
        self.stored.compact()
