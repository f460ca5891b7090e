"""Serving table maintenance: compaction, backfill from the topic and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions import times
from logweir.functions.times import Duration
from logweir.operators import changelog
from logweir.operators.counts import windowed_level_counts
from logweir.operators.records import timed_messages
from logweir.sources.serving import COUNTS_SCHEMA, WINDOW_SCHEMA
from logweir.sources.storage import materialize
from logweir.sources.stored import StoredTable
from logweir.sources.topics import Topic


def compacted_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the target table for `compact`."""
    schema = f"window_start timestamp, window_end timestamp, id bigint, {COUNTS_SCHEMA}, revisions bigint"
    return StoredTable(spark, path, schema, "window_start")


def compact(serving_df: DataFrame, target: StoredTable) -> None:
    """Overwrite `target` with the latest revision of each window in a changelog, so the counts can be summed."""
    target.rewrite(lambda _: changelog.get_latest_revisions(serving_df))


def window_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a table with one current row per window. `outcome` records the action of the last job to change the row."""
    return StoredTable(spark, path, f"{WINDOW_SCHEMA}, outcome string", "window_start")


def bootstrap_window_table(serving_df: DataFrame, path: str) -> StoredTable:
    """Return a `window_table`, seeding a new one with a changelog's latest revisions marked as 'kept'."""
    table = window_table(serving_df.sparkSession, path)
    if not table.version().number:
        table.rewrite(
            lambda _: changelog.get_latest_revisions(serving_df).withColumn(
                "outcome", F.lit("kept")
            )
        )
    return table


def backfill(topic: Topic, target: StoredTable) -> None:
    """Recompute counts from a topic's retained messages and repair missing or undercounted `window_table` rows."""
    recomputed_counts = materialize(
        windowed_level_counts(timed_messages(topic.replay())), "recount"
    )
    target.merge(recomputed_counts, changelog.repair)


def expire(
    live_table: StoredTable, archive: StoredTable, retention: Duration = "7 days"
) -> None:
    """Move the revisions of windows that start more than `retention` before the latest window to the archive.

    Rows are upserted into the archive by `id` before being deleted, so a rerun completes an interrupted run.
    """
    live_df = live_table.read()
    latest_window_start = F.timestamp_micros(
        F.lit(live_df.agg(F.unix_micros(F.max("window_start"))).first()[0])
    )
    is_expired = F.col("window_start") < times.add_seconds(
        latest_window_start, -times.to_seconds(retention)
    )

    def archive_expired_rows(existing_df: DataFrame) -> DataFrame:
        archive.upsert(existing_df.filter(is_expired), ["id"])
        return existing_df.filter(~is_expired)

    if affected_days := live_table.days_in(live_df.filter(is_expired)):
        live_table.rewrite(archive_expired_rows, affected_days)
