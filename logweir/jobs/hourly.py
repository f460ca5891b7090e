"""Hourly level counts, maintained by incremental daily loads that include late-arriving messages."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions import times
from logweir.functions.levels import COUNT_COLUMNS, sum_aggregates
from logweir.functions.times import HOUR
from logweir.operators.counts import level_counts
from logweir.operators.records import timed_messages
from logweir.sources.serving import COUNTS_SCHEMA
from logweir.sources.storage import materialize
from logweir.sources.stored import WriteTransaction, StoredTable


def hourly_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table with one row per event-time hour: level counts, contributing load count and last load date."""
    schema = f"hour_start timestamp, {COUNTS_SCHEMA}, loads bigint, last_load date"
    return StoredTable(spark, path, schema, "hour_start")


def filter_by_arrival_date(messages: DataFrame, day: date) -> DataFrame:
    """Return the messages the broker received on a UTC date, using a filter that supports predicate pushdown."""
    day_start = datetime.combine(day, time(tzinfo=UTC))
    return messages.filter(
        (F.col("broker_time") >= day_start)
        & (F.col("broker_time") < day_start + timedelta(days=1))
    )


def load_days(messages: DataFrame, table: StoredTable) -> None:
    """Merge full days of messages into an `hourly_table`, as one load per UTC arrival date, oldest first.

    Previously loaded dates are skipped, so pass a day only once it is complete. The messages are read once,
    regardless of how many days are loaded.
    """
    arrival_date = times.utc_date("broker_time")
    # Each load uses its ISO date as the writer id, so the commit markers filter out loaded dates before decoding.
    logs = timed_messages(
        messages.filter(
            ~arrival_date.isin(
                [date.fromisoformat(day) for day in table.version().marks]
            )
        )
    )
    counts = level_counts(
        logs,
        [
            arrival_date.alias("last_load"),
            times.floor_time("event_time", HOUR).alias("hour_start"),
        ],
    )
    counts = materialize(counts.withColumn("loads", F.lit(1)), "daily-loads")
    for (day,) in sorted(counts.select("last_load").distinct().collect()):
        table.merge(
            counts.filter(F.col("last_load") == day),
            _merge_counts,
            WriteTransaction(day.isoformat()),
        )


def _merge_counts(stored: DataFrame, load: DataFrame) -> DataFrame:
    grouped_by_hour = stored.unionByName(load).groupBy("hour_start")
    return grouped_by_hour.agg(
        *sum_aggregates([*COUNT_COLUMNS, "loads"]),
        F.max("last_load").alias("last_load"),
    )
