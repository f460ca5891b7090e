"""The serving table: a changelog to which the live job appends the cumulative counts of updated windows.

Each window can therefore have multiple revisions. The row with the highest `id` is the latest.
"""

from contextlib import suppress
from datetime import UTC, datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.levels import COUNT_COLUMNS
from logweir.functions.times import EPOCH_LIMIT, Duration, to_seconds, utc_date
from logweir.sources.stored import (
    WriteTransaction,
    ConcurrentModificationError,
    StoredTable,
)

WINDOW_COLUMNS = ("window_start", "window_end")
COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
WINDOW_SCHEMA = f"window_start timestamp, window_end timestamp, {COUNTS_SCHEMA}"
SERVING_SCHEMA = f"id bigint, {WINDOW_SCHEMA}"

# Each append reserves one id per possible window end second, which leaves room for a billion appends.
_IDS_PER_APPEND = 2 * EPOCH_LIMIT
_LAST_ID_KEY = "last_id"


class ServingTable(Protocol):
    """The serving table interface used by jobs and dashboards."""

    def append(self, counts: DataFrame, load: WriteTransaction | None = None) -> None:
        """Append one revision per window, with ids that increase over time. No-op if `load` is already committed."""

    def read(self) -> DataFrame:
        """Return all revisions."""


def to_serving_columns(counts: DataFrame) -> DataFrame:
    """Lowercase the column names of `counts` and validate them against the serving table's columns."""
    names = [name.lower() for name in counts.columns]
    if not set(WINDOW_COLUMNS) <= set(names) <= {*WINDOW_COLUMNS, *COUNT_COLUMNS}:
        raise ValueError(
            f"the serving table takes {WINDOW_COLUMNS} and any of {COUNT_COLUMNS}, got {counts.columns}"
        )
    return counts.toDF(*names)


def with_default_counts(counts: DataFrame) -> DataFrame:
    """Add any missing level count columns with a default of 0."""
    return counts.withColumns(
        {
            name: F.lit(0).cast("long")
            for name in COUNT_COLUMNS
            if name not in counts.columns
        }
    )


class FolderServingTable:
    """A Parquet serving table partitioned by window date. Each row also records the `batch_id` that wrote it."""

    def __init__(self, spark: SparkSession, path: str, grace: Duration | None = None):
        schema = f"{SERVING_SCHEMA}, batch_id bigint"
        self.stored = StoredTable(
            spark, path, schema, "window_start", spread_by="id", grace=grace
        )

    def append(self, counts: DataFrame, load: WriteTransaction | None = None) -> None:
        """Append revisions. Each id is `last_id` plus the window end in epoch seconds, avoiding a sort or count."""
        df = with_default_counts(to_serving_columns(counts)).repartition(
            utc_date("window_start")
        )
        df = df.withColumn("batch_id", F.lit(load.number if load else None))
        while True:
            base = self.stored.version()
            last_id = base.marks.get(_LAST_ID_KEY, 0)
            # Retry with new ids if a concurrent writer reserves this range first.
            with suppress(ConcurrentModificationError):
                df_with_ids = df.withColumn(
                    "id", last_id + F.unix_seconds("window_end")
                )
                self.stored.append(
                    df_with_ids, load, {_LAST_ID_KEY: last_id + _IDS_PER_APPEND}, base
                )
                break
        self.stored.compact()

    def restore(self, df: DataFrame) -> None:
        """Populate a new table from an existing table's rows, preserving their ids. Later rows get higher ids."""
        if self.stored.version().number:
            raise ValueError(
                f"{self.stored.path} is in use; rows with ids of their own need a new table"
            )
        last_id = max(df.agg(F.max("id")).first()[0] or 0, 0)
        self.stored.rewrite(
            lambda _: df.withColumn("batch_id", F.lit(None)),
            marks={_LAST_ID_KEY: last_id},
        )

    def last_id(self) -> int:
        """Return the id high-water mark. All later rows get higher ids."""
        return self.stored.version().marks.get(_LAST_ID_KEY, 0)

    def read(self) -> DataFrame:
        return self.stored.read()

    def read_recent(self, lookback: Duration, now: datetime | None = None) -> DataFrame:
        """Read only the date partitions overlapping the `lookback` before `now` (default: the latest window start)."""
        days = sorted(set(self.stored.version().days()) - {self.stored.undated})
        if not (now := now or self._newest_start(days)):
            return self.stored.read(())
        start_date, end_date = (
            bound.astimezone(UTC).date()
            for bound in (now - timedelta(seconds=to_seconds(lookback)), now)
        )
        return self.stored.read(
            {
                day
                for day in days
                if start_date.isoformat() <= day <= end_date.isoformat()
            }
        )

    def _newest_start(self, days: list[str]) -> datetime | None:
        for day in reversed(days):
            windows = self.stored.read({day}).filter(F.col("window_end").isNotNull())
            if (
                seconds := windows.agg(F.unix_seconds(F.max("window_start"))).first()[0]
            ) is not None:
                return datetime.fromtimestamp(seconds, UTC)
        return None
