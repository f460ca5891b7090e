"""Periodic refresh of the dashboard panels while the live job appends to the serving table."""

from datetime import UTC, datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.levels import LEVELS, count_column_name, percent, total_count
from logweir.functions.times import Duration, to_seconds
from logweir.operators.panels import PANEL_ROWS, PANEL_SPAN, recent_timeline
from logweir.sources.serving import FolderServingTable
from logweir.sources.stored import StoredTable

REFRESH_INTERVAL = 5


class LiveDashboard:
    """A table of dashboard snapshots at `path`. Each refresh records the latest `limit` windows in the last `span`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        serving: FolderServingTable,
        span: Duration = PANEL_SPAN,
        limit: int = PANEL_ROWS,
    ):
        panel_schema = "window_start timestamp, log_level string, log_count bigint, pie_percent double"
        grace = serving.stored.grace
        self.stored = StoredTable(
            spark,
            path,
            f"refreshed_at timestamp, {panel_schema}",
            "refreshed_at",
            grace=grace,
        )
        self.serving = serving
        self.span = span
        self.limit = limit

    def refresh(self, now: datetime) -> None:
        """Append the timeline as of `now` and its latest window's pie chart. Reads only the partitions in range."""
        windows = recent_timeline(
            self.serving.read_recent(self.span, now), self.limit, now, self.span
        )
        windows = windows.withColumn(
            "is_newest",
            F.col("window_start") == windows.agg(F.max("window_start")).scalar(),
        )
        level_structs = [
            F.struct(
                F.lit(level).alias("log_level"),
                F.col(count_column_name(level)).alias("log_count"),
                F.when(
                    F.col("is_newest"),
                    percent(F.col(count_column_name(level)), total_count()),
                ).alias("pie_percent"),
            )
            for level in LEVELS
        ]
        self.stored.append(
            windows.select(
                F.lit(now).alias("refreshed_at"),
                "window_start",
                F.inline(F.array(*level_structs)),
            )
        )
        self.stored.compact()

    def keep_refreshing(
        self, stop_event: Event, every: Duration = REFRESH_INTERVAL
    ) -> None:
        """Refresh periodically using wall-clock time until `stop_event` is set."""
        while not stop_event.is_set():
            self.refresh(datetime.now(UTC))
            stop_event.wait(to_seconds(every))

    def read(self) -> DataFrame:
        """Return one row per refresh, window and log level."""
        return self.stored.read()
