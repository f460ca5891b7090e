"""Count log levels per minute from log files as they arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.levels import COUNT_COLUMNS
from logweir.functions.times import MINUTE, TRIGGER_INTERVAL, Duration
from logweir.operators.changelog import get_latest_revisions
from logweir.sources.serving import FolderServingTable
from logweir.streaming.live import LiveJob


class MinuteCounts:
    """A table of level counts per UTC minute, maintained by `LiveJob` with one-minute tumbling windows."""

    def __init__(self, spark: SparkSession, path: str, grace: Duration | None = None):
        self.serving = FolderServingTable(spark, path, grace)

    def follow(
        self,
        lines: DataFrame,
        checkpoint: str,
        every: Duration | None = TRIGGER_INTERVAL,
        lateness: Duration | None = None,
    ) -> StreamingQuery:
        """Start a query that counts lines from `read_log_file_stream`, skipping malformed lines.

        The checkpoint tracks which files have been processed. Files are often shipped long after they were
        written, so no watermark is applied by default.
        """
        job = LiveJob(length=MINUTE, slide=MINUTE, lateness=lateness, every=every)
        return job.append_to(lines, self.serving, checkpoint)

    def read(self) -> DataFrame:
        """Return the latest counts for each minute with at least one log line."""
        return get_latest_revisions(self.serving.read()).select(
            F.col("window_start").alias("minute_start"), *COUNT_COLUMNS
        )
