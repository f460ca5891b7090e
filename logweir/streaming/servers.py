"""Track each server's last-seen status and activity sessions from the message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions import times
from logweir.functions.levels import is_level
from logweir.functions.times import DAY, TRIGGER_INTERVAL, Duration
from logweir.operators.records import timed_messages
from logweir.operators.series import Series, earlier
from logweir.sources.stored import WriteTransaction, StoredTable, upsert_by_key
from logweir.sources.topics import UnusableMessages
from logweir.streaming.sinks import fan_out

_CLOCK_KEY = "clock_micros"


class ServerStatus:
    """A table with one row per server: message count, first and last seen times, and whether it is silent.

    Inactivity is measured against the latest message from any producer rather than the wall clock, so
    processing a backlog does not falsely flag servers as silent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        silence_timeout: Duration = "15 minutes",
        grace: Duration | None = None,
    ):
        schema = "server_id bigint, messages bigint, first_seen timestamp, last_seen timestamp, is_silent boolean"
        self.stored = StoredTable(spark, path, schema, grace=grace)
        self.silence = times.to_seconds(silence_timeout)

    def follow(
        self,
        messages: DataFrame,
        checkpoint: str,
        every: Duration | None = TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Start a query that updates the table. Any message counts as a heartbeat, so payloads are not read."""
        activity_df = messages.groupBy("server_id").agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        return fan_out(activity_df, [self._update], checkpoint, every)

    def read(self) -> DataFrame:
        """Return the current status of every server."""
        return self.stored.read()

    def _update(self, activity_df: DataFrame, txn: WriteTransaction) -> None:
        batch_max_micros = activity_df.agg(F.max(F.unix_micros("last_seen"))).first()[0]
        if batch_max_micros is None:
            raise UnusableMessages(
                "server status goes by the time at which messages arrive, and these have none"
            )
        clock_micros = max(
            batch_max_micros,
            self.stored.version().marks.get(_CLOCK_KEY, batch_max_micros),
        )
        is_silent = (
            F.unix_micros(times.add_seconds("last_seen", self.silence)) < clock_micros
        )

        def upsert_status(existing_df: DataFrame) -> DataFrame:
            updates_df = activity_df.filter(F.col("server_id").isNotNull())
            return upsert_by_key(
                existing_df.drop("is_silent"), updates_df, ["server_id"]
            ).withColumn("is_silent", is_silent)

        self.stored.rewrite(upsert_status, load=txn, marks={_CLOCK_KEY: clock_micros})


class ServerSessions:
    """A table of per-server sessions, in which consecutive logs are at most `gap` apart.

    Spark's session windows sort all of a server's rows in one task and emit a session only after the watermark
    closes it. Here, each batch is pre-aggregated into partial sessions before the shuffle, and only that batch's
    sessions are appended. Compaction merges adjacent sessions within a day, and `read` merges the rest.
    Open sessions are visible, and an arbitrarily late log can still merge two sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: Duration = "30 seconds",
        grace: Duration | None = None,
    ):
        schema = "server_id bigint, first_time timestamp, last_time timestamp, messages bigint, errors bigint"
        self.stored = StoredTable(spark, path, schema, "first_time", grace=grace)
        self.gap = times.to_seconds(gap)

    def follow(
        self,
        messages: DataFrame,
        checkpoint: str,
        every: Duration | None = TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Start a query that updates the table. Each trigger writes at most one row per input message."""
        logs = timed_messages(messages.filter(F.col("server_id").isNotNull()))
        logs = logs.select("server_id", "event_time", "log_level")
        return fan_out(logs, [self._append], checkpoint, every, summarize=self._pieces)

    def read(self) -> DataFrame:
        """Return all sessions, including those still open."""
        return self._join(self._in_order(self.stored.read()))

    def _pieces(self, logs: DataFrame) -> DataFrame:
        # Logs in the same `gap`-sized time bucket always belong to the same session.
        bucket_columns = [
            times.time_bucket_index("event_time", DAY).alias("day"),
            times.time_bucket_index("event_time", self.gap).alias("cell"),
        ]
        partial_sessions = logs.groupBy("server_id", *bucket_columns).agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("messages"),
            F.count_if(is_level("ERROR")).alias("errors"),
        )
        return partial_sessions.drop("day", "cell")

    def _append(self, partial_sessions: DataFrame, txn: WriteTransaction) -> None:
        self.stored.append(self._join_within_days(partial_sessions), txn)
        self.stored.compact(self._join_within_days)

    def _join_within_days(self, partial_sessions: DataFrame) -> DataFrame:
        return self._join(self._in_order(partial_sessions).apart())

    def _in_order(self, partial_sessions: DataFrame) -> Series:
        return Series.by_day(partial_sessions, "first_time", ["server_id"])

    def _join(self, partial_sessions: Series) -> DataFrame:
        return partial_sessions.fold_runs(
            lambda window: F.max("last_time").over(earlier(window))
            >= times.add_seconds("first_time", -self.gap),
            first_time=F.min("first_time"),
            last_time=F.max("last_time"),
            messages=F.sum("messages"),
            errors=F.sum("errors"),
        )
