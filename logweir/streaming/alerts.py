"""Per-server error wave alerts, opened when a wave begins and cleared when the server recovers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions import times
from logweir.functions.levels import is_level
from logweir.functions.times import DAY, TRIGGER_INTERVAL, Duration
from logweir.operators.counts import sliding_window
from logweir.operators.records import timed_messages
from logweir.operators.series import Series
from logweir.operators.waves import HOT_RECORDS, HOT_SHARE
from logweir.session import session_settings
from logweir.sources.stored import WriteTransaction, StoredTable
from logweir.streaming.sinks import LARGE_STATE_CONF, fan_out, with_watermark

CLEAR_SHARE = 0.2

_ALERT_SIGNAL_SCHEMA = (
    "server_id bigint, at timestamp, is_open boolean, revision bigint"
)
_TRANSITIONS_SCHEMA = "server_id bigint, date timestamp, turns array<struct<at:timestamp,is_open:boolean>>, revision bigint"
_SERVER_DAY_KEYS = ["server_id", "date"]


class WaveAlerts:
    """The alert table at `path` and the streaming query that maintains it.

    Each window with at least `min_messages` yields a signal at its end time. An error rate of `open_share` or more
    opens an alert, `clear_share` or less clears it, and rates in between keep the current state to prevent flapping.

    Running counts are held in streaming state. Signals are stored alongside the alerts because a late message
    can change one, requiring subsequent alerts to be re-evaluated. Results are thus independent of arrival order.

    Both tables are append-only changelogs. Each micro-batch appends its signals. A server-day, which has a
    bounded number of windows, is recomputed only if a signal conflicts with its stored state transitions (`turns`):
    the day's first non-null signal and each one that differs from the previous non-null signal.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_messages: int = HOT_RECORDS,
        open_share: float = HOT_SHARE,
        clear_share: float = CLEAR_SHARE,
        grace: Duration | None = None,
    ):
        self.verdicts = StoredTable(
            spark, f"{path}/verdicts", _ALERT_SIGNAL_SCHEMA, "at", grace=grace
        )
        self.turns = StoredTable(
            spark, f"{path}/turns", _TRANSITIONS_SCHEMA, "date", grace=grace
        )
        self.min_messages = min_messages
        self.open_share = open_share
        self.clear_share = clear_share

    def follow(
        self,
        messages: DataFrame,
        checkpoint: str,
        every: Duration | None = TRIGGER_INTERVAL,
        lateness: Duration | None = None,
    ) -> StreamingQuery:
        """Start a query that opens and clears alerts. Setting `lateness` adds a watermark to bound the state."""
        logs = with_watermark(
            timed_messages(messages.filter(F.col("server_id").isNotNull())), lateness
        )
        windows = logs.groupBy("server_id", sliding_window()).agg(
            F.count("*").alias("messages"),
            F.count_if(is_level("ERROR")).alias("errors"),
        )
        error_rate = F.col("errors") / F.col("messages")
        signals = windows.filter(F.col("messages") >= self.min_messages).select(
            "server_id",
            F.col("window.end").alias("at"),
            F.when(error_rate >= self.open_share, True)
            .when(error_rate <= self.clear_share, False)
            .alias("is_open"),
        )
        with session_settings(messages.sparkSession, LARGE_STATE_CONF):
            return fan_out(signals, [self._update], checkpoint, every)

    def read(self) -> DataFrame:
        """Return one row per alert, with `opened_at` and `cleared_at` (null while the alert is open)."""
        at, is_open = F.col("at"), F.col("is_open")
        transitions = _get_latest_revisions(self.turns.read(), _SERVER_DAY_KEYS).select(
            "server_id", F.inline("turns")
        )
        transitions = transitions.withColumns(
            {"opened_at": F.when(is_open, at), "cleared_at": F.when(~is_open, at)}
        )
        min_aggs = {name: F.min(name) for name in ("at", "opened_at", "cleared_at")}
        alerts = Series.by_day(transitions, "at", ["server_id"]).fold_runs(
            _continues_alert, **min_aggs
        )
        return alerts.filter(F.col("opened_at").isNotNull()).drop("at")

    def _update(self, signals: DataFrame, load: WriteTransaction) -> None:
        versioned_signals = signals.withColumn(
            "revision", F.lit(self.verdicts.version().number)
        )
        self.verdicts.append(versioned_signals, load, gather=True)
        stale_keys = self._overturned(_dated(signals)).persist()
        try:
            if days := self.turns.days_in(stale_keys):
                stored_signals = _dated(self.verdicts.read(days)).join(
                    stale_keys, _SERVER_DAY_KEYS, "left_semi"
                )
                transitions = _collect_transitions(
                    _get_latest_revisions(stored_signals, [*_SERVER_DAY_KEYS, "at"])
                )
                self.turns.append(
                    transitions.withColumn(
                        "revision", F.lit(self.turns.version().number)
                    ),
                    load,
                )
        finally:
            stale_keys.unpersist()
        self.verdicts.compact(lambda df: _get_latest_revisions(df, ["server_id", "at"]))
        self.turns.compact(lambda df: _get_latest_revisions(df, _SERVER_DAY_KEYS))

    def _overturned(self, signals: DataFrame) -> DataFrame:
        """Return the server-days where a signal differs from the active transition or retracts a transition."""
        stored_transitions = _get_latest_revisions(
            self.turns.read(self.turns.days_in(signals)), _SERVER_DAY_KEYS
        )
        at, is_open = F.col("at"), F.col("is_open")
        active_transition = F.array_max(
            F.filter("turns", lambda transition: transition["at"] <= at)
        )
        is_consistent = F.when(
            is_open.isNull(), ~at.eqNullSafe(active_transition["at"])
        ).otherwise(is_open == active_transition["is_open"])
        return (
            signals.join(stored_transitions, _SERVER_DAY_KEYS, "left")
            .filter(~is_consistent.eqNullSafe(True))
            .select(_SERVER_DAY_KEYS)
            .distinct()
        )


def _continues_alert(window: WindowSpec) -> Column:
    """Return whether a transition continues the previous row's alert. An open after a clear starts a new alert."""
    is_reopened = (
        F.col("opened_at").isNotNull() & F.lag("cleared_at").over(window).isNotNull()
    )
    return F.lag("at").over(window).isNotNull() & ~is_reopened


def _dated(signals: DataFrame) -> DataFrame:
    return signals.withColumn("date", times.floor_time("at", DAY))


def _get_latest_revisions(revisions: DataFrame, keys: list[str]) -> DataFrame:
    latest_values = [
        F.max_by(name, "revision").alias(name)
        for name in revisions.columns
        if name not in keys
    ]
    return revisions.groupBy(*keys).agg(*latest_values)


def _collect_transitions(signals: DataFrame) -> DataFrame:
    prev_is_open = F.lag("is_open").over(
        Window.partitionBy(*_SERVER_DAY_KEYS).orderBy(F.isnull("is_open"), "at")
    )
    flagged_signals = signals.withColumn(
        "is_turn",
        F.col("is_open").isNotNull() & ~prev_is_open.eqNullSafe(F.col("is_open")),
    )
    transitions = F.collect_list(F.when(F.col("is_turn"), F.struct("at", "is_open")))
    return flagged_signals.groupBy(*_SERVER_DAY_KEYS).agg(transitions.alias("turns"))
