"""Queries that run a streaming job over all available input and return its stored output."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.levels import COUNT_COLUMNS
from logweir.functions.times import MAX_FUTURE_SKEW, DAY, floor_time, utc_date
from logweir.jobs.serving import bootstrap_window_table
from logweir.operators.changelog import get_latest_revisions, build_served_timeline
from logweir.operators.trends import daily_distribution
from logweir.plans import sql_parts
from logweir.plans.sql_parts import (
    COUNT_COLUMNS_SQL,
    LEVEL_COUNT_EXPRS,
    MESSAGES_CTE,
    RECORDS_CTE,
    SERVING_CTE,
    explode_windows_sql,
    window_counts_sql,
)
from logweir.sources.serving import WINDOW_COLUMNS, WINDOW_SCHEMA, FolderServingTable
from logweir.sources.storage import create_temp_dir
from logweir.sources.tables import log_records, get_log_topic, read_serving_changelog
from logweir.sources.topics import FolderTopic
from logweir.streaming.alerts import WaveAlerts
from logweir.streaming.dashboard import LiveDashboard
from logweir.streaming.late import LateMessageCapture
from logweir.streaming.live import STREAMED, LiveJob
from logweir.streaming.replay import (
    OutageSimulator,
    batch_date,
    feed_daily_batches,
    replay_by_day,
)
from logweir.streaming.routing import forward_errors, publish_records
from logweir.streaming.servers import ServerSessions, ServerStatus


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_log_topic(spark, data_dir).subscribe()


def _create_serving_table(spark: SparkSession) -> FolderServingTable:
    return FolderServingTable(spark, create_temp_dir(spark, "serving"))


def _create_checkpoint_dir(spark: SparkSession) -> str:
    return create_temp_dir(spark, "progress")


def _read_final_counts(serving: FolderServingTable) -> DataFrame:
    return get_latest_revisions(serving.read()).select(*WINDOW_COLUMNS, *COUNT_COLUMNS)


def stream_topic_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job from the topic to the console and serving table, and return each window's latest revision.

    The `live` command runs the same job continuously, on the topic and table configured in the environment.
    """
    serving = _create_serving_table(spark)
    job = LiveJob(every=None, console_rows=20)
    job.append_to(
        _read_topic_stream(spark, data_dir), serving, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return _read_final_counts(serving)


STREAM_TOPIC_TO_SERVING_SQL = f"WITH {MESSAGES_CTE} {window_counts_sql()}"


def stream_late_data_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in daily batches, dropping late data, and return every revision the live job writes."""
    serving = _create_serving_table(spark)
    batch_dates = replay_by_day(
        LiveJob(), get_log_topic(spark, data_dir).replay(), serving
    )
    return serving.read().select(
        batch_date(batch_dates), *WINDOW_COLUMNS, *COUNT_COLUMNS
    )


STREAM_LATE_DATA_CHANGELOG_SQL = f"""
WITH {MESSAGES_CTE}, {sql_parts.batch_revisions_cte("broker_time::DATE")}
SELECT batch AS batch_date, window_start, window_end, {COUNT_COLUMNS_SQL} FROM revisions"""


def stream_future_time_guard(
    spark: SparkSession, data_dir: str, lead: int = MAX_FUTURE_SKEW
) -> DataFrame:
    """Replay the topic in daily batches, quarantining future-dated messages, and return the final counts."""
    topic = get_log_topic(spark, data_dir)
    serving = _create_serving_table(spark)
    job = LiveJob(every=None, lead=lead)
    quarantine = FolderTopic(spark, create_temp_dir(spark, "quarantine"))
    quarantine_query = job.quarantine_future(
        topic.subscribe(), quarantine, _create_checkpoint_dir(spark)
    )
    replay_by_day(job, topic.replay(), serving)
    quarantine_query.awaitTermination()
    return _read_final_counts(serving)


STREAM_FUTURE_TIME_GUARD_SQL = f"""
WITH {MESSAGES_CTE}, {sql_parts.batch_revisions_cte("broker_time::DATE", "NOT is_future")}
SELECT window_start, window_end, {COUNT_COLUMNS_SQL} FROM revisions QUALIFY batch = max(batch) OVER (PARTITION BY window_start)"""


def stream_skip_failed_write(
    spark: SparkSession, data_dir: str, failed_batches: Collection[int] = (1,)
) -> DataFrame:
    """Replay the topic in daily batches, skipping failed writes, and return each window's latest revision.

    By default, the simulated outage affects the second batch.
    """
    serving = OutageSimulator(_create_serving_table(spark), failed_batches)
    job = LiveJob(lateness=None, on_error="skip")
    batch_dates = replay_by_day(job, get_log_topic(spark, data_dir).replay(), serving)
    return get_latest_revisions(serving.read()).select(
        *WINDOW_COLUMNS, *COUNT_COLUMNS, batch_date(batch_dates)
    )


STREAM_SKIP_FAILED_WRITE_SQL = f"""
WITH {MESSAGES_CTE}, {sql_parts.batch_revisions_cte("broker_time::DATE", drops_late=False)}
SELECT window_start, window_end, {COUNT_COLUMNS_SQL}, batch AS batch_date FROM revisions
WHERE batch IS DISTINCT FROM (SELECT batch FROM cutoffs ORDER BY batch LIMIT 1 OFFSET 1)
QUALIFY batch = max(batch) OVER (PARTITION BY window_start)"""


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job three times on one checkpoint: before the last day arrives, after it, and with no new data.

    Returns each window's latest revision and the run that wrote it.
    """
    messages = get_log_topic(spark, data_dir).replay()
    is_last_day = (
        F.col("broker_time")
        >= messages.agg(floor_time(F.max("broker_time"), DAY)).scalar()
    )
    topic = FolderTopic(spark, create_temp_dir(spark, "topic"))
    serving = _create_serving_table(spark)
    job = LiveJob(every=None, lateness=None)
    checkpoint = _create_checkpoint_dir(spark)
    last_run = F.lit(0)
    for publish_filter in (~is_last_day, is_last_day, None):
        if publish_filter is not None:
            topic.publish(messages.filter(publish_filter))
        last_run += (F.col("id") > serving.last_id()).cast("int")
        job.append_to(topic.subscribe(), serving, checkpoint).awaitTermination()
    return get_latest_revisions(serving.read()).select(
        *WINDOW_COLUMNS, *COUNT_COLUMNS, last_run.alias("last_run")
    )


STREAM_RESUME_AFTER_STOP_SQL = f"""
WITH {MESSAGES_CTE}
SELECT window_start, window_end, {LEVEL_COUNT_EXPRS},
    CASE WHEN max(broker_time::DATE) = (SELECT max(broker_time::DATE) FROM payloads) THEN 2 ELSE 1 END AS last_run
FROM {explode_windows_sql()} GROUP BY window_start, window_end"""


def stream_restart_from_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table after a restart with an empty checkpoint, which re-emits all retained windows."""
    existing_rows = read_serving_changelog(spark, data_dir)
    serving = _create_serving_table(spark)
    serving.restore(existing_rows)
    LiveJob(every=None).append_to(
        _read_topic_stream(spark, data_dir), serving, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return serving.read().select(
        *existing_rows.columns, F.col("batch_id").isNotNull().alias("is_new")
    )


def stream_upsert_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming counts into a table that holds one current row per served window."""
    window_table = bootstrap_window_table(
        read_serving_changelog(spark, data_dir), create_temp_dir(spark, "windows")
    )
    job = LiveJob(every=None, lateness=None)
    job.upsert_into(
        _read_topic_stream(spark, data_dir), window_table, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return window_table.read().select(
        *WINDOW_COLUMNS,
        *COUNT_COLUMNS,
        (F.col("outcome") == STREAMED).alias("from_stream"),
    )


STREAM_UPSERT_SERVING_SQL = f"""
WITH {MESSAGES_CTE}, {SERVING_CTE}, streamed AS ({window_counts_sql()})
SELECT *, true AS from_stream FROM streamed
UNION ALL
SELECT window_start, window_end, {COUNT_COLUMNS_SQL}, false FROM latest ANTI JOIN streamed USING (window_start, window_end)"""


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each window once, after the watermark closes it, for consumers that cannot handle revisions."""
    output_dir = create_temp_dir(spark, "closed-windows")
    LiveJob(every=None).write_closed(
        _read_topic_stream(spark, data_dir), output_dir, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return spark.read.schema(WINDOW_SCHEMA).parquet(output_dir)


STREAM_CLOSED_WINDOWS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT * FROM ({window_counts_sql()}) WHERE window_end <= (SELECT max(event_time) FROM logs) - INTERVAL 30 SECOND"""


def stream_deduplicated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job with resent messages deduplicated, and return the final counts."""
    serving = _create_serving_table(spark)
    job = LiveJob(every=None, lateness=None, deduplicate=True)
    job.append_to(
        _read_topic_stream(spark, data_dir), serving, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return _read_final_counts(serving)


STREAM_DEDUPLICATED_COUNTS_SQL = f"""
WITH {MESSAGES_CTE}, once AS (SELECT DISTINCT server_id, msg_key, msg_value, us, log_level FROM logs)
{window_counts_sql("once")}"""


def stream_forward_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward ERROR messages to a dedicated topic for on-call tools, and return that topic's contents."""
    error_topic = FolderTopic(spark, create_temp_dir(spark, "error-topic"))
    forward_errors(
        _read_topic_stream(spark, data_dir),
        error_topic,
        _create_checkpoint_dir(spark),
        every=None,
    ).awaitTermination()
    return error_topic.replay().select(
        "partition_id", "msg_offset", "msg_key", "msg_value"
    )


STREAM_FORWARD_ERRORS_SQL = f"""
WITH {MESSAGES_CTE} SELECT partition_id, msg_offset, msg_key, msg_value FROM parsed WHERE log_level = 'ERROR'"""


def stream_wave_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per server error wave, with the times it opened and cleared."""
    alerts = WaveAlerts(spark, create_temp_dir(spark, "alerts"))
    alerts.follow(
        _read_topic_stream(spark, data_dir), _create_checkpoint_dir(spark), every=None
    ).awaitTermination()
    return alerts.read()


STREAM_WAVE_ALERTS_SQL = f"""
WITH {MESSAGES_CTE},
judged AS (
    SELECT server_id, window_end, count(*) AS n, count(*) FILTER (log_level = 'ERROR') AS errors
    FROM {explode_windows_sql()} WHERE server_id IS NOT NULL GROUP BY ALL HAVING n >= 5),
changes AS (
    SELECT *, 2 * errors >= n AS opens FROM judged WHERE opens OR 5 * errors <= n
    QUALIFY opens <> lag(opens, 1, false) OVER (PARTITION BY server_id ORDER BY window_end))
SELECT server_id, window_end AS opened_at,
    lead(window_end) OVER (PARTITION BY server_id ORDER BY window_end) AS cleared_at
FROM changes QUALIFY opens"""


def stream_server_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each server's logs on gaps of over 30 seconds, and count messages and errors per session."""
    sessions = ServerSessions(spark, create_temp_dir(spark, "sessions"))
    sessions.follow(
        _read_topic_stream(spark, data_dir), _create_checkpoint_dir(spark), every=None
    ).awaitTermination()
    return sessions.read()


STREAM_SERVER_SESSIONS_SQL = f"""
WITH {MESSAGES_CTE},
paused AS (
    SELECT *, us - lag(us) OVER (PARTITION BY server_id ORDER BY us) > 30000000 AS opens
    FROM logs WHERE server_id IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY server_id ORDER BY us) AS burst FROM paused)
SELECT server_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS messages,
    count(*) FILTER (log_level = 'ERROR') AS errors
FROM numbered GROUP BY server_id, burst"""


def stream_silent_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each server was first and last seen, and whether it has been silent for over 15 minutes."""
    status = ServerStatus(spark, create_temp_dir(spark, "status"))
    status.follow(
        _read_topic_stream(spark, data_dir), _create_checkpoint_dir(spark), every=None
    ).awaitTermination()
    return status.read()


STREAM_SILENT_SERVERS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT server_id, count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    last_seen < (SELECT max(broker_time) FROM payloads) - INTERVAL 15 MINUTE AS is_silent
FROM payloads WHERE server_id IS NOT NULL GROUP BY server_id"""


def logs_to_daily_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish the records, stream them into a serving table, and report daily level distributions."""
    topic = FolderTopic(spark, create_temp_dir(spark, "topic"))
    serving = _create_serving_table(spark)
    publish_records(log_records(spark, data_dir), topic)
    LiveJob(every=None, lateness=None).append_to(
        topic.subscribe(), serving, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return daily_distribution(build_served_timeline(serving.read()))


LOGS_TO_DAILY_DISTRIBUTION_SQL = f"""
WITH {RECORDS_CTE}, days AS (SELECT event_time::DATE AS log_date, {LEVEL_COUNT_EXPRS} FROM logs GROUP BY ALL)
SELECT log_date, level_name, log_count,
    100.0::DOUBLE * log_count / nullif(sum(log_count) OVER (PARTITION BY log_date), 0) AS share_percent
FROM {sql_parts.unpivot_levels_sql("days")}"""


def stream_capture_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the messages that a daily replay drops as late, with their raw bytes, while aggregation continues."""
    capture = LateMessageCapture(
        spark, create_temp_dir(spark, "late"), _create_serving_table(spark)
    )
    feed_daily_batches(
        get_log_topic(spark, data_dir).replay(), partial(capture.follow, every=0)
    )
    metadata_columns = [
        "partition_id",
        "msg_offset",
        utc_date("broker_time").alias("batch_date"),
    ]
    return capture.read().select(
        *metadata_columns, "event_time", "cutoff", "windows_missed", "msg_value"
    )


STREAM_CAPTURE_LATE_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE},
cutoffs AS (
    SELECT broker_time::DATE AS batch_date,
        max(max(us)) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 30000000 AS limit_us
    FROM parsed GROUP BY batch_date)
SELECT partition_id, msg_offset, batch_date, event_time, make_timestamp(limit_us) AS cutoff,
    count(*)::INT AS windows_missed, msg_value
FROM {explode_windows_sql()} JOIN cutoffs ON batch_date = broker_time::DATE
WHERE epoch_us(window_end) <= limit_us GROUP BY ALL"""


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the timeline and pie chart after each daily batch, as of that batch's latest broker time."""
    messages = get_log_topic(spark, data_dir).replay()
    serving = _create_serving_table(spark)
    dashboard = LiveDashboard(spark, create_temp_dir(spark, "refreshes"), serving)
    last_arrivals = (
        messages.groupBy(utc_date("broker_time"))
        .agg(F.max("broker_time").alias("last"))
        .toArrow()
    )
    refresh_times = iter(sorted(last_arrivals["last"].to_pylist()))
    replay_by_day(
        LiveJob(lateness=None),
        messages,
        serving,
        after_day=lambda: dashboard.refresh(next(refresh_times)),
    )
    return dashboard.read()


STREAM_LIVE_DASHBOARD_SQL = f"""
WITH {MESSAGES_CTE},
refreshes AS (SELECT max(broker_time) AS refreshed_at FROM parsed GROUP BY broker_time::DATE),
in_range AS (
    SELECT refreshed_at, window_start, {LEVEL_COUNT_EXPRS} FROM refreshes JOIN {explode_windows_sql()}
    ON broker_time <= refreshed_at AND window_start BETWEEN refreshed_at - INTERVAL 15 MINUTE AND refreshed_at
    GROUP BY ALL),
shown AS (
    SELECT *, row_number() OVER (PARTITION BY refreshed_at ORDER BY window_start DESC) AS age FROM in_range
    QUALIFY age <= 50)
SELECT refreshed_at, window_start, log_level, log_count,
    CASE WHEN age = 1 THEN 100.0::DOUBLE * log_count / nullif(list_sum([{COUNT_COLUMNS_SQL}]), 0) END AS pie_percent
FROM {sql_parts.unpivot_levels_sql("shown")}"""
