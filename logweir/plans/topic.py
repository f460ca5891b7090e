"""Queries that publish to, read, archive and audit the log topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import utc_date
from logweir.jobs import hourly
from logweir.jobs.archive import LogArchive
from logweir.operators import delivery, records
from logweir.operators.counts import windowed_level_counts
from logweir.plans.sql_parts import (
    COUNT_COLUMNS_SQL,
    IS_KNOWN_LEVEL_EXPR,
    LEVEL_COUNT_EXPRS,
    MESSAGES_CTE,
    explode_windows_sql,
    batch_revisions_cte,
    window_counts_sql,
)
from logweir.sources import tables
from logweir.sources.storage import create_temp_dir
from logweir.sources.topics import FolderTopic
from logweir.streaming.routing import publish_records


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.get_log_topic(spark, data_dir).replay()


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into an event time, level and message, with null for any field it does not provide."""
    logs = records.parse_logs(_read_messages(spark, data_dir))
    return logs.select(
        "partition_id", "msg_offset", "event_time", "log_level", "message"
    )


PARSE_LOGS_SQL = f"WITH {MESSAGES_CTE} SELECT partition_id, msg_offset, event_time, log_level, message FROM parsed"


def publish_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all records to a new folder topic, and return its keys and values as strings with the decoded fields.

    The `publish` command publishes the same way to the brokers and topic configured in the environment.
    """
    topic = FolderTopic(spark, create_temp_dir(spark, "topic"))
    publish_records(tables.log_records(spark, data_dir), topic)
    string_columns = [F.col(name).cast("string") for name in ("msg_key", "msg_value")]
    return records.decode_messages(topic.replay()).select(
        *string_columns, "epoch_seconds", "log_level", "message"
    )


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all retained messages, including malformed ones, as text for inspection."""
    return records.to_readable_messages(_read_messages(spark, data_dir))


REPLAY_TOPIC_SQL = f"""
WITH {MESSAGES_CTE}
SELECT partition_id, msg_offset, broker_time, try(decode(msg_key)) AS key_text, value_text,
    octet_length(msg_value) AS value_bytes
FROM texts"""


def archive_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid messages, quarantine invalid ones, and count both by arrival date and outcome."""
    archive = LogArchive(spark, create_temp_dir(spark, "archive"))
    archive.follow(
        tables.get_log_topic(spark, data_dir).subscribe(),
        create_temp_dir(spark, "progress"),
    ).awaitTermination()
    return archive.outcomes()


ARCHIVE_WITH_QUARANTINE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT broker_time::DATE AS arrival_date,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN payload IS NULL THEN 'malformed'
        WHEN us IS NULL THEN 'bad_time' WHEN event_time > broker_time + INTERVAL 30 SECOND THEN 'future'
        WHEN NOT {IS_KNOWN_LEVEL_EXPR} THEN 'bad_level' ELSE 'accepted' END AS outcome,
    count(*) AS messages, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes
FROM parsed GROUP BY ALL"""


def incremental_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly counts table from incremental daily loads, then rerun the last to simulate a scheduler retry."""
    messages = _read_messages(spark, data_dir)
    table = hourly.hourly_table(spark, create_temp_dir(spark, "hourly"))
    hourly.load_days(messages, table)
    if last_day := messages.agg(utc_date(F.max("broker_time"))).first()[0]:
        hourly.load_days(hourly.filter_by_arrival_date(messages, last_day), table)
    return table.read()


INCREMENTAL_HOURLY_COUNTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, {LEVEL_COUNT_EXPRS},
    count(DISTINCT broker_time::DATE) AS loads, max(broker_time::DATE) AS last_load
FROM logs GROUP BY ALL"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields and JSON types that producers send, to detect schema drift."""
    return delivery.profile_payload_fields(_read_messages(spark, data_dir))


PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH {MESSAGES_CTE},
fields AS (
    SELECT broker_time, unnest(json_keys(payload)) AS field_name, unnest(json_type(payload, '$.*')) AS kind
    FROM payloads)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM fields GROUP BY ALL"""


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's volume and offset gaps, to check completeness before a replay."""
    return delivery.audit_offsets(_read_messages(spark, data_dir))


PARTITION_OFFSET_AUDIT_SQL = """
WITH steps AS (
    SELECT *, coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1, 0) AS gap
    FROM topic_messages)
SELECT partition_id, count(*) AS messages, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS gaps,
    sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap
FROM steps GROUP BY ALL"""


def trigger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input volume and updated windows per 15-second trigger, for sizing the live job."""
    return delivery.trigger_load(_read_messages(spark, data_dir))


_TRIGGER_START = "make_timestamp(epoch_us(broker_time) // 15000000 * 15000000)"

TRIGGER_LOAD_SQL = f"""
WITH {MESSAGES_CTE},
taken AS (
    SELECT *, {_TRIGGER_START} AS trigger_start, count(*) OVER (PARTITION BY trigger_start, partition_id) AS beside
    FROM parsed),
touched AS (SELECT trigger_start, count(DISTINCT window_start) AS windows FROM {explode_windows_sql("taken")} GROUP BY ALL)
SELECT trigger_start, count(*) AS messages, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes,
    max(beside) AS busiest_partition_messages, count(us) AS timed_messages, max(windows) AS windows_touched
FROM taken JOIN touched USING (trigger_start) GROUP BY ALL"""


def rebuild_live_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the changelog a live job would write with 15-second triggers and future-dated messages excluded."""
    return delivery.rebuild_changelog(_read_messages(spark, data_dir))


REBUILD_LIVE_CHANGELOG_SQL = f"""
WITH {MESSAGES_CTE}, {batch_revisions_cte(_TRIGGER_START, "NOT is_future")}
SELECT batch AS trigger_start, window_start, window_end, {COUNT_COLUMNS_SQL} FROM revisions"""


def lateness_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and errors at risk of being dropped under each candidate watermark delay."""
    return delivery.count_late_messages(_read_messages(spark, data_dir))


LATENESS_LOSS_CURVE_SQL = f"""
WITH {MESSAGES_CTE},
arrivals AS (
    SELECT log_level,
        max(us) OVER (ORDER BY epoch_us(broker_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - us AS behind
    FROM logs WHERE NOT is_future)
SELECT limit_seconds, count(behind) AS late_messages, count(*) FILTER (log_level = 'ERROR') AS late_errors,
    100.0::DOUBLE * late_messages / nullif((SELECT count(*) FROM arrivals), 0) AS late_percent
FROM (SELECT unnest([0, 15, 30, 60, 300, 3600, 86400]) AS limit_seconds)
LEFT JOIN arrivals ON behind > limit_seconds::BIGINT * 1000000 GROUP BY limit_seconds"""


def server_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's exact median lag, and flag clock skew that puts its logs in wrong or closed windows."""
    return delivery.estimate_clock_skew(
        delivery.parse_logs_with_lag(_read_messages(spark, data_dir))
    )


SERVER_CLOCK_SKEW_SQL = f"""
WITH {MESSAGES_CTE},
servers AS (
    SELECT server_id, count(*) AS messages, list_sort(list(epoch_us(broker_time) - us)) AS lags
    FROM logs WHERE server_id IS NOT NULL GROUP BY ALL)
SELECT server_id, messages, lags[1] AS min_lag_us, lags[(messages + 1) // 2] AS median_lag_us, lags[-1] AS max_lag_us,
    CASE WHEN median_lag_us < -30000000 THEN 'ahead' WHEN median_lag_us > 30000000 THEN 'behind'
        ELSE 'ok' END AS verdict
FROM servers"""


def clock_corrected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count levels per sliding window after shifting each clock-skewed server's event times by its median lag."""
    return windowed_level_counts(
        delivery.correct_clock_skew(
            delivery.parse_logs_with_lag(_read_messages(spark, data_dir))
        )
    )


CLOCK_CORRECTED_COUNTS_SQL = f"""
WITH {MESSAGES_CTE},
corrected AS (
    SELECT us + coalesce(median_lag_us, 0) AS us, log_level
    FROM logs LEFT JOIN (SELECT * FROM ({SERVER_CLOCK_SKEW_SQL}) WHERE verdict <> 'ok') USING (server_id))
{window_counts_sql("corrected")}"""


def resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each server's resend rate and longest resend delay, to inform deduplication settings."""
    return delivery.resend_report(_read_messages(spark, data_dir))


RESEND_REPORT_SQL = """
WITH deliveries AS (
    SELECT server_id, row_number() OVER same > 1 AS again,
        epoch_us(broker_time) - epoch_us(first_value(broker_time) OVER same) AS delay
    FROM topic_messages WINDOW same AS (PARTITION BY server_id, msg_key, msg_value ORDER BY broker_time))
SELECT server_id, count(*) AS messages, count(*) FILTER (again) AS resends,
    100.0::DOUBLE * resends / messages AS resend_percent, max(delay) FILTER (again) AS longest_delay_us
FROM deliveries GROUP BY server_id"""


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p95 and p99 delivery lag per hour."""
    return delivery.lag_quantiles(_read_messages(spark, data_dir))
