"""Queries that count stored log records per level."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import counts
from logweir.operators.panels import PANEL_SPAN
from logweir.operators.records import events_to_logs, to_timestamped_logs
from logweir.plans.sql_parts import (
    IS_KNOWN_LEVEL_EXPR,
    LEVEL_COUNT_EXPRS,
    RECORDS_CTE,
    NORMALIZED_SPELLING_EXPR,
    unpivot_levels_sql,
    explode_windows_sql,
    window_counts_sql,
)
from logweir.sources import tables


def _read_timed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_timestamped_logs(tables.log_records(spark, data_dir))


def windowed_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per level in 30-second windows sliding by 15 seconds (batch equivalent of the live job)."""
    return counts.windowed_level_counts(_read_timed_logs(spark, data_dir))


WINDOWED_LEVEL_COUNTS_SQL = f"WITH {RECORDS_CTE} {window_counts_sql()}"


def events_windowed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map application event types to log levels and count them per sliding window."""
    return counts.windowed_level_counts(events_to_logs(tables.events(spark, data_dir)))


EVENTS_WINDOWED_COUNTS_SQL = f"""
WITH logs AS (
    SELECT epoch_us(ts) AS us,
        CASE WHEN event_type = 'click' THEN 'DEBUG' WHEN event_type IN ('view', 'purchase') THEN 'INFO'
            WHEN event_type = 'signup' THEN 'WARN' WHEN event_type = 'error' THEN 'ERROR' END AS log_level
    FROM events WHERE ts IS NOT NULL)
{window_counts_sql()}"""


def server_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count levels per server and sliding window to expose single-server issues. Null server IDs form one group."""
    return counts.windowed_level_counts(
        _read_timed_logs(spark, data_dir), keys=["server_id"]
    )


SERVER_WINDOW_COUNTS_SQL = f"""
WITH {RECORDS_CTE} SELECT server_id, window_start, window_end, {LEVEL_COUNT_EXPRS} FROM {explode_windows_sql()} GROUP BY ALL"""


def dashboard_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per level over the dashboard's full 15-minute range, sliding by 15 seconds."""
    return counts.windowed_level_counts(
        _read_timed_logs(spark, data_dir), length=PANEL_SPAN
    )


DASHBOARD_RANGE_COUNTS_SQL = f"WITH {RECORDS_CTE} {window_counts_sql(overlap=60)}"


def local_day_level_counts(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/Paris"
) -> DataFrame:
    """Count records per level and calendar day in the given time zone."""
    return counts.local_day_counts(_read_timed_logs(spark, data_dir), time_zone)


LOCAL_DAY_LEVEL_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT timezone('Europe/Paris', timezone('UTC', event_time))::DATE AS local_date, {LEVEL_COUNT_EXPRS},
    count(*) FILTER (NOT {IS_KNOWN_LEVEL_EXPR}) AS other_count
FROM logs GROUP BY ALL"""


def level_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up level counts and active servers at each dashboard granularity: minute, hour, day and overall."""
    return counts.level_rollups(_read_timed_logs(spark, data_dir))


LEVEL_ROLLUPS_SQL = f"""
WITH {RECORDS_CTE},
periods AS (
    SELECT *, unnest(['minute', 'hour', 'day', 'all']) AS grain,
        unnest([date_trunc('minute', event_time), date_trunc('hour', event_time),
            date_trunc('day', event_time)::TIMESTAMP, NULL]) AS period_start
    FROM logs)
SELECT grain, period_start, {LEVEL_COUNT_EXPRS},
    count(*) FILTER (NOT {IS_KNOWN_LEVEL_EXPR}) AS other_count, count(DISTINCT server_id) AS servers
FROM periods GROUP BY ALL"""


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each level's hourly count with the same hour of the previous day."""
    return counts.day_over_day_change(_read_timed_logs(spark, data_dir))


DAY_OVER_DAY_CHANGE_SQL = f"""
WITH {RECORDS_CTE},
hours AS (SELECT date_trunc('hour', event_time) AS hour_start, {LEVEL_COUNT_EXPRS} FROM logs GROUP BY ALL),
levels AS {unpivot_levels_sql("hours")}
SELECT a.hour_start, a.log_level, a.log_count, coalesce(b.log_count, 0) AS previous_count,
    100.0::DOUBLE * (a.log_count - previous_count) / nullif(previous_count, 0) AS change_percent
FROM levels a LEFT JOIN levels b ON a.log_level = b.log_level AND b.hour_start = a.hour_start - INTERVAL 24 HOUR"""


def unknown_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unrecognized level values, which the level counts exclude, with suggestions from the alias table."""
    return counts.summarize_unknown_levels(
        tables.log_records(spark, data_dir), tables.level_aliases(spark, data_dir)
    )


UNKNOWN_LEVEL_REPORT_SQL = f"""
WITH unknown AS (
    SELECT log_level, {NORMALIZED_SPELLING_EXPR} AS spelling, count(*) AS records, count(DISTINCT server_id) AS servers,
        min(record_id) AS first_record_id
    FROM log_records WHERE NOT {IS_KNOWN_LEVEL_EXPR} GROUP BY log_level)
SELECT unknown.* EXCLUDE (spelling), level_aliases.log_level AS suggested_level
FROM unknown LEFT JOIN level_aliases USING (spelling)"""


def normalized_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count levels per sliding window after mapping aliases such as 'warning' and 'FATAL' to canonical levels."""
    return counts.normalized_level_counts(
        _read_timed_logs(spark, data_dir), tables.level_aliases(spark, data_dir)
    )


NORMALIZED_LEVEL_COUNTS_SQL = f"""
WITH {RECORDS_CTE},
spelled AS (SELECT us, log_level, {IS_KNOWN_LEVEL_EXPR} AS known, {NORMALIZED_SPELLING_EXPR} AS spelling FROM logs),
mapped AS (
    SELECT us, CASE WHEN known THEN spelled.log_level ELSE level_aliases.log_level END AS log_level
    FROM spelled LEFT JOIN level_aliases USING (spelling))
SELECT window_start, window_end, {LEVEL_COUNT_EXPRS}, count(*) FILTER (NOT {IS_KNOWN_LEVEL_EXPR}) AS unmapped_count
FROM {explode_windows_sql("mapped")} GROUP BY ALL"""
