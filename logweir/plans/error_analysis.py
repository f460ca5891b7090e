"""Queries that detect and analyze errors, error waves and incidents in the stored records."""

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.levels import is_level
from logweir.models.templates import learn_templates
from logweir.operators import crashes, errors, waves
from logweir.operators.records import server_logs, with_event_time
from logweir.plans.sql_parts import (
    RECORDS_CTE,
    MESSAGE_TEMPLATE_EXPR,
    ascii_lower,
    explode_windows_sql,
)
from logweir.sources import tables

_WAVES_CTE = f"""
hot AS (
    SELECT server_id, window_start, window_end FROM {explode_windows_sql("server_logs")} GROUP BY ALL
    HAVING count(*) >= 5 AND 2 * count(*) FILTER (log_level = 'ERROR') >= count(*)),
opening AS (
    SELECT *, window_start > lag(window_end) OVER (PARTITION BY server_id ORDER BY window_start) AS opens FROM hot),
waves AS (
    SELECT server_id, min(window_start) AS wave_start, max(window_end) AS wave_end
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY server_id ORDER BY window_start) AS wave FROM opening)
    GROUP BY server_id, wave),
wave_logs AS (
    SELECT * FROM waves JOIN server_logs USING (server_id) WHERE event_time >= wave_start AND event_time < wave_end)"""


def _read_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_logs(tables.log_records(spark, data_dir))


def error_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a server's error rate was at least 50%."""
    return waves.error_waves(_read_server_logs(spark, data_dir))


ERROR_WAVES_SQL = f"""
WITH {RECORDS_CTE}, {_WAVES_CTE}
SELECT server_id, wave_start, wave_end, count(*) AS records, count(*) FILTER (log_level = 'ERROR') AS errors
FROM wave_logs GROUP BY ALL"""


def wave_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent error message templates in each wave."""
    logs = _read_server_logs(spark, data_dir)
    return waves.wave_templates(logs, waves.error_waves(logs))


WAVE_MESSAGE_TEMPLATES_SQL = f"""
WITH {RECORDS_CTE}, {_WAVES_CTE},
kinds AS (
    SELECT server_id, wave_start, {MESSAGE_TEMPLATE_EXPR} AS message_template, count(*) AS errors
    FROM wave_logs WHERE log_level = 'ERROR' AND message IS NOT NULL GROUP BY ALL)
SELECT server_id, wave_start,
    (row_number() OVER (PARTITION BY server_id, wave_start ORDER BY errors DESC, message_template))::INT AS place,
    message_template, errors
FROM kinds QUALIFY place <= 3"""


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group waves into incidents when they start together on multiple servers or recur on the same server."""
    return waves.incidents(waves.error_waves(_read_server_logs(spark, data_dir)))


INCIDENT_GROUPS_SQL = f"""
WITH RECURSIVE {RECORDS_CTE}, {_WAVES_CTE},
nodes AS MATERIALIZED (SELECT server_id, wave_start, row_number() OVER () AS n FROM waves),
links AS MATERIALIZED (
    SELECT a.n, b.n AS other FROM nodes a JOIN nodes b
    ON b.wave_start BETWEEN a.wave_start - INTERVAL 15 MINUTE AND a.wave_start + INTERVAL 15 MINUTE
    WHERE a.server_id = b.server_id OR abs(date_diff('second', a.wave_start, b.wave_start)) <= 15),
reached(origin, n) AS (SELECT n, n FROM nodes UNION SELECT origin, other FROM reached JOIN links USING (n))
SELECT a.server_id, a.wave_start, min(b.wave_start) AS incident_start, count(*) AS incident_waves,
    count(DISTINCT b.server_id) AS incident_servers
FROM reached JOIN nodes a ON a.n = reached.origin JOIN nodes b ON b.n = reached.n GROUP BY ALL"""


def top_error_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five servers by error count in each hour, with their share of that hour's errors."""
    return errors.top_error_servers(_read_server_logs(spark, data_dir))


TOP_ERROR_SERVERS_SQL = f"""
WITH {RECORDS_CTE},
counts AS (
    SELECT date_trunc('hour', event_time) AS hour_start, server_id, count(*) AS errors
    FROM server_logs WHERE log_level = 'ERROR' GROUP BY ALL)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY errors DESC, server_id))::INT AS place,
    server_id, errors, 100.0::DOUBLE * errors / sum(errors) OVER (PARTITION BY hour_start) AS share_percent
FROM counts QUALIFY place <= 5"""


def new_error_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error types not seen in the preceding three days, with first-seen time, first server and server count.

    Error types are learned templates, so a known error with a different name or host is not reported as new.
    """
    logs = _read_server_logs(spark, data_dir)
    return errors.find_new_templates(
        logs, learn_templates(logs.filter(is_level("ERROR")))
    )


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error with the two preceding and two following log lines from the same server."""
    return errors.get_error_context(_read_server_logs(spark, data_dir))


ERROR_CONTEXT_SQL = f"""
WITH {RECORDS_CTE}
SELECT record_id, server_id, event_time, log_level, message,
    CASE WHEN log_level = 'ERROR' THEN 0
        WHEN 'ERROR' IN (lag(log_level) OVER lines, lead(log_level) OVER lines) THEN 1
        WHEN 'ERROR' IN (lag(log_level, 2) OVER lines, lead(log_level, 2) OVER lines) THEN 2 END AS distance
FROM (SELECT DISTINCT * FROM server_logs)
WINDOW lines AS (PARTITION BY server_id ORDER BY event_time, record_id) QUALIFY distance IS NOT NULL"""


def warnings_before_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each error, return its server's warning count in the preceding 30 seconds and time since the last warning."""
    return errors.warnings_before_errors(_read_server_logs(spark, data_dir))


WARNINGS_BEFORE_ERRORS_SQL = f"""
WITH {RECORDS_CTE}, lines AS (SELECT DISTINCT * FROM server_logs)
SELECT e.record_id, e.server_id, e.event_time, count(*) FILTER (w.us >= e.us - 30000000) AS recent_warnings,
    max([w.us, w.record_id])[2] AS last_warning_id, min(e.us - w.us) AS lead_us
FROM lines e LEFT JOIN (SELECT * FROM lines WHERE log_level = 'WARN') w ON w.server_id = e.server_id AND w.us < e.us
WHERE e.log_level = 'ERROR' GROUP BY ALL"""


def crash_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crashes raised at or propagated through each code location in the logged stack traces."""
    return crashes.crash_locations(with_event_time(tables.log_records(spark, data_dir)))


CRASH_LOCATIONS_SQL = f"""
WITH {RECORDS_CTE},
split AS (SELECT DISTINCT record_id, server_id, event_time, string_split(message, chr(10)) AS lines FROM records),
lines AS (
    SELECT *, generate_subscripts(lines, 1) AS place,
        {ascii_lower("trim(unnest(lines), ' ' || chr(9) || chr(13))")} AS line
    FROM split),
frames AS (
    SELECT *, place = min(place) OVER (PARTITION BY record_id) AS is_first
    FROM lines WHERE place > 1 AND starts_with(line, 'at '))
SELECT line[4:] AS code_location, count(DISTINCT record_id) AS crashes, count(*) FILTER (is_first) AS raised_here,
    count(DISTINCT server_id) AS servers, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM frames GROUP BY ALL"""
