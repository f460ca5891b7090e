"""Queries that analyze the message text of stored log records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import messages, sketches
from logweir.operators.records import server_logs, to_timestamped_logs, with_event_time
from logweir.plans.sql_parts import (
    IS_KNOWN_LEVEL_EXPR,
    RECORDS_CTE,
    MESSAGE_TEMPLATE_EXPR,
)
from logweir.sources.storage import create_temp_dir
from logweir.sources.stored import StoredTable
from logweir.sources.tables import log_records


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messages into templates by masking numbers and IDs, and report each one's count and time range."""
    return messages.summarize_message_templates(
        to_timestamped_logs(log_records(spark, data_dir))
    )


MESSAGE_TEMPLATES_SQL = f"""
WITH {RECORDS_CTE}
SELECT log_level, {MESSAGE_TEMPLATE_EXPR} AS message_template, count(*) AS records, count(DISTINCT server_id) AS servers,
    min(event_time) AS first_seen, max(event_time) AS last_seen, arg_min(message, record_id) AS example
FROM logs WHERE message IS NOT NULL GROUP BY ALL"""


def top_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent messages per day and level."""
    return messages.top_messages(to_timestamped_logs(log_records(spark, data_dir)))


TOP_MESSAGES_SQL = f"""
WITH {RECORDS_CTE},
counts AS (
    SELECT event_time::DATE AS log_date, log_level, message, count(*) AS records
    FROM logs WHERE {IS_KNOWN_LEVEL_EXPR} AND message IS NOT NULL GROUP BY ALL)
SELECT log_date, log_level,
    (row_number() OVER (PARTITION BY log_date, log_level ORDER BY counts.records DESC, message))::INT AS place,
    message, counts.records
FROM counts QUALIFY place <= 10"""


def collapse_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each server's consecutive identical log lines into one row with a repeat count."""
    return messages.collapse_repeats(server_logs(log_records(spark, data_dir)))


COLLAPSE_REPEATED_LINES_SQL = f"""
WITH {RECORDS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY us, record_id) AS n,
        n - row_number() OVER (PARTITION BY server_id, log_level, message ORDER BY us, record_id) AS run
    FROM (SELECT DISTINCT * FROM server_logs))
SELECT arg_min(record_id, n) AS first_record_id, server_id, log_level, message,
    min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS repeats
FROM numbered GROUP BY server_id, log_level, message, run"""


def search_logs(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("ledger", "timeout")
) -> DataFrame:
    """Return records whose message contains all search terms, in any order and on any line, ignoring case."""
    return messages.search(with_event_time(log_records(spark, data_dir)), terms)


SEARCH_LOGS_SQL = f"""
WITH {RECORDS_CTE},
worded AS (
    SELECT *, list_transform(regexp_extract_all(message, '[A-Za-z0-9]+'), lambda word: lower(word)) AS words
    FROM records)
SELECT DISTINCT record_id, server_id, event_time, log_level, message,
    len(list_filter(words, lambda word: word IN ('ledger', 'timeout'))) AS hits
FROM worded WHERE list_has_all(words, ['ledger', 'timeout'])"""


def sample_logs_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample logs to save storage, keeping all high-severity records and a weighted 10% of DEBUG and INFO."""
    return messages.sample_routine(with_event_time(log_records(spark, data_dir)))


def approx_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly message sketches and use them to estimate distinct messages per hour, per day and overall."""
    sketch_table = StoredTable(
        spark, create_temp_dir(spark, "sketches"), sketches.SKETCH_SCHEMA, "hour_start"
    )
    sketch_table.rewrite(
        lambda _: sketches.build_hourly_sketches(
            to_timestamped_logs(log_records(spark, data_dir))
        )
    )
    return sketches.distinct_messages(sketch_table.read())


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters (messages making up at least 0.1% of the logs) with estimated counts."""
    return sketches.find_frequent_messages(log_records(spark, data_dir))
