"""Queries that write the log records, or a derived table, to storage and then operate on the stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.levels import COUNT_COLUMNS
from logweir.jobs import erasure, requests
from logweir.operators.changelog import get_latest_revisions
from logweir.operators.counts import aggregate_by_window, windowed_level_counts
from logweir.operators.records import to_timestamped_logs, with_event_time
from logweir.plans.sql_parts import (
    LEVEL_COUNT_EXPRS,
    RECORDS_CTE,
    ascii_lower,
    explode_windows_sql,
)
from logweir.sources.serving import WINDOW_COLUMNS, FolderServingTable
from logweir.sources.storage import materialize, create_temp_dir
from logweir.sources.tables import log_records


def request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged HTTP requests into a table, and report each route's hourly traffic, errors and latency."""
    table = requests.request_table(spark, create_temp_dir(spark, "requests"))
    table.rewrite(
        lambda _: requests.parse_requests(
            to_timestamped_logs(log_records(spark, data_dir))
        )
    )
    return requests.compute_route_metrics(table.read())


REQUEST_METRICS_SQL = rf"""
WITH {RECORDS_CTE},
spaced AS (SELECT DISTINCT record_id, event_time, regexp_replace(message, '[ \t\r\n]+', ' ', 'g') AS line FROM logs),
split AS (SELECT event_time, trim({ascii_lower("line")}, ' ') AS text, string_split(text, ' ') AS words FROM spaced),
requests AS (
    SELECT date_trunc('hour', event_time) AS hour_start, words[1] AS http_method,
        array_to_string([regexp_replace(part, '^[0-9]+$', '#') FOR part IN string_split(words[2], '/')], '/') AS route,
        words[4]::INT AS status, words[6]::BIGINT AS ms
    FROM split WHERE regexp_matches(text, '^[a-z]+ /[^ ]* answered [0-9]{{3}} in [0-9]{{1,9}} ms'))
SELECT hour_start, http_method, route, count(*) AS requests,
    count(*) FILTER (status // 100 = 4) AS client_errors, count(*) FILTER (status // 100 = 5) AS server_errors,
    list(ms ORDER BY ms)[(50 * count(*) + 99) // 100] AS p50_ms,
    list(ms ORDER BY ms)[(95 * count(*) + 99) // 100] AS p95_ms, max(ms) AS max_ms
FROM requests GROUP BY hour_start, http_method, route"""


def erase_matching_records(
    spark: SparkSession, data_dir: str, substring: str = "203.0.113."
) -> DataFrame:
    """Archive and count the records, erase those whose message contains `substring`, and return updated window counts."""
    archive = erasure.record_archive_table(spark, create_temp_dir(spark, "records"))
    serving = FolderServingTable(spark, create_temp_dir(spark, "serving"))
    archive.rewrite(lambda _: with_event_time(log_records(spark, data_dir).distinct()))
    serving.append(windowed_level_counts(to_timestamped_logs(archive.read())))

    def count_archived_records(alias: str) -> DataFrame:
        return aggregate_by_window(
            to_timestamped_logs(archive.read()), [F.count("*").alias(alias)]
        ).drop("window_end")

    counts_before = materialize(count_archived_records("before"), "window-sizes")
    erasure.erase(archive, serving, substring)
    record_counts = counts_before.join(
        count_archived_records("remaining"), "window_start", "left"
    ).fillna(0, "remaining")
    windows = get_latest_revisions(serving.read()).join(record_counts, "window_start")
    return windows.select(
        *WINDOW_COLUMNS,
        *COUNT_COLUMNS,
        (F.col("before") - F.col("remaining")).alias("erased"),
        "remaining",
    )


ERASE_MATCHING_RECORDS_SQL = f"""
WITH {RECORDS_CTE},
marked AS (
    SELECT DISTINCT record_id, us, log_level, coalesce(contains(message, '203.0.113.'), false) AS gone FROM logs),
kept AS (SELECT * REPLACE (CASE WHEN NOT gone THEN log_level END AS log_level) FROM marked)
SELECT window_start, window_end, {LEVEL_COUNT_EXPRS},
    count(*) FILTER (gone) AS erased, count(*) FILTER (NOT gone) AS remaining
FROM {explode_windows_sql("kept")} GROUP BY ALL"""
