"""Shared DuckDB SQL fragments. `us` is an event time in epoch microseconds."""

LEVEL_COUNT_EXPRS = """
    count(*) FILTER (log_level = 'DEBUG') AS debug_count, count(*) FILTER (log_level = 'INFO') AS info_count,
    count(*) FILTER (log_level = 'WARN') AS warn_count, count(*) FILTER (log_level = 'ERROR') AS error_count"""

COUNT_COLUMNS_SQL = "debug_count, info_count, warn_count, error_count"

IS_KNOWN_LEVEL_EXPR = "coalesce(log_level IN ('DEBUG', 'INFO', 'WARN', 'ERROR'), false)"

NORMALIZED_SPELLING_EXPR = """translate(trim(log_level, ' ' || chr(9) || chr(10) || chr(13)),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

MESSAGE_TEMPLATE_EXPR = r"regexp_replace(regexp_extract(message, '^[^\r\n]*'), '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g')"

_EPOCH_MICROS_EXPR = "CASE WHEN epoch_seconds >= 0 AND epoch_seconds < 4294967296 THEN trunc(epoch_seconds * 1e6)::BIGINT END"

RECORDS_CTE = f"""
records AS (SELECT *, {_EPOCH_MICROS_EXPR} AS us, make_timestamp(us) AS event_time FROM log_records),
logs AS (SELECT * FROM records WHERE us IS NOT NULL),
server_logs AS (SELECT * FROM logs WHERE server_id IS NOT NULL)"""

MESSAGES_CTE = f"""
texts AS MATERIALIZED (
    SELECT * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time), try(decode(msg_value)) AS value_text
    FROM topic_messages),
payloads AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(CASE WHEN json_valid(value_text) THEN value_text END) = 'OBJECT'
        THEN value_text END AS payload
    FROM texts),
decoded AS (
    SELECT *,
        CASE WHEN json_type(payload, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(payload, '$.timestamp') AS DOUBLE) END AS epoch_seconds,
        json_extract_string(payload, '$.level') AS log_level, json_extract_string(payload, '$.message') AS message
    FROM payloads),
parsed AS (SELECT *, {_EPOCH_MICROS_EXPR} AS us, make_timestamp(us) AS event_time FROM decoded),
logs AS (SELECT *, us > epoch_us(broker_time) + 30000000 AS is_future FROM parsed WHERE us IS NOT NULL)"""

SERVING_CTE = """
serving AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(window_start)) AS window_start, make_timestamp(epoch_us(window_end)) AS window_end)
    FROM log_data),
bounded AS (SELECT * FROM serving WHERE window_start IS NOT NULL AND window_end IS NOT NULL),
latest AS (SELECT * FROM bounded QUALIFY id = max(id) OVER (PARTITION BY window_start, window_end)),
sound AS (
    SELECT window_start, window_end, greatest(debug_count, 0) AS debug_count, greatest(info_count, 0) AS info_count,
        greatest(warn_count, 0) AS warn_count, greatest(error_count, 0) AS error_count
    FROM latest),
timeline AS (
    SELECT * FROM sound
    WHERE epoch_us(window_start) % 15000000 = 0 AND window_end = window_start + INTERVAL 30 SECOND)"""


def ascii_lower(expr: str) -> str:
    """Build a SQL expression that lowercases only the ASCII letters in `expr`."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def explode_windows_sql(source: str = "logs", overlap: int = 2) -> str:
    """Build a subquery that explodes each `source` row into its windows, each `overlap` 15-second slides long."""
    return f"""(
    SELECT *, make_timestamp(us - (us % 15000000 + 15000000) % 15000000 - back * 15000000) AS window_start,
        window_start + INTERVAL {15 * overlap} SECOND AS window_end
    FROM (SELECT *, unnest(range({overlap})) AS back FROM {source}))"""


def window_counts_sql(source: str = "logs", overlap: int = 2) -> str:
    """Build a query that counts the rows of `source` per level and sliding window."""
    return f"SELECT window_start, window_end, {LEVEL_COUNT_EXPRS} FROM {explode_windows_sql(source, overlap)} GROUP BY ALL"


def unpivot_levels_sql(source: str) -> str:
    """Build a subquery that unpivots the four counts in `source` into `log_level`, `level_name` and `log_count`."""
    return f"""(
    SELECT *, unnest(['DEBUG', 'INFO', 'WARN', 'ERROR']) AS log_level,
        unnest(['Debug', 'Info', 'Warning', 'Error']) AS level_name, unnest([{COUNT_COLUMNS_SQL}]) AS log_count
    FROM {source})"""


def batch_revisions_cte(
    batch_expr: str, filter_expr: str = "true", drops_late: bool = True
) -> str:
    """Build the `revisions` CTE: each window's cumulative counts after every batch that updates it.

    Requires `MESSAGES_CTE`. `batch_expr` assigns messages to batches, and `filter_expr` selects those to count.
    """
    running_totals = ", ".join(
        f"(sum({name}) OVER until_now)::BIGINT AS {name}"
        for name in COUNT_COLUMNS_SQL.split(", ")
    )
    return f"""
batched AS (SELECT *, {batch_expr} AS batch FROM logs WHERE {filter_expr}),
cutoffs AS (
    SELECT batch,
        max(max(us)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 30000000 AS cutoff
    FROM (SELECT DISTINCT {batch_expr} AS batch FROM parsed) LEFT JOIN batched USING (batch) GROUP BY batch),
added AS (
    SELECT batch, window_start, window_end, {LEVEL_COUNT_EXPRS} FROM {explode_windows_sql("batched")} JOIN cutoffs USING (batch)
    WHERE NOT {drops_late} OR cutoff IS NULL OR epoch_us(window_end) > cutoff GROUP BY ALL),
revisions AS (
    SELECT batch, window_start, window_end, {running_totals} FROM added
    WINDOW until_now AS (PARTITION BY window_start ORDER BY batch))"""
