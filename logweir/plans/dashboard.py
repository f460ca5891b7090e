"""Queries that feed dashboard panels from the serving table."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import panels, trends
from logweir.operators.changelog import build_served_timeline
from logweir.plans.sql_parts import COUNT_COLUMNS_SQL, SERVING_CTE, unpivot_levels_sql
from logweir.sources.tables import read_serving_changelog

_LEVEL_NAMES_SQL = (
    "(SELECT unnest(['Debug', 'Info', 'Warning', 'Error']) AS level_name)"
)
_SHARE_PERCENT_EXPR = (
    "100.0::DOUBLE * log_count / nullif(sum(log_count) OVER (), 0) AS share_percent"
)


def timeline_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timeline panel from the first 50 served revisions, filtered to their last 15 minutes."""
    return panels.timeline(read_serving_changelog(spark, data_dir))


TIMELINE_PANEL_SQL = f"""
WITH {SERVING_CTE}
SELECT id, window_start, window_end, info_count, error_count, debug_count, warn_count
FROM (SELECT * FROM serving ORDER BY id LIMIT 50)
QUALIFY window_start >= max(window_start) OVER () - INTERVAL 15 MINUTE"""


def distribution_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pie chart panel: each level's last non-null count in the first 50 revisions, and its percentage."""
    return panels.distribution(read_serving_changelog(spark, data_dir))


DISTRIBUTION_PANEL_SQL = f"""
WITH {SERVING_CTE},
taken AS (SELECT * FROM serving ORDER BY id LIMIT 50),
slices AS (
    SELECT level_name, log_count FROM {unpivot_levels_sql("taken")} WHERE log_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY level_name ORDER BY id DESC) = 1)
SELECT *, {_SHARE_PERCENT_EXPR} FROM {_LEVEL_NAMES_SQL} LEFT JOIN slices USING (level_name)"""


def recent_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rolling timeline from the latest revision of the 50 most recent windows in the last 15 minutes."""
    return panels.recent_timeline(read_serving_changelog(spark, data_dir))


RECENT_TIMELINE_SQL = f"""
WITH {SERVING_CTE}
SELECT window_start, window_end, id, {COUNT_COLUMNS_SQL} FROM latest
QUALIFY window_start >= max(window_start) OVER () - INTERVAL 15 MINUTE
ORDER BY window_start DESC, window_end DESC LIMIT 50"""


def current_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each level's count from the latest window where it is non-null, and its percentage, for a pie chart."""
    return panels.current_distribution(read_serving_changelog(spark, data_dir))


CURRENT_DISTRIBUTION_SQL = f"""
WITH {SERVING_CTE},
slices AS (
    SELECT level_name, log_count, window_start AS as_of FROM {unpivot_levels_sql("latest")} WHERE log_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY level_name ORDER BY window_start DESC, window_end DESC) = 1)
SELECT *, {_SHARE_PERCENT_EXPR} FROM {_LEVEL_NAMES_SQL} LEFT JOIN slices USING (level_name)"""


def window_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each served window into four rows of level, count and percentage, for a stacked chart."""
    return panels.window_level_shares(read_serving_changelog(spark, data_dir))


WINDOW_LEVEL_SHARES_SQL = f"""
WITH {SERVING_CTE}
SELECT window_start, window_end, level_name, log_count,
    100.0::DOUBLE * log_count / nullif(sum(log_count) OVER (PARTITION BY window_start, window_end), 0) AS share_percent
FROM {unpivot_levels_sql("sound")}"""


def gap_filled_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an evenly spaced timeline for the hours that have data, filling missing windows with zeros."""
    return trends.fill_gaps(
        build_served_timeline(read_serving_changelog(spark, data_dir))
    )


GAP_FILLED_TIMELINE_SQL = f"""
WITH {SERVING_CTE},
grid AS (
    SELECT unnest(range(hour, hour + INTERVAL 1 HOUR, INTERVAL 15 SECOND)) AS window_start
    FROM (SELECT DISTINCT date_trunc('hour', window_start) AS hour FROM timeline))
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end,
    coalesce(debug_count, 0) AS debug_count, coalesce(info_count, 0) AS info_count,
    coalesce(warn_count, 0) AS warn_count, coalesce(error_count, 0) AS error_count,
    timeline.window_end IS NULL AS is_filled
FROM grid LEFT JOIN timeline USING (window_start)"""


def serving_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly level totals and error peaks without double counting revisions or overlapping windows."""
    return trends.hourly_rollup(
        build_served_timeline(read_serving_changelog(spark, data_dir))
    )


SERVING_HOURLY_ROLLUP_SQL = f"""
WITH {SERVING_CTE}, marked AS (SELECT *, (epoch_us(window_start) % 30000000 = 0)::INT AS adds FROM timeline)
SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS windows,
    sum(adds * debug_count)::BIGINT AS debug_count, sum(adds * info_count)::BIGINT AS info_count,
    sum(adds * warn_count)::BIGINT AS warn_count, sum(adds * error_count)::BIGINT AS error_count,
    max(marked.error_count) AS peak_errors,
    first(window_start ORDER BY marked.error_count DESC, window_start) AS peak_start
FROM marked GROUP BY hour_start"""


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a level's served count stayed at or above the dashboard's red threshold of 80."""
    return trends.threshold_breaches(
        build_served_timeline(read_serving_changelog(spark, data_dir))
    )


THRESHOLD_BREACHES_SQL = f"""
WITH {SERVING_CTE},
high AS (
    SELECT *,
        epoch_us(window_start) // 15000000 - row_number() OVER (PARTITION BY log_level ORDER BY window_start) AS run
    FROM {unpivot_levels_sql("timeline")} WHERE log_count >= 80)
SELECT log_level, min(window_start) AS breach_start, max(window_end) AS breach_end, count(*) AS windows,
    max(log_count) AS peak_count
FROM high GROUP BY log_level, run"""


def error_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each window's error count against the preceding 15 minutes."""
    return trends.spike_scores(
        build_served_timeline(read_serving_changelog(spark, data_dir))
    )


ERROR_SPIKE_SCORES_SQL = f"""
WITH {SERVING_CTE}
SELECT window_start, error_count, count(*) OVER baseline AS baseline_windows,
    avg(error_count) OVER baseline AS baseline_mean,
    CASE WHEN min(error_count) OVER baseline < max(error_count) OVER baseline
        THEN (error_count - baseline_mean) / stddev_samp(error_count) OVER baseline END AS z_score
FROM timeline
WINDOW baseline AS (
    ORDER BY window_start RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 30 SECOND PRECEDING)"""


def smoothed_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each served window's error count, exponentially smoothed over the entire timeline."""
    return trends.smoothed_errors(
        build_served_timeline(read_serving_changelog(spark, data_dir))
    )


SMOOTHED_ERROR_COUNTS_SQL = f"""
WITH RECURSIVE {SERVING_CTE},
numbered AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY window_start) AS n FROM timeline),
steps(n, smoothed) AS (
    SELECT n, error_count::DOUBLE FROM numbered WHERE n = 1
    UNION ALL
    SELECT numbered.n, 0.1 * error_count + 0.9 * smoothed FROM steps JOIN numbered ON numbered.n = steps.n + 1)
SELECT window_start, error_count, smoothed FROM numbered JOIN steps USING (n)"""
