"""Queries for the two dashboard panels: a timeline of level counts and a pie chart of the current distribution."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import times
from logweir.functions.levels import (
    COUNT_COLUMNS,
    LEVEL_LABELS,
    count_column_name,
    percent,
    total_count,
)
from logweir.functions.times import Duration
from logweir.operators.changelog import (
    has_bounds,
    get_latest_revisions,
    sanitize_counts,
)
from logweir.sources.serving import WINDOW_COLUMNS

# Dashboard defaults: rows per panel, time range, and timeline series in display order.
PANEL_ROWS = 50
PANEL_SPAN = "15 minutes"
TIMELINE_SERIES = ("info_count", "error_count", "debug_count", "warn_count")


def limit_by_arrival(
    serving: DataFrame, limit: int = PANEL_ROWS, newest: bool = False
) -> DataFrame:
    """Return the first `limit` rows by arrival, or the last if `newest` is set. Each task keeps only its local top N."""
    return serving.orderBy(F.desc("id") if newest else F.asc("id")).limit(limit)


def filter_time_range(
    df: DataFrame, now: datetime | None = None, span: Duration = PANEL_SPAN
) -> DataFrame:
    """Keep rows whose window starts in [`now` - `span`, `now`]. `now` defaults to the latest window start."""
    end = F.lit(now) if now else df.agg(F.max("window_start")).scalar()
    return df.filter(
        F.col("window_start").between(
            times.add_seconds(end, -times.to_seconds(span)), end
        )
    )


def last_not_null(
    df: DataFrame, fields: Sequence[str], order_by: Column, **beside: Column
) -> DataFrame:
    """Return one row with each field's last non-null value by `order_by`. Fields are aggregated independently.

    Each entry in `beside` adds a `<field>_<name>` column, evaluated on the row that supplied the field's value.
    """
    aggregates = []
    for name in fields:
        sort_key = F.when(F.col(name).isNotNull(), order_by)
        aggregates.append(F.max_by(name, sort_key).alias(name))
        aggregates.extend(
            F.max_by(value, sort_key).alias(f"{name}_{suffix}")
            for suffix, value in beside.items()
        )
    return df.agg(*aggregates)


def compute_level_shares(
    counts: DataFrame, keep: Sequence[str] = (), beside: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row of counts into four rows with `level_name`, `log_count` and its percentage of the row total.

    `keep` lists the columns to pass through, and `beside` the suffixes of extra columns added by `last_not_null`.
    """
    level_structs = []
    for level, label in LEVEL_LABELS.items():
        name = count_column_name(level)
        level_structs.append(
            F.struct(
                F.lit(label).alias("level_name"),
                F.col(name).alias("log_count"),
                *(F.col(f"{name}_{suffix}").alias(suffix) for suffix in beside),
                percent(F.col(name), total_count()).alias("share_percent"),
            )
        )
    return counts.select(*keep, F.inline(F.array(*level_structs)))


def timeline(
    serving: DataFrame,
    limit: int = PANEL_ROWS,
    now: datetime | None = None,
    span: Duration = PANEL_SPAN,
    newest: bool = False,
) -> DataFrame:
    """Return the first `limit` revisions by arrival, filtered to the time range.

    The limit is applied before the filter, so this panel stops updating once the table has `limit` rows, unless
    `newest` is set. `recent_timeline` keeps updating and shows each window once.
    """
    return filter_time_range(
        limit_by_arrival(serving, limit, newest), now, span
    ).select("id", *WINDOW_COLUMNS, *TIMELINE_SERIES)


def distribution(
    serving: DataFrame, limit: int = PANEL_ROWS, newest: bool = False
) -> DataFrame:
    """Return each level's last non-null count among the first `limit` revisions by arrival, with its percentage."""
    return compute_level_shares(
        last_not_null(
            limit_by_arrival(serving, limit, newest), COUNT_COLUMNS, F.col("id")
        )
    )


def recent_timeline(
    serving: DataFrame,
    limit: int = PANEL_ROWS,
    now: datetime | None = None,
    span: Duration = PANEL_SPAN,
) -> DataFrame:
    """Return the latest revision of each of the `limit` most recent windows in the time range."""
    windows = get_latest_revisions(
        filter_time_range(serving.filter(has_bounds()), now, span)
    )
    return (
        windows.select(*WINDOW_COLUMNS, "id", *COUNT_COLUMNS)
        .orderBy(*map(F.desc, WINDOW_COLUMNS))
        .limit(limit)
    )


def current_distribution(serving: DataFrame) -> DataFrame:
    """Return each level's latest non-null window count, with that window's start (`as_of`) and the percentage."""
    latest_counts = last_not_null(
        get_latest_revisions(serving),
        COUNT_COLUMNS,
        F.struct(*WINDOW_COLUMNS),
        as_of=F.col("window_start"),
    )
    return compute_level_shares(latest_counts, beside=["as_of"])


def window_level_shares(serving: DataFrame) -> DataFrame:
    """Return each level's count and percentage per window, for a stacked chart."""
    return compute_level_shares(
        sanitize_counts(get_latest_revisions(serving)), keep=WINDOW_COLUMNS
    )
