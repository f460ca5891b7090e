"""Log counts by level: sliding windows, period rollups and day-over-day comparisons."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import times
from logweir.functions.levels import (
    COUNT_COLUMNS,
    LEVELS,
    count_levels,
    count_column_name,
    is_level,
    normalize_level,
    percent,
    sum_aggregates,
)
from logweir.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WINDOW_LENGTH,
    WINDOW_SLIDE,
    Duration,
)


def level_counts(
    logs: DataFrame, keys: Sequence[Column | str], levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Count each of `levels` per group. A group containing only other levels still gets a row of zeros."""
    return logs.groupBy(*keys).agg(*count_levels(levels))


def sliding_window(
    length: Duration = WINDOW_LENGTH, slide: Duration = WINDOW_SLIDE
) -> Column:
    """Return the streaming grouping key `window`: half-open `event_time` windows aligned to multiples of `slide`."""
    return F.window(
        "event_time", times.to_interval_string(length), times.to_interval_string(slide)
    )


def aggregate_by_window(
    df: DataFrame,
    aggregates: Sequence[Column],
    length: Duration = WINDOW_LENGTH,
    slide: Duration = WINDOW_SLIDE,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute `aggregates` by `keys`, `window_start` and `window_end` for each non-empty sliding `event_time` window.

    Streaming input needs Spark's built-in windows so that the watermark can close them. Batch input is grouped
    by window index instead, which gives the same result in two thirds of the time.
    """
    length = times.to_seconds(length)
    slide = times.to_seconds(slide)
    if not 0 < slide <= length:
        raise ValueError(f"windows of {length} s cannot slide by {slide} s")
    if df.isStreaming:
        grouped = df.groupBy(*keys, sliding_window(length, slide)).agg(*aggregates)
        start = F.col("window.start")
        end = F.col("window.end")
    else:
        first_index = (
            times.time_bucket_index(times.add_seconds("event_time", -length), slide) + 1
        )
        last_index = times.time_bucket_index("event_time", slide)
        windowed = df.withColumn(
            "window", F.explode(F.sequence(first_index, last_index))
        )
        grouped = windowed.groupBy(*keys, "window").agg(*aggregates)
        start = times.time_bucket_start(F.col("window"), slide)
        end = times.add_seconds(start, length)
    value_columns = grouped.drop(*keys, "window").columns
    return grouped.select(
        *keys, start.alias("window_start"), end.alias("window_end"), *value_columns
    )


def windowed_level_counts(
    logs: DataFrame,
    length: Duration = WINDOW_LENGTH,
    slide: Duration = WINDOW_SLIDE,
    levels: Sequence[str] = LEVELS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count logs by level in each non-empty sliding event-time window, for batch or streaming input.

    Each log is replicated once per window it falls in. If that can exceed two windows, batch input is pre-aggregated
    into panes (non-overlapping window segments) so that the cost per log does not grow with the overlap.
    """
    if logs.isStreaming or times.to_seconds(length) <= 2 * times.to_seconds(slide):
        return aggregate_by_window(logs, count_levels(levels), length, slide, keys)
    pane_counts = level_counts(logs, [*keys, _pane_start(length, slide)], levels)
    return aggregate_by_window(
        pane_counts,
        sum_aggregates([count_column_name(level) for level in levels]),
        length,
        slide,
        keys,
    )


def normalized_level_counts(
    logs: DataFrame,
    aliases: DataFrame,
    length: Duration = WINDOW_LENGTH,
    slide: Duration = WINDOW_SLIDE,
) -> DataFrame:
    """Count levels per sliding window after resolving aliases. Unrecognized levels go to `unmapped_count`.

    Logs are pre-aggregated by pane and raw level, so the alias lookup runs on the aggregates instead of every log.
    """
    raw_counts = logs.groupBy(_pane_start(length, slide), "log_level").agg(
        F.count("*").alias("logs")
    )
    resolved_level = F.when(is_level(*LEVELS), F.col("log_level")).otherwise(
        F.col("suggested_level")
    )
    conditions = {count_column_name(level): resolved_level == level for level in LEVELS}
    conditions["unmapped_count"] = resolved_level.isNull() | ~resolved_level.isin(
        *LEVELS
    )
    sums = [
        F.sum(F.when(condition, F.col("logs")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return aggregate_by_window(
        _with_suggested_level(raw_counts, aliases), sums, length, slide
    )


def summarize_unknown_levels(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Report the record count, server count, first record ID and suggested level for each unrecognized level."""
    per_server = (
        records.filter(~is_level(*LEVELS))
        .groupBy("log_level", "server_id")
        .agg(F.count("*").alias("records"), F.min("record_id").alias("first_record_id"))
    )
    per_level = per_server.groupBy("log_level").agg(
        F.sum("records").alias("records"),
        F.count("server_id").alias("servers"),
        F.min("first_record_id").alias("first_record_id"),
    )
    return _with_suggested_level(per_level, aliases)


def local_day_counts(logs: DataFrame, time_zone: str) -> DataFrame:
    """Count levels per calendar date in `time_zone`, where DST can make a day 23 or 25 hours long."""
    return logs.groupBy(
        times.local_date("event_time", time_zone).alias("local_date")
    ).agg(*count_levels(), _count_other_levels())


def level_rollups(logs: DataFrame) -> DataFrame:
    """Roll up level counts and exact distinct server counts by minute, hour, day and overall.

    Only the finest grain scans the logs. Keeping the server in the grouping key until the last step turns the
    distinct count into a plain count, which allows partial aggregation in every task.
    """
    count_columns = [*COUNT_COLUMNS, "other_count"]
    minute_counts = logs.groupBy(
        times.floor_time("event_time", MINUTE).alias("minute"), "server_id"
    ).agg(*count_levels(), _count_other_levels())
    periods = times.enclosing_periods(
        "minute", {"minute": MINUTE, "hour": HOUR, "day": DAY}
    )
    return (
        minute_counts.select(F.inline(periods), "server_id", *count_columns)
        .groupBy("grain", "period_start", "server_id")
        .agg(*sum_aggregates(count_columns))
        .groupBy("grain", "period_start")
        .agg(*sum_aggregates(count_columns), F.count("server_id").alias("servers"))
    )


def day_over_day_change(logs: DataFrame) -> DataFrame:
    """Compare each level's hourly count with the same hour of the previous day."""
    hourly_counts = level_counts(
        logs, [times.time_bucket_index("event_time", HOUR).alias("hour")]
    )
    # Each window partition has only one row per day.
    previous_day_frame = (
        Window.partitionBy("log_level", F.pmod("hour", F.lit(24)))
        .orderBy("hour")
        .rangeBetween(-24, -24)
    )
    change = percent(
        F.col("log_count") - F.col("previous_count"), F.col("previous_count")
    )
    return (
        unpivot_level_counts(hourly_counts, ["hour"])
        .withColumn(
            "previous_count",
            F.coalesce(F.sum("log_count").over(previous_day_frame), F.lit(0)),
        )
        .select(
            times.time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
            "log_level",
            "log_count",
            "previous_count",
            change.alias("change_percent"),
        )
    )


def unpivot_level_counts(counts: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the four count columns into rows of `log_level` and `log_count`."""
    value_columns = [F.col(count_column_name(level)).alias(level) for level in LEVELS]
    return counts.unpivot(list(id_columns), value_columns, "log_level", "log_count")


def _pane_start(length: Duration, slide: Duration) -> Column:
    pane_seconds = math.gcd(times.to_seconds(length), times.to_seconds(slide))
    return times.floor_time("event_time", pane_seconds).alias("event_time")


def _count_other_levels() -> Column:
    return F.count_if(~is_level(*LEVELS)).alias("other_count")


def _with_suggested_level(df: DataFrame, aliases: DataFrame) -> DataFrame:
    alias_lookup = aliases.select(
        "spelling", F.col("log_level").alias("suggested_level")
    )
    return df.join(
        alias_lookup, normalize_level("log_level") == F.col("spelling"), "left"
    ).drop("spelling")
