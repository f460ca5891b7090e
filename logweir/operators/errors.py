"""Error analysis: top servers, new message templates, surrounding context and preceding warnings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import times
from logweir.functions.levels import is_level, percent
from logweir.functions.times import DAY, HOUR, Duration
from logweir.operators.lookup import lookup
from logweir.operators.messages import LOG_COLUMNS, server_series
from logweir.operators.ranking import top_per_group
from logweir.operators.series import (
    SLICE_COLUMN,
    Series,
    earlier,
    greatest,
    latest,
    cumulative_frame,
    total,
)
from logweir.sources.storage import materialize


def top_error_servers(logs: DataFrame, limit: int = 5) -> DataFrame:
    """Return the servers with the most errors in each hour, with their share of that hour's errors."""
    counts = (
        logs.filter(is_level("ERROR"))
        .groupBy(times.floor_time("event_time", HOUR).alias("hour_start"), "server_id")
        .agg(F.count("*").alias("errors"))
    )
    totals = counts.groupBy("hour_start").agg(F.sum("errors").alias("all_errors"))
    top_servers = top_per_group(
        counts, ["hour_start"], [F.desc("errors"), "server_id"], limit
    )
    share = percent(F.col("errors"), F.col("all_errors")).alias("share_percent")
    return top_servers.join(totals, "hour_start").select(
        "hour_start", "place", "server_id", "errors", share
    )


def find_new_templates(
    logs: DataFrame, templates: DataFrame, lookback_days: int = 3
) -> DataFrame:
    """Find templates seen on a UTC date but not in the previous `lookback_days` days, with record and server counts.

    `templates` maps each `record_id` to analyze to its `template`. A date is evaluated only if every lookback day
    has logs of any kind; otherwise every template would look new at the start of the data.
    """
    day = times.time_bucket_index("event_time", DAY).alias("day")
    per_server = (
        logs.select("record_id", "server_id", "event_time")
        .dropDuplicates(["record_id"])
        .join(templates.filter(F.col("template") != ""), "record_id")
        .groupBy(day, "template", "server_id")
        .agg(F.count("*").alias("records"), F.min("event_time").alias("first_seen"))
    )
    daily_templates = per_server.groupBy("day", "template").agg(
        F.min("first_seen").alias("first_seen"),
        F.min_by("server_id", F.struct("first_seen", "server_id")).alias(
            "first_server_id"
        ),
        F.sum("records").alias("records"),
        F.count("*").alias("servers"),
    )
    daily_templates = materialize(daily_templates, "kinds")
    following_days = F.explode(
        F.sequence(F.col("day") + 1, F.col("day") + lookback_days)
    )
    lookback_coverage = (
        logs.select(day)
        .distinct()
        .withColumn("day", following_days)
        .groupBy("day")
        .count()
    )
    candidates = daily_templates.join(
        daily_templates.withColumn("day", following_days),
        ["day", "template"],
        "left_anti",
    )
    new_templates = lookup(
        candidates, lookback_coverage, ["day"], spread_by=["template"]
    ).filter(F.col("count") == lookback_days)
    return new_templates.select(
        times.utc_date("first_seen").alias("log_date"),
        *daily_templates.drop("day").columns,
    )


def get_error_context(logs: DataFrame, context_lines: int = 2) -> DataFrame:
    """Return each error and its server's `context_lines` records on each side, with `distance` to the nearest error."""
    series = server_series(logs, "log_level", "message")
    position = F.col("place")
    rows = series.rows.withColumn(
        "place", F.row_number().over(series.within_slice).cast("long")
    )
    rows = rows.withColumn("error_place", F.when(is_level("ERROR"), position))

    # Locate the nearest errors outside each slice, as row positions relative to that slice.
    slices = (
        rows.filter(series.may_span)
        .groupBy(*series.group)
        .agg(
            F.count("*").alias("size"),
            F.min("error_place").alias("first"),
            F.max("error_place").alias("last"),
        )
    )
    preceding_frame = earlier(series.across_slices)
    following_frame = earlier(
        Window.partitionBy("server_id").orderBy(F.desc(SLICE_COLUMN))
    )
    slice_offset = F.col("start")
    cross_slice_errors = slices.withColumn(
        "start", F.coalesce(F.sum("size").over(preceding_frame), F.lit(0))
    ).select(
        *series.group,
        (
            F.max(slice_offset + F.col("last")).over(preceding_frame) - slice_offset
        ).alias("error_before"),
        (
            F.min(slice_offset + F.col("first")).over(following_frame) - slice_offset
        ).alias("error_after"),
    )

    in_slice_errors = {
        "last_error": F.max("error_place").over(cumulative_frame(series.within_slice)),
        "next_error": F.min("error_place").over(
            series.within_slice.rowsBetween(Window.currentRow, context_lines)
        ),
    }
    distance = F.least(
        position - F.coalesce("last_error", "error_before"),
        F.coalesce("next_error", "error_after") - position,
    )
    return (
        rows.withColumns(in_slice_errors)
        .join(cross_slice_errors, series.group, "left")
        .filter(distance <= context_lines)
        .select(*LOG_COLUMNS, distance.cast("int").alias("distance"))
    )


def warnings_before_errors(
    logs: DataFrame, lookback: Duration = "30 seconds"
) -> DataFrame:
    """For each error, count its server's warnings within `lookback` and find the latest prior warning of any age.

    Avoids joining errors to warnings by reading a running warning count at two points, the error's timestamp
    and the start of the lookback interval, and taking the difference.
    """
    is_warning = F.col("is_warning")
    probe_time = F.col("at")
    event_time = F.col("event_time")
    records = logs.filter(is_level("WARN", "ERROR")).select(
        "record_id",
        "server_id",
        event_time,
        is_level("WARN").cast("int").alias("is_warning"),
    )
    lookback_bounds = F.array(
        event_time, times.add_seconds(event_time, -times.to_seconds(lookback))
    )
    events = records.withColumn(
        "at",
        F.explode(
            F.when(is_warning == 1, F.array(event_time)).otherwise(lookback_bounds)
        ),
    )
    # Sort errors first on timestamp ties so that only strictly earlier warnings are counted.
    series = Series.balanced(
        events, ["server_id"], ["at", "is_warning", "record_id"], distinct=True
    ).preceding(
        warnings=total(is_warning),
        warned_at=greatest(F.when(is_warning == 1, probe_time)),
        warning_id=latest(F.when(is_warning == 1, F.col("record_id"))),
    )
    return (
        series.rows.filter(is_warning == 0)
        .groupBy("record_id", "server_id", event_time)
        .agg(
            (F.max("warnings") - F.min("warnings")).alias("recent_warnings"),
            F.max_by("warning_id", probe_time).alias("last_warning_id"),
            times.micros_between(F.max("warned_at"), event_time).alias("lead_us"),
        )
    )
