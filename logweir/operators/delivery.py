"""Topic delivery diagnostics: partition health, schema drift, load per trigger, lag and late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import times
from logweir.functions.levels import (
    COUNT_COLUMNS,
    count_levels,
    is_level,
    percent,
    sum_aggregates,
)
from logweir.functions.payloads import message_fingerprint, payload_size, decode_utf8
from logweir.functions.times import (
    MAX_FUTURE_SKEW,
    HOUR,
    WATERMARK_DELAY,
    MICROS_PER_SECOND,
    TRIGGER_INTERVAL,
    WINDOW_LENGTH,
    WINDOW_SLIDE,
    Duration,
)
from logweir.operators.counts import aggregate_by_window
from logweir.operators.lookup import lookup
from logweir.operators.ranking import exact_median
from logweir.operators.records import is_future_dated, parse_logs, timed_messages
from logweir.operators.series import Series, greatest, cumulative_frame
from logweir.sources.storage import materialize

CANDIDATE_LATENESS_LIMITS = (0, 15, 30, 60, 300, 3600, 86400)

# Maps Spark variant types to JSON type names. All unlisted types are numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report each partition's load and the gaps between its first and last offset.

    Offsets are packed into 64-bit bitmaps before the shuffle. Gaps within a bitmap are derived from its bits, so
    only the bitmaps need sorting to find the gaps between them.
    """
    offset, bits = F.col("msg_offset"), F.col("bits")
    bucketed = messages.withColumn("word", F.shiftright(offset, 6))
    bitmaps = bucketed.groupBy("partition_id", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, int(msg_offset & 63))")).alias("bits"),
        F.count("*").alias("messages"),
        F.sum(payload_size("msg_value")).alias("payload_bytes"),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
    )
    series = Series.balanced(bitmaps, ["partition_id"], ["word"], like=bucketed)
    rows = series.preceding(previous=greatest(F.col("last"))).rows
    inner_gaps = F.transform(
        F.split(F.btrim(F.bin(bits), F.lit("0")), "1+"),
        lambda zeros: F.length(zeros).cast("long"),
    )
    gaps = F.filter(
        F.array_append(inner_gaps, F.col("first") - F.col("previous") - 1),
        lambda length: length > 0,
    )
    return (
        rows.withColumn("gaps", gaps)
        .groupBy("partition_id")
        .agg(
            *sum_aggregates(["messages", "payload_bytes"]),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum(F.size("gaps")).alias("gaps"),
            (F.max("last") - F.min("first") + 1 - F.sum(F.bit_count(bits))).alias(
                "missing_offsets"
            ),
            F.coalesce(F.max(F.array_max("gaps")), F.lit(0)).alias("longest_gap"),
        )
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Report the message count and first/last seen times for each top-level payload field and JSON type."""
    fields = F.try_variant_get(
        F.try_parse_json(decode_utf8(F.col("msg_value"))), "$", "map<string,variant>"
    )
    type_names = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    spark_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    json_type = F.coalesce(F.try_element_at(type_names, spark_type), F.lit("number"))
    return (
        messages.select("broker_time", F.explode(fields).alias("field_name", "value"))
        .groupBy("field_name", json_type.alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )


def trigger_load(messages: DataFrame, every: Duration = TRIGGER_INTERVAL) -> DataFrame:
    """Estimate the input volume and number of updated windows for each trigger of the streaming job.

    Payloads are decoded once. Each partial count is then fanned out to its partition and to each of its windows.
    """
    partial_counts = (
        parse_logs(messages, with_message=False)
        .groupBy(
            _trigger_start(every),
            "partition_id",
            times.time_bucket_index("event_time", WINDOW_SLIDE).alias("pane"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum(payload_size("msg_value")).alias("payload_bytes"),
        )
    )
    grouping_keys = [(True, F.col("partition_id"))]
    grouping_keys += [
        (False, F.col("pane") - offset)
        for offset in range(WINDOW_LENGTH // WINDOW_SLIDE)
    ]
    key_structs = F.array(
        *(
            F.struct(F.lit(flag).alias("is_partition"), key.alias("key"))
            for flag, key in grouping_keys
        )
    )
    timestamped_count = F.when(F.col("pane").isNotNull(), F.col("messages")).otherwise(
        0
    )

    def get_partition_metric(name: str) -> Column:
        return F.when(F.col("is_partition"), F.col(name))

    return (
        partial_counts.select(
            "*", timestamped_count.alias("timed_messages"), F.inline(key_structs)
        )
        .groupBy("trigger_start", "is_partition", "key")
        .agg(*sum_aggregates(["messages", "payload_bytes", "timed_messages"]))
        .groupBy("trigger_start")
        .agg(
            F.sum(get_partition_metric("messages")).alias("messages"),
            F.sum(get_partition_metric("payload_bytes")).alias("payload_bytes"),
            F.max(get_partition_metric("messages")).alias("busiest_partition_messages"),
            F.sum(get_partition_metric("timed_messages")).alias("timed_messages"),
            F.count_if(~F.col("is_partition") & F.col("key").isNotNull()).alias(
                "windows_touched"
            ),
        )
    )


def rebuild_changelog(
    messages: DataFrame,
    every: Duration = TRIGGER_INTERVAL,
    watermark_delay: Duration = WATERMARK_DELAY,
    max_future_skew: Duration = MAX_FUTURE_SKEW,
) -> DataFrame:
    """Recompute, in one batch run, the revisions that the streaming job would have written at each trigger.

    Spark filters late input using the watermark from the start of the previous trigger, so the cutoff comes
    from data at least two triggers earlier. Future-dated messages are dropped, as with an event-time guard.
    """
    logs = parse_logs(messages, with_message=False)
    logs = logs.withColumn(
        "event_time", F.when(~is_future_dated(max_future_skew), F.col("event_time"))
    )
    panes = logs.groupBy(
        _trigger_start(every),
        times.floor_time("event_time", WINDOW_SLIDE).alias("pane"),
    ).agg(*count_levels(), F.max("event_time").alias("event_time"))
    panes = materialize(panes.drop("pane"), "trigger-panes")
    triggers = Series.by_day(
        panes.groupBy("trigger_start").agg(F.max("event_time").alias("newest")),
        "trigger_start",
    )
    triggers = triggers.preceding(one_back=greatest(F.col("newest"))).preceding(
        two_back=greatest(F.col("one_back"))
    )
    cutoff = times.add_seconds("two_back", -times.to_seconds(watermark_delay)).alias(
        "cutoff"
    )
    accepted_updates = (
        aggregate_by_window(panes, sum_aggregates(), keys=["trigger_start"])
        .join(triggers.rows.select("trigger_start", cutoff), "trigger_start")
        .filter(F.col("cutoff").isNull() | (F.col("window_end") > F.col("cutoff")))
    )
    # Each window has at most one row per trigger during which it was open.
    running_frame = cumulative_frame(
        Window.partitionBy("window_start").orderBy("trigger_start")
    )
    running_totals = [
        F.sum(name).over(running_frame).alias(name) for name in COUNT_COLUMNS
    ]
    return accepted_updates.select(
        "trigger_start", "window_start", "window_end", *running_totals
    )


def count_late_messages(
    messages: DataFrame,
    limits: Sequence[int] = CANDIDATE_LATENESS_LIMITS,
    max_future_skew: Duration = MAX_FUTURE_SKEW,
) -> DataFrame:
    """Count the messages that lag the maximum event time seen so far by more than each limit, in seconds."""
    sort_columns = ["broker_time", "event_time", "msg_offset"]
    logs = (
        timed_messages(messages)
        .filter(~is_future_dated(max_future_skew))
        .select(*sort_columns, is_level("ERROR").alias("is_error"))
    )
    # Break arrival-time ties by event time so that simultaneous messages do not make each other look late.
    arrivals = Series.balanced(
        materialize(logs, "arrivals"), [], sort_columns
    ).preceding(newest=greatest(F.col("event_time")))
    stats_by_limit = []
    for limit in limits:
        is_late = (
            times.micros_between("event_time", "newest") > limit * MICROS_PER_SECOND
        )
        stats_by_limit.append(
            F.struct(
                F.lit(limit).alias("limit_seconds"),
                F.count_if(is_late).alias("late_messages"),
                F.count_if(is_late & F.col("is_error")).alias("late_errors"),
                percent(F.count_if(is_late), F.count("*")).alias("late_percent"),
            )
        )
    return arrivals.rows.agg(F.array(*stats_by_limit).alias("curve")).select(
        F.inline("curve")
    )


def resend_report(messages: DataFrame) -> DataFrame:
    """Report each server's duplicate message count and the longest delay between an original and its duplicate.

    That delay is how long a deduplication job must keep a message in state.
    """
    per_fingerprint = messages.groupBy("server_id", message_fingerprint()).agg(
        F.count("*").alias("messages"),
        times.micros_between(F.min("broker_time"), F.max("broker_time")).alias("delay"),
    )
    resends = F.sum("messages") - F.count("*")
    return per_fingerprint.groupBy("server_id").agg(
        F.sum("messages").alias("messages"),
        resends.alias("resends"),
        percent(resends, F.sum("messages")).alias("resend_percent"),
        F.max(F.when(F.col("messages") > 1, F.col("delay"))).alias("longest_delay_us"),
    )


def parse_logs_with_lag(messages: DataFrame) -> DataFrame:
    """Parse timestamped messages once and materialize them with `lag_us`, the lag from event time to arrival."""
    logs = timed_messages(messages).select(
        "event_time", "log_level", "server_id", "msg_offset", _lag_micros()
    )
    return materialize(logs, "lags")


def estimate_clock_skew(
    logs: DataFrame, tolerance: Duration = WATERMARK_DELAY
) -> DataFrame:
    """Summarize `parse_logs_with_lag` output per server, classifying each as 'ahead', 'behind' or 'ok' by median lag."""
    server_logs = logs.filter(F.col("server_id").isNotNull())
    median = F.col("median")
    tolerance_us = times.to_seconds(tolerance) * MICROS_PER_SECOND
    return exact_median(
        server_logs, "server_id", "lag_us", tie_break="msg_offset"
    ).select(
        "server_id",
        F.col("rows").alias("messages"),
        F.col("least").alias("min_lag_us"),
        median.alias("median_lag_us"),
        F.col("greatest").alias("max_lag_us"),
        F.when(median < -tolerance_us, "ahead")
        .when(median > tolerance_us, "behind")
        .otherwise("ok")
        .alias("verdict"),
    )


def correct_clock_skew(
    logs: DataFrame, tolerance: Duration = WATERMARK_DELAY
) -> DataFrame:
    """Shift event times in `parse_logs_with_lag` output by the server's median lag if its skew exceeds `tolerance`."""
    skewed_servers = (
        estimate_clock_skew(logs, tolerance)
        .filter(F.col("verdict") != "ok")
        .select("server_id", "median_lag_us")
    )
    corrected_time = F.timestamp_micros(
        F.unix_micros("event_time") + F.zeroifnull("median_lag_us")
    )
    return lookup(logs, skewed_servers, ["server_id"], spread_by=["msg_offset"]).select(
        "server_id", corrected_time.alias("event_time"), "log_level"
    )


def lag_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 2000
) -> DataFrame:
    """Compute approximate lag percentiles per arrival hour, with a relative rank error of at most 1/`accuracy`."""
    fractions = [pct / 100 for pct in percentiles]
    hourly_stats = (
        timed_messages(messages)
        .groupBy(times.floor_time("broker_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx(_lag_micros(), fractions, accuracy).alias("lags"),
        )
    )
    rows = hourly_stats.select(
        "*",
        F.explode(F.map_from_arrays(F.lit(list(percentiles)), "lags")).alias(
            "pct", "lag_us"
        ),
    )
    return rows.select("hour_start", "pct", "messages", "lag_us")


def _trigger_start(every: Duration) -> Column:
    return times.floor_time("broker_time", every).alias("trigger_start")


def _lag_micros() -> Column:
    return times.micros_between("event_time", "broker_time").alias("lag_us")
