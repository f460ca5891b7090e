"""Approximate message statistics using mergeable sketches, which avoid shuffling the text of every record."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions import times
from logweir.functions.times import DAY, HOUR

SKETCH_SCHEMA = "hour_start timestamp, records bigint, sketch binary"

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
_SKETCHES_PER_MERGE = 256


def build_hourly_sketches(logs: DataFrame) -> DataFrame:
    """Compute the count and a HyperLogLog sketch of the non-null messages in each hour."""
    # Hash the messages first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("message"), _REGISTER_BITS)
    return (
        logs.filter(F.col("message").isNotNull())
        .groupBy(times.floor_time("event_time", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
    )


def distinct_messages(sketches: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall distinct message counts from the output of `build_hourly_sketches`."""
    periods = times.enclosing_periods("hour_start", {"hour": HOUR, "day": DAY})
    return (
        sketches.select(F.inline(periods), "records", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_messages"),
        )
    )


def find_frequent_messages(records: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find messages that make up at least `min_share` of all messages, in one pass with frequent-item sketches.

    A sketch with k counters never undercounts, and overcounts by at most 3.5/k of all records. This error is
    capped at `min_share / 4`, so there are no false negatives and nothing below `min_share / 2` is reported.
    Per-task sketches are merged in two stages so that no single task receives them all.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    merged = (
        records.filter(F.col("message").isNotNull())
        .select(
            "message",
            F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("records"),
            F.call_function(
                "approx_top_k_accumulate", F.col("message"), F.lit(num_counters)
            ).alias("sketch"),
        )
        # Without a grouping key, Spark would build a sketch for an empty partition and fail to serialize it.
        .groupBy(F.col("records") > 0)
        .agg(
            F.sum("records").alias("total_records"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
            ).alias("sketch"),
        )
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(num_counters)
    )
    estimates = merged.select(
        F.inline(top_items).alias("message", "estimated_records"), "total_records"
    )
    return estimates.filter(
        F.col("estimated_records") >= 0.75 * min_share * F.col("total_records")
    )
