"""Trend analysis on the served timeline. Every function takes the output of `changelog.build_served_timeline`."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import times
from logweir.functions.levels import COUNT_COLUMNS, sum_aggregates
from logweir.functions.times import DAY, HOUR, WINDOW_LENGTH, WINDOW_SLIDE, Duration
from logweir.operators.counts import unpivot_level_counts
from logweir.operators.panels import compute_level_shares
from logweir.operators.series import Series, cumulative_frame, total

# The dashboard shows counts at or above this threshold in red.
RED_THRESHOLD = 80

# In double precision, e**430 times any count does not overflow, and e**-860 times any count underflows to 0.
_SAFE_EXPONENT = 430


def hourly_rollup(windows: DataFrame) -> DataFrame:
    """Compute hourly level totals and peak error counts. Totals use every other window to avoid double counting."""
    is_non_overlapping = times.is_aligned("window_start", WINDOW_LENGTH)
    return windows.groupBy(
        times.floor_time("window_start", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("windows"),
        *(
            F.sum(F.when(is_non_overlapping, F.col(name)).otherwise(0)).alias(name)
            for name in COUNT_COLUMNS
        ),
        F.max("error_count").alias("peak_errors"),
        F.min_by("window_start", F.struct(-F.col("error_count"), "window_start")).alias(
            "peak_start"
        ),
    )


def daily_distribution(windows: DataFrame) -> DataFrame:
    """Compute each level's count and percentage per UTC date, using only non-overlapping windows."""
    non_overlapping = windows.filter(times.is_aligned("window_start", WINDOW_LENGTH))
    daily_counts = non_overlapping.groupBy(
        times.utc_date("window_start").alias("log_date")
    ).agg(*sum_aggregates())
    return compute_level_shares(daily_counts, keep=["log_date"])


def fill_gaps(windows: DataFrame) -> DataFrame:
    """Fill in the missing windows of each hour that has data, with zero counts and `is_filled` set to true."""
    hours = windows.groupBy(times.floor_time("window_start", HOUR).alias("hour")).agg(
        F.map_from_entries(
            F.collect_list(F.struct("window_start", F.struct(*COUNT_COLUMNS)))
        ).alias("served")
    )
    # An hour has 240 window starts, which bounds the size of both the map and this sequence.
    start_seconds = F.sequence(
        F.unix_seconds("hour"), F.unix_seconds("hour") + HOUR - 1, F.lit(WINDOW_SLIDE)
    )
    grid = hours.withColumn("second", F.explode(start_seconds)).withColumn(
        "window_start", F.timestamp_seconds("second")
    )
    return grid.withColumn("counts", F.try_element_at("served", "window_start")).select(
        "window_start",
        times.add_seconds("window_start", WINDOW_LENGTH).alias("window_end"),
        *(F.coalesce(f"counts.{name}", F.lit(0)).alias(name) for name in COUNT_COLUMNS),
        F.col("counts").isNull().alias("is_filled"),
    )


def threshold_breaches(windows: DataFrame, threshold: int = RED_THRESHOLD) -> DataFrame:
    """Find runs of consecutive windows in which a level's count is at least `threshold`."""
    breaching = unpivot_level_counts(windows, ["window_start", "window_end"]).filter(
        F.col("log_count") >= threshold
    )
    intervals = breaching.select(
        "log_level",
        F.col("window_start").alias("breach_start"),
        F.col("window_end").alias("breach_end"),
        F.lit(1).alias("windows"),
        F.col("log_count").alias("peak_count"),
    )
    expected_previous_end = times.add_seconds(
        "breach_start", WINDOW_LENGTH - WINDOW_SLIDE
    )
    return Series.by_day(intervals, "breach_start", ["log_level"]).fold_runs(
        lambda window: F.lag("breach_end").over(window) == expected_previous_end,
        breach_start=F.min("breach_start"),
        breach_end=F.max("breach_end"),
        windows=F.sum("windows"),
        peak_count=F.max("peak_count"),
    )


def spike_scores(windows: DataFrame, lookback: Duration = "15 minutes") -> DataFrame:
    """Compute each window's error count z-score against earlier windows within `lookback` that do not overlap it.

    Days are scored in parallel. Windows are replicated into any later day partition whose baselines need them.
    """
    lookback_seconds = times.to_seconds(lookback)
    window_day = times.time_bucket_index("window_start", DAY)
    target_days = F.sequence(
        window_day,
        times.time_bucket_index(
            times.add_seconds("window_start", lookback_seconds), DAY
        ),
    )
    baseline_frame = (
        Window.partitionBy("day")
        .orderBy("second")
        .rangeBetween(-lookback_seconds, -WINDOW_LENGTH)
    )
    error_count = F.col("error_count")
    replicated = windows.withColumn(
        "second", F.unix_seconds("window_start")
    ).withColumn("day", F.explode(target_days))
    baseline_stats = replicated.withColumns(
        {
            "baseline_windows": F.count(error_count).over(baseline_frame),
            "baseline_mean": F.avg(error_count).over(baseline_frame),
            "spread": F.stddev_samp(error_count).over(baseline_frame),
        }
    )
    z_score = F.try_divide(error_count - F.col("baseline_mean"), "spread")
    return baseline_stats.filter(F.col("day") == window_day).select(
        "window_start",
        error_count,
        "baseline_windows",
        "baseline_mean",
        z_score.alias("z_score"),
    )


def smoothed_errors(windows: DataFrame, weight: float = 0.1) -> DataFrame:
    """Exponentially smooth the error counts: `s[i] = weight * error_count[i] + (1 - weight) * s[i - 1]`.

    The recurrence unrolls to a sum of decayed counts. It is computed as a running sum within each block of
    windows, plus the carry from the two preceding blocks. Blocks are short enough for their decay factors
    to fit in a double, and contributions from older blocks underflow to zero.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie between 0 and 1, got {weight}")
    decay = 1 - weight
    block_size = int(_SAFE_EXPONENT / -math.log(decay))
    row_index = F.col("place")
    error_count = F.col("error_count")
    indexed = Series.by_day(
        windows.select("window_start", error_count), "window_start"
    ).preceding(place=total(F.lit(1)))
    blocks = indexed.rows.withColumns(
        {
            "block": F.floor(row_index / block_size),
            "fade": F.pow(F.lit(decay), row_index % block_size),
        }
    )
    # Each window's contribution, rescaled to the first row of its block.
    blocks = blocks.withColumn(
        "term",
        F.when(row_index == 0, error_count).otherwise(weight * error_count)
        / F.col("fade"),
    )
    carry_terms = [
        F.struct(
            (F.col("block") + 1).alias("block"),
            (F.col("sum") * decay**block_size).alias("rest"),
        ),
        F.struct(
            (F.col("block") + 2).alias("block"),
            (F.col("sum") * decay**block_size * decay**block_size).alias("rest"),
        ),
    ]
    carry_by_block = (
        blocks.groupBy("block")
        .agg(F.sum("term").alias("sum"))
        .select(F.inline(F.array(*carry_terms)))
        .groupBy("block")
        .agg(F.sum("rest").alias("rest"))
    )
    running_sum = F.sum("term").over(
        cumulative_frame(Window.partitionBy("block").orderBy(row_index))
    )
    smoothed = (F.col("running") + F.zeroifnull("rest")) * F.col("fade")
    return (
        blocks.withColumn("running", running_sum)
        .join(carry_by_block, "block", "left")
        .select("window_start", error_count, smoothed.alias("smoothed"))
    )
