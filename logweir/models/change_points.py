"""Change point detection for the error share of the served timeline."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import times
from logweir.functions.levels import total_count
from logweir.functions.times import WINDOW_LENGTH, Duration
from logweir.operators.lookup import lookup
from logweir.operators.series import Series, latest, total
from logweir.sources.storage import materialize

# Minimum log-likelihood gain for a change point, as a multiple of log(number of windows).
_CHANGE_POINT_PENALTY = 1.5
_MEDIAN_OF_SQUARED_NORMAL = 0.455


def segment_by_error_share(
    windows: DataFrame,
    min_duration: Duration = "5 minutes",
    min_ratio: float = 1.25,
    block_windows: int = 1024,
) -> DataFrame:
    """Split `build_served_timeline` output into segments of stable `error_share` and classify each `change`.

    A segment is sustained if it covers at least `min_duration` of served time. The baseline, `usual_share`, is the
    error share of the previous sustained segment. If a segment differs from its baseline significantly and by more
    than a factor of `min_ratio`, it is a 'regression' or 'recovery' when sustained, and a 'blip' otherwise (such as
    a single error wave). All other segments are 'steady'.

    A change point must increase the binomial log-likelihood by more than a penalty. Sharp changes are detected by
    optimal partitioning (Jackson et al. 2005) in blocks of `block_windows` windows. Binary segmentation then splits
    the resulting segments, of any length, while the gain exceeds the penalty. This detects changes too small to
    show within one block. Only non-overlapping windows are used, and a gap in the timeline does not start a segment.
    """
    tumbling_windows = windows.where(
        times.is_aligned("window_start", WINDOW_LENGTH) & (total_count() > 0)
    ).select(
        F.col("window_start").alias("stretch_start"),
        F.col("window_end").alias("stretch_end"),
        F.lit(1).alias("windows"),
        total_count().alias("records"),
        F.col("error_count").alias("errors"),
    )
    prefix_sums = {
        "place": total(F.lit(1)),
        **{f"{name}_before": total(F.col(name)) for name in ("records", "errors")},
    }
    indexed = (
        Series.by_day(tumbling_windows, "stretch_start").preceding(**prefix_sums).rows
    )
    points = materialize(
        indexed.select(*tumbling_windows.columns, *prefix_sums), "error-shares"
    )
    penalty = _estimate_penalty(points)
    change_points = materialize(
        _find_change_points_by_block(points, penalty, block_windows), "cuts"
    )
    while not (
        new_splits := materialize(
            _find_best_splits(points, change_points, penalty), "cuts"
        )
    ).isEmpty():
        change_points = change_points.union(new_splits)
    segments = Series.by_day(
        points.join(change_points, "place", "left"), "stretch_start"
    ).fold_runs(
        lambda _: F.col("cut").isNull(),
        stretch_start=F.min("stretch_start"),
        stretch_end=F.max("stretch_end"),
        windows=F.sum("windows"),
        records=F.sum("records"),
        errors=F.sum("errors"),
        cut=F.max("cut"),
    )
    segments = materialize(segments.drop("cut"), "stretches")

    is_sustained = F.col("windows") * WINDOW_LENGTH >= times.to_seconds(min_duration)
    current = F.struct("records", "errors")
    baseline = F.col("usual")
    high = F.greatest(_error_share(current), _error_share(baseline))
    low = F.least(_error_share(current), _error_share(baseline))
    is_significant = (_chi_squared(current, baseline) > 2 * penalty) & (
        high > min_ratio * low
    )
    change_type = (
        F.when(~is_sustained, "blip")
        .when(_error_share(current) == high, "regression")
        .otherwise("recovery")
    )
    change = F.when(is_significant, change_type).otherwise("steady")
    with_baseline = (
        Series.by_day(segments, "stretch_start")
        .preceding(usual=latest(F.when(is_sustained, current)))
        .rows
    )
    share_cols = [
        _error_share(current).alias("error_share"),
        _error_share(baseline).alias("usual_share"),
    ]
    return with_baseline.select(*segments.columns, *share_cols, change.alias("change"))


def _error_share(counts: Column) -> Column:
    return counts["errors"] / counts["records"]


def _chi_squared(first: Column, second: Column) -> Column:
    """Return the squared z-score of the difference between two error shares, or null if the variance is zero."""
    pooled = (first["errors"] + second["errors"]) / (
        first["records"] + second["records"]
    )
    variance = pooled * (1 - pooled) * (1 / first["records"] + 1 / second["records"])
    return F.try_divide((_error_share(first) - _error_share(second)) ** 2, variance)


def _estimate_penalty(points: DataFrame) -> float:
    """Estimate the penalty per change point, scaled up by any overdispersion between adjacent windows."""
    counts = F.struct("records", "errors")
    pairs = points.groupBy(F.floor(F.col("place") / 2)).agg(
        F.count("*").alias("windows"),
        _chi_squared(F.min(counts), F.max(counts)).alias("difference"),
    )
    num_windows, median_chi2 = pairs.agg(
        F.sum("windows"), F.percentile_approx("difference", 0.5)
    ).first()
    return (
        _CHANGE_POINT_PENALTY
        * math.log(max(num_windows or 0, 20))
        * max((median_chi2 or 0) / _MEDIAN_OF_SQUARED_NORMAL, 1)
    )


def _find_best_splits(
    points: DataFrame, change_points: DataFrame, penalty: float
) -> DataFrame:
    """Run one binary segmentation step, returning each segment's best split if its gain exceeds the penalty.

    Counts on both sides of a split come from prefix sums, so no task has to hold an entire segment.
    """
    prefix_counts = F.struct(
        F.col("records_before").alias("records"), F.col("errors_before").alias("errors")
    )
    start_counts = F.when(F.col("cut") | (F.col("place") == 0), prefix_counts)
    df = (
        Series.by_day(points.join(change_points, "place", "left"), "stretch_start")
        .preceding(origin=latest(start_counts))
        .rows
    )
    df = materialize(
        df.withColumn("origin", F.coalesce(start_counts, "origin")), "stretch-origins"
    )
    totals = df.groupBy("origin").agg(
        F.sum("records").alias("all_records"), F.sum("errors").alias("all_errors")
    )

    left_records, left_errors = (
        F.col(f"{name}_before") - F.col(f"origin.{name}")
        for name in ("records", "errors")
    )
    all_records = F.col("all_records")
    all_errors = F.col("all_errors")
    split_score = _log_likelihood(left_records, left_errors) + _log_likelihood(
        all_records - left_records, all_errors - left_errors
    )
    gain = split_score - _log_likelihood(all_records, all_errors)
    candidates = lookup(df, totals, ["origin"], spread_by=["place"]).where(
        gain > penalty
    )
    best_splits = candidates.groupBy("origin").agg(
        F.max_by("place", F.struct(gain, "place")).alias("place")
    )
    return best_splits.select("place", F.lit(True).alias("cut"))


def _log_likelihood(records: Column, errors: Column) -> Column:
    return sum(
        F.when(count > 0, count * F.log(count / records)).otherwise(0.0)
        for count in (errors, records - errors)
    )


def _find_change_points_by_block(
    points: DataFrame, penalty: float, block_windows: int
) -> DataFrame:
    """Return the window positions at which new segments start.

    Blocks of windows are segmented in parallel. Each is padded with half a block from both neighbours, so block
    boundaries neither introduce nor hide change points.
    """

    def segment_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        change_points = pdf.iloc[
            _find_optimal_change_points(
                pdf["records"].to_numpy(), pdf["errors"].to_numpy(), penalty
            )
        ]
        return change_points.loc[
            change_points["place"] // block_windows == key[0], ["place"]
        ].assign(cut=True)

    block_position = F.col("place") / block_windows
    block_id = F.explode(
        F.array(F.floor(block_position - 0.5), F.floor(block_position + 0.5))
    ).alias("block")
    by_block = (
        points.select("place", "records", "errors", block_id)
        .where(F.col("block") >= 0)
        .groupBy("block")
    )
    return by_block.applyInPandas(segment_block, "place long, cut boolean")


def _find_optimal_change_points(
    records: np.ndarray, errors: np.ndarray, penalty: float
) -> list[int]:
    """Find the start index of every segment except the first, using dynamic programming."""
    prefix_sums = np.pad(
        np.cumsum([errors, records - errors], axis=1), ((0, 0), (1, 0))
    )
    best_scores = np.zeros(len(records) + 1)
    last_split = np.zeros(len(records) + 1, dtype=int)
    for end in range(1, len(best_scores)):
        counts = prefix_sums[:, end, None] - prefix_sums[:, :end]
        scores = best_scores[:end] + (
            counts * np.log(np.maximum(counts, 1) / counts.sum(axis=0))
        ).sum(axis=0)
        last_split[end] = scores.argmax()
        best_scores[end] = scores[last_split[end]] - penalty
    change_points, end = [], len(records)
    while end := last_split[end]:
        change_points.append(end)
    return change_points
