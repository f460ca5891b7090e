"""Read and audit the serving changelog, which stores multiple cumulative revisions per window."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import times
from logweir.functions.levels import COUNT_COLUMNS, total_count
from logweir.functions.times import WINDOW_LENGTH, WINDOW_SLIDE, Duration
from logweir.operators.series import Series, greatest, latest, total
from logweir.sources.serving import WINDOW_COLUMNS


def has_bounds() -> Column:
    """Check that both window bounds of a serving row are non-null."""
    return F.col("window_start").isNotNull() & F.col("window_end").isNotNull()


def is_regular_window() -> Column:
    """Check that a row's window has the alignment and length used by the streaming job."""
    return times.is_aligned("window_start", WINDOW_SLIDE) & _has_expected_length()


def get_latest_revisions(serving: DataFrame) -> DataFrame:
    """Return the row with the highest `id` for each window, with the window's revision count as `revisions`.

    Uses an aggregation rather than a ranking so that windows with many revisions are reduced before the shuffle.
    """
    latest_values = [
        F.max_by(name, "id").alias(name)
        for name in serving.columns
        if name not in WINDOW_COLUMNS
    ]
    return (
        serving.filter(has_bounds())
        .groupBy(*WINDOW_COLUMNS)
        .agg(*latest_values, F.count("*").alias("revisions"))
    )


def sanitize_counts(windows: DataFrame) -> DataFrame:
    """Select the window bounds and counts, replacing null and negative counts with 0."""
    return windows.select(
        *WINDOW_COLUMNS,
        *(F.greatest(name, F.lit(0)).alias(name) for name in COUNT_COLUMNS),
    )


def build_served_timeline(serving: DataFrame) -> DataFrame:
    """Build a time series from the latest revision of each regular window, with sanitized counts."""
    return sanitize_counts(get_latest_revisions(serving.filter(is_regular_window())))


def compute_revision_deltas(serving: DataFrame) -> DataFrame:
    """Number each window's revisions and compute their count deltas. Unlike cumulative counts, deltas are additive."""
    rows = (
        _revision_series(serving)
        .preceding(earlier=total(F.lit(1)), previous=latest(F.struct(*COUNT_COLUMNS)))
        .rows
    )
    deltas = [
        (F.zeroifnull(name) - F.zeroifnull(f"previous.{name}")).alias(
            name.replace("_count", "_delta")
        )
        for name in COUNT_COLUMNS
    ]
    return rows.select(
        "id", *WINDOW_COLUMNS, (F.col("earlier") + 1).alias("revision"), *deltas
    )


def find_violations(serving: DataFrame) -> DataFrame:
    """Return one row per serving row and violated rule. Violations come from manual edits, not the streaming job."""
    rules = {
        "null_bound": ~has_bounds(),
        "wrong_length": ~_has_expected_length(),
        "off_grid": ~times.is_aligned("window_start", WINDOW_SLIDE),
        "null_count": reduce(or_, (F.col(name).isNull() for name in COUNT_COLUMNS)),
        "negative_count": F.least(*COUNT_COLUMNS) < 0,
    }
    violations = F.array(
        *(F.when(condition, F.lit(rule)) for rule, condition in rules.items())
    )
    row_violations = serving.select(
        "id", F.explode(violations).alias("violation")
    ).filter(F.col("violation").isNotNull())
    count_decreased = reduce(
        or_, (F.col(name) < F.col(f"previous.{name}") for name in COUNT_COLUMNS)
    )
    decreased_rows = (
        _revision_series(serving)
        .preceding(previous=latest(F.struct(*COUNT_COLUMNS)))
        .rows.filter(count_decreased)
    )
    return row_violations.unionByName(
        decreased_rows.select("id", F.lit("count_fell").alias("violation"))
    )


def find_replay_runs(
    serving: DataFrame, stale_after: Duration = "5 minutes"
) -> DataFrame:
    """Find runs of consecutive changelog rows where a restart replayed old windows.

    A row is stale if its window ends more than `stale_after` before the latest window end written so far.
    """
    end = F.col("window_end")
    rows = serving.filter(end.isNotNull()).select(F.col("id").alias("first_id"), end)
    is_stale = F.coalesce(
        times.add_seconds(end, times.to_seconds(stale_after)) < F.col("newest_end"),
        F.lit(False),
    )
    runs = (
        Series.balanced(rows, [], ["first_id"])
        .preceding(newest_end=greatest(end))
        .with_columns(
            stale=is_stale,
            last_id=F.col("first_id"),
            stale_rows=F.lit(1),
            earliest_end=end,
            latest_end=end,
        )
        .fold_runs(
            lambda window: F.col("stale") == F.lag("stale").over(window),
            stale=F.max("stale"),
            first_id=F.min("first_id"),
            last_id=F.max("last_id"),
            stale_rows=F.sum("stale_rows"),
            earliest_end=F.min("earliest_end"),
            latest_end=F.max("latest_end"),
        )
    )
    return runs.filter("stale").drop("stale")


def find_serving_gaps(serving: DataFrame) -> DataFrame:
    """Find ranges of consecutive windows that are missing from the serving table."""
    starts = serving.filter(is_regular_window()).select("window_start").distinct()
    rows = (
        Series.by_day(starts, "window_start")
        .preceding(previous=greatest(F.col("window_start")))
        .rows
    )
    missing_count = (
        times.time_bucket_index("window_start", WINDOW_SLIDE)
        - times.time_bucket_index("previous", WINDOW_SLIDE)
        - 1
    )
    return rows.filter(missing_count > 0).select(
        times.add_seconds("previous", WINDOW_SLIDE).alias("first_missing"),
        times.add_seconds("window_start", -WINDOW_SLIDE).alias("last_missing"),
        missing_count.alias("missing_windows"),
    )


def reconcile(served: DataFrame, recounted: DataFrame) -> DataFrame:
    """Compare served windows with counts recomputed from the topic. Both inputs must have one row per window."""
    counts_match = reduce(
        and_,
        (
            F.zeroifnull(f"served.{name}") == F.col(f"recount.{name}")
            for name in COUNT_COLUMNS
        ),
    )
    status = (
        F.when(F.col("served").isNull(), "not_served")
        .when(F.col("recount").isNull(), "not_in_topic")
        .when(counts_match, "equal")
        .otherwise("different")
    )
    return _join_on_bounds(served, recounted).select(
        *WINDOW_COLUMNS,
        _side_total("served").alias("served_total"),
        _side_total("recount").alias("topic_total"),
        status.alias("status"),
    )


def repair(served: DataFrame, recounted: DataFrame) -> DataFrame:
    """Upsert recomputed counts: missing windows are 'inserted', undercounted ones 'updated' and the rest 'kept'.

    A lower recount never overwrites served counts, since the topic may no longer retain all of a window's messages.
    """
    outcome = (
        F.when(F.col("served").isNull(), "inserted")
        .when(_side_total("recount") > _side_total("served"), "updated")
        .otherwise("kept")
    )
    counts = F.when(outcome == "kept", F.col("served")).otherwise(F.col("recount"))
    return _join_on_bounds(served, recounted).select(
        *WINDOW_COLUMNS,
        *(counts[name].alias(name) for name in COUNT_COLUMNS),
        outcome.alias("outcome"),
    )


def _has_expected_length() -> Column:
    return F.col("window_end") == times.add_seconds("window_start", WINDOW_LENGTH)


def _revision_series(serving: DataFrame) -> Series:
    return Series.balanced(serving.filter(has_bounds()), WINDOW_COLUMNS, ["id"])


def _join_on_bounds(served: DataFrame, recounted: DataFrame) -> DataFrame:
    counts = F.struct(*COUNT_COLUMNS)
    left = served.select(*WINDOW_COLUMNS, counts.alias("served"))
    right = recounted.select(*WINDOW_COLUMNS, counts.alias("recount"))
    return left.join(right, list(WINDOW_COLUMNS), "full")


def _side_total(side: str) -> Column:
    return F.when(
        F.col(side).isNotNull(),
        total_count([f"{side}.{name}" for name in COUNT_COLUMNS]),
    )
