"""Rank server windows by how far their log level and message distributions deviate from the fleet baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.levels import (
    COUNT_COLUMNS,
    count_levels,
    sum_aggregates,
    total_count,
)
from logweir.functions.text import line_templates
from logweir.operators.counts import aggregate_by_window
from logweir.operators.lookup import lookup
from logweir.operators.series import SLICE_COLUMN, Series, total
from logweir.sources.storage import materialize


def rank_anomalous_windows(logs: DataFrame, weight_cap: int | None = 30) -> DataFrame:
    """Return each server window with its anomaly `score` and rank (`place`), where 1 is the most anomalous.

    Baseline distributions of levels and message templates are estimated from all windows. Scores are deviances,
    roughly the negative log-likelihood of the counts under the baseline, so windows of different sizes are
    comparable. `level_score` covers the full level distribution, and `message_score` covers the most
    overrepresented template, reported in `odd_template`. `score` is their sum.

    Each message line has a template, counted once per record even if a stack trace repeats it. Each window's weight
    in the baseline is capped at `weight_cap` records so that a spike does not look normal. Pass None to weight all
    records equally.
    """
    key_cols = ["server_id", "window_start"]
    records = F.col("records")
    lines = F.col("lines")
    exploded = logs.select(
        "*",
        F.posexplode(line_templates(F.coalesce("message", F.lit("")))).alias(
            "line", "template"
        ),
    )
    is_first_line = F.col("line") == 0
    exploded = exploded.withColumn(
        "log_level", F.when(is_first_line, F.col("log_level"))
    )
    aggregates = [
        F.count("*").alias("lines"),
        F.count_if(is_first_line).alias("heads"),
        *count_levels(),
    ]
    template_counts = aggregate_by_window(
        exploded, aggregates, keys=["server_id", "template"]
    )
    template_counts = materialize(
        template_counts.drop("window_end"), "window-templates"
    )
    # A spike of distinct templates gives one window many rows, so join the window totals per slice to avoid skew.
    template_counts = Series.balanced(
        template_counts.withColumn("kind", F.xxhash64("template")), key_cols, ["kind"]
    ).rows
    slices = F.sequence(F.min(SLICE_COLUMN), F.max(SLICE_COLUMN)).alias("slices")
    windows = template_counts.groupBy(*key_cols).agg(
        F.sum("heads").alias("records"), *sum_aggregates(), slices
    )
    windows = materialize(windows, "window-levels")

    weight = (
        F.lit(1.0) if weight_cap is None else F.least(weight_cap / records, F.lit(1.0))
    )
    level_counts = [*map(F.col, COUNT_COLUMNS), records - total_count()]
    weighted_counts = [
        w or 0.0
        for w in windows.agg(*(F.sum(weight * count) for count in level_counts)).first()
    ]
    total_weight = sum(weighted_counts) or 1.0
    level_score = sum(
        _deviance(count, records * (w / total_weight))
        for count, w in zip(level_counts, weighted_counts)
    )

    windows = windows.select(
        *key_cols,
        F.explode("slices").alias(SLICE_COLUMN),
        records,
        _round_score(level_score, "level"),
    )
    with_totals = template_counts.select(
        *key_cols, SLICE_COLUMN, "template", lines
    ).join(windows, [*key_cols, SLICE_COLUMN])
    baseline = with_totals.groupBy("template").agg(
        (F.sum(weight * lines) / total_weight).alias("share")
    )
    expected = records * F.col("share")
    message_score = _round_score(
        F.when(lines > expected, _deviance(lines, expected)).otherwise(0.0), "message"
    )
    scored = (
        lookup(with_totals, baseline, ["template"], spread_by=key_cols)
        .groupBy(*key_cols, records, "level_score")
        .agg(
            F.max(
                F.struct(message_score, F.col("template").alias("odd_template"))
            ).alias("oddest")
        )
        .select(*key_cols, records, "level_score", "oddest.*")
        .withColumn("score", F.col("level_score") + F.col("message_score"))
    )
    ranked = Series.balanced(
        materialize(scored, "scores").withColumn("lead", -F.col("score")),
        [],
        ["lead", *key_cols],
    )
    return ranked.preceding(ahead=total(F.lit(1))).rows.select(
        *scored.columns, (F.col("ahead") + 1).alias("place")
    )


def _round_score(score: Column, prefix: str) -> Column:
    """Round a score to six decimal places so that ties do not depend on floating-point summation order."""
    return (F.rint(score * 1e6) / 1e6).alias(f"{prefix}_score")


def _deviance(observed: Column, expected: Column) -> Column:
    return (
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
        - observed
        + expected
    )
