"""Train a classifier on operator labels to detect server windows that belong to an error wave."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.levels import is_level
from logweir.functions.times import (
    HOUR,
    WINDOW_SLIDE,
    time_bucket_index,
    time_bucket_start,
)
from logweir.models.regimes import CALM_MIX
from logweir.operators.lookup import lookup
from logweir.sources.storage import materialize

logger = logging.getLogger(__name__)

FEATURES = ("share_within", "share_before", "share_after", "fleet_share", "volume")

# Pane offsets from the window start, covering the window itself and the 30 seconds on either side.
_SPANS = {"before": (-2, -1), "within": (0, 1), "after": (2, 3)}
# Pseudocount for smoothing error shares towards the calm regime, so a single error is not a strong signal.
_PRIOR_RECORDS = 3


def window_features(logs: DataFrame) -> DataFrame:
    """Compute `records` and the `FEATURES` columns for each non-empty server window.

    A wave lasts longer than one window and may affect the whole fleet, so the surrounding and fleet-wide error
    shares help distinguish it from noise.
    """
    panes = logs.groupBy(
        "server_id", time_bucket_index("event_time", WINDOW_SLIDE).alias("pane")
    ).agg(F.count("*").alias("records"), F.count_if(is_level("ERROR")).alias("errors"))
    offsets = F.lit([offset for span in _SPANS.values() for offset in span])

    def sum_span(name: str, span: str) -> Column:
        return F.sum(
            F.when(F.col("offset").isin(*_SPANS[span]), F.col(name)).otherwise(0)
        )

    def smoothed_share(span: str) -> Column:
        return (sum_span("errors", span) + _PRIOR_RECORDS * CALM_MIX["ERROR"]) / (
            sum_span("records", span) + _PRIOR_RECORDS
        )

    windows = (
        panes.withColumn("offset", F.explode(offsets))
        .groupBy(
            "server_id",
            time_bucket_start(F.col("pane") - F.col("offset"), WINDOW_SLIDE).alias(
                "window_start"
            ),
        )
        .agg(
            *(smoothed_share(span).alias(f"share_{span}") for span in _SPANS),
            sum_span("records", "within").alias("records"),
        )
    )
    windows = materialize(windows.filter(F.col("records") > 0), "window-features")
    fleet_shares = windows.groupBy("window_start").agg(
        F.avg("share_within").alias("fleet_share")
    )
    return lookup(
        windows, fleet_shares, ["window_start"], spread_by=["server_id"]
    ).withColumn("volume", F.log("records"))


def score_windows(
    logs: DataFrame, labels: DataFrame, hold_out_every: int = 4
) -> DataFrame:
    """Score each server window from 0 to 1 and attach its latest `is_wave` label, if any.

    Labels in every `hold_out_every`-th UTC hour are marked `held_out`. Whole hours are held out to limit leakage,
    as adjacent windows share records. The remaining labels train a logistic regression, and its holdout AUC is logged.
    """
    key_cols = ["server_id", "window_start"]
    is_wave = F.col("is_wave")
    latest_labels = (
        labels.filter(is_wave.isNotNull())
        .groupBy(*key_cols)
        .agg(F.max_by(is_wave, "label_id").alias("is_wave"))
    )
    is_held_out = is_wave.isNotNull() & (
        time_bucket_index("window_start", HOUR) % hold_out_every == 0
    )
    windows = (
        window_features(logs)
        .join(latest_labels, key_cols, "left")
        .withColumn("held_out", is_held_out)
    )
    labelled = materialize(windows.filter(is_wave.isNotNull()), "labelled-windows")
    score = _fit_score_expression(labelled.filter(~F.col("held_out"))).alias(
        "wave_score"
    )
    logger.info(
        "wave classifier on the held-out windows: area under ROC %s",
        held_out_auc(labelled.select("*", score)),
    )
    return windows.select(*key_cols, "records", is_wave, score, "held_out")


def held_out_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC on the held-out windows, or None if they do not contain both classes."""
    held_out = scored.filter("held_out").select(
        "wave_score", F.col("is_wave").cast("double").alias("label")
    )
    if held_out.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="wave_score").evaluate(
        held_out
    )


def _fit_score_expression(examples: DataFrame) -> Column:
    """Fit the model and return its score expression. Fall back to the window's error share if a class is missing."""
    if examples.select("is_wave").distinct().count() < 2:
        return F.col("share_within")
    features = array_to_vector(F.array(*FEATURES))
    label = F.col("is_wave").cast("double")
    estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    model = estimator.fit(
        examples.select(features.alias("features"), label.alias("label"))
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))
