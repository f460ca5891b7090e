"""Queries that fit a model to the logs and apply it. Those with a holdout set log their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from logweir.models import (
    change_points,
    forecast,
    hidden_waves,
    level_inference,
    regimes,
    templates,
)
from logweir.models.unusual_windows import rank_anomalous_windows
from logweir.models.wave_classifier import score_windows
from logweir.operators.changelog import build_served_timeline
from logweir.operators.records import server_logs
from logweir.sources import tables


def _read_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_logs(tables.log_records(spark, data_dir))


def wave_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each record's server was in an error wave, given its full level sequence."""
    return hidden_waves.wave_probabilities(_read_server_logs(spark, data_dir))


def level_mix_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the level distribution and mixture weight of the calm and wave regimes from unlabeled logs."""
    return regimes.estimate_level_mixes(_read_server_logs(spark, data_dir))


def wave_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every server window with an error wave classifier trained on operator labels."""
    return score_windows(
        _read_server_logs(spark, data_dir), tables.wave_labels(spark, data_dir)
    ).drop("held_out")


def infer_missing_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict levels from message text for records with no known level and for a 20% holdout of the rest."""
    return level_inference.infer_levels(tables.log_records(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each partition's hourly volume on the topic's last date from earlier dates, alongside the actuals."""
    return forecast.backtest(tables.get_log_topic(spark, data_dir).replay()).drop(
        "plain_mean"
    )


def error_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the served timeline at error rate change points, which mark regressions and recoveries."""
    return change_points.segment_by_error_share(
        build_served_timeline(tables.read_serving_changelog(spark, data_dir))
    )


def learn_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each record's template from the logs, treating names and hosts as well as numbers as variables."""
    return templates.learn_templates(tables.log_records(spark, data_dir))


def unusual_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all server windows by how anomalous their levels and messages are."""
    return rank_anomalous_windows(_read_server_logs(spark, data_dir))
