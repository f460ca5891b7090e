"""Infer missing or unknown log levels from message text."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.levels import LEVELS, is_level
from logweir.sources.storage import materialize

logger = logging.getLogger(__name__)

_HASH_BUCKETS = 2**16


def train_level_model(labelled: DataFrame) -> PipelineModel:
    """Train Naive Bayes on the terms in `message`. Training takes one pass, and feature hashing bounds model size."""
    levels = F.lit(list(LEVELS))
    # One empty message per level acts as a uniform prior and keeps levels with no examples in the model.
    prior = labelled.sparkSession.range(1).select(
        F.explode(levels).alias("log_level"), F.lit("").alias("message")
    )
    examples = labelled.select("log_level", "message").unionByName(prior)
    examples = examples.select(
        _extract_terms(),
        (F.array_position(levels, F.col("log_level")) - 1.0).alias("label"),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    return PipelineModel(
        [hashing_tf, NaiveBayes(smoothing=0.1).fit(hashing_tf.transform(examples))]
    )


def predict_levels(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Add a `predicted_level` column based only on `message`."""
    level = F.get(F.lit(list(LEVELS)), F.col("prediction").cast("int"))
    return model.transform(records.select("*", _extract_terms())).select(
        *records.columns, level.alias("predicted_level")
    )


def infer_levels(records: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Predict levels for records without a known level and for a labelled holdout set.

    Labelled records whose ID is a multiple of `hold_out_every` are held out; the rest are used for training.
    The holdout accuracy is logged.
    """
    is_labelled = is_level(*LEVELS)
    messages = records.filter(F.col("message").isNotNull()).select(
        "record_id", "log_level", "message"
    )
    messages = messages.withColumn(
        "held_out", is_labelled & (F.col("record_id") % hold_out_every == 0)
    )
    is_training = is_labelled & ~F.col("held_out")
    predictions = predict_levels(
        train_level_model(messages.filter(is_training).distinct()),
        messages.filter(~is_training),
    )
    predictions = materialize(
        predictions.drop("message").distinct(), "predicted-levels"
    )
    logger.info(
        "level model on the held-out records: %s",
        evaluate_level_accuracy(predictions).first().asDict(),
    )
    return predictions


def evaluate_level_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the record count and prediction accuracy for the holdout set."""
    is_correct = (F.col("predicted_level") == F.col("log_level")).cast("int")
    return predictions.filter("held_out").agg(
        F.count("*").alias("records"), F.avg(is_correct).alias("accuracy")
    )


def _extract_terms() -> Column:
    """Extract words without digits, plus each short number with its preceding word, such as 'answered 500'.

    Longer numbers and IDs do not predict the level and would only add noise to the hash buckets.
    """
    text = F.lower("message")
    word_pattern = r"(?<![\p{L}\p{N}])\p{L}++"
    words = F.regexp_extract_all(text, F.lit(word_pattern + r"(?!\p{N})"), 0)
    codes = F.regexp_extract_all(
        text, F.lit(word_pattern + r"[ =:]++\d{1,3}+(?![\p{L}\p{N}])"), 0
    )
    return F.concat(words, codes).alias("terms")
