"""Forecast one day of hourly message volume per topic partition."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.times import DAY, HOUR, time_bucket_index, time_bucket_start
from logweir.sources.storage import materialize

logger = logging.getLogger(__name__)

SPIKE_FACTOR = 3


def hourly_volume(messages: DataFrame) -> DataFrame:
    """Count messages by partition, `day` since the epoch and `hour` of day, in UTC."""
    day = time_bucket_index("broker_time", DAY)
    hour = F.pmod(time_bucket_index("broker_time", HOUR), F.lit(24))
    return messages.groupBy("partition_id", day.alias("day"), hour.alias("hour")).agg(
        F.count("*").alias("messages")
    )


def forecast_day(
    volume: DataFrame,
    first_day: int,
    day: int,
    storm_factor: float | None = SPIKE_FACTOR,
) -> DataFrame:
    """Forecast each partition's hourly volume for `day`, using history from `first_day` through the previous day.

    `forecast` averages two estimates: the partition's historical mean for that hour with spikes capped, and one
    based on the more stable daily profile pooled across all partitions. The output also includes the uncapped
    `plain_mean` and the `actual` count. Each hour's historical peak is capped at `storm_factor` times the baseline
    volume, so a single spike does not skew the forecast. Pass None to disable the cap.
    """
    num_days = max(day - first_day, 1)
    messages = F.col("messages")
    past_messages = F.when(F.col("day").between(first_day, day - 1), messages)
    grid = (
        volume.select("partition_id")
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    hourly_stats = (
        grid.join(volume, ["partition_id", "hour"], "left")
        .groupBy("partition_id", "hour")
        .agg(
            F.zeroifnull(F.sum(past_messages)).alias("total"),
            F.zeroifnull(F.max(past_messages)).alias("peak"),
            F.zeroifnull(F.sum(F.when(F.col("day") == day, messages))).alias("actual"),
        )
    )
    by_partition = Window.partitionBy("partition_id")
    non_peak_total = F.col("total") - F.col("peak")
    baseline = F.greatest(
        non_peak_total / max(num_days - 1, 1),
        F.avg("total").over(by_partition) / num_days,
        F.lit(1),
    )
    capped_peak = (
        F.col("peak")
        if storm_factor is None
        else F.least("peak", storm_factor * baseline)
    )
    hourly_stats = hourly_stats.withColumn(
        "own", (non_peak_total + capped_peak) / num_days
    )
    hourly_stats = hourly_stats.withColumn(
        "pooled", F.sum("own").over(Window.partitionBy("hour"))
    )
    pooled_estimate = F.try_divide(
        F.sum("own").over(by_partition) * F.col("pooled"),
        F.sum("pooled").over(by_partition),
    )
    return hourly_stats.select(
        "partition_id",
        time_bucket_start(F.col("hour") + day * 24, HOUR).alias("hour_start"),
        "actual",
        ((F.col("own") + F.zeroifnull(pooled_estimate)) / 2).alias("forecast"),
        (F.col("total") / num_days).alias("plain_mean"),
    )


def backtest(
    messages: DataFrame, storm_factor: float | None = SPIKE_FACTOR
) -> DataFrame:
    """Hold out the latest arrival date, forecast it from all earlier dates, and log the error."""
    volume = materialize(hourly_volume(messages), "hourly-volume")
    first_day, last_day = volume.agg(F.min("day"), F.max("day")).first()
    forecasts = forecast_day(volume, first_day or 0, last_day or 0, storm_factor)
    logger.info(
        "volume forecast on the held-out date: %s",
        forecast_error(forecasts).first().asDict(),
    )
    return forecasts


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of the `plain_mean` baseline."""
    errors = {
        name: F.avg(F.abs(F.col(name) - F.col("actual")))
        for name in ("forecast", "plain_mean")
    }
    return forecasts.agg(
        F.count("*").alias("hours"),
        *(mae.alias(f"{name}_error") for name, mae in errors.items()),
    )
