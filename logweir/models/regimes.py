"""Log level distributions for a server's two regimes, calm and error wave, and their unsupervised estimation."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.levels import COUNT_COLUMNS, LEVELS, count_column_name, is_level
from logweir.functions.times import WINDOW_LENGTH, time_bucket_index
from logweir.operators.counts import level_counts
from logweir.sources.storage import materialize

LevelMix = Mapping[str, float]

# Default probability of each log level in the calm and error wave regimes.
CALM_MIX = {"DEBUG": 0.1, "INFO": 0.6, "WARN": 0.2, "ERROR": 0.1}
WAVE_MIX = {"DEBUG": 0.05, "INFO": 0.1, "WARN": 0.2, "ERROR": 0.65}

# Finite substitute for log(0). Unlike -inf, it gives 0 when multiplied by a count of 0.
_LOG_ZERO = -1e100


def estimate_level_mixes(logs: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit a mixture of two multinomials to 30-second level counts per server and return one row per regime.

    Expectation-maximisation is initialised with the default distributions at equal weights. Intervals with identical
    counts are grouped first, so each iteration is one aggregation over a table much smaller than the logs. A regime
    with no responsibility for any interval has weight 0 and null probabilities.
    """
    intervals = level_counts(
        logs.filter(is_level(*LEVELS)),
        ["server_id", time_bucket_index("event_time", WINDOW_LENGTH)],
    )
    observations = materialize(
        intervals.groupBy(*COUNT_COLUMNS).agg(F.count("*").alias("times")),
        "level-mixes",
    )
    params = {"calm": (0.5, CALM_MIX), "wave": (0.5, WAVE_MIX)}
    for _ in range(iterations - 1):
        for regime, weight, *probabilities in _run_em_step(
            observations, params
        ).collect():
            params[regime] = (weight, dict(zip(LEVELS, probabilities)))
    return _run_em_step(observations, params)


def _run_em_step(
    observations: DataFrame, params: Mapping[str, tuple[float, LevelMix]]
) -> DataFrame:
    """Run one EM iteration: compute each regime's responsibility per interval, then re-estimate its parameters."""
    (calm_weight, calm_mix), (wave_weight, wave_mix) = params["calm"], params["wave"]
    log_ratios = (
        F.col(count_column_name(level))
        * (_safe_log(wave_mix[level]) - _safe_log(calm_mix[level]))
        for level in LEVELS
    )
    weighted = observations.withColumn(
        "log_odds", sum(log_ratios, _safe_log(wave_weight) - _safe_log(calm_weight))
    ).selectExpr(
        "*",
        "stack(2, 'calm', times / (1 + exp(log_odds)), 'wave', times / (1 + exp(-log_odds))) AS (regime, part)",
    )
    total_expr = " + ".join(COUNT_COLUMNS)
    mix_exprs = [
        f"try_divide(sum(part * {count_column_name(n)}), sum(part * ({total_expr}))) AS p_{n.lower()}"
        for n in LEVELS
    ]
    return weighted.groupBy("regime").agg(
        F.expr("sum(part) / sum(times) AS weight"), *map(F.expr, mix_exprs)
    )


def _safe_log(probability: float | None) -> float:
    return math.log(probability) if probability else _LOG_ZERO
