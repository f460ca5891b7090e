"""Estimate the probability that a server was in an error wave at each record with a two-state hidden Markov model.

The forward-backward algorithm is a cumulative product of 2x2 matrices in each direction. The product can be
computed per slice, so no task needs all of a server's records: each slice is reduced to one matrix, and running
the same algorithm over those matrices gives the forward and backward boundary weights for every slice.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.levels import LEVELS, is_level
from logweir.models.regimes import CALM_MIX, WAVE_MIX, LevelMix
from logweir.operators.messages import server_series
from logweir.operators.series import SLICE_COLUMN, Series

# Matrices are flattened in row-major order, with calm before wave. Entries can be numbers, columns or arrays.
_MATRIX_COLUMNS = ("calm_calm", "calm_wave", "wave_calm", "wave_wave")
_IDENTITY = (1.0, 0.0, 0.0, 1.0)


@dataclass(frozen=True)
class WaveModel:
    """HMM parameters: the initial wave probability and the per-record transition and emission probabilities."""

    at_first: float = 0.01
    begins: float = 0.01
    ends: float = 0.028
    calm_mix: LevelMix = field(default_factory=CALM_MIX.copy)
    wave_mix: LevelMix = field(default_factory=WAVE_MIX.copy)

    @property
    def transition(self) -> tuple[float, ...]:
        """The state transition matrix."""
        return (1 - self.begins, self.begins, self.ends, 1 - self.ends)

    @property
    def open_ends(self) -> dict[str, float]:
        """Boundary wave weights: the prior `before` a server's first record, and uninformative `after` its last."""
        return {"before": self.at_first, "after": 0.5}


def wave_probabilities(logs: DataFrame, model: WaveModel | None = None) -> DataFrame:
    """Return the wave probability of each distinct record with a known level, given all of its server's levels."""
    model = model or WaveModel()
    level_index = (
        F.array_position(F.lit(list(LEVELS)), F.col("log_level"))
        .cast("int")
        .alias("level")
    )
    series = server_series(logs.filter(is_level(*LEVELS)), level_index)
    p_calm = F.element_at(
        F.lit([model.calm_mix[name] for name in LEVELS]), F.col("level")
    )
    p_wave = F.element_at(
        F.lit([model.wave_mix[name] for name in LEVELS]), F.col("level")
    )
    emission = (p_calm, 0.0, 0.0, p_wave)
    # Safe to broadcast: only servers that span slices have context, so there are fewer than 2 * MAX_SLICES rows.
    context = F.broadcast(_compute_slice_context(series, emission, model))
    df = series.rows.join(context, series.group, "left").fillna(model.open_ends)
    forward = F.col("before")
    backward = F.col("after")
    posterior = _wave_probability(
        (1 - forward) * p_calm * (1 - backward), forward * p_wave * backward
    ).alias("wave_probability")
    return _forward_backward(df, series.group, series.order, emission, model).select(
        "record_id", "server_id", posterior
    )


def _compute_slice_context(
    series: Series, emission: Sequence, model: WaveModel
) -> DataFrame:
    """Compute the forward (`before`) and backward (`after`) wave weights for each slice of a multi-slice sequence."""
    spanning_rows = series.rows.filter(series.may_span).repartition(*series.group)
    with_products = _with_prefix_products(
        spanning_rows, series.group, series.order, _matmul(emission, model.transition)
    )
    inclusive_product = _matmul([F.col(name) for name in _MATRIX_COLUMNS], emission)
    product_cols = [f"whole_{name}" for name in _MATRIX_COLUMNS]
    slices = (
        with_products.withColumn("place", F.monotonically_increasing_id())
        .groupBy(*series.group)
        .agg(
            *(
                F.max_by(value, "place").alias(name)
                for name, value in zip(product_cols, inclusive_product)
            )
        )
        .withColumns({name: F.lit(weight) for name, weight in model.open_ends.items()})
    )
    return _forward_backward(
        slices,
        series.keys,
        [SLICE_COLUMN],
        [F.col(name) for name in product_cols],
        model,
    ).drop(*product_cols)


def _forward_backward(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    evidence: Sequence,
    model: WaveModel,
) -> DataFrame:
    """Propagate `before` forward from each group's start and `after` backward from its end.

    Each is the normalised weight of the wave state versus calm, given the evidence on that side of the row.
    """
    passes = {
        "before": (F.asc, _matmul(evidence, model.transition)),
        "after": (F.desc, _matmul(_transpose(evidence), _transpose(model.transition))),
    }
    df = df.repartition(*group_cols)
    for weight_col, (direction, step) in passes.items():
        df = _with_prefix_products(
            df, group_cols, [direction(name) for name in order_cols], step
        )
        calm, wave, _, _ = _matmul(
            (1 - F.col(weight_col), F.col(weight_col), 0.0, 0.0),
            [F.col(name) for name in _MATRIX_COLUMNS],
        )
        df = df.withColumn(weight_col, _wave_probability(calm, wave)).drop(
            *_MATRIX_COLUMNS
        )
    return df


def _with_prefix_products(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    step: Sequence,
) -> DataFrame:
    """Add `_MATRIX_COLUMNS` with the product of `step` over the group's preceding rows, up to a scale factor.

    `df` must be partitioned by `group_cols`. Rows are streamed in Arrow batches, so groups can be of any size.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, carry = None, _IDENTITY
        for batch in batches:
            keys = np.stack([batch[name].to_numpy() for name in group_cols])
            steps = np.stack([batch[name].to_numpy() for name in _MATRIX_COLUMNS])
            is_group_start = np.append(
                keys[:, 0].tolist() != last_key,
                (keys[:, 1:] != keys[:, :-1]).any(axis=0),
            )
            factors = np.column_stack([carry, steps[:, :-1]])
            factors[:, is_group_start] = np.reshape(_IDENTITY, (4, 1))
            products = _running_products(factors, np.cumsum(is_group_start))
            last_key = keys[:, -1].tolist()
            carry = _matmul(products[:, -1] / products[:, -1].sum(), steps[:, -1])
            yield pa.record_batch(
                [*batch.columns[: -len(_MATRIX_COLUMNS)], *products],
                names=batch.schema.names,
            )

    with_steps = df.sortWithinPartitions(*group_cols, *order_cols).withColumns(
        dict(zip(_MATRIX_COLUMNS, step))
    )
    return with_steps.mapInArrow(scan_batches, with_steps.schema)


def _running_products(factors: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Compute running products per group by recursive doubling, normalising each to sum to 1 to avoid underflow."""
    stride = 1
    while (same_group := group_ids[stride:] == group_ids[:-stride]).any():
        products = np.stack(_matmul(factors[:, :-stride], factors[:, stride:]))
        np.divide(
            products, products.sum(axis=0), out=factors[:, stride:], where=same_group
        )
        stride *= 2
    return factors


def _matmul(left: Sequence, right: Sequence) -> list:
    return [
        left[row] * right[column] + left[row + 1] * right[column + 2]
        for row in (0, 2)
        for column in (0, 1)
    ]


def _transpose(matrix: Sequence) -> list:
    return [matrix[0], matrix[2], matrix[1], matrix[3]]


def _wave_probability(calm_weight: Column, wave_weight: Column) -> Column:
    return wave_weight / (calm_weight + wave_weight)
