"""Skew-resistant window operations for ordered sequences that are too large for a single task.

A window partitioned by server sorts all rows of the busiest server in one task, and an unpartitioned window
does the same for the entire table. A `Series` range-partitions each sequence into slices, evaluates the
window within each slice, and propagates one partial aggregate row per slice to the later slices. The results
match those of a regular window regardless of the slice boundaries.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from logweir.functions.times import DAY, time_bucket_index

SLICE_COLUMN = "slice"

# Slices are hash-partitioned across tasks, so use several per task to even out collisions.
_SLICES_PER_TASK = 8
MAX_SLICES = 2**15
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a series. Create one with `total`, `greatest` or `latest`.

    along: window function applied to the rows in a slice, and again to the per-slice partial aggregates.
    over_slice: computes a slice's partial aggregate from (value, position). Rows may arrive in any order.
    joined: merges the result from earlier slices with the running result in the current slice.
    """

    value: Column
    along: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    joined: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum of the preceding values, 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda carry, local: F.zeroifnull(carry) + F.zeroifnull(local),
    )


def greatest(value: Column) -> RunningAggregate:
    """Build a running maximum of the preceding values, null if there are none."""
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def latest(value: Column) -> RunningAggregate:
    """Build a running aggregate for the last non-null preceding value, null if there is none."""
    return RunningAggregate(
        value,
        lambda v: F.last(v, ignorenulls=True),
        lambda v, position: F.max_by(v, F.when(v.isNotNull(), position)),
        lambda carry, local: F.coalesce(local, carry),
    )


@dataclass(frozen=True)
class Series:
    """Rows grouped into sequences by `keys` and sorted ascending by `order`. These columns must be non-null.

    `rows` includes `SLICE_COLUMN`, which is non-decreasing within a sequence. `may_span` is true for every
    row of a sequence that can span multiple slices; other sequences need no partial aggregates.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    may_span: Column

    @classmethod
    def by_day(cls, df: DataFrame, time_col: str, keys: Sequence[str] = ()) -> "Series":
        """Slice by UTC day. Use for fixed-interval data, such as time windows, with a bounded row count per day."""
        return cls(
            df.withColumn(SLICE_COLUMN, time_bucket_index(time_col, DAY)),
            keys,
            [time_col],
            F.lit(True),
        )

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        distinct: bool = False,
        like: DataFrame | None = None,
    ) -> "Series":
        """Slice long sequences at quantiles so that hot keys and bursts do not overload a single task.

        Key and order columns must be numeric or timestamps. Quantiles are estimated eagerly and embedded in
        the plan as literals, so retried tasks use the same boundaries. Pass `like` to estimate them from a
        cheaper DataFrame with the same distribution. With `distinct`, rows with equal key and order values
        are assumed to be duplicates, and only one is kept.
        """
        dtypes = dict(df.dtypes)
        sort_cols = [
            (F.unix_micros(c) if dtypes[c] == "timestamp" else F.col(c)).alias(c)
            for c in (*keys, *order_by)
        ]
        positions = (df if like is None else like).select(*sort_cols)
        quantiles = _estimate_slice_bounds(positions)
        # A sequence containing at most one quantile is shorter than two slices, so it is not split.
        quantiles_per_key = Counter(quantile[: len(keys)] for quantile in quantiles)
        bounds = sorted(
            {
                quantile
                for quantile in quantiles
                if quantiles_per_key[quantile[: len(keys)]] > 1
            }
        )
        may_span = (
            sort_cols[0].isin(sorted({bound[0] for bound in bounds}))
            if keys
            else F.lit(bool(bounds))
        )

        # Deduplicate during the per-slice sort, unless a row is so heavily duplicated that it repeats as a quantile.
        dedup_first = distinct and len(set(quantiles)) < len(quantiles)
        sliced = _with_slice(
            df.distinct() if dedup_first else df,
            F.struct(*sort_cols),
            bounds,
            positions.schema,
        )
        series = cls(sliced, keys, order_by, may_span)
        return series._without_copies() if distinct and not dedup_first else series

    @property
    def group(self) -> list[str]:
        """The columns that identify one slice of one sequence."""
        return [*self.keys, SLICE_COLUMN]

    @property
    def within_slice(self) -> WindowSpec:
        """The window over the rows of one slice."""
        return Window.partitionBy(*self.group).orderBy(*self.order)

    @property
    def across_slices(self) -> WindowSpec:
        """The window over a sequence's partial aggregates, one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def with_columns(self, **columns: Column) -> "Series":
        """Return a copy of the series with the given columns added."""
        return replace(self, rows=self.rows.withColumns(columns))

    def apart(self) -> "Series":
        """Return a copy of the series that treats each slice as an independent sequence."""
        return replace(self, may_span=F.lit(False))

    def preceding(self, **aggregates: RunningAggregate) -> "Series":
        """Add running aggregates over all preceding rows of the sequence, excluding the current row."""
        position = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        partials = (
            self.rows.filter(self.may_span)
            .groupBy(*self.group)
            .agg(
                *(
                    agg.over_slice(agg.value, position).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        prior_slices = earlier(self.across_slices)
        prior_rows = earlier(self.within_slice)
        carry_cols = {
            f"{name}_carried": agg.along(F.col(name)).over(prior_slices)
            for name, agg in aggregates.items()
        }
        df = (
            self.rows.withColumns(
                {
                    name: agg.along(agg.value).over(prior_rows)
                    for name, agg in aggregates.items()
                }
            )
            .join(
                partials.withColumns(carry_cols).select(*self.group, *carry_cols),
                self.group,
                "left",
            )
            .withColumns(
                {
                    name: agg.joined(F.col(f"{name}_carried"), F.col(name))
                    for name, agg in aggregates.items()
                }
            )
        )
        return replace(self, rows=df.drop(*carry_cols))

    def fold_runs(
        self, continues_run: Callable[[WindowSpec], Column], **aggregates: Column
    ) -> DataFrame:
        """Return the keys and `aggregates` for each maximal run of consecutive rows (gaps and islands).

        `continues_run(window)` is true when a row extends the preceding run. Runs are aggregated within each
        slice, then the first and last partial runs of each slice are merged with those of adjacent slices.
        The aggregates must therefore be applicable to their own output, and must preserve the order columns.
        """

        def aggregate_runs(
            df: DataFrame,
            group_cols: list[str],
            same_run: Callable[[WindowSpec], Column],
        ) -> DataFrame:
            window = Window.partitionBy(*group_cols).orderBy(*self.order)
            is_last = F.lead(F.lit(False), 1, True).over(window)
            return (
                df.withColumns(
                    {
                        "opens_run": ~F.coalesce(same_run(window), F.lit(False)),
                        "is_last": is_last,
                    }
                )
                .withColumn(
                    "run", F.count_if("opens_run").over(cumulative_frame(window))
                )
                .groupBy(*group_cols, "run")
                .agg(
                    F.max("is_last").alias("is_last"),
                    *(agg.alias(name) for name, agg in aggregates.items()),
                )
            )

        def continues_across_slices(window: WindowSpec) -> Column:
            return continues_run(window) & (
                F.lag(SLICE_COLUMN).over(window) != F.col(SLICE_COLUMN)
            )

        complete_runs = aggregate_runs(
            self.rows.filter(~self.may_span), self.group, continues_run
        )
        partial_runs = aggregate_runs(
            self.rows.filter(self.may_span), self.group, continues_run
        )
        # Interior runs are complete and stay partitioned by slice. Boundary runs, up to two per slice, share a null key.
        partial_runs = partial_runs.withColumn(
            "inside",
            F.when((F.col("run") > 1) & ~F.col("is_last"), F.col(SLICE_COLUMN)),
        )
        merged_runs = aggregate_runs(
            partial_runs, [*self.keys, "inside"], continues_across_slices
        )
        return complete_runs.select(*self.keys, *aggregates).unionByName(
            merged_runs.select(*self.keys, *aggregates)
        )

    def _without_copies(self) -> "Series":
        position = F.struct(*self.order)
        flagged = self.rows.withColumn(
            "is_copy", F.lag(position).over(self.within_slice).eqNullSafe(position)
        )
        return replace(self, rows=flagged.filter(~F.col("is_copy")).drop("is_copy"))


def earlier(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _estimate_slice_bounds(positions: DataFrame) -> list[Row]:
    """Return fewer than `MAX_SLICES` sorted boundaries that split the rows roughly evenly.

    Boundaries come from a random sample whose size depends on the shuffle partition count, not the data volume.
    """
    num_partitions = int(
        positions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = (
        min(num_partitions * _SLICES_PER_TASK, MAX_SLICES) * _SAMPLES_PER_SLICE
    )
    samples = sorted(
        positions.sample(
            min(1.0, sample_size / max(positions.count(), 1)), seed=0
        ).collect()
    )
    step = max(_SAMPLES_PER_SLICE, math.ceil(len(samples) / MAX_SLICES))
    return samples[step::step]


def _with_slice(
    df: DataFrame, position: Column, bounds: list[Row], bound_schema: StructType
) -> DataFrame:
    """Add `SLICE_COLUMN`, the number of sorted `bounds` at or before `position`, using an unrolled binary search.

    Plain projections support whole-stage code generation, unlike a loop in a higher-order function.
    """
    df = df.withColumns({SLICE_COLUMN: F.lit(0), "position": position})
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints_json = json.dumps(
            [bound.asDict() for bound in bounds[2**bit - 1 :: 2 * 2**bit]]
        )
        midpoint = F.get(
            F.from_json(F.lit(midpoints_json), ArrayType(bound_schema)),
            F.col(SLICE_COLUMN),
        )
        df = df.withColumn(
            SLICE_COLUMN,
            2 * F.col(SLICE_COLUMN)
            + F.when(midpoint <= F.col("position"), 1).otherwise(0),
        )
    return df.drop("position")
