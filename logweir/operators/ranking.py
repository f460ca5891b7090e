"""Top-N and median per group, without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.operators.series import Series, cumulative_frame


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank in `place`.

    Spark optimizes the filter into a per-group limit that each task applies before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def exact_median(
    df: DataFrame, key_col: str, value_col: str, tie_break: str
) -> DataFrame:
    """Compute the row count (`rows`), min (`least`), lower `median` and max (`greatest`) of a column per key.

    Spark's built-in `median` collects all values for a key in one buffer. This instead uses per-slice row
    counts to locate the slice containing the median, and ranks only that slice. `tie_break` distributes
    equal values across slices. `df` is scanned multiple times.
    """
    series = Series.balanced(df, [key_col], [value_col, tie_break])
    key_window = Window.partitionBy(key_col)
    slice_stats = series.rows.groupBy(*series.group).agg(
        F.count("*").alias("size"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    )
    slice_stats = slice_stats.withColumns(
        {
            "rows": F.sum("size").over(key_window),
            "least": F.min("least").over(key_window),
            "greatest": F.max("greatest").over(key_window),
            "below": F.sum("size").over(cumulative_frame(series.across_slices))
            - F.col("size"),
        }
    )
    median_rank_in_slice = F.shiftright(F.col("rows") + 1, 1) - F.col("below")
    return (
        series.rows.join(
            slice_stats.filter(median_rank_in_slice.between(1, F.col("size"))),
            series.group,
        )
        .withColumn("place", F.row_number().over(series.within_slice))
        .filter(F.col("place") == median_rank_in_slice)
        .select(key_col, "rows", "least", F.col(value_col).alias("median"), "greatest")
    )
