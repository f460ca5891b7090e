"""Log levels and their count columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.text import ascii_lower

# The known levels, from least to most severe, and their labels on the dashboard.
LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")
LEVEL_LABELS = {"DEBUG": "Debug", "INFO": "Info", "WARN": "Warning", "ERROR": "Error"}


def count_column_name(level: str) -> str:
    """Return the name of the count column for a level."""
    return f"{level.lower()}_count"


COUNT_COLUMNS = tuple(count_column_name(level) for level in LEVELS)


def is_level(*levels: str) -> Column:
    """Check whether `log_level` is one of `levels`. Case- and whitespace-sensitive; false for a null level."""
    return F.col("log_level").isNotNull() & F.col("log_level").isin(*levels)


def count_levels(levels: Sequence[str] = LEVELS) -> list[Column]:
    """Build one count aggregate per level. Unlike a pivot, these work on streams and return 0 for a missing level."""
    return [
        F.count_if(is_level(level)).alias(count_column_name(level)) for level in levels
    ]


def sum_aggregates(columns: Sequence[str] = COUNT_COLUMNS) -> list[Column]:
    """Build aggregates that sum partial counts, preserving the column names."""
    return [F.sum(name).alias(name) for name in columns]


def total_count(columns: Sequence[str] = COUNT_COLUMNS) -> Column:
    """Return the row-wise sum of the count columns, treating nulls as 0."""
    return sum((F.coalesce(name, F.lit(0)) for name in columns), F.lit(0))


def normalize_level(level: Column | str) -> Column:
    """Trim and ASCII-lowercase a level for lookup in alias tables.

    Full Unicode lowercasing would let homoglyphs from other scripts match.
    """
    return ascii_lower(F.btrim(level, F.lit(" \t\r\n")))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(100.0 * numerator, denominator)
