"""Epoch-based time arithmetic, so results are independent of the session time zone."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Duration = int | str
"""Whole seconds, or a string such as "30 seconds" or "15 minutes"."""

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The live job's defaults, in seconds: window length, slide, watermark delay and trigger interval.
WINDOW_LENGTH = 30
WINDOW_SLIDE = 15
WATERMARK_DELAY = 30
TRIGGER_INTERVAL = 15

# Seconds by which a log's event time may exceed its arrival time before it counts as future-dated.
MAX_FUTURE_SKEW = 30

# Valid epoch seconds are in [0, EPOCH_LIMIT), roughly the range of a SQL TIMESTAMP column.
EPOCH_LIMIT = 2**32

_UNITS = {"second": 1, "minute": MINUTE, "hour": HOUR, "day": DAY}


def to_seconds(duration: Duration) -> int:
    """Convert a duration to seconds."""
    match = re.fullmatch(
        r"(\d+)\s*(?:(second|minute|hour|day)s?)?", str(duration).strip().lower()
    )
    if not match:
        raise ValueError(
            f"expected a duration such as 30 or '15 minutes', got {duration!r}"
        )
    return int(match[1]) * _UNITS[match[2] or "second"]


def to_interval_string(duration: Duration) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_seconds(duration)} seconds"


def is_valid_epoch(epoch_seconds: Column) -> Column:
    """Check whether a number is a valid event time. NaN, negative values and epoch milliseconds are invalid."""
    return (epoch_seconds >= 0.0) & (epoch_seconds < float(EPOCH_LIMIT))


def event_time(epoch_seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp truncated to microseconds, or null if invalid."""
    return F.when(
        is_valid_epoch(epoch_seconds),
        F.timestamp_micros((epoch_seconds * MICROS_PER_SECOND).cast("long")),
    )


def time_bucket_index(timestamp: Column | str, width: Duration) -> Column:
    """Return the index of the bucket containing `timestamp`, counting buckets of `width` from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / to_seconds(width))


def time_bucket_start(bucket_index: Column, width: Duration) -> Column:
    """Return the start timestamp of the bucket at `bucket_index`."""
    return F.timestamp_seconds(bucket_index.cast("long") * to_seconds(width))


def floor_time(timestamp: Column | str, width: Duration) -> Column:
    """Round `timestamp` down to a multiple of `width`."""
    return time_bucket_start(time_bucket_index(timestamp, width), width)


def enclosing_periods(
    timestamp: Column | str, grains: Mapping[str, Duration]
) -> Column:
    """Return an array of (`grain`, `period_start`) for periods containing `timestamp`, plus 'all' with a null start."""
    period_starts = {
        grain: floor_time(timestamp, width) for grain, width in grains.items()
    }
    period_starts["all"] = F.lit(None).cast("timestamp")
    return F.array(
        *(
            F.struct(F.lit(g).alias("grain"), start.alias("period_start"))
            for g, start in period_starts.items()
        )
    )


def is_aligned(timestamp: Column | str, width: Duration) -> Column:
    """Check whether `timestamp` is an exact multiple of `width`."""
    return F.unix_micros(timestamp) % (to_seconds(width) * MICROS_PER_SECOND) == 0


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to `timestamp`. Unlike a day interval, this is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the calendar date of a timestamp in `time_zone`."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    return (
        F.lit("1970-01-01").cast("timestamp_ntz")
        + F.unix_seconds(timestamp).cast("interval second")
    ).cast("string")
