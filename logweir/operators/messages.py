"""Log message analysis: templates, frequent messages, search, collapsing repeats and sampling."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import text, times
from logweir.functions.levels import LEVELS, is_level
from logweir.operators.lookup import lookup
from logweir.operators.ranking import top_per_group
from logweir.operators.series import Series

LOG_COLUMNS = ("record_id", "server_id", "event_time", "log_level", "message")
ROUTINE_LEVELS = ("DEBUG", "INFO")


def server_series(logs: DataFrame, *extra_columns: Column | str) -> Series:
    """Build a per-server series of deduplicated records ordered by event time and ID, including `extra_columns`."""
    rows = logs.select("server_id", "event_time", "record_id", *extra_columns)
    return Series.balanced(
        rows, ["server_id"], ["event_time", "record_id"], distinct=True
    )


def summarize_message_templates(logs: DataFrame) -> DataFrame:
    """Report record and server counts, first/last seen times and an example message per level and template."""
    per_server = (
        logs.filter(F.col("message").isNotNull())
        .groupBy(
            "log_level",
            text.message_template("message").alias("message_template"),
            "server_id",
        )
        .agg(
            F.count("*").alias("records"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.min("record_id").alias("record_id"),
        )
    )
    templates = per_server.groupBy("log_level", "message_template").agg(
        F.sum("records").alias("records"),
        F.count("server_id").alias("servers"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("record_id").alias("record_id"),
    )
    # Aggregating strings would force a sort aggregate instead of a hash aggregate, so join the examples afterwards.
    messages = logs.select("record_id", F.col("message").alias("example"))
    examples = lookup(
        messages, templates, ["record_id"], spread_by=["record_id"]
    ).filter(F.col("records").isNotNull())
    return examples.select(*templates.drop("record_id").columns, "example").distinct()


def top_messages(logs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent messages per UTC date and known level, breaking ties in lexicographic order."""
    counts = (
        logs.filter(is_level(*LEVELS) & F.col("message").isNotNull())
        .groupBy(times.utc_date("event_time").alias("log_date"), "log_level", "message")
        .agg(F.count("*").alias("records"))
    )
    ranked = top_per_group(
        counts, ["log_date", "log_level"], [F.desc("records"), "message"], limit
    )
    return ranked.select("log_date", "log_level", "place", "message", "records")


def collapse_repeats(logs: DataFrame) -> DataFrame:
    """Collapse each server's consecutive records with the same level and message into one row with a repeat count."""
    run_key = F.struct("log_level", "message")
    series = server_series(logs, "log_level", "message").with_columns(
        last_time=F.col("event_time"), repeats=F.lit(1)
    )
    runs = series.fold_runs(
        lambda window: F.lag(run_key).over(window) == run_key,
        record_id=F.min_by("record_id", F.struct("event_time", "record_id")),
        log_level=F.first("log_level"),
        message=F.first("message"),
        event_time=F.min("event_time"),
        last_time=F.max("last_time"),
        repeats=F.sum("repeats"),
    )
    runs = runs.withColumnsRenamed(
        {"record_id": "first_record_id", "event_time": "first_time"}
    )
    return runs.select(
        "first_record_id",
        "server_id",
        "log_level",
        "message",
        "first_time",
        "last_time",
        "repeats",
    )


def search(logs: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return distinct records whose message contains all `words`, with the total occurrence count as `hits`."""
    if not words:
        raise ValueError("give at least one word to search for")
    search_terms = sorted({word.lower() for word in words})
    counts = [text.count_word_occurrences("message", word) for word in search_terms]
    # A substring check is much cheaper than a regex and filters out nearly every record.
    may_match = F.lower("message").contains(max(search_terms, key=len))
    matches = logs.filter(may_match & reduce(and_, (count > 0 for count in counts)))
    return (
        matches.select(*LOG_COLUMNS).distinct().withColumn("hits", reduce(add, counts))
    )


def sample_routine(logs: DataFrame, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample DEBUG and INFO records at `rate` and keep all others. Sum `weight` to estimate the original counts.

    Sampling is based on a hash of the record ID, so it is deterministic across reruns and task retries.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"rate must lie in (0, 1], got {rate}")
    is_routine = is_level(*ROUTINE_LEVELS)
    hash_fraction = (
        F.shiftrightunsigned(F.xxhash64("record_id", F.lit(seed)), 11) / 2**53
    )
    sampled = (
        logs.filter(~is_routine | (hash_fraction < rate))
        .select(*LOG_COLUMNS)
        .distinct()
    )
    return sampled.withColumn("weight", F.when(is_routine, 1 / rate).otherwise(1.0))
