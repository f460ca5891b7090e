"""Attribute crashes to code locations using logged stack traces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import ascii_lower


def extract_stack_frames(message: Column | str) -> Column:
    """Extract lowercased code locations from lines that start with 'at ', skipping the message's first line."""
    frames = F.regexp_extract_all(
        message, F.lit(r"\n[ \t\r]*+[aA][tT] ([^\n]*[^ \t\r\n])"), 1
    )
    return F.transform(frames, ascii_lower)


def crash_locations(logs: DataFrame) -> DataFrame:
    """Summarize each code location: crash count, top-frame count (`raised_here`), server count and first/last seen.

    A crash is a record with at least one stack frame. Duplicate rows and repeated frames in a trace count once.
    """
    frames = F.array_distinct(extract_stack_frames("message")).alias("frames")
    crashes = logs.filter(F.col("message").contains("\n")).select(
        "record_id", "server_id", "event_time", frames
    )
    per_server = (
        crashes.distinct()
        .select(
            "server_id",
            "event_time",
            F.posexplode("frames").alias("depth", "code_location"),
        )
        .groupBy("code_location", "server_id")
        .agg(
            F.count("*").alias("crashes"),
            F.count_if(F.col("depth") == 0).alias("raised_here"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return per_server.groupBy("code_location").agg(
        F.sum("crashes").alias("crashes"),
        F.sum("raised_here").alias("raised_here"),
        F.count("server_id").alias("servers"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
