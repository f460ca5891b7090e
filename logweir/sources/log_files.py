"""Directories of JSON Lines log files, for servers that do not publish to the topic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.payloads import encode_json
from logweir.sources.topics import UNLIMITED_FILE_AGE_OPTIONS


def write_log_files(records: DataFrame, log_dir: str) -> None:
    """Append records to `log_dir` as JSON Lines. Line breaks inside a message are escaped."""
    line = encode_json(F.col("epoch_seconds"), F.col("log_level"), F.col("message"))
    records.select(line).write.mode("append").text(log_dir)


def read_log_file_stream(
    spark: SparkSession, log_dir: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream the files in `log_dir` as one `msg_value` row per line, ready for `parse_logs`.

    Files must appear atomically, for example by being renamed into the directory. They are read regardless of age,
    unless the `maxFileAge` option is set to limit how many file names the stream tracks.
    """
    lines = spark.readStream.options(
        **{**UNLIMITED_FILE_AGE_OPTIONS, **(options or {})}
    ).text(log_dir)
    return lines.select(F.col("value").alias("msg_value"))
