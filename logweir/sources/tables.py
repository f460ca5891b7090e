"""Readers for the input tables at `<data_dir>/<name>.parquet`, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from logweir.sources.serving import SERVING_SCHEMA
from logweir.sources.topics import FolderTopic

RECORD_SCHEMA = "record_id bigint, server_id bigint, epoch_seconds double, log_level string, message string"
LABEL_SCHEMA = (
    "label_id bigint, server_id bigint, window_start timestamp, is_wave boolean"
)
ALIAS_SCHEMA = "spelling string, log_level string"
EVENT_SCHEMA = "ts timestamp, event_type string"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def get_log_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return `topic_messages`, the retained log messages, as a topic to replay or subscribe to."""
    return FolderTopic(spark, f"{data_dir}/topic_messages.parquet")


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `log_records`: raw records from the servers. Rows with the same `record_id` are duplicates."""
    return _read_table(spark, data_dir, "log_records", RECORD_SCHEMA)


def read_serving_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `log_data`: the serving changelog written by previous runs of the live job."""
    return _read_table(spark, data_dir, "log_data", SERVING_SCHEMA)


def wave_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `wave_labels`: operator labels marking whether a server's window was part of an error wave."""
    return _read_table(spark, data_dir, "wave_labels", LABEL_SCHEMA)


def level_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `level_aliases`: a lookup table with one row per alternative log level spelling."""
    return _read_table(spark, data_dir, "level_aliases", ALIAS_SCHEMA)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `events`: application events. The timezone-naive `ts` column is interpreted as UTC."""
    return _read_table(spark, data_dir, "events", EVENT_SCHEMA)
