"""Readers for the corpus tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `source` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table: `doc_id` and `quality` (1 for good, 0 for junk) for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table: `vec_id` and `embedding`, a numeric array."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
