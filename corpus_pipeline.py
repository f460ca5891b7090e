"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes `(spark, docs, sf_dir)`, processes the full output of the previous stage, and is materialized as
Parquet before the next one runs. All stages except the last preserve the schema of `docs`. Every stage accepts
empty input and treats null text as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from logweir.llm import tables
from logweir.llm.exact_dedup import drop_exact_duplicates
from logweir.llm.jaccard_join import drop_near_duplicates
from logweir.llm.packing import pack_pieces
from logweir.llm.quality import filter_by_quality_score
from logweir.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_LENGTH,
    build_production_mix,
    fit_production_network,
    build_production_pieces,
)
from logweir.llm.steps import stored


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a text-only quality classifier trained on the labelled documents in `sf_dir`."""
    return filter_by_quality_score(
        docs, fit_production_network(spark, sf_dir), QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Also drop null ids and deduplicate by id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles) and all blank texts."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document 0 to 2 times under the same id. Null counts as a source."""
    return build_production_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence. Repeated documents are packed separately."""
    return pack_pieces(build_production_pieces(docs).drop("ids"), SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
