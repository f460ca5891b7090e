"""Score document quality with a byte-level convolutional network (see `byte_cnn`)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.byte_cnn import (
    CHUNK_SIZE,
    ByteNetwork,
    compute_chunk_bounds,
    encode_chunks,
)
from logweir.llm.frames import prepare_texts, text_or_empty
from logweir.llm.texts import Texts, lengths_to_offsets, iter_blocks

_BLOCK_BYTES = 2**20


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_chunks: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier on `labels` (`doc_id`, `quality` of 0 or 1), using only the text of `docs` as input.

    The network is fitted on a random sample of at most `max_documents` labelled documents, each contributing at
    most `max_chunks` chunks spread across its text (25 MB in total by default). Null, unmatched and conflicting
    labels are ignored. The sample is deterministic for a given seed, regardless of row order.
    """

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _BLOCK_BYTES):
            texts = Texts.of(block["text"])
            chunk_counts, starts, ends = compute_chunk_bounds(texts, max_chunks)
            symbols = encode_chunks(texts, starts, ends)
            chunks = Texts(
                symbols.ravel().view(np.uint8),
                lengths_to_offsets(chunk_counts * CHUNK_SIZE * symbols.itemsize),
            )
            yield block.select(["doc_id", "label"]).append_column(
                "chunks", chunks.to_arrow()
            )

    texts = prepare_texts(docs)
    binary_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    valid_labels = label_ranges.filter("label = highest").join(texts, "doc_id", "semi")
    sample = valid_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        max_documents
    )
    labelled_texts = texts.join(F.broadcast(sample), "doc_id")
    examples = (
        labelled_texts.mapInArrow(to_chunks, "doc_id long, label int, chunks binary")
        .toArrow()
        .sort_by("doc_id")
    )
    packed_chunks = Texts.of(examples["chunks"])
    chunks = packed_chunks.data.view(np.uint16).reshape(-1, CHUNK_SIZE)
    chunk_counts = np.diff(packed_chunks.bounds) // (CHUNK_SIZE * chunks.itemsize)
    return ByteNetwork.fit(
        chunks, chunk_counts, examples["label"].to_numpy(), steps, seed
    )


def quality_score(network: ByteNetwork) -> Column:
    """Return the probability that a row's full `text` is high quality. Null text is scored as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(Texts.of(texts)))

    return score(text_or_empty())


def filter_by_quality_score(
    docs: DataFrame, network: ByteNetwork, threshold: float
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all columns. A row's score depends only on its text."""
    return docs.filter(quality_score(network) >= threshold)
