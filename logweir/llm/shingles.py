"""Represent documents as sets of hashed word shingles."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.llm.texts import (
    Texts,
    ngram_hashes,
    iter_blocks,
    opens_run,
    parent_indices,
    mix64,
)

_BLOCK_BYTES = 2**19


def build_shingle_sets(
    texts_df: DataFrame, shingle_size: int, share: float = 1.0
) -> DataFrame:
    """Return `doc_id` and the shingle set's `size`, 128-bit `digest` and sorted `tokens` per `prepare_texts` row.

    A token is the 64-bit hash of `shingle_size` consecutive words, with A-Z lowercased. A shorter text yields one
    token for all its words, and a text with no words yields none. `tokens` is sampled to the lowest `share` of the
    hash range, with the same cutoff for all documents; `size` and `digest` always describe the full set.
    """
    max_hash = int(share * 2**64) - 2**63 - 1

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _BLOCK_BYTES):
            shingle_sets = list(
                _iter_shingle_sets(Texts.of(block["text"]), shingle_size)
            )
            columns = {
                "doc_id": block["doc_id"],
                "size": [len(tokens) for tokens in shingle_sets],
                "digest": [
                    hashlib.blake2b(tokens, digest_size=16).digest()
                    for tokens in shingle_sets
                ],
                "tokens": pa.array(
                    [tokens[tokens <= max_hash] for tokens in shingle_sets],
                    pa.list_(pa.int64()),
                ),
            }
            yield pa.record_batch(columns)

    return texts_df.mapInArrow(
        hash_shingles, "doc_id long, size long, digest binary, tokens array<long>"
    )


def _iter_shingle_sets(texts: Texts, shingle_size: int) -> Iterator[np.ndarray]:
    is_upper = texts.data - np.uint8(ord("A")) < 26
    lowercased = Texts(texts.data | is_upper * np.uint8(32), texts.bounds)
    words = lowercased.words()
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    word_hashes = np.zeros(
        len(words.starts) + (shingle_size - 1) * len(word_counts), np.uint64
    )
    word_hashes[
        np.arange(len(words.starts)) + (shingle_size - 1) * parent_indices(word_counts)
    ] = lowercased.hashes(words)
    shingles = mix64(ngram_hashes(word_hashes, shingle_size)).view(np.int64)
    starts = words.bounds[:-1] + (shingle_size - 1) * np.arange(len(word_counts))
    for start, count in zip(
        starts.tolist(),
        np.maximum(word_counts - shingle_size + 1, word_counts > 0).tolist(),
    ):
        tokens = np.sort(shingles[start : start + count])
        yield tokens[opens_run(tokens)]
