"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass counts how often the text hashes set each Bloom filter bit and keeps the bits set at least twice.
The second pass probes that filter: a row that misses has a unique text and skips the shuffle. Only the remaining
candidates are shuffled and grouped by SHA-256, so false positives affect run time but never correctness.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.bloom import MAX_BLOCKS, BloomFilter
from logweir.llm.frames import (
    WHITESPACE,
    prepare_texts,
    deduplicate_by_id,
    split_by_ids,
)
from logweir.llm.steps import stored
from logweir.operators.lookup import lookup


def find_exact_duplicates(
    docs: DataFrame, ignored: str = WHITESPACE, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Group documents with identical text and choose one to keep from each group.

    Returns one row per document: `doc_id`, `keep_id`, `group_size`, `kept` and `digest` (the text's binary SHA-256).
    Texts are hashed after removing the `ignored` characters, so null, empty and blank texts form one group. The
    document with the most code points is kept, with ties broken by the smallest `doc_id`. Rows with a null id are
    dropped and rows that share an id are deduplicated. `max_blocks` caps the size of the Bloom filter.
    """
    normalised = reduce(
        lambda text, character: F.replace(text, F.lit(character)),
        ignored,
        F.col("text"),
    )
    digest = F.unhex(F.sha2(normalised, 256)).alias("digest")
    hashed = stored(
        prepare_texts(docs).select("doc_id", digest, F.length("text").alias("length")),
        "text-hashes",
    )
    candidates, unique = BloomFilter.of(
        hashed, "digest", times=2, max_blocks=max_blocks
    ).split(hashed, "digest")

    keep_id = F.min_by("doc_id", F.struct(-F.col("length"), "doc_id"))
    groups = candidates.groupBy("digest").agg(
        keep_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    grouped = lookup(candidates, groups, ["digest"], spread_by=["doc_id"])
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    is_kept = F.col("doc_id") == F.col("keep_id")
    return grouped.unionByName(singletons).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, ignored: str = WHITESPACE) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, with all their columns."""
    _, deduplicated = split_by_ids(
        deduplicate_by_id(docs),
        find_exact_duplicates(docs, ignored).filter(~F.col("kept")),
    )
    return deduplicated
