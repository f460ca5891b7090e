"""Tests for exact deduplication, its Bloom filter, and document ID handling."""

from collections import defaultdict
from hashlib import sha256

import pytest

from logweir.llm import queries
from logweir.llm.bloom import MAX_BLOCKS, BloomFilter
from logweir.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_matches_sql, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_docs_df,
    make_repetitive_texts,
    add_dirty_data,
)


def test_bloom_filter_finds_all_duplicate_keys_with_few_false_positives_and_no_shuffle(
    spark,
):
    df = spark.range(21_000).selectExpr("id % 20000 AS key")
    candidates_df, unique_df = BloomFilter.of(df, "key", times=2).split(df, "key")
    assert candidates_df.filter("key < 1000").count() == 2000
    assert 21_000 - unique_df.count() == candidates_df.count() < 2000 + 0.03 * 19_000
    assert "hashpartitioning" not in get_physical_plan(unique_df)


@pytest.mark.parametrize(
    "max_blocks", [MAX_BLOCKS, 1], ids=["roomy filter", "full filter"]
)
def test_matches_brute_force(spark, max_blocks):
    texts = make_repetitive_texts(1) | {
        1000 + n: "a third" + " " * (n % 3) for n in range(80)
    }
    ids_by_digest = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id)):
        ids_by_digest[
            sha256("".join(brute_force.split(texts[doc_id])).encode()).digest()
        ].append(doc_id)
    result_df = find_exact_duplicates(
        add_dirty_data(make_docs_df(spark, texts)), max_blocks=max_blocks
    )
    assert collect_by_id(result_df, "keep_id", "group_size", "kept", "digest") == {
        doc_id: (ids[0], len(ids), doc_id == ids[0], digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    }


def test_preserves_retained_rows_and_compares_long_texts_in_full(spark):
    long_text = "word " * 400_000
    texts = {
        1: "a b",
        2: "a  b",
        3: " ab\n",
        4: "A b",
        5: long_text + "x",
        6: long_text + "y",
        7: None,
        8: "",
    }
    docs = add_dirty_data(make_docs_df(spark, texts))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_by_id(deduped_df, "text", "row", "kept") == {
        doc_id: (texts[doc_id], "row", "kept") for doc_id in (2, 4, 5, 6, 7)
    }


def test_empty_input(no_documents):
    assert drop_exact_duplicates(no_documents).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), queries.EXACT_DEDUP_SQL, sample_dir
    )
