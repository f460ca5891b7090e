"""Tests for word-level and byte-level substring deduplication."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm import queries
from logweir.llm.segments import split_into_segments
from logweir.llm.substring_dedup import ReferenceBlock, remove_repeated_passages
from logweir.llm.suffix_dedup import IndexFamily, remove_repeated_bytes
from logweir.llm.texts import Texts, lengths_to_offsets, ngram_hashes, mix64
from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_docs_df,
    make_repetitive_texts,
    add_dirty_data,
    words,
)

PASSAGES = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=40), min_size=1, max_size=5
)


def collect_dedup_results(df, size_col: str, content_col: str) -> dict[int, tuple]:
    rows_by_id = collect_by_id(df, size_col, "spans", content_col)
    return {
        doc_id: (size, list(map(tuple, spans)), content)
        for doc_id, (size, spans, content) in rows_by_id.items()
    }


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x00\x1c\x85\xa0abé"), max_size=6))
def test_words_are_split_on_ascii_whitespace_and_hashed_by_bytes(raw_texts):
    texts = Texts.of(pa.array(["skipped", *raw_texts], pa.string())[1:])
    actual = texts.words()
    expected = [word.encode() for text in raw_texts for word in brute_force.split(text)]
    assert texts.spellings(actual).to_pylist() == expected
    assert np.diff(actual.bounds).tolist() == [
        len(brute_force.split(text)) for text in raw_texts
    ]
    assert (
        len(set(zip(expected, texts.hashes(actual))))
        == len(set(expected))
        == len(set(texts.hashes(actual)))
    )


@settings(deadline=None)
@given(PASSAGES, st.integers(2, 6))
def test_each_window_is_in_one_segment_and_duplicates_share_an_anchor(passages, window):
    symbols = np.concatenate(passages)
    bounds = lengths_to_offsets([len(passage) for passage in passages])
    segments = split_into_segments(
        ngram_hashes(mix64(np.uint64(symbols + 1)), 2), bounds, window, 2
    )
    positions = [
        (n, start)
        for n in range(len(segments.starts))
        for start in range(segments.starts[n], segments.ends[n] - window + 1)
    ]
    assert [start for _, start in positions] == [
        n for a, b in zip(bounds, bounds[1:]) for n in range(a, b - window + 1)
    ]
    first_segment = {}
    for segment, start in positions:
        ngram = tuple(symbols[start : start + window])
        if ngram in first_segment:
            assert segments.anchor[segment] == segments.anchor[first_segment[ngram]]
            assert segment != first_segment[ngram] or segments.recurs[segment]
        first_segment.setdefault(ngram, segment)


@settings(deadline=None)
@given(PASSAGES, st.integers(2, 9))
def test_factors_and_boundaries_yield_all_repeated_windows(passages, window):
    symbols = np.concatenate([[*passage, 3 + n] for n, passage in enumerate(passages)])
    bounds = lengths_to_offsets([len(passage) + 1 for passage in passages])
    ngrams = [tuple(symbols[n : n + window]) for n in range(len(symbols))]
    actual = ReferenceBlock(symbols, window).repeated_windows(
        bounds[:-1], bounds[1:] - 1
    )
    assert sorted(actual) == [
        n for n, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
    ]


def test_factorization_is_greedy_and_detects_repeat_spanning_two_factors():
    block = ReferenceBlock(
        np.array([1, 2, 3, 4, 5, 90, 1, 2, 3, 91, 2, 3, 4, 5, 92]), window=4
    )
    passage_bounds = np.array([0]), np.array([5])
    assert [offsets.tolist() for offsets in block.factors(*passage_bounds)] == [
        [0, 3],
        [3, 5],
    ]
    assert block.repeated_windows(*passage_bounds).tolist() == [1]


def test_index_levels_stay_sorted_and_compacted_and_return_first_occurrence():
    data = bytes(random.Random(1).choices(b"\x00a\xff", k=6000))
    prefixes = Texts.of(pa.array([data])).windows("S9")
    index, first_seen = IndexFamily(prefixes), {}
    for batch in np.array_split(np.arange(len(data) - 8), 100):
        assert index.add(batch).tolist() == [
            first_seen.setdefault(data[n : n + 9], n) for n in batch
        ]
        size_classes = [len(level).bit_length() for level in index.levels]
        assert size_classes == sorted(set(size_classes), reverse=True)
    for level in index.levels:
        assert [data[n : n + 9] for n in level] == sorted(
            {data[n : n + 9] for n in level}
        )


@pytest.mark.parametrize(
    "block_segments", [2**13, 25], ids=["one block", "frequent anchors dealt out"]
)
def test_passage_dedup_matches_brute_force(spark, block_segments):
    texts = make_repetitive_texts(block_segments)
    deduped_df = remove_repeated_passages(
        add_dirty_data(make_docs_df(spark, texts)), 7, block_segments
    )
    assert collect_dedup_results(
        deduped_df, "n_words", "text"
    ) == brute_force.deduplicate_passages(texts, 7)


@pytest.mark.parametrize(
    "shard_segments", [2**15, 25], ids=["one shard", "frequent anchors dealt out"]
)
def test_byte_dedup_matches_brute_force(spark, shard_segments):
    texts = make_repetitive_texts(shard_segments)
    deduped_df = remove_repeated_bytes(
        add_dirty_data(make_docs_df(spark, texts)), 50, shard_segments
    )
    assert collect_dedup_results(
        deduped_df, "n_bytes", "kept"
    ) == brute_force.deduplicate_byte_spans(texts, 50)


def test_detects_repeats_at_exact_length_threshold_at_end_of_long_text(spark):
    body = words(random.Random(2), 150_000, vocabulary=10**9)
    texts = {1: " ".join(body), 2: "\n".join(body[-35:]), 3: "\t".join(body[500:534])}
    spans = collect_by_id(remove_repeated_passages(make_docs_df(spark, texts)), "spans")
    assert spans == {1: ([(149_965, 150_000)],), 2: ([(0, 35)],), 3: ([],)}

    text = texts[1].replace("é", "e")
    spans = collect_by_id(
        remove_repeated_bytes(
            make_docs_df(spark, {1: text, 2: f"#{text[-50:]}", 3: text[100:149]})
        ),
        "spans",
    )
    assert spans == {1: ([],), 2: ([(1, 51)],), 3: ([],)}


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_empty_corpus_and_empty_documents(spark, no_documents, remove):
    assert remove(no_documents).collect() == []
    assert collect_by_id(remove(make_docs_df(spark, {1: None, 2: ""})), "spans") == {
        1: ([],),
        2: ([],),
    }


def test_substring_dedup_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, sample_dir),
        queries.SUBSTRING_DEDUP_SQL,
        sample_dir,
    )


def test_suffix_array_dedup_query_matches_brute_force(spark, small_dir, small_texts):
    actual = collect_by_id(
        queries.suffix_array_dedup(spark, small_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force.deduplicate_byte_spans(
            small_texts, 50
        ).items()
    }
