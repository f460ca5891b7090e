"""Tests for the document Jaccard similarity join and connected components."""

import random
from unittest.mock import patch

from logweir.llm import queries
from logweir.llm.components import find_connected_components
from logweir.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from logweir.llm.token_groups import TokenGroups
from logweir.operators import lookup
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    make_repetitive_texts,
    add_dirty_data,
    words,
)

COLUMNS = ("n_shingles", "component_id", "n_links")


def make_near_duplicate_texts(seed: int) -> dict[int, str | None]:
    """Generate texts where a third are near duplicates of one text, just above or below the similarity thresholds."""
    rng = random.Random(seed)
    original = words(rng, 120)
    return make_repetitive_texts(seed) | {
        1000 + n: " ".join(apply_random_edits(rng, original, n % 9)) for n in range(70)
    }


def get_expected_components(
    texts: dict, shingle_size: int, threshold: float
) -> dict[int, tuple]:
    return {
        doc_id: row[:2]
        for doc_id, row in brute_force.jaccard_components(
            texts, shingle_size, threshold
        ).items()
    }


def test_matches_brute_force(spark):
    texts = make_near_duplicate_texts(1)
    result_df = find_jaccard_components(
        add_dirty_data(make_docs_df(spark, texts)),
        words=3,
        threshold=0.9,
        count_links=True,
        page_tokens=5000,
    )
    assert collect_by_id(result_df, *COLUMNS) == brute_force.jaccard_components(
        texts, 3, 0.9
    )


def test_small_pages_and_salted_joins_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    texts = make_near_duplicate_texts(2)
    result_df = find_jaccard_components(make_docs_df(spark, texts), page_tokens=600)
    assert collect_by_id(result_df, *COLUMNS[:2]) == get_expected_components(
        texts, 5, 0.8
    )


def test_large_near_duplicate_cluster_needs_few_searches_per_document(spark):
    rng = random.Random(4)
    original = words(rng, 150)
    docs = make_docs_df(
        spark, {n: " ".join(apply_random_edits(rng, original, 1)) for n in range(3000)}
    )
    with patch.object(
        TokenGroups, "search", autospec=True, side_effect=TokenGroups.search
    ) as search_spy:
        result_df = find_jaccard_components(docs, page_tokens=5000)
    assert result_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(call.args[1].count() for call in search_spy.call_args_list) < 3 * 3000


def test_handles_threshold_boundary_transitive_matches_and_long_texts(spark):
    short_tokens = [f"w{n}" for n in range(30)]
    long_tokens = [f"v{n}" for n in range(100_004)]
    tokens_by_id = {
        5: short_tokens[:29],
        3: [word.upper() for word in short_tokens[:24]],
        4: short_tokens[:20],
        6: short_tokens[:16],
        7: long_tokens,
        8: long_tokens[20_000:],
        9: long_tokens[:80_003],
        10: [],
        11: [],
    }
    docs = add_dirty_data(
        make_docs_df(
            spark, {doc_id: " ".join(tokens) for doc_id, tokens in tokens_by_id.items()}
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(collect_by_id(deduped_df)) == [3, 6, 7, 9, 10, 11]


def test_empty_input(no_documents):
    assert find_jaccard_components(no_documents).collect() == []


def test_connected_components_on_shuffled_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(60), 60)
    edges = [*zip(path_nodes, path_nodes[1:]), *((500, n) for n in range(400, 600))]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_query_matches_brute_force(spark, small_dir, small_texts):
    result_df = queries.ngram_jaccard_join(spark, small_dir)
    assert collect_by_id(result_df, *COLUMNS[:2]) == get_expected_components(
        small_texts, 3, 0.9
    )
