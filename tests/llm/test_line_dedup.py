"""Tests for near-duplicate line removal."""

import random
from itertools import product

import pytest

from logweir.llm import queries
from logweir.llm.line_dedup import remove_similar_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    add_dirty_data,
    words,
)

COLUMNS = ("n_lines", "n_removed", "text")


def make_multiline_texts(seed: int) -> dict[int, str | None]:
    """Generate texts with near-duplicate lines around each length at which the join switches strategy."""
    rng = random.Random(seed)
    lines = [
        words(rng, size, vocabulary=30)
        for size in (1, 2, 3, 4, 5, 6, 9, 12, 20, 30) * 3
    ]
    for size in (36, 40, 41, 49, 51, 72, 79, 81, 170, 185, 230):
        lines.append([f"w{n}" for n in rng.sample(range(400), size)])
    for _ in range(500):
        line = rng.choice(lines) or ["w1"]
        lines.append(
            rng.choice(
                [
                    apply_random_edits(rng, line + line, rng.randrange(len(line))),
                    line[len(line) // 5 :],
                ]
            )
        )
    lines += [
        ["seen", "by", "a", "third", "of", "all", "the", "texts", "here", f"n{n}"]
        for n in range(200)
    ]
    rendered_lines = [
        rng.choice(["", " ", "\t"]) + rng.choice([" ", "  ", "\r"]).join(line)
        for line in lines
    ] + [""] * 20
    rng.shuffle(rendered_lines)
    texts = [
        "\n".join(rendered_lines[n : n + 7]) for n in range(0, len(rendered_lines), 7)
    ] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("threshold", "frequent"), [(0.8, 2**30), (0.8, 1), (0.6, 32)])
def test_matches_brute_force(spark, threshold, frequent):
    texts = make_multiline_texts(frequent)
    deduped_df = remove_similar_lines(
        add_dirty_data(make_docs_df(spark, texts)), threshold, frequent
    )
    assert collect_by_id(deduped_df, *COLUMNS) == brute_force.deduplicate_lines(
        texts, threshold
    )


def test_handles_threshold_boundary_chained_matches_and_blank_or_long_lines(spark):
    long_line = [f"w{n}" for n in range(50_000)]
    texts = {
        1: "a b c d\n\na b c d e\n \nb c d e\nx y z",
        2: "z  y\tx x\nx y z q\n" + " ".join(long_line),
        3: " ".join(long_line[10_000:]),
        4: " ".join(long_line[:39_999]),
    }
    assert collect_by_id(
        remove_similar_lines(make_docs_df(spark, texts)), *COLUMNS
    ) == {
        1: (6, 2, "a b c d\n\n \nx y z"),
        2: (3, 1, "x y z q\n" + " ".join(long_line)),
        3: (1, 1, ""),
        4: (1, 0, texts[4]),
    }


@pytest.mark.parametrize("frequent", [1, 2**30])
def test_threshold_boundary_across_all_size_bands(spark, frequent):
    """Pair each line with its shortest match, or one word fewer. The omitted words are the longer line's rarest."""
    texts, expected = {}, {}
    for doc_id, (size, shortfall, direction) in enumerate(
        product(range(5, 420), (0, 1), (1, -1))
    ):
        line = [f"d{doc_id}w{n}" for n in range(size)]
        texts[doc_id] = "\n".join(
            [" ".join(line), " ".join(line[size // 5 + shortfall :])][::direction]
        )
        expected[doc_id] = (2, 1 - shortfall)
    assert (
        collect_by_id(
            remove_similar_lines(make_docs_df(spark, texts), 0.8, frequent),
            "n_lines",
            "n_removed",
        )
        == expected
    )


def test_large_line_clusters_avoid_pairwise_comparison(spark):
    dissimilar_expr = "concat('page ', id, ' of the site')"
    similar_expr = "concat('one two three four five six seven eight nine ', id)"
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id", f"concat_ws('\\n', {dissimilar_expr}, {similar_expr}) AS text"
    )
    assert sorted(
        remove_similar_lines(docs).groupBy("n_removed").count().collect()
    ) == [(0, 1), (1, 99_999)]


def test_empty_input(no_documents):
    assert remove_similar_lines(no_documents).collect() == []


def test_rejects_threshold_reachable_with_one_shared_word(no_documents):
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(no_documents, 0.5)


def test_query_matches_brute_force(spark, small_dir, small_texts):
    assert collect_by_id(
        queries.line_dedup(spark, small_dir), *COLUMNS
    ) == brute_force.deduplicate_lines(small_texts, 0.8)
