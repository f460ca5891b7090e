"""Tests for the byte-level quality classifier."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logweir.llm import queries, tables
from logweir.llm.byte_cnn import CHUNK_SIZE, ByteNetwork, compute_chunk_bounds
from logweir.llm.quality import (
    fit_quality_classifier,
    filter_by_quality_score,
    quality_score,
)
from logweir.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    add_dirty_data,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_clean_text(seed: int, num_words: int = 60) -> str:
    return " ".join(words(random.Random(seed), num_words))


def make_noisy_text(seed: int, num_words: int = 60) -> str:
    return "#$# ".join(words(random.Random(seed), num_words))


def weights_equal(left: ByteNetwork, right: ByteNetwork) -> bool:
    return all(map(np.array_equal, vars(left).values(), vars(right).values()))


@pytest.fixture(scope="module")
def network(spark) -> ByteNetwork:
    docs = add_dirty_data(
        make_docs_df(
            spark,
            {n: make_clean_text(n) if n % 2 else make_noisy_text(n) for n in range(60)}
            | {60: None},
        )
    )
    labels = [(n, n % 2) for n in range(61)] * 2 + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    return fit_quality_classifier(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_documents=40, steps=60
    )


def test_chunks_overlap_and_cover_entire_text():
    for length in [*range(400), 100_000]:
        _, starts, ends = compute_chunk_bounds(Texts.of(pa.array(["x" * length])))
        assert (
            starts[0] == 0 and ends[-1] == length and all(ends[:-1] - starts[1:] >= 8)
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(
            rng.normal(0, 0.3, layer.shape)
            for layer in vars(ByteNetwork.untrained()).values()
        )
    )
    chunks = rng.integers(250, 257, (3, 2, CHUNK_SIZE)).astype(np.uint16)
    labels = np.array([0, 1, 1])

    def compute_loss() -> float:
        logits = (
            network.log_odds(chunks.reshape(-1, CHUNK_SIZE)).reshape(3, 2).mean(axis=1)
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for layer, gradient in zip(
        vars(network).values(), network.gradients(chunks, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-8, layer.shape)
        loss_before = compute_loss()
        layer += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def test_long_text_is_scored_without_truncation(network):
    texts = [
        make_clean_text(1, 500) + make_noisy_text(2, 100_000),
        make_noisy_text(1, 500) + make_clean_text(2, 100_000),
    ]
    mostly_noisy_score, mostly_clean_score = network.probabilities(
        Texts.of(pa.array(texts))
    )
    assert mostly_noisy_score < 0.1 and mostly_clean_score > 0.9


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, network):
    docs = make_docs_df(spark, dict(enumerate(EDGE_CASE_TEXTS)))
    scores = collect_by_id(docs.withColumn("score", quality_score(network)), "score")
    assert scores[0] == pytest.approx(scores[1], abs=1e-6) and all(
        0 <= score <= 1 for (score,) in scores.values()
    )


def test_filter_scores_each_row_and_preserves_columns(spark, network):
    rows = [
        (1, make_clean_text(101), "a"),
        (1, make_clean_text(101), "a"),
        (None, make_clean_text(102), None),
        (2, make_noisy_text(103), "b"),
    ]
    filtered_df = filter_by_quality_score(
        spark.createDataFrame(rows, "doc_id long, text string, score string"),
        network,
        0.7,
    )
    assert filtered_df.collect() == rows[:3]


def test_scores_are_constant_when_a_class_is_missing(spark, no_documents):
    labels = spark.createDataFrame([(1, 1), (2, 1)], LABEL_SCHEMA)
    texts = Texts.of(pa.array(["", "text"]))
    assert fit_quality_classifier(no_documents, labels).probabilities(
        texts
    ).tolist() == [0.5, 0.5]
    assert fit_quality_classifier(
        make_docs_df(spark, {1: "a", 2: "b"}), labels
    ).probabilities(texts) == pytest.approx([0.75, 0.75])


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    flipped = [
        row | {"quality": row["quality"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped[::-1]), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert flipped != labels
    assert weights_equal(
        queries.fit_production_network(spark, small_dir),
        queries.fit_production_network(spark, str(tmp_path)),
    )


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = (
        queries.quality_classifier(spark, data_dir)
        .join(tables.labels(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored
                    if row.held_out and row.quality == label
                ]
            )
            > 0.97
        )
