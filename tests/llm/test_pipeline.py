"""Tests for the pipeline stages from raw documents to packed sequences."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from logweir.llm.steps import stored
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, add_dirty_data


def test_each_stage_processes_previous_stage_output(spark, sample_dir, plain_ids):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    quality = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = [row for row in documents.to_pylist() if row["doc_id"] in quality][:150]
    original = max(
        (row for row in rows if quality[row["doc_id"]]),
        key=lambda row: len(row["text"]),
    )
    # Synthetic duplicates of a high-quality document: one with different whitespace, one with an extra word.
    extra_texts = [
        original["text"].replace(" ", "", 1),
        original["text"] + " more",
        *EDGE_CASE_TEXTS,
    ]
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(extra_texts, 10**6 + 1)
    ]
    docs = stored(
        add_dirty_data(
            spark.createDataFrame(pa.Table.from_pylist(rows, documents.schema))
        ),
        "input",
    )
    input_dtypes, outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, sample_dir), name)
        outputs.append(docs.collect())
    filtered, exact_deduped, fuzzy_deduped, mixed, pieces = outputs

    accepted = {(row.doc_id, row.text) for row in filtered}
    assert (
        sum(
            ((row["doc_id"], row["text"]) in accepted) == quality[row["doc_id"]]
            for row in rows[:150]
        )
        >= 145
    )
    texts = {row.doc_id: row.text for row in exact_deduped}
    assert len({"".join(brute_force.split(text)) for text in texts.values()}) == len(
        exact_deduped
    )
    assert 10**6 + 1 not in texts and 10**6 + 2 in texts
    roots = {
        root for _, root, _ in brute_force.jaccard_components(texts, 5, 0.8).values()
    }
    assert (
        sorted(row.doc_id for row in fuzzy_deduped) == sorted(roots)
        and 10**6 + 2 not in roots
    )
    assert set(mixed) <= set(fuzzy_deduped) and set(Counter(mixed).values()) == {1, 2}
    packed_lengths = Counter()
    expected_lengths = Counter()
    for row in pieces:
        packed_lengths[row.doc_id] += row.length
    for row in mixed:
        expected_lengths[row.doc_id] += len(plain_ids(row.text)) + 1
    assert packed_lengths == expected_lengths


def test_empty_corpus_returns_empty_result(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}").slice(0, 0), tmp_path / name
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == []
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
