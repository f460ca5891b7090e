"""Tests for tokenization, sequence packing and token record storage."""

import io
import math
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweir.llm import framing, queries
from logweir.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from logweir.llm.packing_plan import pack_best_fit, solve_fractional_cover, plan_bins
from logweir.llm.records import TokenRecords
from logweir.llm.tokens import Encoder, tokenize, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_repetitive_texts,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\r\x1c\x85\xa0.,!'<=7sSJßÿµªÉΣİ",
    "̌",
    "̸",
    "'ll",
    "The",
    "<|endoftext|>",
    "🙂",
]
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)),
    max_size=8,
)


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@cache
def encoders(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, end_id=5), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return documents that include a duplicate row, a duplicate ID, a null ID and a very long text."""
    edge_cases = [
        (2000, "twice"),
        (2000, "twice"),
        (2000, "other"),
        (None, "no id"),
        (-2000, "long text, " * 20_000),
    ]
    return [*make_repetitive_texts(1, count=30).items(), *edge_cases]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_encoder_fast_paths_match_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    encoded = encoder.encode(
        pa.array(["skipped", *texts, *EDGE_CASE_TEXTS[1:]], pa.string())[1:]
    ).to_pylist()
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 5]
        for text in [*texts, *EDGE_CASE_TEXTS[1:]]
    ]
    assert list(map(unpacked, encoded)) == expected


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.one_of(st.integers(1, 5), st.integers(1, 10**12))
    )
)
def test_packing_plan_exactly_satisfies_demand(demand):
    packed_counts = Counter()
    for lengths, num_bins in plan_bins(demand, 40).items():
        assert 0 < sum(lengths) <= 40 and num_bins > 0
        packed_counts.update(
            {length: num_bins * count for length, count in Counter(lengths).items()}
        )
    assert packed_counts == demand


def test_linear_program_finds_optimum_on_best_fit_decreasing_worst_case():
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert pack_best_fit(Counter(), demand, 100).total() == 11_000
    assert sum(solve_fractional_cover(demand, 100).values()) == pytest.approx(
        9000, rel=0.01
    )
    assert plan_bins(demand, 100).total() == pytest.approx(9000, rel=0.01)


def test_rejects_lengths_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_bins({9: 1}, 8)


def test_sequences_contain_every_piece_exactly_once(
    docs, rows, tokenizer_path, plain_ids
):
    pieces = with_conflicting_columns(
        split_into_pieces(tokenize(docs, tokenizer_path, end_id=0), 64)
    )
    sequences = assemble_sequences(pack_pieces(pieces, 64)).collect()
    actual = Counter(
        (doc_id, *unpacked(row.ids)[start:end])
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    )
    encoded = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, *ids[n : n + 64])
        for doc_id, ids in encoded
        for n in range(0, len(ids), 64)
    )
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert max(len(unpacked(row.ids)) for row in sequences) == 64


def test_packing_query_is_contiguous_and_near_lower_bound(
    spark, small_dir, small_texts, plain_ids
):
    packed_pieces = queries.sequence_packing(spark, small_dir).collect()
    encoded = {doc_id: [*plain_ids(text), 0] for doc_id, text in small_texts.items()}
    assert sorted(row[:5] for row in packed_pieces) == sorted(
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            crc(ids[start : start + 2048]),
        )
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids), 2048)
    )
    seq_lengths = defaultdict(int)
    for row in sorted(packed_pieces, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        max(seq_lengths.values()) <= 2048
        and len(seq_lengths) <= math.ceil(sum(seq_lengths.values()) / 2048) + 1
    )


def test_frame_matches_documented_byte_layout():
    def masked_crc(data: bytes) -> bytes:
        checksum = zlib.crc32(data)
        return (
            (checksum // 2**15 + checksum * 2**17 + 0xA282EAD8) % 2**32
        ).to_bytes(4, "little")

    length = (14).to_bytes(8, "little")
    payload = struct.pack("<qBBHH", -3, 1, 2, 258, 2)
    assert framing.encode_frame(-3, np.array([258, 2], "<u2")) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)


def test_detects_corruption_and_truncation_at_every_offset():
    record = framing.encode_frame(7, np.array([70_000, 2], "<u4"))
    for offset in range(len(record)):
        # Simulate a truncated record and a single-bit flip.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(framing.CorruptRecord):
                framing.read_frame(io.BytesIO(corrupted))


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["two bytes", "four bytes"])
def test_records_round_trip_in_order(
    spark, docs, rows, tmp_path, tokenizer_path, plain_ids, end_id
):
    dataset = TokenRecords(spark, str(tmp_path / "with space"))
    dataset.write(docs, tokenizer_path, end_id, shards=3)
    shards = sorted((tmp_path / "with space" / "shards").iterdir())
    shards[0].with_name("00000000-lost-attempt.records").write_bytes(
        shards[0].read_bytes()[:-5]
    )

    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    encoded = [[*plain_ids(text), end_id] for _, text in sorted_rows]
    actual = sorted(
        (row.start, row.doc_id, unpacked(row.ids)) for row in dataset.read().collect()
    )
    assert actual == list(
        zip(
            accumulate(map(len, encoded), initial=0),
            (row[0] for row in sorted_rows),
            encoded,
        )
    )
    assert len(shards) == 3


def test_shuffled_reads_return_all_records_in_seeded_order(
    spark, docs, tmp_path, tokenizer_path
):
    dataset = TokenRecords(spark, str(tmp_path))
    dataset.write(docs, tokenizer_path, end_id=2, shards=2)
    dfs = [
        dataset.read(),
        dataset.read_shuffled(1),
        dataset.read_shuffled(1),
        dataset.read_shuffled(2),
    ]
    sequential, shuffled, same_seed, other_seed = (
        df.select("doc_id", "ids").collect() for df in dfs
    )
    assert shuffled == same_seed != other_seed and Counter(shuffled) == Counter(
        other_seed
    ) == Counter(sequential)
    with pytest.raises(Exception, match="already exists"):
        dataset.write(docs, tokenizer_path, end_id=2)


def test_token_records_query_matches_tokenizer(
    spark, small_dir, small_texts, plain_ids
):
    encoded = [[*plain_ids(small_texts[doc_id]), 2] for doc_id in sorted(small_texts)]
    expected = zip(
        sorted(small_texts),
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(crc, encoded),
    )
    assert sorted(queries.token_records(spark, small_dir).collect()) == list(expected)


def test_handles_empty_corpus(spark, no_documents, tmp_path, tokenizer_path):
    assert (
        assemble_sequences(
            pack_pieces(queries.build_production_pieces(no_documents), 2048)
        ).collect()
        == []
    )
    dataset = TokenRecords(spark, str(tmp_path))
    dataset.write(no_documents, tokenizer_path, end_id=2)
    assert dataset.read().collect() == dataset.read_shuffled(0).collect() == []
