"""Find duplicate windows in a corpus without an all-pairs comparison of texts.

The corpus is split into segments (see `segments`), which are sharded by anchor, so all occurrences of a window
land in the same bounded-size shard, where a `Matcher` indexes them. The steps:

1. Identical texts are deduplicated. Only the first is segmented, since every window of the others is a duplicate.
2. Anchor frequencies are counted across the corpus. Segments with a unique anchor have no duplicates and are skipped.
3. The remaining segments are shuffled to their shards and matched.
4. An anchor too frequent for one shard is salted across several. Each of these shards emits the windows it could
   not resolve locally, and these are matched in a second pass, partitioned by their full content.

Anchors are used only for partitioning. Duplicates are confirmed on the text itself, so results are exact.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.exact_dedup import find_exact_duplicates
from logweir.llm.frames import split_by_ids, with_salt
from logweir.llm.segments import Segments
from logweir.llm.steps import stored
from logweir.llm.texts import (
    Texts,
    lengths_to_offsets,
    iter_blocks,
    opens_run,
    parent_indices,
    ranges,
    mix64,
    find_true_runs,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"

_ANCHORS_PER_BUCKET = 2**19
_EXCHANGE_BYTES = 2**23
_CACHE_BYTES = 2**17
_SEGMENTS_PER_BATCH = 2**13


@dataclass(frozen=True)
class MatchResult:
    """Match results for one shard. `counts` is the number of windows per segment; the other fields are per window.

    repeated: whether the window is a duplicate to remove.
    needed: whether it must also be matched against other shards when its anchor is salted.
    starts, ends: its byte range in the shard.
    """

    counts: np.ndarray
    repeated: np.ndarray
    needed: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Matcher(ABC):
    """Defines the text unit and detects duplicate windows of `window` units in shards of about `shard_size` segments."""

    window: int
    shard_size: int
    # Whether a duplicate window is kept in the first document that contains it.
    spares_first: ClassVar[bool]

    @property
    @abstractmethod
    def bytes_per_segment(self) -> int:
        """Estimated bytes of input text per segment. Used only to size tasks."""

    @abstractmethod
    def cut(self, texts: Texts) -> Segments:
        """Split the texts into segments, with their ranges given in bytes."""

    @abstractmethod
    def match(self, doc_ids: np.ndarray, segments: Texts) -> MatchResult:
        """Find the duplicate windows in a shard whose segments are sorted by document."""

    def canonical(self, content: Column) -> Column:
        """Normalize a window's bytes so that equal windows have identical values."""
        return content


def with_repeated_spans(texts_df: DataFrame, matcher: Matcher) -> DataFrame:
    """Add `starts` and `ends` to the output of `prepare_texts`: spans, in units, covering the duplicate windows.

    Spans are unordered, may overlap or run past the end of the text, and are null if there are none. `Removal`
    merges them.
    """
    duplicates_df = stored(
        find_exact_duplicates(texts_df, ignored="")
        .filter("group_size > 1")
        .select("doc_id", "kept"),
        "copies",
    )
    _, distinct_df = split_by_ids(texts_df, duplicates_df.filter("NOT kept"))
    fully_removed_df = duplicates_df.filter(~(F.col("kept") & matcher.spares_first))

    corpus_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = corpus_bytes // (matcher.bytes_per_segment * _ANCHORS_PER_BUCKET) + 1
    candidates_df = stored(
        _find_candidate_segments(distinct_df, matcher, num_buckets), "suspect-segments"
    )

    skewed_df = (
        candidates_df.filter("parts > 1")
        .select("anchor", "parts", F.lit(True).alias("dealt"))
        .distinct()
    )
    segments_df = with_salt(
        _extract_segment_contents(texts_df, candidates_df, matcher, num_buckets),
        skewed_df,
        "anchor",
        ["doc_id", "start"],
    )
    matches_df = _match_segments(
        segments_df, F.xxhash64("anchor", "part"), candidates_df.count(), matcher
    )

    unresolved_df = matches_df.filter("content IS NOT NULL").withColumn(
        "dealt", F.lit(False)
    )
    spans_df = matches_df.filter("content IS NULL").union(
        fully_removed_df.select("doc_id", F.lit(0), F.lit(2**31), F.lit(None))
    )
    if num_unresolved := unresolved_df.count():
        spans_df = spans_df.union(
            _match_segments(
                unresolved_df,
                F.xxhash64(matcher.canonical(F.col("content"))),
                num_unresolved,
                matcher,
            )
        )
    span_aggs = (F.collect_list(name).alias(f"{name}s") for name in ("start", "end"))
    return texts_df.join(
        spans_df.repartition("doc_id").groupBy("doc_id").agg(*span_aggs),
        "doc_id",
        "left",
    )


@dataclass(frozen=True)
class Removal:
    """The merged `spans` to remove from a block of texts, a per-unit `kept` mask, and the units `left` per text."""

    spans: pa.Array
    kept: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch, bounds: np.ndarray, window: int) -> "Removal":
        """Merge the spans in a block of `with_repeated_spans` output. `bounds` holds the text offsets in units."""
        text_idx = pc.list_parent_indices(block["starts"]).to_numpy()
        starts, ends = (
            bounds[text_idx] + block[name].flatten().to_numpy()
            for name in ("starts", "ends")
        )
        ends = np.minimum(ends, bounds[text_idx + 1])
        start_counts, end_counts = (
            np.bincount(pos[ends - starts >= window], minlength=bounds[-1] + 1)
            for pos in (starts, ends)
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        starts, ends = find_true_runs(is_removed, bounds)
        offsets = np.searchsorted(starts, bounds)
        text_starts = bounds[parent_indices(np.diff(offsets))]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        kept_counts = np.diff(bounds) - np.diff(
            lengths_to_offsets(ends - starts)[offsets]
        )
        return cls(pa.ListArray.from_arrays(offsets, spans), ~is_removed, kept_counts)


def _anchor_ids(anchors: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash anchors to a bucket (high 32 bits) and a key (low 32 bits). Colliding anchors are just matched together."""
    return (mix64(anchors) % np.uint64(num_buckets << 32)).view(np.int64)


def _find_candidate_segments(
    texts_df: DataFrame, matcher: Matcher, num_buckets: int
) -> DataFrame:
    """Return the `doc_id` and `number` of each segment whose anchor occurs more than once.

    For an anchor that must be salted across several shards, at least one row gives the `anchor` and its `parts`.
    Anchors are shuffled as arrays, one row per text block and bucket, since one row per anchor would cost far more.
    """

    def extract_anchors(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        segments = matcher.cut(Texts.of(block["text"]))
        return (
            block["doc_id"].to_numpy()[segments.text],
            ranges(0, np.bincount(segments.text)),
            segments.anchor,
            1 + segments.recurs,
        )

    def preaggregate_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _EXCHANGE_BYTES):
            anchor_chunks = map(extract_anchors, iter_blocks([block], _CACHE_BYTES))
            doc_ids, segment_idx, anchors, weights = map(
                np.concatenate, zip(*anchor_chunks)
            )
            # Emit each anchor once per block. Its other occurrences are known duplicates, so they get synthetic
            # keys of weight 2, which distribute evenly no matter how skewed the real anchor is.
            _, first_idx, inverse = np.unique(
                anchors, return_index=True, return_inverse=True
            )
            keys = mix64(doc_ids.view(np.uint64)) + segment_idx.view(np.uint64)
            counts = np.full(len(anchors), 2)
            keys[first_idx], counts[first_idx] = anchors[first_idx], np.bincount(
                inverse, weights
            )
            keys = _anchor_ids(keys, num_buckets)
            order = np.argsort(keys >> 32, kind="stable")
            bucket_ids = keys[order] >> 32
            offsets = np.append(np.flatnonzero(opens_run(bucket_ids)), len(order))
            columns = dict(
                keys=np.int32(keys),
                counts=np.int32(counts),
                doc_ids=doc_ids,
                numbers=np.int32(segment_idx),
            )
            list_columns = {
                name: pa.ListArray.from_arrays(offsets, values[order])
                for name, values in columns.items()
            }
            yield pa.record_batch({"bucket": bucket_ids[offsets[:-1]], **list_columns})

    def find_repeated_anchors(
        bucket_key: tuple[pa.Scalar], table: pa.Table
    ) -> pa.Table:
        keys, counts, doc_ids, segment_idx = (
            pc.list_flatten(column).to_numpy()
            for column in table.drop("bucket").columns
        )
        inverse = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(inverse, counts).astype(np.int64)[inverse]
        num_parts = -(-totals // matcher.shard_size)
        anchors = pa.array(
            bucket_key[0].as_py() << 32 | keys.view(np.uint32).astype(np.int64),
            mask=num_parts == 1,
        )
        return pa.table(
            dict(doc_id=doc_ids, number=segment_idx, anchor=anchors, parts=num_parts)
        ).filter(totals > 1)

    schema = "bucket long, keys array<int>, counts array<int>, doc_ids array<long>, numbers array<int>"
    partial_counts_df = texts_df.mapInArrow(preaggregate_anchors, schema)
    return partial_counts_df.groupBy("bucket").applyInArrow(
        find_repeated_anchors, "doc_id long, number int, anchor long, parts long"
    )


def _extract_segment_contents(
    texts_df: DataFrame, candidates_df: DataFrame, matcher: Matcher, num_buckets: int
) -> DataFrame:
    """Return the `doc_id`, `start`, `anchor` and `content` of each candidate segment."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _CACHE_BYTES):
            texts = Texts.of(block["text"])
            segments = matcher.cut(texts)
            text_idx = pc.list_parent_indices(block["numbers"]).to_numpy()
            candidate_idx = (
                lengths_to_offsets(np.bincount(segments.text))[text_idx]
                + block["numbers"].flatten().to_numpy()
            )
            for indices in np.array_split(
                candidate_idx, len(candidate_idx) // _SEGMENTS_PER_BATCH + 1
            ):
                columns = {
                    "doc_id": block["doc_id"].take(segments.text[indices]),
                    "start": segments.first[indices],
                    "anchor": _anchor_ids(segments.anchor[indices], num_buckets),
                    "content": texts.slices(
                        segments.starts[indices], segments.ends[indices]
                    ).to_arrow(),
                }
                yield pa.record_batch(columns)

    doc_candidates_df = (
        candidates_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("number").alias("numbers"))
    )
    return texts_df.join(doc_candidates_df, "doc_id").mapInArrow(
        extract_segments, "doc_id long, start long, anchor long, content binary"
    )


def _match_segments(
    segments_df: DataFrame, shard_key: Column, num_segments: int, matcher: Matcher
) -> DataFrame:
    """Shard and match the segments. Return `doc_id`, `start` and `end`, plus `content` for unresolved windows."""

    def match_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc_ids = shard["doc_id"].to_numpy()
        content = Texts.of(shard["content"])
        matches = matcher.match(doc_ids, content)
        bounds = lengths_to_offsets(matches.counts)

        def build_spans(
            run_starts: np.ndarray, run_ends: np.ndarray, span_content: pa.Array
        ) -> pa.Table:
            segment_idx = np.searchsorted(bounds, run_starts, side="right") - 1
            shift = shard["start"].to_numpy()[segment_idx] - bounds[segment_idx]
            ends = run_ends + shift + matcher.window - 1
            return pa.table(
                dict(
                    doc_id=doc_ids[segment_idx],
                    start=run_starts + shift,
                    end=ends,
                    content=span_content,
                )
            )

        run_starts, run_ends = find_true_runs(matches.repeated, bounds)
        unresolved_idx = np.flatnonzero(
            matches.needed & np.repeat(shard["dealt"].to_numpy(), matches.counts)
        )
        unresolved_windows = content.slices(
            matches.starts[unresolved_idx], matches.ends[unresolved_idx]
        ).to_arrow()
        resolved_spans = build_spans(
            run_starts, run_ends, pa.nulls(len(run_starts), pa.binary())
        )
        return pa.concat_tables(
            [
                resolved_spans,
                build_spans(unresolved_idx, unresolved_idx + 1, unresolved_windows),
            ]
        )

    shard_col = F.pmod(shard_key, F.lit(num_segments // matcher.shard_size + 1)).alias(
        "shard"
    )
    by_shard = (
        segments_df.select(shard_col, "doc_id", "start", "dealt", "content")
        .fillna(False, "dealt")
        .groupBy("shard")
    )
    return stored(
        by_shard.applyInArrow(
            match_shard, "doc_id long, start long, end long, content binary"
        ),
        "matches",
    )
