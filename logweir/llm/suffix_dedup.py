"""Remove byte strings that occur in earlier documents, using a log-structured family of suffix arrays.

Suffixes are sharded by content (see `repeats`), and each shard maintains its own family, processing documents in
batches of ascending id. Each new batch gets a suffix array, which is merge-scanned against every existing level
for long matches and then added as the smallest level. Levels of similar size are merged, so there are O(log n)
levels and each suffix is merged only O(log n) times.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.llm.frames import prepare_texts
from logweir.llm.repeats import (
    SPANS_TYPE,
    Matcher,
    MatchResult,
    Removal,
    with_repeated_spans,
)
from logweir.llm.segments import Segments, split_into_segments
from logweir.llm.texts import (
    Texts,
    lengths_to_offsets,
    ngram_hashes,
    iter_blocks,
    opens_run,
    ranges,
)

_BLOCK_BYTES = 2**17
_BATCHES_PER_SHARD = 8


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, shard_segments: int = 2**15
) -> DataFrame:
    """Remove every `length`-byte substring of the UTF-8 texts that also occurs in a document with a lower `doc_id`.

    The first document containing a substring keeps all its occurrences, and duplicates are detected on the original
    input. Returns one row per document: `doc_id`, `n_bytes`, the maximal removed `spans` as byte offsets, and
    `kept`, the remaining bytes, which are binary because a span may split a multi-byte character. Nothing is
    removed from null, empty or short texts. Rows with a null id are dropped and duplicate ids count once.
    """
    if length < 8:
        raise ValueError("strings must have at least 8 bytes")

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _BLOCK_BYTES):
            texts = Texts.of(block["text"])
            removal = Removal.of(block, texts.bounds, length)
            kept_bytes = Texts(
                texts.data[removal.kept], lengths_to_offsets(removal.left)
            ).to_arrow()
            columns = dict(
                doc_id=block["doc_id"],
                n_bytes=np.diff(texts.bounds),
                spans=removal.spans,
                kept=kept_bytes,
            )
            yield pa.record_batch(columns)

    annotated_df = with_repeated_spans(
        prepare_texts(docs), _SuffixMatcher(length, shard_segments)
    )
    return annotated_df.mapInArrow(
        remove_spans, f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    )


class IndexFamily:
    """Suffix arrays of decreasing size over one text, sorted by the fixed-length `prefixes` at its positions.

    Only the first suffix with each prefix is indexed, so the index grows with the amount of distinct content.
    """

    def __init__(self, prefixes: np.ndarray):
        self._prefixes = prefixes
        self.levels: list[np.ndarray] = []

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and return, for each, the earliest added position with the same prefix."""
        prefixes = self._prefixes[positions]
        order = np.argsort(prefixes, kind="stable")
        is_run_start = opens_run(prefixes[order])
        suffixes = positions[order[is_run_start]]
        prefixes = prefixes[order[is_run_start]]

        earliest = suffixes.copy()
        for level in self.levels:
            level_prefixes = self._prefixes[level]
            match_idx = np.minimum(
                np.searchsorted(level_prefixes, prefixes), len(level) - 1
            )
            earliest = np.where(
                level_prefixes[match_idx] == prefixes, level[match_idx], earliest
            )
        self._push(suffixes[earliest == suffixes])

        first_positions = np.empty_like(positions)
        first_positions[order] = earliest[np.cumsum(is_run_start) - 1]
        return first_positions

    def _push(self, level: np.ndarray) -> None:
        while (
            self.levels and len(self.levels[-1]).bit_length() <= len(level).bit_length()
        ):
            prev_level = self.levels.pop()
            level = np.insert(
                prev_level,
                np.searchsorted(self._prefixes[prev_level], self._prefixes[level]),
                level,
            )
        if len(level):
            self.levels.append(level)


class _SuffixMatcher(Matcher):
    spares_first = True

    @property
    def bytes_per_segment(self) -> int:
        return self.window // 4

    def cut(self, texts: Texts) -> Segments:
        num_chunks = max(self.window // 16, 1)
        return split_into_segments(
            ngram_hashes(texts.windows("<u8"), num_chunks, step=8),
            texts.bounds,
            self.window,
            8 * num_chunks,
        )

    def match(self, doc_ids: np.ndarray, segments: Texts) -> MatchResult:
        window_counts = np.diff(segments.bounds) - self.window + 1
        positions = ranges(segments.bounds[:-1], window_counts)
        index = IndexFamily(segments.windows(f"S{self.window}"))
        first_positions = np.concatenate(
            [
                index.add(batch)
                for batch in np.array_split(positions, _BATCHES_PER_SHARD)
            ]
        )
        document_starts = segments.bounds[np.searchsorted(doc_ids, doc_ids)]
        is_repeated = first_positions < np.repeat(document_starts, window_counts)
        return MatchResult(
            window_counts, is_repeated, ~is_repeated, positions, positions + self.window
        )
