"""Remove duplicate word passages using relative Lempel-Ziv parsing.

The corpus is partitioned by content into reference blocks (see `repeats`), so each segment of a document only has
to be factorized against the block that can contain its long matches. Each block is indexed by a word-level suffix
array. Text is parsed greedily into factors, each the longest prefix that also occurs elsewhere in the block.
Factors at least one window long are duplicates. A greedy parse can split a duplicate in two, so windows that span
a factor boundary are checked as well.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.frames import WHITESPACE_PATTERN, prepare_texts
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
    parent_indices,
    ranges,
)

_BLOCK_BYTES = 2**19


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_segments: int = 2**13
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs elsewhere, in the same or another document.

    All occurrences are removed, including the first, and duplicates are detected on the original input. Words are
    compared exactly, ignoring the whitespace between them. Returns one row per document: `doc_id`, `n_words`, the
    maximal removed `spans` as word offsets, and `text`, the remaining words joined by single spaces. Nothing is
    removed from null, empty or short texts. Rows with a null id are dropped and duplicate ids count once.
    """
    if window < 2:
        raise ValueError("a window has at least two words")

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _BLOCK_BYTES):
            texts = Texts.of(block["text"])
            words = texts.words()
            removal = Removal.of(block, words.bounds, window)
            kept_words = pa.ListArray.from_arrays(
                lengths_to_offsets(removal.left),
                texts.spellings(words).filter(removal.kept),
            )
            text = pc.binary_join(kept_words, b" ").view(pa.string())
            columns = dict(
                doc_id=block["doc_id"],
                n_words=np.diff(words.bounds),
                spans=removal.spans,
                text=text,
            )
            yield pa.record_batch(columns)

    annotated_df = with_repeated_spans(
        prepare_texts(docs), _PassageMatcher(window, block_segments)
    )
    return annotated_df.mapInArrow(
        remove_spans, f"doc_id long, n_words long, spans {SPANS_TYPE}, text string"
    )


class ReferenceBlock:
    """A suffix array, sorted by prefix doubling to a depth of at least `window` symbols.

    Every passage in `symbols` must end in a unique sentinel so that matches cannot cross passage boundaries.
    """

    def __init__(self, symbols: np.ndarray, window: int):
        self._window = window
        self._ranks = [symbols.astype(np.int32)]
        for level in range(window.bit_length()):
            rank = self._ranks[-1]
            rank_pairs = rank.astype(np.int64) << 32
            rank_pairs[: -(2**level)] |= rank[2**level :]
            self._suffixes = np.argsort(rank_pairs)
            self._ranks.append(np.empty_like(rank))
            self._ranks[-1][self._suffixes] = np.cumsum(
                opens_run(rank_pairs[self._suffixes])
            )
        self._places = np.empty_like(self._suffixes)
        self._places[self._suffixes] = np.arange(len(symbols))

    def repeated_windows(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the start positions of the duplicate windows in the passages from `starts` to `ends`."""
        window = self._window
        factor_starts, factor_ends = self.factors(starts, ends)
        contained = ranges(
            factor_starts, np.maximum(factor_ends - factor_starts - window + 1, 0)
        )
        # A duplicate cannot cover a whole factor and extend past it, or the greedy factor would have been longer.
        min_starts = np.maximum(factor_starts[:-1], factor_ends[:-1] - window) + 1
        max_starts = np.minimum(factor_ends[:-1] - 1, factor_ends[1:] - window)
        spanning = ranges(
            min_starts,
            np.maximum(max_starts - min_starts + 1, 0)
            * (factor_starts[1:] == factor_ends[:-1]),
        )
        return np.concatenate(
            [contained, spanning[self._longest_match(spanning) >= window]]
        )

    def factors(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Factorize all passages at once. Return the sorted starts and ends of the factors, including literals."""
        factor_starts, factor_ends = [], []
        while len(starts):
            next_starts = starts + np.maximum(self._longest_match(starts), 1)
            factor_starts.append(starts)
            factor_ends.append(next_starts)
            starts = next_starts[next_starts < ends]
            ends = ends[next_starts < ends]
        return np.sort(np.concatenate(factor_starts)), np.sort(
            np.concatenate(factor_ends)
        )

    def window_names(self, positions: np.ndarray) -> np.ndarray:
        """Return an integer id for the window at each position. Ids are equal if and only if the windows are."""
        level = self._window.bit_length() - 1
        rank = self._ranks[level]
        return (
            rank[positions].astype(np.int64) << 32
            | rank[positions + self._window - 2**level]
        )

    def _longest_match(self, positions: np.ndarray) -> np.ndarray:
        neighbours = (
            self._suffixes.take(self._places[positions] + offset, mode="wrap")
            for offset in (-1, 1)
        )
        return np.maximum(
            *(
                self._common_length(positions, other_positions)
                for other_positions in neighbours
            )
        )

    def _common_length(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        prefix_lengths = np.zeros(len(positions), np.int64)
        for level, rank in reversed(list(enumerate(self._ranks))):
            prefix_lengths += (
                rank[positions + prefix_lengths]
                == rank[other_positions + prefix_lengths]
            ) * 2**level
        return prefix_lengths


class _PassageMatcher(Matcher):
    spares_first = False

    @property
    def bytes_per_segment(self) -> int:
        return 2 * self.window

    def canonical(self, content: Column) -> Column:
        return F.regexp_replace(content.cast("string"), WHITESPACE_PATTERN, " ")

    def cut(self, texts: Texts) -> Segments:
        words = texts.words()
        ngram_size = self.window // 4 + 1
        segments = split_into_segments(
            ngram_hashes(texts.hashes(words), ngram_size),
            words.bounds,
            self.window,
            ngram_size,
        )
        return replace(
            segments,
            starts=words.starts[segments.starts],
            ends=words.ends[segments.ends - 1],
        )

    def match(self, doc_ids: np.ndarray, segments: Texts) -> MatchResult:
        words = segments.words()
        encoded = segments.spellings(words).dictionary_encode()
        segment_idx = np.arange(len(doc_ids))
        symbols = np.insert(
            encoded.indices.to_numpy(),
            words.bounds[1:],
            len(encoded.dictionary) + segment_idx,
        )
        block = ReferenceBlock(symbols, self.window)
        is_repeated = np.zeros(len(symbols), bool)
        is_repeated[
            block.repeated_windows(
                words.bounds[:-1] + segment_idx, words.bounds[1:] + segment_idx
            )
        ] = True

        window_counts = np.diff(words.bounds) - self.window + 1
        window_starts = ranges(words.bounds[:-1], window_counts)
        positions = window_starts + parent_indices(window_counts)
        is_first = np.zeros(len(positions), bool)
        is_first[np.unique(block.window_names(positions), return_index=True)[1]] = True
        return MatchResult(
            window_counts,
            is_repeated[positions],
            is_first,
            words.starts[window_starts],
            words.ends[window_starts + self.window - 1],
        )
