"""Blocks of texts as flat numpy arrays, for the work that tasks do on Arrow batches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_LOW_BYTE_MASKS = np.uint64([2 ** (8 * count) - 1 for count in range(9)])


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about `size` bytes of `column` each. A longer value stays whole."""
    for batch in batches:
        ends = Texts.of(batch[column]).bounds[1:]
        first = 0
        while first < len(batch):
            stop = int(np.searchsorted(ends, ends[first] + size, side="right"))
            yield batch.slice(first, stop - first)
            first = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of the ranges [start, start + length), one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For items of these lengths laid end to end, the item that each place belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def opens_run(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true flags that cross none of the `bounds`."""
    padded = np.zeros(len(flags) + 2, bool)
    padded[1:-1] = flags
    before, after = padded[:-1], padded[1:]
    joined = before & after
    joined[bounds] = False
    return np.flatnonzero(after ^ joined), np.flatnonzero(before ^ joined)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of unsigned 64-bit numbers in which every bit depends on every other."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def ngram_hashes(symbols: np.ndarray, count: int, step: int = 1) -> np.ndarray:
    """At every place, a hash of the `count` symbols that start there, `step` apart. Beyond the end are zeros."""
    hashes = symbols * _GOLDEN
    for shift in range(step, count * step, step):
        hashes[:-shift] += symbols[shift:]
        hashes *= _GOLDEN
    return hashes


@dataclass(frozen=True)
class WordSpans:
    """The byte ranges of words. Text `n` has the words from `bounds[n]` up to `bounds[n + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Byte strings laid end to end. Text `n` is `data[bounds[n]:bounds[n + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """A view of a string or binary column without nulls."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """The texts as a binary column."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Byte ranges of `data`, which may overlap, as texts of their own."""
        return Texts(
            self.data[ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
        )

    def windows(self, dtype: np.dtype | str) -> np.ndarray:
        """At every byte, the bytes that start there as one value of `dtype`. Beyond the end are zeros."""
        padded = np.concatenate(
            [self.data, np.zeros(np.dtype(dtype).itemsize, np.uint8)]
        )
        return np.ndarray(len(self.data), dtype, padded, strides=(1,))

    def words(self) -> WordSpans:
        """The maximal runs of bytes other than ASCII white space."""
        starts, ends = find_true_runs(
            (self.data != 32) & (self.data - np.uint8(9) > 4), self.bounds
        )
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def spellings(self, words: WordSpans) -> pa.Array:
        """The words as a binary column."""
        words_and_gaps = Texts(
            self.data,
            np.append(np.column_stack([words.starts, words.ends]), len(self.data)),
        )
        return words_and_gaps.to_arrow().take(2 * np.arange(len(words.starts)))

    def hashes(self, words: WordSpans) -> np.ndarray:
        """A 64-bit hash of each word, summed over its pieces of eight bytes."""
        pieces = (words.ends - words.starts + 7) >> 3
        word = parent_indices(pieces)
        bounds = lengths_to_offsets(pieces)
        starts = 8 * np.arange(len(word)) + (words.starts - 8 * bounds[:-1])[word]
        left = words.ends[word] - starts
        content = self.windows("<u8")[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        sums = np.cumsum(mix64(content + left.view(np.uint64) * _GOLDEN))
        return np.diff(sums[bounds[1:] - 1], prepend=np.uint64(0))
