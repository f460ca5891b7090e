"""Split texts into segments so that equal windows can be shuffled to the same shard.

A window is a fixed number of consecutive units (bytes or words) in one text. Its anchor is its minimizer, the
smallest hash of the shorter n-grams inside it, so equal windows have equal anchors. Adjacent windows usually share
an anchor, and a segment is the span of text covering such a run of windows. Every window is in exactly one run.
"""

from dataclasses import dataclass

import numpy as np

from logweir.llm.texts import opens_run, parent_indices, ranges


@dataclass(frozen=True)
class Segments:
    """The segments of a block of texts, in order. Each field has one entry per segment.

    text: the index of the segment's text in the block.
    first: the offset of its first window in that text, in units.
    anchor: the anchor shared by its windows.
    recurs: whether the anchor occurs again within the segment, so that two of its own windows may be equal.
    starts, ends: its range in the block.
    """

    text: np.ndarray
    first: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_into_segments(
    hashes: np.ndarray, bounds: np.ndarray, window: int, ngram_size: int
) -> Segments:
    """Build segments of at most `2 * window` windows from the hashes of the n-grams starting at each unit."""
    anchors = _sliding_minimum(hashes, window - ngram_size + 1)
    start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_run_start = np.append(opens_run(anchors), True)
    is_run_start[bounds] = is_run_start[start_limits] = True
    run_bounds = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(bounds, run_bounds[:-1], side="right") - 1
    max_windows = 2 * window
    segment_counts = np.where(
        run_bounds[:-1] < start_limits[text_idx],
        -(-np.diff(run_bounds) // max_windows),
        0,
    )

    run_idx = parent_indices(segment_counts)
    starts = run_bounds[run_idx] + ranges(0, segment_counts) * max_windows
    stops = np.minimum(starts + max_windows, run_bounds[run_idx + 1])
    # If a window starts with its anchor and the next window has the same anchor, that n-gram occurs again.
    repeat_positions = np.flatnonzero((hashes == anchors) & ~is_run_start[1:])
    recurs = np.searchsorted(repeat_positions, stops) > np.searchsorted(
        repeat_positions, starts
    )
    return Segments(
        text_idx[run_idx],
        starts - bounds[text_idx[run_idx]],
        anchors[starts],
        recurs,
        starts,
        stops + window - 1,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    minima = values.copy()
    buffer = np.empty_like(values)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        np.minimum(minima[:-step], minima[step:], out=buffer[:-step])
        buffer[-step:] = minima[-step:]
        minima, buffer, current_width = buffer, minima, current_width + step
    return minima
