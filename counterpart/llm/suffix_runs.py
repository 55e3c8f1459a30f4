"""Grouping of text suffixes into runs that share an anchor and a single copy of their bytes.

Only a suffix's first ``window`` bytes matter. Its anchor is the substring of that window with the smallest hash
(Schleimer et al., "Winnowing", 2003), so equal suffixes have the same anchor at the same offset, and adjacent ones
usually share an anchor. Shuffling runs instead of suffixes costs about three bytes per suffix instead of ``window``.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np

from counterpart.llm.arrays import change_mask

_SUFFIXES_PER_STEP = 1 << 15
_STEPS_PER_CHUNK = 16
# Odd multipliers: the fractional parts of the golden ratio and of the square root of three.
_SPREAD, _CHAIN = np.array([0x9E3779B97F4A7C15, 0xBB67AE8584CAA73B], np.uint64)


class Runs(NamedTuple):
    """Suffix runs within a byte array. ``lengths`` extend to the end of the last suffix's window."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Runs":
        return Runs(*(values[indexer] for values in self))


def anchor_bytes(window: int) -> int:
    """Return the anchor length: the largest power of two up to a quarter of the window."""
    return 1 << max(0, window.bit_length() - 3)


def sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-copy view of the ``width`` bytes at each position, as comparable NumPy byte strings."""
    return np.ndarray(max(0, len(data) - width + 1), f"S{width}", data, strides=1)


def find_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[tuple[Runs, np.ndarray, np.ndarray]]:
    """Yield runs, their text indices and their anchor hashes for all suffixes with a full window inside their text.

    Results are yielded in order and in bounded chunks, regardless of text length.
    """
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for bases in batched(
        range(0, len(data) - window + 1, _SUFFIXES_PER_STEP), _STEPS_PER_CHUNK
    ):
        starts, lengths, anchors, hashes = np.hstack(
            [_compute_step_runs(base, data, boundaries, window) for base in bases]
        )
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + window <= offsets[text_indices + 1]
        yield Runs(starts, lengths, anchors).take(in_bounds), text_indices[
            in_bounds
        ], hashes[in_bounds]


def _compute_step_runs(
    base: int, data: np.ndarray, boundaries: np.ndarray, window: int
) -> np.ndarray:
    """Return one step's runs as rows of starts, lengths, anchors and hashes. Every boundary also starts a new run."""
    hashes = _window_hashes(
        data[base : base + _SUFFIXES_PER_STEP + window - 1], anchor_bytes(window)
    )
    anchors = _sliding_argmin(hashes, window - anchor_bytes(window) + 1)
    is_run_start = change_mask(anchors)
    is_run_start[
        boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
        - base
    ] = True
    starts = np.flatnonzero(is_run_start)
    lengths = np.diff(starts, append=len(anchors)) + window - 1
    return np.array(
        [
            base + starts,
            lengths,
            base + anchors[starts],
            hashes.view(np.int64)[anchors[starts]],
        ]
    )


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each position by repeatedly doubling the hashed width."""
    current_width = min(width, 4)
    hashes = (
        np.ndarray(
            len(data) - current_width + 1, f"<u{current_width}", data, strides=1
        ).astype(np.uint64)
        * _SPREAD
    )
    while current_width < width:
        hashes = (
            hashes[:-current_width] ^ hashes[:-current_width] >> 32
        ) * _CHAIN + hashes[current_width:]
        current_width *= 2
    return hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` values, comparing only their high bits."""
    index_mask = np.uint64((1 << (_SUFFIXES_PER_STEP + width).bit_length()) - 1)
    minima = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)
