"""Sort-based detection of duplicate suffixes within a bucket."""

import math
from collections.abc import Iterator

import numpy as np

from counterpart.llm.arrays import change_mask, lengths_to_offsets, concat_ranges
from counterpart.llm.suffix_runs import Runs, sliding_windows

_KEY_BYTES = 40
_SUFFIXES_PER_SORT = 1 << 15


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, class_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort strings by class and bytes, and a mask of sorted strings equal to the previous one.

    Strings in a class must have the same length. Each partition is split three ways on the next few bytes of a pivot
    string, and only the equal partition advances to later bytes (Bentley and Sedgewick, "Fast algorithms for sorting
    and searching strings", 1997). All partitions at the same recursion depth are split in one vectorized pass.
    """
    order = np.argsort(class_ids, kind="stable")
    equals_prev = np.zeros(len(starts), bool)
    width = int(lengths.min(initial=_KEY_BYTES))
    key_windows = sliding_windows(data, width)
    rng = np.random.default_rng(0)
    offsets = np.flatnonzero(change_mask(class_ids[order]))
    sizes = np.diff(offsets, append=len(order))
    depths = np.zeros_like(offsets)
    while len(unsorted := np.flatnonzero(sizes > 1)):
        offsets = offsets[unsorted]
        sizes = sizes[unsorted]
        max_depths = lengths[order[offsets]] - width
        depths = np.minimum(depths[unsorted], max_depths)
        positions = concat_ranges(offsets, sizes)
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        string_indices = order[positions]
        keys = key_windows[starts[string_indices] + depths[partition_ids]]
        pivots = keys[
            (lengths_to_offsets(sizes)[:-1] + (sizes * rng.random()).astype(np.int64))[
                partition_ids
            ]
        ]
        subpartition_ids = 3 * partition_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = string_indices[np.argsort(subpartition_ids, kind="stable")]

        n_less, n_equal, n_greater = (
            np.bincount(subpartition_ids, minlength=3 * len(sizes)).reshape(-1, 3).T
        )
        at_max_depth = depths == max_depths
        equals_prev[
            concat_ranges(
                (offsets + n_less + 1)[at_max_depth], n_equal[at_max_depth] - 1
            )
        ] = True
        offsets = np.concatenate(
            [offsets, offsets + n_less, offsets + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, n_equal * ~at_max_depth, n_greater])
        depths = np.concatenate([depths, depths + width, depths])
    return order, equals_prev


def find_duplicate_runs(
    data: np.ndarray, runs: Runs, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: runs that have a duplicate in their group, and one representative of each distinct run."""
    class_ids = groups * (runs.lengths.max(initial=0) + 1) + runs.lengths
    order, equals_prev = multikey_quicksort(data, runs.starts, runs.lengths, class_ids)
    is_duplicate = np.empty_like(equals_prev)
    is_representative = np.empty_like(equals_prev)
    is_duplicate[order], is_representative[order] = (
        equals_prev | np.roll(equals_prev, -1),
        ~equals_prev,
    )
    return is_duplicate, is_representative


def find_duplicate_suffixes(
    data: np.ndarray, runs: Runs, groups: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield the start offsets of suffixes whose window has a duplicate in the same group.

    Only suffixes at the same distance from their anchors can be equal, so each pass sorts a small range of distances.
    """
    max_distances = runs.anchors - runs.starts
    min_distances = max_distances - (runs.lengths - window)
    n_sorts = math.ceil((max_distances - min_distances + 1).sum() / _SUFFIXES_PER_SORT)
    step = math.ceil(window / max(1, n_sorts))
    for range_start in range(0, window, step):
        low = np.maximum(min_distances, range_start)
        counts = np.maximum(np.minimum(max_distances + 1, range_start + step) - low, 0)
        run_indices = np.repeat(np.arange(len(counts)), counts)
        distances = concat_ranges(low, counts)
        starts = runs.anchors[run_indices] - distances
        class_ids = groups[run_indices] * window + distances
        order, equals_prev = multikey_quicksort(
            data, starts, np.full(len(starts), window), class_ids
        )
        yield starts[order[equals_prev | np.roll(equals_prev, -1)]]
