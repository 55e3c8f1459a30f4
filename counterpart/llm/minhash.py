"""Shingle sets, their MinHash signatures, and the sequential Bayesian test that prunes candidate pairs.

Two signatures match at a position with a probability equal to the sets' Jaccard similarity. They are compared one
batch of positions at a time, and a pair is pruned as soon as the posterior probability that it reaches the
threshold falls below a bound (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing", 2012).
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from counterpart.llm.arrays import (
    change_mask,
    flatten_binary,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from counterpart.llm.columns import WHITE_SPACE

SIGNATURE_TYPE = np.dtype("<u2")
HASHES_PER_BATCH = 32

_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(WHITE_SPACE.encode(), b" " * len(WHITE_SPACE)).lower(), np.uint8
)
_BYTES_PER_CHUNK = 1 << 18
_SHINGLES_PER_BLOCK = 512
# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    ``miss_probability`` is split evenly between the probability that a pair at the threshold shares no LSH band and
    the posterior probability that a pruned pair was a near duplicate.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    n_hashes: int = 256

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "shingle_words must be positive, and threshold and miss_probability between 0 and 1"
            )
        if self.n_hashes % HASHES_PER_BATCH or not self.band_width():
            raise ValueError(
                f"n_hashes must be a multiple of {HASHES_PER_BATCH} and enough for this miss_probability"
            )

    def band_width(self) -> int:
        """Return the most hashes per band that the miss probability allows, which minimizes false positives."""
        widths = range(1, self.n_hashes + 1)
        miss_probabilities = {
            width: (1 - self.threshold**width) ** (self.n_hashes // width)
            for width in widths
        }
        return max(
            (
                width
                for width in widths
                if miss_probabilities[width] <= self.miss_probability / 2
            ),
            default=0,
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs after each batch to remain a candidate.

        Under a uniform prior, m matches among n give a Beta(m + 1, n - m + 1) posterior, whose mass above the
        threshold t is the probability of at most m successes in n + 1 trials with success probability t.
        """
        sample_sizes = range(HASHES_PER_BATCH, self.n_hashes + 1, HASHES_PER_BATCH)
        bound = self.miss_probability / 2 / len(sample_sizes)
        t = self.ratio()

        def compute_min_matches(n: int) -> int:
            masses = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(mass < bound for mass in masses)

        return [compute_min_matches(n) for n in sample_sizes]

    def ratio(self) -> Fraction:
        """Return the threshold as a fraction, so that a pair exactly at the threshold counts as a near duplicate."""
        return Fraction(self.threshold).limit_denominator()


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each UTF-8 text.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words yields a single shingle of all its words, and a text with no words yields an empty array.
    """
    for chunk in chunk_slices(np.diff(flatten_binary(texts)[1]), _BYTES_PER_CHUNK):
        word_hashes, offsets = _word_hashes(*flatten_binary(texts[chunk]))
        n_words = np.diff(offsets)
        padding = shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
        counts = np.maximum(n_words - padding, n_words > 0)
        starts = concat_ranges(lengths_to_offsets(n_words + padding)[:-1], counts)
        shingles = padded[starts]
        for step in range(1, shingle_words):
            shingles = shingles * _GOLDEN + padded[starts + step]
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            sorted_shingles = np.sort(shingles[start:end].view(np.int64))
            yield sorted_shingles[change_mask(sorted_shingles)]


def permutations(n_hashes: int) -> np.ndarray:
    """Return a column vector of odd multipliers, each defining a permutation of the 32-bit integers."""
    return (
        np.frombuffer(hashlib.shake_128(b"permutations").digest(4 * n_hashes), "<u4")[
            :, None
        ]
        | 1
    )


def compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute a MinHash signature with 16 bits per permutation. Collisions can only cause false positives."""
    values = (shingles >> 32).astype(np.uint32) | 1
    min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_BLOCK):
        np.minimum(
            min_hashes,
            (multipliers * values[start : start + _SHINGLES_PER_BLOCK]).min(axis=1),
            out=min_hashes,
        )
    return (min_hashes >> 1).astype(SIGNATURE_TYPE).tobytes()


def filter_candidates(
    signatures: np.ndarray, probe: int, candidates: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Return the candidate indices that pass every batch against the probe row, by descending match count."""
    match_counts = np.zeros(len(candidates), np.int64)
    for batch_index, min_count in enumerate(min_matches):
        if not len(candidates):
            break
        batch = signatures[
            :, batch_index * HASHES_PER_BATCH : (batch_index + 1) * HASHES_PER_BATCH
        ]
        match_counts += (batch[candidates] == batch[probe]).sum(axis=1)
        passed = match_counts >= min_count
        candidates = candidates[passed]
        match_counts = match_counts[passed]
    return candidates[np.argsort(-match_counts)]


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash (the sum of its 8-byte block hashes) and the text boundary offsets into those hashes."""
    padded = np.append(
        np.insert(_NORMALIZATION_TABLE.take(data), offsets, ord(" ")),
        np.full(8, ord(" "), np.uint8),
    )
    word_boundaries = np.flatnonzero(change_mask(padded != ord(" ")))[1:]
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    n_blocks = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts & 7, n_blocks) + 8 * concat_ranges(
        starts >> 3, n_blocks
    )
    remaining = (np.repeat(ends, n_blocks) - block_starts).astype(np.uint64)
    blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[
        block_starts
    ] << 8 * (8 - np.minimum(remaining, 8))
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(_mix(_mix(blocks) + remaining * _GOLDEN))
    )
    return np.diff(prefix_sums[lengths_to_offsets(n_blocks)]), np.searchsorted(
        starts, offsets + np.arange(len(offsets))
    )


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31
