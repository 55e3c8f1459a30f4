"""Executor-side document comparison within a tile: a bounded block of probes against a bounded block of targets.

Candidate pairs exist only in memory. Screening returns documents, and verification returns only the edges needed
to connect them, so neither output is larger than its input.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from counterpart.llm.arrays import (
    flatten_binary,
    group_starts,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_group,
)
from counterpart.llm.minhash import SIGNATURE_TYPE, SimilarityConfig, filter_candidates

TILE_KEY = ["group", "probe_block", "target_block"]
LINK_SCHEMA = "a bigint, b bigint"


class TileComparer:
    """Screens and verifies candidate pairs in batches sorted by :data:`TILE_KEY`.

    Each row has a document's ``id``, ``signature`` and ``component``, the LSH ``band`` it was bucketed by, and three
    flags: ``open`` (it is a probe in some tile of its group), and ``probe`` and ``target`` (its roles in this tile).
    """

    def __init__(self, similarity: SimilarityConfig):
        self._least_matches = similarity.least_matches()
        self._band_width = similarity.band_width()
        self._ratio = similarity.ratio()

    def screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rows that belong to at least one candidate pair not pruned by the Bayesian test."""
        for batch in rebatch_by_group(batches, TILE_KEY):
            is_candidate = np.zeros(len(batch), bool)
            for _, probe, targets in self._survivors(
                batch, batch["component"].to_numpy()
            ):
                is_candidate[probe] = is_candidate[targets] = True
            yield batch.filter(is_candidate)

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges verified by exact Jaccard similarity on ``shingles``, skipping already connected pairs."""
        for batch in rebatch_by_group(batches, TILE_KEY):
            data, byte_offsets = flatten_binary(batch["shingles"])
            shingles = data.view(np.int64)
            offsets = byte_offsets // 8
            components = batch["component"].to_numpy().copy()
            edges = []
            for tile, probe, targets in self._survivors(batch, components):
                # Check the likeliest targets first, since one edge often connects the probe to all the others.
                chunk_size, tile_components = 1, components[tile]
                while len(targets):
                    for target in self._confirmed(
                        shingles, offsets, probe, targets[:chunk_size]
                    ):
                        if components[target] != components[probe]:
                            tile_components[tile_components == components[target]] = (
                                components[probe]
                            )
                            edges.append((probe, target))
                    targets = targets[chunk_size:]
                    chunk_size = 8 * chunk_size
                    targets = targets[components[targets] != components[probe]]
            endpoints = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                [batch["id"].take(rows) for rows in endpoints], names=["a", "b"]
            )

    def _survivors(
        self, batch: pa.RecordBatch, components: np.ndarray
    ) -> Iterator[tuple[slice, int, np.ndarray]]:
        """Yield ``(tile, probe, targets)`` for candidates in other components, rereading ``components`` per probe."""
        signatures = (
            flatten_binary(batch["signature"])[0]
            .view(SIGNATURE_TYPE)
            .reshape(len(batch), -1)
        )
        ids, bands, is_open, is_probe, is_target = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("id", "band", "open", "probe", "target")
        )
        for start, end in pairwise(
            [*np.flatnonzero(group_starts(batch, TILE_KEY)).tolist(), len(batch)]
        ):
            tile = slice(start, end)
            for probe in start + np.flatnonzero(is_probe[tile]):
                is_eligible = is_target[tile] & (components[tile] != components[probe])
                is_eligible &= ~is_open[tile] | (ids[tile] > ids[probe])
                targets = self._first_met_in(
                    bands[probe], signatures, probe, start + np.flatnonzero(is_eligible)
                )
                targets = filter_candidates(
                    signatures, probe, targets, self._least_matches
                )
                if len(targets):
                    yield tile, probe, targets

    def _first_met_in(
        self, band: int, signatures: np.ndarray, probe: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the targets that share no earlier band with the probe, so each pair is compared in only one bucket."""
        earlier_bands = signatures[:, : band * self._band_width].view(
            f"V{self._band_width * SIGNATURE_TYPE.itemsize}"
        )
        return targets[~(earlier_bands[targets] == earlier_bands[probe]).any(axis=1)]

    def _confirmed(
        self, shingles: np.ndarray, offsets: np.ndarray, probe: int, targets: np.ndarray
    ) -> np.ndarray:
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        sizes = offsets[targets + 1] - offsets[targets]
        target_shingles = shingles[concat_ranges(offsets[targets], sizes)]
        n_common = np.diff(
            lengths_to_offsets(
                probe_shingles[np.searchsorted(probe_shingles[:-1], target_shingles)]
                == target_shingles
            )[lengths_to_offsets(sizes)]
        )
        return targets[
            self._ratio.denominator * n_common
            >= self._ratio.numerator * (len(probe_shingles) + sizes - n_common)
        ]
