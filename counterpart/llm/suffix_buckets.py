"""Executor-side functions that extract, range-partition and compare suffix runs in Arrow batches.

A row's ``context`` holds bytes ``start`` to ``end`` of the text identified by ``text_key``, with the anchor at
offset ``lead``. A row with a null context is a span that is already known to be a duplicate.

Suffixes are ordered by anchor bytes, distance to the anchor, window bytes and source position. A run almost always
falls entirely between two splitters. Only a frequent anchor is likely to appear in a splitter, in which case its
runs are split, so that neither a hot anchor nor a large number of identical suffixes skews a single bucket.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from counterpart.llm import arrays
from counterpart.llm.columns import FINGERPRINT_BYTES
from counterpart.llm.suffix_runs import Runs, anchor_bytes, find_runs, sliding_windows
from counterpart.llm.suffix_sort import find_duplicate_runs, find_duplicate_suffixes

RUN_SCHEMA = pa.schema(
    {
        "text_key": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "lead": pa.int64(),
        "context": pa.binary(),
    }
)
BUCKETED_RUN_SCHEMA = RUN_SCHEMA.append(pa.field("bucket", pa.int32()))
GROUP_KEY = ["bucket", "anchor"]

_SUFFIXES_PER_CHUNK = 1 << 13

Batches = Iterable[pa.RecordBatch]


def anchor_hashes(texts: pa.Array, window: int) -> pa.Array:
    """Return each text's anchor hashes. A repeated hash is listed at least twice, but not once per occurrence."""
    chunks = [np.empty((2, 0), np.int64)]
    for runs, text_indices, hashes in find_runs(*arrays.flatten_binary(texts), window):
        text_indices = text_indices[arrays.change_mask(runs.anchors)]
        hashes = hashes[arrays.change_mask(runs.anchors)]
        hashes = hashes[np.lexsort((hashes, text_indices))]
        is_first = arrays.change_mask(hashes) | arrays.change_mask(text_indices)
        chunks.append(
            np.array([text_indices, hashes])[:, is_first | np.roll(is_first, 1)]
        )
    text_indices, hashes = np.hstack(chunks)
    return arrays.list_array(
        hashes, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )


def cut_runs(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract the runs whose anchor hash is in ``hashes`` from rows of ``text_key``, ``body`` and ``hashes``.

    Identical runs found locally, as in a text that repeats one word, are emitted as duplicate spans immediately,
    and only one representative is shuffled.
    """
    for batch in batches:
        texts = _TextSegments(batch["text_key"], batch["body"], 0)
        candidate_hashes = np.sort(batch["hashes"].flatten().to_numpy())
        for runs, _, hashes in find_runs(texts.data, texts.offsets, window):
            is_candidate = np.not_equal(*_equal_range(candidate_hashes, hashes))
            runs = runs.take(is_candidate)
            groups = np.unique(hashes[is_candidate], return_inverse=True)[1]
            is_duplicate, is_representative = find_duplicate_runs(
                texts.data, runs, groups
            )
            yield texts.span_rows(runs.starts[is_duplicate], runs.lengths[is_duplicate])
            yield texts.run_rows(runs.take(is_representative))


def sample_keys(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the sort ``key`` of the suffix at index ``pick`` in each run."""
    for batch in batches:
        contexts, runs = _read_runs(batch)
        keys = contexts.sort_keys(
            runs.starts + batch["pick"].to_numpy(), runs.anchors, window
        )
        offsets = keys.itemsize * np.arange(len(keys) + 1)
        yield pa.record_batch(
            {"key": arrays.binary_array(keys.view(np.uint8), offsets)}
        )


def bucket_runs(
    window: int, splitters: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Assign each run a ``bucket``, splitting runs that cross a bucket boundary.

    A suffix that is itself a splitter is replicated to both adjacent buckets. If identical suffixes span a
    boundary, the splitter between them is identical too, so each bucket detects its duplicates against that copy.
    """
    width = anchor_bytes(window)
    splitter_anchors = splitters.astype(f"S{width}")
    for batch in batches:
        contexts, runs = _read_runs(batch)
        first, last = _equal_range(
            splitter_anchors, sliding_windows(contexts.data, width)[runs.anchors]
        )
        yield pa.record_batch(
            [*batch.columns, first], schema=BUCKETED_RUN_SCHEMA
        ).filter(first == last)

        boundary_runs = runs.take(first != last)
        for chunk in arrays.chunk_slices(
            boundary_runs.lengths - window + 1, _SUFFIXES_PER_CHUNK
        ):
            run_starts, lengths, anchors = boundary_runs.take(chunk)
            starts = arrays.concat_ranges(run_starts, lengths - window + 1)
            anchors = np.repeat(anchors, lengths - window + 1)
            first, last = _equal_range(
                splitters, contexts.sort_keys(starts, anchors, window)
            )
            n_copies = last - first + 1
            buckets = arrays.concat_ranges(first, n_copies)
            starts, anchors = np.repeat([starts, anchors], n_copies, axis=1)
            splits = np.flatnonzero(
                arrays.change_mask(buckets) | arrays.change_mask(anchors)
            )
            subruns = Runs(
                starts[splits],
                np.diff(splits, append=len(starts)) + window - 1,
                anchors[splits],
            )
            yield pa.record_batch(
                [*contexts.run_rows(subruns).columns, buckets[splits]],
                schema=BUCKETED_RUN_SCHEMA,
            )


def compare_runs(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by duplicate windows. Input runs must be sorted by :data:`GROUP_KEY`."""
    for batch in arrays.rebatch_by_group(batches, GROUP_KEY):
        contexts, runs = _read_runs(batch)
        groups = np.cumsum(arrays.group_starts(batch, GROUP_KEY)) - 1
        is_duplicate, is_representative = find_duplicate_runs(
            contexts.data, runs, groups
        )
        match_mask = np.zeros(len(contexts.data), bool)
        match_mask[
            arrays.concat_ranges(
                runs.starts[is_duplicate], runs.lengths[is_duplicate] - window + 1
            )
        ] = True
        needs_sort = (
            is_representative
            & (
                (np.bincount(groups, is_representative) > 1)
                & (np.bincount(groups, ~is_duplicate) > 0)
            )[groups]
        )
        for starts in find_duplicate_suffixes(
            contexts.data, runs.take(needs_sort), groups[needs_sort], window
        ):
            match_mask[starts] = True
        match_starts, match_ends = (
            np.flatnonzero(np.diff(match_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        yield contexts.span_rows(match_starts, match_ends - match_starts + window - 1)


class _TextSegments:
    """Text segments concatenated into one buffer, with each segment's text key and offset in its source text."""

    def __init__(
        self, text_keys: pa.Array, contents: pa.Array, source_offsets: np.ndarray | int
    ):
        self.data, self.offsets = arrays.flatten_binary(contents)
        self._text_keys, self._shifts = text_keys, source_offsets - self.offsets[:-1]

    def run_rows(self, runs: Runs) -> pa.RecordBatch:
        # Copy to bytes: pyarrow never releases a memoryview, which would leak the whole batch.
        bounds = zip(runs.starts.tolist(), (runs.starts + runs.lengths).tolist())
        contexts = [self.data[start:end].tobytes() for start, end in bounds]
        return self._rows(
            runs.starts,
            runs.lengths,
            runs.anchors - runs.starts,
            pa.array(contexts, pa.binary()),
        )

    def span_rows(self, starts: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
        """Merge overlapping spans and return them as rows with a null context. Spans must be in ascending order."""
        ends = starts + lengths
        is_new_span = starts >= np.append(0, ends)[:-1]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        return self._rows(
            starts,
            ends - starts,
            pa.nulls(len(starts), pa.int64()),
            pa.nulls(len(starts), pa.binary()),
        )

    def sort_keys(
        self, starts: np.ndarray, anchors: np.ndarray, window: int
    ) -> np.ndarray:
        rows = self._rows_at(starts)
        parts = [
            sliding_windows(self.data, anchor_bytes(window))[anchors],
            (window - (anchors - starts)).astype(">u4"),
            sliding_windows(self.data, window)[starts],
            arrays.flatten_binary(self._text_keys)[0].view(f"S{FINGERPRINT_BYTES}")[
                rows
            ],
            (starts + self._shifts[rows]).astype(">u4"),
        ]
        key_bytes = np.hstack(
            [part.view(np.uint8).reshape(-1, part.itemsize) for part in parts]
        )
        return key_bytes.view(f"S{key_bytes.shape[1]}").ravel()

    def _rows_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, starts, side="right") - 1

    def _rows(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        *extra_cols: np.ndarray | pa.Array,
    ) -> pa.RecordBatch:
        rows = self._rows_at(starts)
        source_offsets = starts + self._shifts[rows]
        return pa.record_batch(
            [
                self._text_keys.take(rows),
                source_offsets,
                source_offsets + lengths,
                *extra_cols,
            ],
            schema=RUN_SCHEMA,
        )


def _read_runs(batch: pa.RecordBatch) -> tuple[_TextSegments, Runs]:
    contexts = _TextSegments(
        batch["text_key"], batch["context"], batch["start"].to_numpy()
    )
    starts = contexts.offsets[:-1]
    return contexts, Runs(
        starts, np.diff(contexts.offsets), starts + batch["lead"].to_numpy()
    )


def _equal_range(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right insertion points of each key in ``sorted_values``."""
    return np.searchsorted(sorted_values, keys, side="left"), np.searchsorted(
        sorted_values, keys, side="right"
    )
