"""Greedy nearest-neighbour matching within one bounded tile of a timeline. Runs inside Spark tasks.

The closest unmatched left and right rows are always adjacent in time, so a heap of adjacent instants
finds all matches in O(n log n) without enumerating the candidate pairs.
"""

import heapq
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa

# A row is (time, is_left, id); a match is (left id, right id, gap).
Row = tuple[int, bool, int]
Match = tuple[int, int, int]

_MIN_ID_SENTINEL = float("-inf")
_OUTPUT_BATCH_ROWS = 10_000


@dataclass
class _Instant:
    """Doubly linked list node holding one side's unmatched rows at one timestamp, in ascending id order."""

    time: int
    is_left: bool
    ids: deque[int]
    earlier: int
    later: int
    # Smallest gap to an unresolved row on the other side. Set once rows outside the tile could affect this node.
    doubt: int | None = None
    at_cut: bool = False


def _priority(first: _Instant, second: _Instant) -> tuple | None:
    """Return an adjacent pair's heap priority: (gap, left id, right id), a lower bound on it, or None if ineligible."""
    unresolved = [instant for instant in (first, second) if instant.doubt is not None]
    gap = second.time - first.time
    if len(unresolved) == 2:
        return None
    if first.is_left == second.is_left:
        return (gap + unresolved[0].doubt, _MIN_ID_SENTINEL) if unresolved else None
    if first.at_cut or second.at_cut:
        return gap, _MIN_ID_SENTINEL
    left, right = (first, second) if first.is_left else (second, first)
    return gap, left.ids[0], right.ids[0]


def match_tile(
    rows: Iterable[Row], max_gap: int, split_at_start: bool, split_at_end: bool
) -> tuple[list[Match], list[Row]]:
    """Match sorted rows, returning the final matches and the unresolved rows that depend on adjacent tiles.

    Unresolved status propagates inwards from a tile boundary: a row becomes unresolved if its best candidate is.
    """
    instants = [
        _Instant(time, is_left, deque(row[2] for row in group), index - 1, index + 1)
        for index, ((time, is_left), group) in enumerate(
            groupby(rows, key=lambda row: row[:2])
        )
    ]
    for instant, is_split in (
        (instants[0], split_at_start),
        (instants[-1], split_at_end),
    ):
        if is_split:
            instant.doubt, instant.at_cut = 0, True

    def get_priority(index: int) -> tuple | None:
        """Return the priority of the instant at ``index`` paired with its successor."""
        if (
            index < 0
            or not instants[index].ids
            or instants[index].later == len(instants)
        ):
            return None
        return _priority(instants[index], instants[instants[index].later])

    def push_candidates(indices: Iterable[int]) -> None:
        for index in indices:
            if (priority := get_priority(index)) and priority[0] <= max_gap:
                heapq.heappush(heap, (priority, index))

    heap: list[tuple] = []
    matches: list[Match] = []
    push_candidates(range(len(instants)))
    while heap:
        priority, index = heapq.heappop(heap)
        if priority != get_priority(index):
            continue
        first = instants[index]
        second = instants[first.later]
        affected_indices = (first.earlier, index, first.later)
        if first.doubt is None and second.doubt is None:
            matches.append((priority[1], priority[2], priority[0]))
            for instant in (first, second):
                instant.ids.popleft()
                if not instant.ids:
                    _unlink(instants, instant)
        else:
            (first if first.doubt is None else second).doubt = priority[0]
        push_candidates(affected_indices)
    unresolved = (instant for instant in instants if instant.doubt is not None)
    return matches, [
        (instant.time, instant.is_left, row_id)
        for instant in unresolved
        for row_id in instant.ids
    ]


def _unlink(instants: list[_Instant], node: _Instant) -> None:
    if node.earlier >= 0:
        instants[node.earlier].later = node.later
    if node.later < len(instants):
        instants[node.later].earlier = node.earlier


def match_tiles(
    batches: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    max_gap: int,
    tile_rows: int | None,
) -> Iterator[pa.RecordBatch]:
    """Run :func:`match_tile` on each tile of a partition sorted by ``(*timeline_key, tile, time, is_left, id)``.

    Each output row holds the timeline key followed by either a match or an unresolved row. The timeline is
    treated as split at the start of every tile except tile 0, and at the end of any tile with ``tile_rows`` rows.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*(values.to_pylist() for values in batch.columns))
    )
    nulls, output = (None, None, None), []
    for (*timeline_key, tile), group in groupby(rows, key=lambda row: row[:-3]):
        rows_in_tile = [row[-3:] for row in group]
        matches, unresolved = match_tile(
            rows_in_tile, max_gap, tile > 0, len(rows_in_tile) == tile_rows
        )
        output += [(*timeline_key, *match, *nulls) for match in matches] + [
            (*timeline_key, *nulls, *row) for row in unresolved
        ]
        if len(output) >= _OUTPUT_BATCH_ROWS:
            yield pa.record_batch(list(zip(*output)), schema=schema)
            output = []
    if output:
        yield pa.record_batch(list(zip(*output)), schema=schema)
