"""Tests for closest-first matching, similarity joins and key move resolution against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from counterpart.operators import leftovers
from counterpart.operators.chains import find_chained_instants
from counterpart.operators.leftovers import match_closest_first
from counterpart.operators.moves import resolve_moves
from counterpart.operators.sides import IS_LEFT
from counterpart.operators.similarity import find_similar_rows
from counterpart.operators.timeline import match_tile
from counterpart.queries.postings import match_leftover_rows
from counterpart.queries.postings_sql import LEFTOVER_CANDIDATES
from counterpart.runtime.workspace import create_small_df
from tests.support import assert_same_rows, run_sql


def match_greedily(candidates):
    """Yield each (group, left id, right id, gap) whose rows are both still unmatched. Input must be in priority order."""
    matched_rows = set()
    for group, left_id, right_id, gap in candidates:
        rows = {(group, "left", left_id), (group, "right", right_id)}
        if not rows & matched_rows:
            matched_rows |= rows
            yield group, left_id, right_id, gap


def match_by_brute_force(rows, max_gap):
    pairs = product(
        [row for row in rows if row[1]], [row for row in rows if not row[1]]
    )
    candidates = sorted(
        (abs(left[0] - right[0]), left[2], right[2]) for left, right in pairs
    )
    matches = match_greedily(
        (None, left_id, right_id, gap)
        for gap, left_id, right_id in candidates
        if gap <= max_gap
    )
    return [match[1:] for match in matches]


lines = st.lists(
    st.tuples(st.integers(0, 15), st.booleans()), min_size=1, max_size=30
).map(lambda rows: sorted((*row, row_id) for row_id, row in enumerate(rows)))


@settings(max_examples=1500, deadline=None, database=None)
@given(lines, st.integers(0, 8), st.integers(1, 31))
def test_matching_tiles_then_unresolved_rows_equals_brute_force(rows, max_gap, size):
    matches, unresolved = [], []
    for start in range(0, len(rows), size):
        tile_matches, tile_unresolved = match_tile(
            rows[start : start + size], max_gap, start > 0, start + size < len(rows)
        )
        matches += tile_matches
        unresolved += tile_unresolved
    assert sorted(matches + match_by_brute_force(unresolved, max_gap)) == sorted(
        match_by_brute_force(rows, max_gap)
    )
    assert not unresolved or size < len(rows)


def test_hot_key_matching_equals_brute_force_across_time_distributions(spark, any_size):
    rng = random.Random(0)
    timelines = {
        "scattered": [(rng.randrange(900), rng.random() < 0.5) for _ in range(150)],
        "crowded instants": [
            (rng.randrange(8), rng.random() < 0.5) for _ in range(120)
        ],
        "two batches": [(0, True)] * 50 + [(30, False)] * 40,
        "nested": [(time, time < 40) for time in range(80)],
        "even beat": [(time * 10, time % 2 == 0) for time in range(16)],
        "one side": [(time, True) for time in range(30)],
        "single pair": [(0, True), (50, False)],
        "too far": [(0, True), (51, False)],
    }
    rows, expected = [], []
    for name, timeline in timelines.items():
        rows_with_ids = [
            (*row, row_id)
            for row, row_id in zip(
                timeline, rng.sample(range(len(timeline)), len(timeline))
            )
        ]
        rows += [(name, *row) for row in rows_with_ids]
        expected += [
            (name, *match) for match in match_by_brute_force(rows_with_ids, 50)
        ]
    df = create_small_df(
        spark, rows, f"line string, time bigint, {IS_LEFT} boolean, id bigint"
    )
    assert_same_rows(match_closest_first(df, ["line"], 50), expected)


def test_evenly_spaced_timeline_spanning_many_tiles_is_matched_in_one_pass(
    spark, as_if_large, monkeypatch
):
    calls = []
    original_match = leftovers._match_across_borders
    monkeypatch.setattr(
        leftovers,
        "_match_across_borders",
        lambda *args: calls.append(args) or original_match(*args),
    )
    timelines = {
        "rising ids": [(time * 10, time % 2 == 0, time) for time in range(600)],
        "falling ids": [(time * 10, time % 2 == 0, -time) for time in range(301)],
        "two at a time": [
            (row_id // 2 * 10, row_id % 4 < 2, row_id) for row_id in range(200)
        ],
    }
    rows = [(name, *row) for name, timeline in timelines.items() for row in timeline]
    df = create_small_df(
        spark, rows, f"line string, time bigint, {IS_LEFT} boolean, id bigint"
    )
    expected = [
        (name, *match)
        for name, timeline in timelines.items()
        for match in match_by_brute_force(timeline, 50)
    ]
    assert_same_rows(match_closest_first(df, ["line"], 50), expected)
    assert len(calls) == 1


def test_chained_instant_matches_agree_with_brute_force(spark, as_if_large):
    rng, timelines = random.Random(1), []
    for _ in range(1500):
        times = accumulate(rng.choice([0, 1, 1, 2, 2, 2, 3, 9]) for _ in range(14))
        rows = [
            (time, (index % 2 == 0) != (rng.random() < 0.1))
            for index, time in enumerate(times)
        ]
        rows = sorted(
            rows * rng.choice([1, 2]),
            key=lambda row: row[0] + rng.gauss(0, 1),
            reverse=rng.random() < 0.5,
        )
        timelines.append([(*row, row_id) for row_id, row in enumerate(rows)])
    rows = [
        (group, *row) for group, timeline in enumerate(timelines) for row in timeline
    ]
    df = create_small_df(
        spark, rows, f"line int, time bigint, {IS_LEFT} boolean, id bigint"
    )
    pairs = defaultdict(dict)
    for group, time, is_left, pair_id in find_chained_instants(
        df, ["line"], 8
    ).collect():
        pairs[group, pair_id][is_left] = sorted(
            row[2] for row in timelines[group] if row[:2] == (time, is_left)
        )
    actual = {
        (group, *ids)
        for (group, _), sides in pairs.items()
        for ids in zip(sides[True], sides[False], strict=True)
    }
    expected = {
        (group, *match[:2])
        for group, timeline in enumerate(timelines)
        for match in match_by_brute_force(timeline, 8)
    }
    assert actual <= expected and len(actual) > len(expected) / 2


def test_groups_with_a_single_row_on_one_side_skip_the_python_solver(
    spark, monkeypatch
):
    solver_rows, solve = [], leftovers._solve
    monkeypatch.setattr(
        leftovers,
        "_solve",
        lambda df, *args: solver_rows.extend(df.collect()) or solve(df, *args),
    )
    rows = [
        ("pair", 0, True, 1),
        ("pair", 5, False, 2),
        ("fan", 0, True, 4),
        ("fan", 6, True, 3),
        ("fan", 3, False, 5),
    ]
    input_df = create_small_df(
        spark, rows, f"line string, time bigint, {IS_LEFT} boolean, id bigint"
    )
    assert_same_rows(
        match_closest_first(input_df, ["line"], 50),
        [("pair", 1, 2, 5), ("fan", 3, 5, 3)],
    )
    assert not solver_rows


def test_leftover_posting_matches_equal_greedy_matching_of_all_candidates(
    spark, data_dir
):
    _, candidates = run_sql(data_dir, LEFTOVER_CANDIDATES)
    assert_same_rows(
        match_leftover_rows(spark, str(data_dir)), match_greedily(candidates)
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1])
def test_similarity_join_equals_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{index}" for index in range(45)]
    originals = [
        rng.sample(vocabulary, rng.choice([0, 1, 2, 3, 5, 7, 11, 16, 17, 27, 40]))
        for _ in range(120)
    ]
    variants = [
        [word for word in words if rng.random() < 0.8]
        + rng.sample(vocabulary, rng.randrange(3))
        for words in originals
    ]
    expected = [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in product(
            enumerate(map(set, originals)), enumerate(map(set, variants))
        )
        if a & b and len(a & b) / len(a | b) >= threshold
    ]
    left = create_small_df(
        spark,
        enumerate(" ".join(words) or None for words in originals),
        "k int, t string",
    )
    right = create_small_df(
        spark,
        enumerate(", ".join(words).upper() for words in variants),
        "k int, t string",
    )
    assert_same_rows(find_similar_rows(left, right, "k", ["t"], threshold), expected)


def test_similarity_join_spreads_duplicate_text_across_partitions(spark, as_if_large):
    left = spark.range(2080).selectExpr("id", "if(id < 2000, 'a b c', 'x y z') AS text")
    right = spark.range(11).selectExpr("id", "if(id = 0, 'a b c d', 'z y x') AS text")
    actual = (
        find_similar_rows(left, right, "id", ["text"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [
        *product(range(2000), [0], [0.75]),
        *product(range(2000, 2080), range(1, 11), [1.0]),
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(Counter(row.task for row in actual).values()) < 800


def test_resolve_moves_handles_long_chains_merges_and_cycles(spark, any_size):
    chain = {old: old + 1 for old in range(300)}
    cycle = {1000 + step: 1000 + (step + 1) % 8 for step in range(8)} | {
        990 + step: 991 + step for step in range(10)
    }
    fan_in = dict.fromkeys(range(2000, 2100), 290)
    moves = [
        (old, old, new, 1)
        for old, new in (
            chain | cycle | fan_in | {3000: None, 3001: 3001, 3002: 3001}
        ).items()
    ]
    superseded = [(-1, 5, 1000, 1), (9999, 6, 1000, 0)]
    moves_df = create_small_df(
        spark,
        moves + superseded,
        "move_id bigint, old_id bigint, new_id bigint, moved_at int",
    )
    expected = [
        *((old, 300, 300 - old, False) for old in chain),
        *((old, None, None, True) for old in cycle),
        *((old, 300, 11, False) for old in fan_in),
        *[(3000, 3000, 0, False), (3001, 3001, 0, False), (3002, 3001, 1, False)],
    ]
    assert_same_rows(resolve_moves(moves_df), expected)
