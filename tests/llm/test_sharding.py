from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from counterpart.llm.sharding import Shard, ShardTree, assign_shards
from counterpart.runtime.workspace import create_small_df
from tests.llm.support import assert_no_python_udfs, assert_other_columns_pass_through
from tests.support import assert_same_rows

TREE = ShardTree.uniform(regions=2, racks_per_region=3, shards_per_rack=2)
N_KEYS = 60_000


def count_shard_moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> Counter:
    assignments_df = spark.range(N_KEYS).select(
        old_tree.shard_of(F.col("id")).alias("a"),
        new_tree.shard_of(F.col("id")).alias("b"),
    )
    assert_no_python_udfs(assignments_df)
    return Counter(
        {
            (old, new): count
            for old, new, count in assignments_df.groupBy("a", "b").count().collect()
        }
    )


def reweight_tree(weights: dict[int, float]) -> ShardTree:
    return ShardTree(
        [replace(shard, weight=weights.get(shard.number, 1.0)) for shard in TREE.shards]
    )


def assert_shares_follow_weights(move_counts: Counter, tree: ShardTree) -> None:
    total_weight = sum(shard.weight for shard in tree.shards)
    for shard in tree.shards:
        count = sum(
            count for (_, new), count in move_counts.items() if new == shard.number
        )
        assert count == pytest.approx(N_KEYS * shard.weight / total_weight, rel=0.08)


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = reweight_tree({0: 3.0, 5: 0.5, 11: 0.0})
    assert_shares_follow_weights(count_shard_moves(spark, TREE, tree), tree)


def test_expansion_moves_rows_only_to_new_shards_in_proportion_to_weight(spark):
    expanded_once = TREE.expanded(Shard(12, "region-0", "rack-1"))
    expanded_twice = expanded_once.expanded(
        Shard(13, "region-0", "rack-1", 2.0), Shard(14, "region-9", "rack-0")
    )
    assert {
        new for old, new in count_shard_moves(spark, TREE, expanded_once) if old != new
    } == {12}
    move_counts = count_shard_moves(spark, expanded_once, expanded_twice)
    assert {new for old, new in move_counts if old != new} == {13, 14}
    assert_shares_follow_weights(move_counts, expanded_twice)


def test_reweighting_within_rack_moves_rows_only_within_that_rack(spark):
    move_counts = count_shard_moves(spark, TREE, reweight_tree({2: 1.5, 3: 0.5}))
    assert {(old, new) for old, new in move_counts if old != new} == {(3, 2)}


def test_reweighting_within_region_does_not_affect_other_region(spark):
    moves = [
        pair
        for pair in count_shard_moves(spark, TREE, reweight_tree({0: 1.5, 3: 0.5}))
        if pair[0] != pair[1]
    ]
    assert moves and max(map(max, moves)) < 6
    assert not {(4, 5), (5, 4)} & set(moves)


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark, any_size):
    keys = [*range(200), *[7] * 100, None, None, -(2**63)]
    assignments = assign_shards(
        create_small_df(spark, [(key,) for key in keys], "doc_id bigint").repartition(
            5
        ),
        TREE,
    ).collect()
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for key, shard, slot in assignments:
        slots_by_shard[shard].append(slot)
        shards_by_key[key].add(shard)
    assert Counter(row.doc_id for row in assignments) == Counter(keys)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_key.values())


def test_assignment_is_independent_of_partitioning_and_integer_key_width(spark):
    bigint_keys_df = spark.range(300).toDF("doc_id")
    int_keys_df = bigint_keys_df.select(F.col("doc_id").cast("int")).repartition(7)
    assert_same_rows(
        assign_shards(bigint_keys_df, TREE), assign_shards(int_keys_df, TREE)
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = spark.range(20).toDF("doc_id")
    assert_other_columns_pass_through(lambda df: assign_shards(df, TREE), docs_df)
    assert assign_shards(docs_df.limit(0), TREE).collect() == []


@pytest.mark.parametrize(
    "shards",
    [[], [Shard(0, "a", "b", 0)], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b")] * 2],
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
