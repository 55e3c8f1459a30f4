"""Tests for the physical plan properties that determine whether a job scales to very large tables."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from counterpart.operators import ordering
from counterpart.operators.fingerprints import drop_identical_keys
from counterpart.operators.keys import find_near_miss_keys
from counterpart.operators.pairing import pair_with_reference
from counterpart.operators.patches import build_sync_patch
from counterpart.operators.profiles import rank_candidate_keys
from counterpart.plans.sign_off import sign_off
from counterpart.queries import accounts, exports, postings, products
from counterpart.runtime.workspace import (
    BROADCAST_BYTES_SETTING,
    broadcast_if_small,
    materialize,
    create_small_df,
    persist_as_parquet,
)
from counterpart.sources.tables import HashPartitionedCopy
from tests.support import assert_same_rows, settings

# The JVM does not JIT-compile methods whose bytecode exceeds this size, so they run interpreted.
LARGEST_COMPILED_METHOD = 8000


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's plan as if its tables were too large to broadcast."""

    def explain(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    conf_overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with settings(spark, conf_overrides):
        yield explain


@pytest.fixture
def checkpointed_plans(spark, plan_of, monkeypatch) -> list[str]:
    """Collect the plan of every DataFrame that is checkpointed during the test."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    return plans


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (accounts.keyed_cell_diff, 2),
        (accounts.row_status_report, 2),
        (postings.composite_key_cell_diff, 1),
        (postings.keyless_row_diff, 1),
        (postings.control_totals, 1),
    ],
)
def test_core_jobs_shuffle_each_row_once_and_stay_under_the_jit_limit(
    spark, data_root, plan_of, job, shuffles
):
    df = job(spark, str(data_root / "sf0.001"))
    plan = plan_of(df)
    assert plan.count("Exchange") == shuffles
    assert not re.search("SinglePartition|Python|Arrow|Cartesian|NestedLoop", plan)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))))
        < LARGEST_COMPILED_METHOD
    )


@pytest.mark.parametrize(
    "job, read",
    [
        (accounts.double_column_diff, "account_id:bigint,balance:double,rate:double"),
        (postings.missing_keys_both_ways, "account_id:bigint,entry_no:bigint"),
        (
            postings.control_totals,
            "posted_at:timestamp_ntz,amount:double,currency:string",
        ),
    ],
)
def test_scans_prune_unused_columns(spark, data_root, plan_of, job, read):
    plan = plan_of(job(spark, str(data_root / "sf0.001")))
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {read}


def test_table_is_broadcast_only_if_its_measured_size_is_within_the_threshold(
    spark, plan_of
):
    with settings(spark, {BROADCAST_BYTES_SETTING: 1000}):
        small = ["'short'", "array(1)"]
        large = ["repeat('long', 100)", "array(struct(sequence(1, 50)))", "map(1, 2)"]
        for expr, is_broadcast in [(expr, expr in small) for expr in small + large]:
            lookup_df = broadcast_if_small(
                spark.range(5).selectExpr("id", f"{expr} AS value")
            )
            assert (
                "Broadcast" in plan_of(spark.range(9).join(lookup_df, "id"))
            ) == is_broadcast


def test_batch_key_range_is_pushed_down_to_the_reference_scan(spark, tmp_path, plan_of):
    reference = persist_as_parquet(
        spark.range(100).selectExpr("id", "id * 2 AS x"), str(tmp_path / "trusted")
    )
    pairs = pair_with_reference(
        reference,
        create_small_df(spark, [(40, 0), (500, 1)], "id bigint, x bigint"),
        ["id"],
    )
    assert_same_rows(
        pairs.select("id", "in_left", "left_row.x"),
        [(40, True, 80), (500, False, None)],
    )
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,500)" in plan_of(pairs)
    assert re.search("BroadcastHashJoin.*LeftSemi", plan_of(pairs))


def test_drop_identical_keys_keeps_only_potential_mismatches(spark):
    shared = [(1, "same"), (2, "twice on the left"), (None, "never pairs")]
    left = [*shared, shared[1], (3, "case")]
    right = [*shared, (3, "CASE"), (4, "added")]
    filtered_dfs = drop_identical_keys(
        *(create_small_df(spark, rows, "k int, s string") for rows in (left, right)),
        ["k"],
    )
    for filtered_df, rows in zip(filtered_dfs, (left, right)):
        assert_same_rows(filtered_df, rows[1:])


def test_drop_identical_keys_avoids_a_shuffle_when_keys_exceed_the_broadcast_threshold(
    spark, plan_of
):
    left = spark.range(20_000).selectExpr("nullif(id, 1) AS k", "id AS x")
    right = left.withColumn("x", F.expr("if(x % 10 = 0, -1, x)"))
    with settings(spark, {BROADCAST_BYTES_SETTING: 1000}):
        filtered_df, _ = drop_identical_keys(left, right, ["k"])
    assert "Exchange hashpartitioning" not in plan_of(filtered_df)
    keys = [row.k for row in filtered_df.collect()]
    assert {None, *range(0, 20_000, 10)} <= set(keys) and len(set(keys)) == len(
        keys
    ) < 2200


def test_sparse_key_lookup_prunes_reference_partitions(spark, tmp_path):
    reference = HashPartitionedCopy(
        spark.range(1000).selectExpr("id", "id * 2 AS x"),
        ["id"],
        str(tmp_path),
        rows_per_part=50,
    )
    pairs = pair_with_reference(
        reference.parts_for,
        create_small_df(spark, [(0, 0), (999, 1)], "id int, x bigint"),
        ["id"],
    )
    assert_same_rows(pairs.select("id", "left_row.x"), [(0, 0), (999, 1998)])
    assert (
        len(pairs.inputFiles()) <= 2 and len(list(tmp_path.glob("*/*/*.parquet"))) == 21
    )


def test_sync_patch_uses_one_join_and_no_aggregation(spark, plan_of):
    left, right = (
        materialize(spark.range(5).selectExpr("id", f"'{text}' AS s")) for text in "ab"
    )
    plan = plan_of(build_sync_patch(left, right, ["id"]))
    assert plan.count("Exchange") == 2 and "Aggregate" not in plan


def test_index_rows_range_partitions_by_key_alone_without_hot_keys(
    spark, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        ordering, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    ordering.index_rows(
        spark.range(9).selectExpr("id % 3 AS k", "repeat('x', id) AS note"), ["k"]
    )
    assert re.search(r"rangepartitioning\(k#\w+ ASC NULLS FIRST, \d+\)", plans[0])


def test_column_mapping_groups_values_before_generating_column_pairs(
    spark, data_root, plan_of
):
    plan = plan_of(products.infer_column_mapping(spark, str(data_root / "sf0.001")))
    assert plan.rpartition("collect_list")[2].count("Generate") == 1


def test_near_miss_join_spreads_key_variants_across_partitions(spark, as_if_large):
    variants = [("".join(letters),) for letters in product(*zip("abcdef", "ABCDEF"))]
    matches = find_near_miss_keys(
        *(create_small_df(spark, variants[start::2], "k string") for start in (0, 1)),
        "k",
    )
    partition_sizes = Counter(
        row[0]
        for row in matches.select(F.spark_partition_id(), "left_k", "right_k").collect()
    )
    assert partition_sizes.total() == 32 * 32 and max(partition_sizes.values()) < 300


def test_manifest_read_is_not_coalesced(spark, data_root, plan_of):
    assert "Coalesce" not in plan_of(
        exports.read_manifest(spark, str(data_root / "sf0.001"))
    )


def test_sign_off_looks_up_missing_keys_once_regardless_of_move_chain_length(
    spark, tmp_path, checkpointed_plans
):
    left, right = (
        create_small_df(spark, [(key, "a"), (20, "b")], "k bigint, v string")
        for key in (0, 8)
    )
    fixes = create_small_df(
        spark,
        [(1, "upsert", 1, 20, "c")],
        "fix_id int, op string, issued_at int, k bigint, v string",
    )
    moves = spark.range(8).selectExpr(
        "id AS move_id", "id AS old_id", "id + 1 AS new_id", "0 AS moved_at"
    )
    reviews = create_small_df(
        spark,
        [(1, 20, 2, "defect")],
        "review_id int, k bigint, reviewed_at int, verdict string",
    )
    statuses = sign_off(left, right, "k", fixes, moves, reviews, str(tmp_path)).statuses
    assert_same_rows(statuses, [(0, 8, "SAME", 0), (20, 20, "CHANGED", 1)])
    assert max(plan.count("LeftSemi") for plan in checkpointed_plans) == 1


def test_candidate_keys_are_ranked_without_expanding_rows(
    spark, plan_of, checkpointed_plans
):
    left = [
        (1, 0.0, "x"),
        (1, float("nan"), "y"),
        (2, None, "y"),
        (3, 5.0, "z"),
        (3, 5.0, "z"),
    ]
    right = [(1, -0.0, "X"), (1, float("nan"), "y"), (2, None, "y"), (3, 5.0, "z")]
    input_dfs = (
        create_small_df(spark, rows, "a int, b double, c string")
        for rows in (left, right)
    )
    ranked = rank_candidate_keys(*input_dfs, ["a", "b", "c"])
    scores = [
        ("a,b", 2, 3, 2),
        ("a,c", 3, 4, 2),
        ("b", 2, 3, 2),
        ("a", 1, 2, 1),
        ("b,c", 2, 3, 1),
        ("c", 1, 2, 0),
    ]
    assert_same_rows(
        ranked, [(*score, rank) for rank, score in enumerate(scores, start=1)]
    )
    assert not re.search(
        "Expand|Generate", "".join([*checkpointed_plans, plan_of(ranked)])
    )
