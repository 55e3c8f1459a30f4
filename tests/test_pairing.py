"""Tests for row numbering, pairing and table verdicts, covering both the default and hot-key code paths."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from counterpart import (
    EXACT,
    Rule,
    all_findings,
    compare_tables,
    compare_tables_by_key,
    differing_cells,
    pair_by_key,
    pair_by_position,
    pair_by_primary_key,
    row_status,
)
from counterpart.cli import main
from counterpart.operators import skew
from counterpart.operators.ordering import index_rows, number_rows, with_running_sums
from counterpart.operators.positions import diff_cells_by_position, find_shift_runs
from counterpart.plans.tables import KeyedVerdict, Verdict
from counterpart.runtime.workspace import create_small_df
from tests.support import assert_same_rows, settings

SCHEMA = "k int, x double, s string"


def random_rows(seed: int, count: int = 200) -> list[tuple]:
    rng = random.Random(seed)
    choices = [
        [None, 1, 1, 1, *range(2, 20)],
        [None, 0.0, -0.0, 5.0, float("nan")],
        [None, "a", "b"],
    ]
    return [tuple(map(rng.choice, choices)) for _ in range(count)]


def test_number_rows_equals_row_number_window(spark, any_size):
    df = create_small_df(
        spark, [(k, s) for k, _, s in random_rows(0)], "k int, s string"
    )
    expected = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("k").orderBy("s"))
    )
    assert_same_rows(number_rows(df, ["k"], ["s"], "n"), expected)


def test_index_rows_spreads_duplicate_rows_across_partitions(spark):
    duplicates = spark.range(0, 80_000, numPartitions=16).select(
        F.lit(1).alias("k"), F.lit("same").alias("s")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        indexed = (
            index_rows(duplicates, ["k"])
            .select("row_index", F.spark_partition_id())
            .collect()
        )
    assert sorted(index for index, _ in indexed) == list(range(80_000))
    assert max(Counter(partition_id for _, partition_id in indexed).values()) <= 20_000


def test_running_sums_equal_window_sums(spark, any_size):
    rows = [(k, index, index % 7 - 3) for index, (k, *_) in enumerate(random_rows(1))]
    df = create_small_df(spark, rows, "k int, o int, v int")
    window = Window.partitionBy("k")
    expected = df.select(
        "*", F.sum("v").over(window.orderBy("o")), F.sum("v").over(window)
    )
    actual = with_running_sums(
        df, ["k"], ["o"], {"sum": F.col("v")}, skew.find_hot_keys(df, ["k"])
    )
    assert_same_rows(actual.select("k", "o", "v", "sum", "sum_total"), expected)


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(600_000).select(
        F.when(F.col("id") < 400_000, F.col("id")).otherwise(-1).alias("k")
    )
    hot_keys = skew.find_hot_keys(df, ["k"])
    assert_same_rows(df.filter(hot_keys.may_be_hot(["k"])).distinct(), [(-1,)])


def test_pairing_is_unchanged_when_hot_keys_exceed_the_list_limit(
    spark, as_if_large, monkeypatch
):
    left, right = (create_small_df(spark, random_rows(seed), SCHEMA) for seed in (2, 3))
    expected = pair_by_key(left, right, ["k"], keep_unpaired=True).collect()
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    assert not skew.find_hot_keys(left, ["k"]).complete
    assert_same_rows(pair_by_key(left, right, ["k"], keep_unpaired=True), expected)


def test_salted_join_equals_left_join_and_spreads_the_hot_key(spark, as_if_large):
    df = spark.range(4000).select(
        "id", F.when(F.col("id") < 10, F.col("id")).otherwise(3).alias("k")
    )
    lookup_df = spark.range(5).select(
        F.col("id").alias("k"), (F.col("id") * 10).alias("v")
    )
    joined = skew.salted_left_join(
        df, lookup_df, ["k"], skew.find_hot_keys(df, ["k"]), ["id"]
    )
    assert_same_rows(joined, df.join(lookup_df, "k", "left"))
    assert (
        max(
            Counter(
                row[0] for row in joined.select(F.spark_partition_id(), "v").collect()
            ).values()
        )
        < 1500
    )


def test_hot_keys_exceeding_the_list_limit_are_still_salted(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    df = spark.range(6000).select(
        "id",
        F.when(F.col("id") < 10, F.col("id")).otherwise(F.col("id") % 3).alias("k"),
    )
    lookup_df = spark.range(5).select(
        F.col("id").alias("k"), (F.col("id") * 10).alias("v")
    )
    joined = skew.salted_left_join(
        df, lookup_df, ["k"], skew.find_hot_keys(df, ["k"]), ["id"]
    )
    assert_same_rows(joined, df.join(lookup_df, "k", "left"))
    assert (
        max(Counter(joined.select(F.spark_partition_id(), "k", "v").collect()).values())
        < 1000
    )


def test_tiled_join_equals_inner_join_and_spreads_a_many_to_many_key(
    spark, as_if_large
):
    left, right = (
        spark.range(60).selectExpr("if(id < 40, 0, id % 50) AS k", f"id AS {name}")
        for name in "ab"
    )
    joined = skew.join_in_tiles(left, right, ["k"], max_repeats=60)
    assert_same_rows(joined, left.join(right, "k"))
    assert (
        max(
            Counter(
                row[0]
                for row in joined.select(F.spark_partition_id(), "a", "b").collect()
            ).values()
        )
        < 500
    )


@pytest.mark.parametrize("merge_small_partitions", [False, True])
def test_repeat_rows_spreads_large_counts_across_partitions(
    spark, as_if_large, merge_small_partitions
):
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_small_partitions}
    ):
        repeated = skew.repeat_rows(
            create_small_df(
                spark, [("a", 601), (None, 1), ("b", 6)], "s string, n bigint"
            ),
            "n",
        )
        assert_same_rows(repeated, [("a",)] * 601 + [(None,)] + [("b",)] * 6)
        assert repeated.select(F.spark_partition_id()).distinct().count() > 4


def test_pairing_keeps_every_row_exactly_once(spark, any_size):
    left, right = random_rows(4), random_rows(5, 150)
    pairs = pair_by_key(
        create_small_df(spark, left, SCHEMA),
        create_small_df(spark, right, SCHEMA),
        ["k"],
        keep_unpaired=True,
    )
    assert_same_rows(pairs.filter("in_left").select("k", "left_row.*"), left)
    assert_same_rows(pairs.filter("in_right").select("k", "right_row.*"), right)
    assert pairs.filter("in_left AND in_right AND k IS NULL").isEmpty()


def test_cell_diff_is_symmetric_and_independent_of_row_order(spark, any_size):
    def diff_cells(left, right):
        return differing_cells(
            pair_by_key(
                create_small_df(spark, left, SCHEMA),
                create_small_df(spark, right, SCHEMA),
                ["k"],
            )
        )

    left, right = random_rows(6), random_rows(7)
    swapped = diff_cells(right[::-1], left[::-1]).select(
        "k", "occurrence", "column_name", "right_value", "left_value"
    )
    assert_same_rows(diff_cells(left, right), swapped)
    assert diff_cells(left, left[::-1]).isEmpty()


def test_one_missing_key_shifts_all_later_positions(spark):
    left = create_small_df(spark, [(1, "a"), (2, "b"), (3, "c")], "k int, s string")
    right = create_small_df(spark, [(4, "c"), (3, "c"), (1, "A")], "k int, s string")
    expected = [(1, 2, "k", "2", "3"), (1, 2, "s", "b", "c"), (2, 3, "k", "3", "4")]
    assert_same_rows(diff_cells_by_position(left, right, ["k"]), expected)
    assert diff_cells_by_position(left, right.filter("k > 1"), ["k"]).isEmpty()


def test_missing_and_added_key_at_the_same_position_do_not_end_a_shift_run(
    spark, any_size
):
    left, right = (
        create_small_df(spark, zip(ids), "k int")
        for ids in ([0, 1, 2, 3, 5, 7, 8, 9], [1, 2, 4, 5, 6, 7, 9])
    )
    assert_same_rows(find_shift_runs(left, right, "k"), [(1, 5, -1, 3), (9, 9, -1, 1)])


def test_compare_tables_equals_positional_diff_when_keys_are_equal(spark, any_size):
    rows = random_rows(8)
    changed_rows = [(old[0], *new[1:]) for old, new in zip(rows, random_rows(9))]
    left = create_small_df(spark, rows, SCHEMA)
    right = create_small_df(spark, changed_rows, SCHEMA)
    comparison = compare_tables(left, right, ["k"], {"k": EXACT})
    expected = (
        differing_cells(pair_by_position(left, right, ["k"]))
        .drop("row_index")
        .collect()
    )
    assert_same_rows(comparison.findings, expected)
    assert comparison.verdict == Verdict("MISMATCH", 200, 200, len(expected))


def test_count_mismatch_reports_null_and_missing_keys_but_not_extra_duplicates(
    spark, tmp_path
):
    left, right = (
        create_small_df(spark, zip(keys), "k int")
        for keys in ([1, 1, 2, 2, None], [1, 3, None])
    )
    comparison = compare_tables(left, right, ["k"], output=str(tmp_path / "findings"))
    assert comparison.verdict == Verdict("COUNT_MISMATCH", 5, 3, None, 3, 2)
    expected = [
        ("right", 2),
        ("right", 2),
        ("right", None),
        ("left", 3),
        ("left", None),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "findings")), expected)
    assert compare_tables(left, left, ["k"]).verdict == Verdict("MATCH", 5, 5, 0)
    assert compare_tables_by_key(left, right, ["k"]).verdict == KeyedVerdict(
        "MISMATCH", 1, 4, 2, 0, 0
    )


def test_columns_are_matched_by_position_and_skipped_columns_are_reported(spark):
    left = spark.sql("SELECT 1 AS k, 2.0D AS x, 1.00 AS price")
    right = spark.sql("SELECT '1' AS id, 2 AS y, 9.99 AS cost, 'more' AS extra")
    comparison = compare_tables(left, right, ["k"])
    assert (comparison.verdict.status, comparison.skipped_columns) == (
        "MATCH",
        ["price"],
    )
    assert_same_rows(
        compare_tables(left, right, ["k"], {"price": EXACT}).findings,
        [(1, "price", "1.00", "9.99")],
    )


def test_invalid_arguments_are_rejected(spark):
    df = spark.sql("SELECT 1 AS k, 2 AS x")
    cases = [
        (df, [], None),
        (df, ["y"], None),
        (df.drop("x"), ["k"], None),
        (df, ["k"], {"y": EXACT}),
    ]
    for right, keys, rules in cases:
        with pytest.raises(ValueError):
            compare_tables(df, right, keys, rules)


def test_columns_may_use_special_characters_and_internal_names(spark, any_size):
    names = ["a.b", "c `d`", "occurrence", "left_row"]
    left = spark.range(20).select(F.lit(1), "id", "id", "id").toDF(*names)
    right = left.withColumn(
        "occurrence", F.when(F.col("occurrence") > 0, F.col("occurrence"))
    )
    assert_same_rows(
        compare_tables(left, right, ["a.b"]).findings, [(1, "occurrence", "0", None)]
    )
    assert compare_tables_by_key(left, right, names[:2]).verdict == KeyedVerdict(
        "MISMATCH", 20, 0, 0, 1, 1
    )


def test_pair_by_key_rejects_reserved_key_names(spark):
    df = spark.sql("SELECT 1 AS Occurrence, 2 AS x")
    with pytest.raises(ValueError, match="other names"):
        pair_by_key(df, df, ["Occurrence"])


def test_key_only_tables_can_be_compared(spark, any_size):
    left, right = (
        create_small_df(spark, zip(keys), "k int")
        for keys in ([1] * 9 + [2], [1] * 8 + [2, 3])
    )
    assert compare_tables(left, left, ["k"]).verdict == Verdict("MATCH", 10, 10, 0)
    assert compare_tables(left, right, ["k"]).verdict == Verdict("MISMATCH", 10, 10, 2)
    assert compare_tables_by_key(left, right, ["k"]).verdict == KeyedVerdict(
        "MISMATCH", 9, 1, 1, 0, 0
    )


def test_unorderable_columns_are_skipped(spark, any_size):
    left = spark.range(10).selectExpr(
        "1 AS k", "map('a', id) AS tags", "array(struct(map(1, 2))) AS deep", "id AS x"
    )
    for right, n_mismatches in [(left, 0), (left.withColumn("k", F.lit(2)), 10)]:
        comparison = compare_tables(left, right, ["k"])
        assert (comparison.verdict.n_mismatches, comparison.skipped_columns) == (
            n_mismatches,
            ["tags", "deep"],
        )


def test_wide_tables_can_be_compared(spark):
    data_types = ["double", "string", "int"] * 50
    columns = [
        F.col("id").cast(data_type).alias(f"c{index}")
        for index, data_type in enumerate(data_types)
    ]
    left = spark.range(50).select("id", *columns)
    right = left.withColumn("c148", F.when(F.col("id") != 7, F.col("c148")))
    assert_same_rows(
        compare_tables(left, right, ["id"]).findings, [(7, "c148", "7", None)]
    )
    statuses = row_status(pair_by_primary_key(left, right, ["id"], "full"))
    assert_same_rows(statuses.filter("status != 'SAME'"), [(7, "CHANGED", 1, "c148")])


@pytest.mark.parametrize("by_name", [False, True])
def test_numeric_columns_with_a_rule_are_compared_in_the_wider_type(spark, by_name):
    left = spark.sql(
        "SELECT 1 AS k, 1.00::DECIMAL(12, 2) AS price, 10 AS n, NULL::INT AS lost"
    )
    right = spark.sql(
        "SELECT 1 AS k, 1.0049::DECIMAL(12, 4) AS price, 10.5D AS n, 2.5 AS lost"
    )
    rules = {"price": EXACT, "n": Rule(tolerance=1), "lost": EXACT}
    findings = compare_tables(left, right, ["k"], rules, by_name=by_name).findings
    assert_same_rows(
        findings, [(1, "price", "1.0000", "1.0049"), (1, "lost", None, "2.5")]
    )


@pytest.mark.parametrize(
    "rules",
    [
        {"s": Rule(tolerance=1)},
        {"d": Rule(decimals=0)},
        {"k": Rule(case_sensitive=True)},
    ],
)
def test_rule_incompatible_with_column_type_is_rejected(spark, rules):
    df = spark.sql("SELECT 1 AS k, 'a' AS s, current_date() AS d")
    with pytest.raises(ValueError, match="cannot be applied"):
        compare_tables(df, df, ["k"], rules)


def test_key_names_are_case_insensitive_and_may_collide_with_findings_columns(spark):
    names = ["kind", "column_name", "n_rows", "left_rows", "Occurrence"]
    left = spark.range(3).select(*["id"] * 6).toDF(*names, "x")
    right = left.withColumn("x", F.least("x", F.lit(1)))
    keys = [name.upper() for name in names]
    keyed_findings = compare_tables_by_key(left, right, keys).findings
    assert keyed_findings.columns[:4] == [
        "kind",
        "key_kind",
        "key_column_name",
        "n_rows",
    ]
    assert_same_rows(keyed_findings, [("CELL", *[2] * 5, 1, "x", "2", "1")])
    assert_same_rows(
        compare_tables(left, right.filter("kind > 0"), keys).findings,
        [("right", *[0] * 5)],
    )
    with pytest.raises(ValueError, match="exactly one"):
        compare_tables(*[spark.sql("SELECT 1 AS k, 2 AS K")] * 2, ["k"])
    for name in names[:2]:
        with pytest.raises(ValueError, match="other names"):
            all_findings(pair_by_primary_key(left, right, [name]))


def test_columns_can_be_matched_by_name_via_api_and_cli(spark, tmp_path, capsys):
    left = spark.sql("SELECT 1 AS k, 'a' AS s, 2 AS old")
    right = spark.sql("SELECT 0 AS new, 'A' AS S, '1' AS K")
    comparison = compare_tables(left, right, ["K"], by_name=True)
    assert (comparison.verdict.status, comparison.only_left, comparison.only_right) == (
        "MATCH",
        ["old"],
        ["new"],
    )
    paths = [str(tmp_path / name) for name in ("left", "right", "findings")]
    for df, path in zip((left, right), paths):
        df.write.parquet(path)
    assert main(["tables", *paths, "--key", "k", "--by-name"], spark) == 0
    assert "only in the left table: old" in capsys.readouterr().out
