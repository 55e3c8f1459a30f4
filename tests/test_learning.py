"""Tests that evaluate the ML models on held-out rows or injected faults."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from counterpart import pair_by_primary_key
from counterpart.learning import linkage
from counterpart.learning.blocking import MAX_BLOCK_SIDE, candidate_pairs
from counterpart.learning.clusters import cluster_mismatches
from counterpart.learning.explanations import by_day, by_magnitude, explain_mismatches
from counterpart.learning.linkage import link_records
from counterpart.learning.triage import build_difference_features, triage_differences
from counterpart.queries import accounts_sql, models
from counterpart.queries.rules_sql import ACCOUNT_COLUMNS
from counterpart.runtime.workspace import create_small_df
from tests.support import assert_same_rows, run_sql, settings

CHANGED = f"(SELECT account_id, differing_columns FROM ({accounts_sql.ROW_STATUSES}) WHERE status = 'CHANGED')"


def area_under_curve(scores) -> float:
    defect_scores, harmless_scores = (
        np.array(
            [
                row.defect_score
                for row in scores
                if row.split == "test" and row.label == label
            ]
        )
        for label in ("defect", "harmless")
    )
    return (np.sign(defect_scores[:, None] - harmless_scores).mean() + 1) / 2


def test_triage_scores_every_changed_account_with_latest_label(spark, data_dir):
    scores = models.learn_mismatch_triage(spark, str(data_dir)).collect()
    labels_sql = f"""SELECT account_id, last(verdict ORDER BY reviewed_at, review_id) FROM {CHANGED}
        LEFT JOIN (FROM account_reviews WHERE verdict IN ('defect', 'harmless')) USING (account_id) GROUP BY 1"""
    assert_same_rows([row[:2] for row in scores], run_sql(data_dir, labels_sql)[1])
    assert all(
        0 <= row.defect_score <= 1
        and (row.split == "unlabelled") == (row.label is None)
        for row in scores
    )


def test_triage_ranks_held_out_defects_above_harmless_rows(spark, data_root, capsys):
    scores = models.learn_mismatch_triage(spark, str(data_root / "sf0.1")).collect()
    splits = [row.split for row in scores if row.label]
    assert 0.15 < splits.count("test") / len(splits) < 0.25
    assert area_under_curve(scores) >= 0.85
    assert "test_auc" in capsys.readouterr().out


def test_difference_features_distinguish_small_edit_from_full_replacement(spark):
    note = " ".join(map(str, range(300)))
    left = create_small_df(spark, [(1, note), (2, note)], "id int, note string")
    right = create_small_df(
        spark, [(1, "x" * 9 + note[9:]), (2, "x" * len(note))], "id int, note string"
    )
    features = dict(
        build_difference_features(pair_by_primary_key(left, right, ["id"])).collect()
    )
    assert features[1][-1] < 0.1 and features[2][-1] == 1


def test_triage_learns_difference_magnitude_and_saves_model(spark, tmp_path):
    left = spark.range(300).selectExpr("id", "100.0D AS x")
    pairs = pair_by_primary_key(
        left, left.selectExpr("id", "if(id % 3 = 0, 9000.0D, 100.05D) AS x"), ["id"]
    )
    verdict_expr = "if(id % 3 = 0, 'defect', 'harmless') AS verdict"
    reviews_df = left.selectExpr(
        "id", "id AS review_id", "0 AS reviewed_at", verdict_expr
    )
    assert triage_differences(pairs, reviews_df, str(tmp_path / "model")).test_auc == 1
    assert RandomForestClassificationModel.load(str(tmp_path / "model")).numClasses == 2
    [metrics] = spark.read.parquet(str(tmp_path / "model" / "quality")).collect()
    assert metrics.test_auc == 1 and min(metrics[1:]) > 0 and sum(metrics[1:]) == 300

    single_class = triage_differences(
        pairs, reviews_df.filter("verdict = 'defect'"), str(tmp_path / "none")
    )
    assert (
        single_class.test_auc is None
        and single_class.scores.select("defect_score").distinct().count() == 1
    )


def test_links_are_one_to_one_between_unmatched_accounts(spark, data_dir):
    links = models.learn_record_links(spark, str(data_dir)).collect()
    left_only, right_only = (
        run_sql(
            data_dir,
            f"SELECT account_id FROM accounts_{side} ANTI JOIN accounts_{other} USING (account_id)",
        )[1]
        for side, other in (("left", "right"), ("right", "left"))
    )
    assert_same_rows([row[:1] for row in links], left_only)
    linked_right_ids = [(row.right_id,) for row in links if row.right_id is not None]
    assert len(linked_right_ids) == len(set(linked_right_ids)) and set(
        linked_right_ids
    ) <= set(right_only)
    assert all(
        row.score is None if row.right_id is None else 0.5 < row.score <= 1
        for row in links
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_linkage_recovers_key_changes_without_reading_change_log(
    spark, data_root, scale
):
    folder = data_root / scale
    links = {
        row[:2]
        for row in models.learn_record_links(spark, str(folder)).collect()
        if row.right_id is not None
    }
    left, right = (
        {
            key: attrs
            for key, *attrs in run_sql(
                folder, f"SELECT account_id, opened_on, owner_ref FROM {table}"
            )[1]
        }
        for table in ("accounts_left", "accounts_right")
    )
    key_changes = run_sql(folder, accounts_sql.RESOLVED_MOVES)[1]
    left_only = left.keys() - right.keys()
    right_only = right.keys() - left.keys()
    true_links = {
        (old, new)
        for old, new, *_ in key_changes
        if old in left_only and new in right_only
    }
    assert len(links & true_links) >= 0.95 * len(true_links) > 0
    false_links = [
        link
        for link in links
        if all(a != b for a, b in zip(left[link[0]], right[link[1]]))
    ]
    assert len(false_links) <= max(1, 0.01 * len(links))


def test_duplicate_records_are_linked_one_to_one(spark, as_if_large):
    left = spark.range(2000).selectExpr(
        "id", *[f"md5(concat(least(id, 1900), '{name}')) AS {name}" for name in "abc"]
    )
    right = left.withColumn("id", F.expr("if(id < 1890, id, 9000 - id)"))
    links = link_records(left, right, "id").collect()
    assert sorted(row.right_id for row in links) == list(range(7001, 7111))
    assert all(
        row.right_id == 9000 - row.left_id for row in links if row.left_id < 1900
    )


@pytest.mark.parametrize("n_lost", [30, 3000])
def test_linkage_combines_low_cardinality_columns_at_any_scale(spark, n_lost):
    def build_df(start: int, end: int, rekey_expr: str):
        exprs = [
            f"pmod(hash(id, {i}) + int({rekey_expr} AND id % 20 = {i}), 4) AS c{i}"
            for i in range(20)
        ]
        return spark.range(start, end).selectExpr(
            f"if({rekey_expr}, id + 1000000, id) AS id", *exprs
        )

    left = build_df(0, 4 * n_lost, "false")
    right = build_df(-n_lost, 4 * n_lost, f"id < {n_lost}")
    links = link_records(left, right, "id").collect()
    assert (
        sum(row.right_id == row.left_id + 1_000_000 for row in links) >= 0.99 * n_lost
    )


def test_oversized_block_is_split_on_more_columns_instead_of_truncated(spark):
    n_rows = 10 * MAX_BLOCK_SIDE
    left, right = (
        spark.range(n_rows).selectExpr(
            "id AS content", f"array('a', 'b', 'c', string(id), '{side}') AS texts"
        )
        for side in ("left", "right")
    )
    misleading_weights = [9, 9, 9, 0, 9]
    assert_same_rows(
        candidate_pairs(left, right, misleading_weights, n_rows),
        [(i, i) for i in range(n_rows)],
    )


@pytest.mark.parametrize("n_changed", [2, 3])
def test_blocking_tolerates_multiple_changed_cells_at_ten_million_rows(
    spark, n_changed
):
    changes = list(combinations(range(12), n_changed))

    def build_df(suffix: str):
        texts = [
            [f"{i}{suffix * (col_idx in changed)}" for col_idx in range(12)]
            for i, changed in enumerate(changes)
        ]
        return create_small_df(
            spark, enumerate(texts), "content bigint, texts array<string>"
        )

    candidates = candidate_pairs(
        build_df(""), build_df("?"), [2.5] * 12, 10_000_000
    ).collect()
    assert len(candidates) == len(changes)
    assert_same_rows(candidates, [(i, i) for i in range(len(changes))])


def test_blocking_yields_same_links_as_cross_join_on_low_cardinality_data(
    spark, monkeypatch
):
    # Synthetic records, with cells randomly modified or set to null on the right side.
    def build_df(is_right: bool):
        def build_column_expr(i: int) -> str:
            fault_expr = f"if({is_right}, pmod(hash(id, {i}, 1), 40), -1)"
            number_expr = f"pmod(hash(id, {i}) + int({fault_expr} BETWEEN 1 AND 8), 8)"
            value_expr = (
                f"concat({number_expr}, ' w', pmod(hash(id, {i}, 2), 2))"
                if i < 3
                else number_expr
            )
            return f"if({fault_expr} = 0, NULL, {value_expr}) AS c{i}"

        return spark.range(3000).selectExpr(
            f"if({is_right} AND id < 800, id + 9000, id) AS id",
            *map(build_column_expr, range(12)),
        )

    def cross_join_candidates(left, right, *_):
        return (
            left.select("content")
            .toDF("left_content")
            .crossJoin(right.select("content").toDF("right_content"))
        )

    links = set(link_records(build_df(False), build_df(True), "id").dropna().collect())
    monkeypatch.setattr(linkage, "candidate_pairs", cross_join_candidates)
    expected = set(
        link_records(build_df(False), build_df(True), "id").dropna().collect()
    )
    assert len(links & expected) == len(expected) == len(links) > 700


def test_rare_patterns_cluster_separately_from_over_a_thousand_frequent_patterns(spark):
    fault_mask = "if(id < 4096, id % 1024, shiftleft(1099511627775, 10) + id % 32)"
    left = spark.range(4096 + 32).selectExpr("id", *(f"0L AS c{i}" for i in range(50)))
    right = left.selectExpr(
        "id", *(f"shiftright({fault_mask}, {i}) & 1 AS c{i}" for i in range(50))
    )
    clusters_df = cluster_mismatches(
        pair_by_primary_key(left, right, ["id"]), max_clusters=2
    )
    assert_same_rows(
        clusters_df.select(F.col("id") >= 4096, "cluster").distinct(),
        [(False, 0), (True, 1)],
    )


def test_every_account_is_assigned_to_nearest_centroid(spark, data_dir):
    rows = models.cluster_mismatch_causes(spark, str(data_dir)).collect()
    assert_same_rows([row[:2] for row in rows], run_sql(data_dir, f"FROM {CHANGED}")[1])
    vectors = np.array(
        [[name in row.pattern.split(",") for name in ACCOUNT_COLUMNS] for row in rows],
        dtype=float,
    )
    vectors_by_cluster = defaultdict(list)
    for row, vector in zip(rows, vectors):
        vectors_by_cluster[row.cluster].append(vector)
    centroids = {
        cluster: np.mean(group, axis=0) for cluster, group in vectors_by_cluster.items()
    }
    assert set(centroids) <= set(range(8))
    for row, vector in zip(rows, vectors):
        distances = {
            cluster: ((vector - centroid) ** 2).sum()
            for cluster, centroid in centroids.items()
        }
        assert (
            row.distance
            == pytest.approx(distances[row.cluster])
            == min(distances.values())
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_explain_variance_and_are_independent_of_partitioning(
    spark, data_root, scale
):
    rows = models.cluster_mismatch_causes(spark, str(data_root / scale)).collect()
    vectors = np.array(
        [[name in row.pattern.split(",") for name in ACCOUNT_COLUMNS] for row in rows],
        dtype=float,
    )
    assert (
        sum(row.distance for row in rows)
        <= 0.55 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        assert_same_rows(
            models.cluster_mismatch_causes(spark, str(data_root / scale)), rows
        )


def test_explain_mismatches_finds_injected_faults_and_ignores_noise(spark):
    left = spark.range(30_000).selectExpr(
        "id",
        "array('card', 'cash', NULL)[pmod(hash(id, 1), 3)] AS channel",
        "DATE '2024-01-01' + pmod(hash(id, 2), 60) AS day",
        "pow(10, pmod(hash(id, 3), 5)) * 2 AS amount",
        *(f"0 AS {name}" for name in ("recoded", "cut", "noisy", "clean")),
    )
    fault_exprs = {
        "recoded": "channel <=> 'cash' AND day >= '2024-02-01' OR day BETWEEN '2024-01-10' AND '2024-01-12'",
        "cut": "channel IS NULL AND amount > 1000",
        "noisy": "false",
    }
    noise_expr = "pmod(hash(id, 4), 100) = 0"
    right = left.withColumns(
        {
            name: F.expr(f"int({fault} OR {noise_expr})")
            for name, fault in fault_exprs.items()
        }
    )
    pairs = pair_by_primary_key(left, right, ["id"])
    rules_df = explain_mismatches(
        pairs, ["channel"], [by_day("day"), by_magnitude("amount")]
    )
    expected = [
        ("cut", 1, "channel IS NULL AND abs(amount) >= 1000", 1.0),
        ("recoded", 1, "channel = 'cash' AND day >= '2024-02-01'", 1.0),
        ("recoded", 2, "day >= '2024-01-10' AND day < '2024-01-13'", 1.0),
    ]
    assert_same_rows(
        rules_df.select("column_name", "rank", "rule", "mismatch_rate"), expected
    )
    for rule in rules_df.filter("rank = 1").collect():
        assert left.filter(rule.rule).count() == rule.n_pairs


def test_ledger_rules_identify_elevated_mismatch_rates(spark, data_dir):
    for rule in models.explain_mismatch_rules(spark, str(data_dir)).collect():
        assert (
            rule.rule
            and rule.mismatch_rate
            == rule.n_mismatches / rule.n_pairs
            > rule.rate_elsewhere
        )
