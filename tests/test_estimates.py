"""Tests that sketches, samples and digests stay within their documented error bounds."""

import math
from collections import defaultdict

from counterpart.operators.fingerprints import fingerprint_groups
from counterpart.operators.bloom import build_bloom_filter, find_absent_keys
from counterpart.queries import accounts, accounts_sql, postings, postings_sql
from counterpart.runtime.workspace import materialize, create_small_df
from tests.support import run_sql


def test_key_overlap_is_within_two_percent(spark, data_dir):
    estimates = postings.approx_key_overlap(spark, str(data_dir)).collect()
    assert sorted(row.key_columns for row in estimates) == [
        "account_id",
        "account_id,entry_no",
    ]
    for key_columns, *cardinalities, overlap in estimates:
        left_keys, right_keys = (
            {
                key
                for key in run_sql(
                    data_dir, f"SELECT {key_columns} FROM postings_{side}"
                )[1]
                if None not in key
            }
            for side in ("left", "right")
        )
        for estimate, exact_count in zip(
            cardinalities,
            (len(left_keys), len(right_keys), len(left_keys | right_keys)),
        ):
            assert abs(estimate - exact_count) <= max(2, 0.02 * exact_count)
        assert overlap == max(cardinalities[0] + cardinalities[1] - cardinalities[2], 0)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    diffs = defaultdict(list)
    for currency, diff in run_sql(
        data_dir, f"FROM ({postings_sql.AMOUNT_DIFFS}) WHERE gap > 1 ORDER BY gap"
    )[1]:
        diffs[currency].append(diff)
    quantiles = postings.approx_gap_quantiles(spark, str(data_dir)).collect()
    assert len(quantiles) == len(diffs) * len(postings.DIFF_PERCENTILES)
    for currency, percentile, n_pairs, diff_cents in quantiles:
        assert n_pairs == len(diffs[currency])
        ranks = [
            rank
            for rank, diff in enumerate(diffs[currency], start=1)
            if diff == diff_cents
        ]
        assert (
            min(abs(rank - n_pairs * percentile / 100) for rank in ranks)
            <= 0.005 * n_pairs + 1
        )


def test_sampled_mismatch_rates_are_within_sampling_error(spark, data_dir):
    [(n_pairs,)] = run_sql(data_dir, f"SELECT count(*) FROM {accounts_sql.INNER_JOIN}")[
        1
    ]
    mismatch_counts_sql = (
        f"SELECT column_name, count(*) FROM ({accounts_sql.DIFFERING_CELLS}) GROUP BY 1"
    )
    mismatch_counts = dict(run_sql(data_dir, mismatch_counts_sql)[1])
    rates = accounts.sampled_mismatch_rates(spark, str(data_dir)).collect()
    assert len(rates) == 11
    for name, n_sampled, _, estimate in rates:
        assert abs(n_sampled - n_pairs / 10) <= 1.5 * math.sqrt(n_pairs) + 1
        if n_sampled:
            true_rate = mismatch_counts.get(name, 0) / n_pairs
            assert (
                abs(estimate - true_rate)
                <= 5 * math.sqrt(true_rate * (1 - true_rate) / n_sampled)
                + 3 / n_sampled
            )
        else:
            assert estimate is None


def test_missing_key_screening_has_high_recall_and_perfect_precision(spark, data_dir):
    expected = {
        row
        for row in run_sql(data_dir, postings_sql.MISSING_KEYS)[1]
        if None not in row
    }
    actual = [
        tuple(row)
        for row in postings.screen_missing_keys(spark, str(data_dir)).collect()
    ]
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    for side in ("left", "right"):
        missing_keys = {row for row in expected if row[0] == side}
        assert len(missing_keys - set(actual)) <= max(3, 0.03 * len(missing_keys))


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, any_size):
    bloom_df = materialize(build_bloom_filter(spark.range(100_000), ["id"]))
    absent_df = find_absent_keys(spark.range(200_000), ["id"], bloom_df)
    assert bloom_df.count() < 3000
    assert absent_df.filter("id < 100000").isEmpty()
    assert absent_df.count() > 99_000


def test_digests_detect_duplicate_rows_and_shifted_text_but_ignore_row_order(spark):
    cases = {
        "plain": [("a", None, 0.0), ("b", "c", float("nan"))],
        "reordered": [("b", "c", float("nan")), ("a", None, -0.0)],
        "row added twice": [
            ("a", None, 0.0),
            ("b", "c", float("nan")),
            ("x", "y", 1.0),
            ("x", "y", 1.0),
        ],
        "value moved": [(None, "a", 0.0), ("b", "c", float("nan"))],
        "text moved": [("a", None, 0.0), ("bc", "", float("nan"))],
    }
    rows = [(name, *row) for name, case_rows in cases.items() for row in case_rows]
    df = create_small_df(spark, rows, "name string, a string, b string, x double")
    case_dfs = {name: df.filter(df.name == name).drop("name") for name in cases}
    digests = {
        name: fingerprint_groups(case_df, []).first().digest
        for name, case_df in case_dfs.items()
    }
    assert digests["plain"] == digests["reordered"]
    assert len(set(digests.values())) == len(cases) - 1
