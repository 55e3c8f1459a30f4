"""Tests for mismatch classification reports against hand-computed expected rows."""

import logging
from datetime import date, datetime, timedelta
from math import inf

from counterpart import pair_by_primary_key
from counterpart.operators.details import (
    classify_numeric_mismatches,
    count_timestamp_shifts,
)
from counterpart.queries.products import drifted_schema_diff
from counterpart.runtime.workspace import create_small_df
from tests.support import assert_same_rows


def make_paired_df(spark, cases, data_type):
    input_dfs = (
        create_small_df(
            spark, enumerate(case[side] for case in cases), f"k int, x {data_type}"
        )
        for side in (0, 1)
    )
    return pair_by_primary_key(*input_dfs, ["k"])


def test_every_numeric_mismatch_kind_is_classified(spark):
    cases = [
        (None, 1.0, "ONE_NULL"),
        (1.0, inf, "OUT_OF_RANGE"),
        (1e12, 1.0, "OUT_OF_RANGE"),
        (0.04, 0.0, "ZEROED"),
        (0.02, -0.02, "SIGN_FLIPPED"),
        (10.0, 10.05, "SMALL"),
        (12.34, 1234.0, "POINT_MOVED"),
        (1234.56, 1.23, "POINT_MOVED"),
        (10.0, 10.06, "OTHER"),
        (0.0, 5.0, "OTHER"),
        (1.0, 10000.0, "OTHER"),
        (10.0, 10.01, None),
    ]
    actual = classify_numeric_mismatches(make_paired_df(spark, cases, "double")).select(
        "left_value", "right_value", "kind"
    )
    assert_same_rows(actual, cases[:-1])


def test_timestamp_shifts_report_counts_and_affected_dates(spark):
    noon = datetime(2024, 3, 1, 12)
    night = datetime(2024, 3, 9, 23)
    two_hours = timedelta(hours=2)
    before_dst_start = datetime(2024, 3, 10, 1, 30)
    cases = [
        (timestamp, timestamp + two_hours)
        for timestamp in (noon, night, before_dst_start)
    ]
    cases += [(noon, noon - timedelta(microseconds=1)), (noon, noon), (noon, None)]
    expected = [
        (7_200_000_000, 3, 1, date(2024, 3, 1), date(2024, 3, 10)),
        (-1, 1, 0, noon.date(), noon.date()),
    ]
    assert_same_rows(
        count_timestamp_shifts(make_paired_df(spark, cases, "timestamp_ntz"), "x"),
        expected,
    )


def test_schema_drift_logs_unmatched_columns_and_failed_casts(spark, tmp_path, caplog):
    left = create_small_df(
        spark,
        [("a", 12.5, 1, "x"), ("b", 1.0, 2, "y")],
        "sku string, price double, stock int, origin string",
    )
    right_rows = [
        ("a", 2**40, "12,5", "top"),
        ("b", 2, "n/a", None),
        ("c", None, None, None),
    ]
    right = create_small_df(
        spark, right_rows, "sku string, stock bigint, price string, shelf string"
    )
    for side, df in (("left", left), ("right", right)):
        df.write.parquet(str(tmp_path / f"products_{side}.parquet"))
    with caplog.at_level(logging.WARNING):
        cell_diffs = drifted_schema_diff(spark, str(tmp_path)).select(
            "sku", "column_name", "right_value"
        )
    assert_same_rows(
        cell_diffs, [("a", "price", None), ("a", "stock", None), ("b", "price", None)]
    )
    assert caplog.messages == [
        "columns only on the left: ['origin']; only on the right: ['shelf']",
        "right values that did not convert, by column: {'price': 2, 'stock': 1}",
    ]
