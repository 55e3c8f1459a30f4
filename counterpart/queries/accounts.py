"""Jobs that compare the two dumps of the accounts table. Both databases enforce its primary key."""

from pyspark.sql import DataFrame, SparkSession

from counterpart.functions.rules import EXACT, IGNORE, Rule
from counterpart.operators import (
    cells,
    details,
    fingerprints,
    moves,
    positions,
    similarity,
    sketches,
)
from counterpart.operators.pairing import pair_by_primary_key
from counterpart.queries.tables import ACCOUNT_KEY, read_accounts, read_table

CUSTOM_RULES = {
    "balance": Rule(decimals=0, tolerance=5),
    "rate": Rule(decimals=3, tolerance=0),
    "holder": Rule(case_sensitive=True),
    "updated_at": EXACT,
    "note": IGNORE,
    "branch_no": IGNORE,
}


def load_account_pairs(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Join the left and right accounts on ID; a ``full`` join keeps accounts missing from either side."""
    return pair_by_primary_key(*read_accounts(spark, data_dir), ACCOUNT_KEY, how)


def keyed_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ under the default rules between rows with the same key."""
    return cells.differing_cells(load_account_pairs(spark, data_dir))


def custom_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ under custom per-column rules."""
    return cells.differing_cells(load_account_pairs(spark, data_dir), CUSTOM_RULES)


def row_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and changed columns for each key."""
    return cells.row_status(load_account_pairs(spark, data_dir, "full"))


def double_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balance and rate mismatches with their numeric differences."""
    return details.compute_double_diffs(load_account_pairs(spark, data_dir))


def number_error_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify balance and rate mismatches as zeroed values, sign flips, decimal point shifts or other errors."""
    return details.classify_numeric_mismatches(load_account_pairs(spark, data_dir))


def text_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify string mismatches as missing values, whitespace, Unicode normalization, truncation or real changes."""
    return details.classify_text_mismatches(load_account_pairs(spark, data_dir))


def exact_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return integer and boolean mismatches, plus credit limit mismatches, which the default rules skip."""
    return details.find_exact_mismatches(load_account_pairs(spark, data_dir))


def tolerated_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the differences tolerated by the comparison rules, by column and reason."""
    return details.count_tolerated_cells(
        load_account_pairs(spark, data_dir), "account_id"
    )


def positional_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ between rows at the same position in key order."""
    return positions.diff_cells_by_position(
        *read_accounts(spark, data_dir), ACCOUNT_KEY
    )


def position_shift_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous ranges in which a positional comparison misaligns rows."""
    return positions.find_shift_runs(*read_accounts(spark, data_dir), "account_id")


def narrow_differing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find progressively narrower key ranges containing differences, so only those ranges need to be fetched."""
    return fingerprints.find_differing_ranges(
        *read_accounts(spark, data_dir), "account_id"
    )


def sampled_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's mismatch rate from a 10% sample of the keys."""
    return sketches.estimate_mismatch_rates(
        *read_accounts(spark, data_dir), ACCOUNT_KEY
    )


def resolve_moved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the final ID of each renumbered account."""
    return moves.resolve_moves(read_table(spark, data_dir, "account_moves"))


def diff_across_moved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each left account with its matching right account after ID remapping."""
    pairs = moves.pair_across_moves(
        *read_accounts(spark, data_dir),
        "account_id",
        resolve_moved_keys(spark, data_dir)
    )
    return (
        cells.row_status(pairs)
        .drop("differing_columns")
        .replace("ONLY_LEFT", "MISSING", "status")
    )


def similar_unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match accounts that exist on only one side by holder and address."""
    left, right = read_accounts(spark, data_dir)
    only_left = left.join(right, ACCOUNT_KEY, "left_anti")
    only_right = right.join(left, ACCOUNT_KEY, "left_anti")
    return similarity.find_similar_rows(
        only_left, only_right, "account_id", ["holder", "address"]
    )
