"""Jobs on the two ledgers, whose keys may be duplicated or null and are heavily skewed by the clearing account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpart.operators import (
    amounts,
    cells,
    details,
    fingerprints,
    keys,
    leftovers,
    profiles,
    sketches,
    summaries,
)
from counterpart.operators.bloom import build_bloom_filter, find_absent_keys
from counterpart.operators.ordering import index_rows
from counterpart.operators.pairing import left_value, pair_by_key
from counterpart.operators.references import find_orphan_references
from counterpart.queries.tables import (
    ACCOUNT_KEY,
    POSTING_KEY,
    read_accounts,
    read_postings,
    read_sides,
    read_table,
)
from counterpart.runtime.concurrency import run_concurrently
from counterpart.runtime.workspace import new_scratch_path, persist_as_parquet

TOLERANCES_IN_CENTS = (0, 1, 2, 5, 10, 100, 1000, 10000)
DIFF_PERCENTILES = (25, 50, 75, 90, 99)


def load_posting_pairs(
    spark: SparkSession, data_dir: str, up_to: str = "memo", keep_unpaired: bool = False
) -> DataFrame:
    """Pair the ledgers' rows by key, keeping the columns up to and including ``up_to``.

    Rows with a duplicate key are paired after sorting by their columns in order, so later columns only break ties.
    Pruning them does not change any pair's values and keeps them out of the shuffle.
    """
    left, right = read_postings(spark, data_dir)
    required_columns = left.columns[: left.columns.index(up_to) + 1]
    return pair_by_key(
        left.select(*required_columns),
        right.select(*required_columns),
        POSTING_KEY,
        keep_unpaired,
    )


def composite_key_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every differing cell between rows paired one-to-one on account and entry number."""
    return cells.differing_cells(load_posting_pairs(spark, data_dir))


def screened_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every differing cell and unpaired row, pairing only the entries whose hashes differ."""
    left, right = fingerprints.drop_identical_keys(
        *read_postings(spark, data_dir), POSTING_KEY
    )
    return cells.all_findings(pair_by_key(left, right, POSTING_KEY, keep_unpaired=True))


def calendar_day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries whose posting date differs between the two sides, with the size of the shift."""
    return details.find_day_shifts(
        load_posting_pairs(spark, data_dir, up_to="posted_at"), "posted_at"
    )


def timestamp_shift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile posting timestamp shifts by size, frequency and time range to detect time zone errors."""
    return details.count_timestamp_shifts(
        load_posting_pairs(spark, data_dir, up_to="posted_at"), "posted_at"
    )


def global_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every left row with its global index in key order."""
    return index_rows(read_table(spark, data_dir, "postings_left"), POSTING_KEY)


def missing_keys_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key of every row that has no matching key on the other side."""
    return keys.missing_keys(*read_postings(spark, data_dir), POSTING_KEY)


def missing_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse missing keys into ranges to distinguish dropped batches from isolated missing rows."""
    return keys.find_missing_ranges(
        *read_postings(spark, data_dir), ACCOUNT_KEY, "entry_no"
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, distinguishing exact duplicates from conflicting rows."""
    return keys.find_duplicate_keys(*read_postings(spark, data_dir), POSTING_KEY)


def count_gap_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between the ledgers' row counts by cause."""
    return keys.break_down_row_counts(*read_postings(spark, data_dir), POSTING_KEY)


def keyless_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose occurrence counts differ between the ledgers, without relying on a key."""
    return keys.compare_row_multisets(*read_postings(spark, data_dir))


def unpaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full unpaired rows, partitioned by side and reason, for reloading or deletion."""
    parents = keys.ParentTables(
        *read_accounts(spark, data_dir), key="account_id", reason="ACCOUNT_ABSENT"
    )
    unpaired = keys.find_unpaired_rows(
        *read_sides(spark, data_dir, "postings"), POSTING_KEY, parents
    )
    return persist_as_parquet(
        unpaired, new_scratch_path(spark, "unpaired"), partition_by=["side", "reason"]
    )


def column_mismatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's differing cells, including how many values changed to or from null."""
    return summaries.summarize_column_mismatches(load_posting_pairs(spark, data_dir))


def mismatch_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combinations of columns that differ together; each tends to have a single root cause."""
    patterns = summaries.count_mismatch_patterns(
        load_posting_pairs(spark, data_dir), "account_id"
    )
    return patterns.withColumnRenamed("n_owners", "n_accounts")


def top_value_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's ten most frequent value changes, which reveal recoded categories and wrong defaults."""
    return summaries.get_top_substitutions(composite_key_cell_diff(spark, data_dir))


def mismatch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's first twenty differing cells, with the total count."""
    return summaries.get_first_mismatches(composite_key_cell_diff(spark, data_dir))


def mismatch_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate missing and changed rows by month and channel, with subtotals."""
    month = F.date_format(left_value("posted_at").cast("date"), "yyyy-MM")
    pairs = load_posting_pairs(spark, data_dir, keep_unpaired=True)
    return summaries.build_mismatch_cube(
        pairs, {"month": month, "channel": left_value("channel")}
    )


def flag_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag business days with far more discrepancies than usual, which point to outages and faulty releases."""
    return summaries.detect_outlier_days(
        load_posting_pairs(spark, data_dir, keep_unpaired=True), "posted_at"
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and total amounts per day and currency."""
    group_by = {"day": F.col("posted_at").cast("date"), "currency": F.col("currency")}
    return amounts.reconcile_totals(*read_postings(spark, data_dir), group_by, "amount")


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the amount mismatches at each candidate tolerance, to help choose one."""
    return amounts.sweep_tolerances(
        load_posting_pairs(spark, data_dir, up_to="amount"),
        "amount",
        TOLERANCES_IN_CENTS,
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the amount differences per currency."""
    pairs = load_posting_pairs(spark, data_dir, up_to="currency")
    return amounts.compute_diff_quantiles(pairs, "amount", "currency", DIFF_PERCENTILES)


def largest_amount_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by amount discrepancy across changed and unpaired rows."""
    pairs = load_posting_pairs(spark, data_dir, up_to="amount", keep_unpaired=True)
    return amounts.rank_largest_diffs(pairs, "account_id", "amount")


def amount_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the two sides' amount distributions per currency."""
    return amounts.compute_ks_distance(
        *read_postings(spark, data_dir), "currency", "amount"
    )


def running_total_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first entry at which each account's running totals diverge."""
    return amounts.find_diverging_totals(
        *read_postings(spark, data_dir), ACCOUNT_KEY, "entry_no", "amount"
    )


def fit_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression between left and right amounts per currency to detect a wrong rate or constant fee."""
    return amounts.fit_drift(
        *read_postings(spark, data_dir), POSTING_KEY, "currency", "amount"
    )


def column_profile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's nulls, distinct values and range on both sides to detect widespread corruption."""
    return profiles.profile_columns(*read_postings(spark, data_dir))


def value_frequency_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each categorical value on both sides, showing added values, removed values and frequency shifts."""
    return profiles.compute_value_frequencies(
        *read_postings(spark, data_dir), ["currency", "channel", "tax_code", "cleared"]
    )


def candidate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank single columns and column pairs by their suitability as the comparison's join key."""
    candidates = ["account_id", "entry_no", "posted_at", "amount", "memo"]
    return profiles.rank_candidate_keys(*read_postings(spark, data_dir), candidates)


def group_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist one fingerprint per account and side, then compare only the fingerprints to find identical accounts."""

    def persist_fingerprints(df: DataFrame) -> DataFrame:
        return persist_as_parquet(
            fingerprints.fingerprint_groups(df, ACCOUNT_KEY),
            new_scratch_path(spark, "fingerprints"),
        )

    left, right = run_concurrently(
        spark, persist_fingerprints, read_postings(spark, data_dir)
    )
    return fingerprints.compare_fingerprints(left, right, ACCOUNT_KEY)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts and entries on each side and in their intersection."""
    left, right = (
        sketches.sketch_keys(df, [ACCOUNT_KEY, POSTING_KEY])
        for df in read_postings(spark, data_dir)
    )
    return sketches.estimate_overlap(left, right)


def screen_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing keys by probing the other side's persisted Bloom filter. False positives may hide a few."""

    def persist_bloom_filter(df: DataFrame) -> DataFrame:
        return persist_as_parquet(
            build_bloom_filter(df, POSTING_KEY), new_scratch_path(spark, "key-filter")
        )

    def find_keys_missing_from(side: str) -> DataFrame:
        build_df, probe_df = (left, right) if side == "left" else (right, left)
        missing_keys = find_absent_keys(
            probe_df, POSTING_KEY, persist_bloom_filter(build_df)
        )
        return missing_keys.select(F.lit(side).alias("missing_from"), "*")

    left, right = read_postings(spark, data_dir)
    return DataFrame.union(
        *run_concurrently(spark, find_keys_missing_from, ["left", "right"])
    )


def match_leftover_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match left-only and right-only entries to find those that were only renumbered."""
    return leftovers.match_leftovers(
        *read_postings(spark, data_dir), "account_id", "entry_no", "amount", "posted_at"
    )


def orphan_reference_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned account references, distinguishing those introduced by the migration from pre-existing ones."""
    postings_by_side = zip(
        read_sides(spark, data_dir, "postings"),
        read_sides(spark, data_dir, "manual_postings"),
    )
    left, right = (regular.union(manual) for regular, manual in postings_by_side)
    orphans = find_orphan_references(
        (left, right), read_accounts(spark, data_dir), "account_id"
    )
    return orphans.withColumnsRenamed(
        {"in_left_parents": "in_left_accounts", "in_right_parents": "in_right_accounts"}
    )
