"""Tests that compare every job expressible in SQL with its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from counterpart.queries import (
    accounts,
    accounts_sql,
    exports,
    exports_sql,
    postings,
    postings_sql,
    products,
    products_sql,
    repairs,
    repairs_sql,
    streams,
    streams_sql,
    verdicts,
    verdicts_sql,
    versions,
    versions_sql,
)
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql, settings

CONCURRENT_JOBS = 6
JOBS = {
    exports.compare_directories: exports_sql.DIRECTORY_VERDICTS,
    exports.compare_directories_by_key: exports_sql.KEYED_DIRECTORY_VERDICTS,
    exports.compare_without_manifest: exports_sql.DISCOVERED_VERDICTS,
    exports.write_mismatch_reports: exports_sql.MISMATCH_LINES,
    exports.write_missing_key_reports: exports_sql.MISSING_KEY_LINES,
    exports.compare_text_with_table: exports_sql.EXPORT_FINDINGS,
    exports.load_typed_dataset: exports_sql.TYPED_INVOICES,
    exports.read_manifest: exports_sql.MANIFEST_ENTRIES,
    exports.validate_manifest: exports_sql.ENTRY_FINDINGS,
    exports.read_delimited_records: exports_sql.RECORDS,
    exports.quarantine_malformed_lines: exports_sql.MALFORMED_LINES,
    exports.infer_column_types: exports_sql.COLUMN_TYPES,
    exports.schema_drift_report: exports_sql.SCHEMA_DRIFT,
    exports.record_count_check: exports_sql.RECORD_COUNTS,
    exports.input_file_inventory: exports_sql.FILE_INVENTORY,
    exports.detect_file_layouts: exports_sql.FILE_LAYOUTS,
    verdicts.compare_table_pairs: verdicts_sql.TABLE_VERDICTS,
    accounts.keyed_cell_diff: accounts_sql.DIFFERING_CELLS,
    accounts.row_status_report: accounts_sql.ROW_STATUSES,
    accounts.double_column_diff: accounts_sql.DOUBLE_DIFFS,
    accounts.number_error_kinds: accounts_sql.NUMERIC_MISMATCHES,
    accounts.text_column_diff: accounts_sql.TEXT_MISMATCHES,
    accounts.exact_column_diff: accounts_sql.EXACT_MISMATCHES,
    accounts.tolerated_differences: accounts_sql.TOLERATED_COUNTS,
    accounts.positional_cell_diff: accounts_sql.POSITIONAL_CELLS,
    accounts.position_shift_runs: accounts_sql.SHIFT_RUNS,
    accounts.narrow_differing_ranges: accounts_sql.DIFFERING_RANGES,
    accounts.resolve_moved_keys: accounts_sql.RESOLVED_MOVES,
    accounts.diff_across_moved_keys: accounts_sql.STATUSES_ACROSS_MOVES,
    accounts.similar_unmatched_rows: accounts_sql.SIMILAR_UNMATCHED,
    postings.composite_key_cell_diff: postings_sql.DIFFERING_CELLS,
    postings.screened_cell_diff: postings_sql.CELLS_AND_UNPAIRED_ROWS,
    postings.calendar_day_diff: postings_sql.DAY_SHIFTS,
    postings.timestamp_shift_profile: postings_sql.SHIFT_COUNTS,
    postings.global_row_index: postings_sql.INDEXED_ROWS,
    postings.missing_keys_both_ways: postings_sql.MISSING_KEYS,
    postings.missing_key_ranges: postings_sql.MISSING_RANGES,
    postings.duplicate_key_report: postings_sql.DUPLICATE_KEYS,
    postings.count_gap_breakdown: postings_sql.COUNT_BREAKDOWN,
    postings.keyless_row_diff: postings_sql.ROW_MULTISET_DIFFS,
    postings.unpaired_records: postings_sql.UNPAIRED_ROWS,
    postings.column_mismatch_summary: postings_sql.COLUMN_SUMMARY,
    postings.mismatch_patterns: postings_sql.PATTERN_COUNTS,
    postings.top_value_substitutions: postings_sql.TOP_SUBSTITUTIONS,
    postings.mismatch_preview: postings_sql.FIRST_MISMATCHES,
    postings.mismatch_rate_rollup: postings_sql.MISMATCH_CUBE,
    postings.flag_unusual_days: postings_sql.OUTLIER_DAYS,
    postings.control_totals: postings_sql.CONTROL_TOTALS,
    postings.tolerance_sweep: postings_sql.TOLERANCE_SWEEP,
    postings.largest_amount_gaps: postings_sql.LARGEST_DIFFS,
    postings.amount_distribution_drift: postings_sql.DISTRIBUTION_DISTANCES,
    postings.running_total_divergence: postings_sql.DIVERGING_TOTALS,
    postings.fit_amount_drift: postings_sql.DRIFT_REGRESSIONS,
    postings.column_profile_diff: postings_sql.COLUMN_PROFILES,
    postings.value_frequency_diff: postings_sql.VALUE_FREQUENCIES,
    postings.candidate_key_check: postings_sql.CANDIDATE_KEYS,
    postings.orphan_reference_diff: postings_sql.ORPHAN_REFERENCES,
    products.drifted_schema_diff: products_sql.DIFFERING_CELLS,
    products.infer_column_mapping: products_sql.COLUMN_MAPPING,
    products.folded_key_matches: products_sql.NEAR_MISS_KEYS,
    repairs.build_sync_patch: repairs_sql.SYNC_PATCH,
    repairs.merge_fixes: repairs_sql.FIXED_ACCOUNTS,
    repairs.incremental_recompare: repairs_sql.FINDING_STATES,
    repairs.mismatch_history: repairs_sql.FINDING_HISTORY,
    repairs.sign_off_migration: repairs_sql.SIGN_OFF_STATUSES,
    versions.three_way_cell_diff: versions_sql.CHANGED_CELLS,
    versions.three_way_merge: versions_sql.MERGED_ACCOUNTS,
    streams.stream_cell_diff: streams_sql.ARRIVED_CELLS,
    streams.stream_file_intake: streams_sql.INTAKE_COUNTS,
    streams.stream_open_breaks: streams_sql.OPEN_BREAKS,
    streams.stream_hourly_totals: streams_sql.HOURLY_TOTALS,
    streams.stream_replication_lag: streams_sql.LAG_ALERTS,
    streams.stream_fix_status: streams_sql.FIX_STATUSES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, made_up_tables):
    """Run the selected comparisons concurrently in separate sessions, since a single one leaves most cores idle."""

    def run_comparison(job, tables: str) -> None:
        session = spark.newSession()
        input_dir = made_up_tables.get(tables, data_root / tables)
        with settings(session, LARGE_TABLE_SETTINGS if tables == "hostile" else {}):
            assert_matches_sql(job(session, str(input_dir)), input_dir, JOBS[job])

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        return {
            (case["job"], case["tables"]): pool.submit(run_comparison, **case)
            for case in cases
        }


@pytest.mark.parametrize("tables", ["sf0.01", "hostile", "empty"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()


def test_custom_rule_diff_matches_reference_sql(spark, data_dir):
    cell_diffs = accounts.custom_rule_diff(spark, str(data_dir)).select(
        "account_id", "column_name"
    )
    assert_matches_sql(cell_diffs, data_dir, accounts_sql.CUSTOM_RULE_MISMATCHES)


def test_fingerprints_match_if_and_only_if_accounts_are_identical(spark, data_dir):
    fingerprints = postings.group_fingerprints(spark, str(data_dir))
    assert_matches_sql(
        fingerprints.drop("left_digest", "right_digest"),
        data_dir,
        postings_sql.IDENTICAL_ACCOUNTS,
    )
