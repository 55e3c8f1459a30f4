"""Jobs that repair the migrated accounts. They work on a persisted copy and never modify the input tables."""

from pyspark.sql import DataFrame, SparkSession

from counterpart.plans import repair
from counterpart.plans.history import build_finding_history
from counterpart.plans.sign_off import sign_off
from counterpart.queries.tables import ACCOUNT_KEY, read_accounts, read_table
from counterpart.runtime.workspace import new_scratch_path, persist_as_parquet
from counterpart.sources.tables import UpsertTable, VersionedTable


def _create_accounts_table(spark: SparkSession, data_dir: str) -> UpsertTable:
    migrated = read_table(spark, data_dir, "accounts_right")
    return UpsertTable.create(
        migrated, new_scratch_path(spark, "accounts"), ACCOUNT_KEY
    )


def build_sync_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply, verify and return the inserts, updates and deletes that sync the copy with the source."""
    left = read_table(spark, data_dir, "accounts_left")
    return repair.synchronize(
        left, _create_accounts_table(spark, data_dir), new_scratch_path(spark, "patch")
    )


def merge_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections feed into the copy and return the new table version."""
    rejects = VersionedTable(spark, new_scratch_path(spark, "rejected-fixes"))
    return repair.merge_feed(
        _create_accounts_table(spark, data_dir),
        read_table(spark, data_dir, "account_fixes"),
        rejects,
    )


def incremental_recompare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompare only the corrected accounts and classify each finding as resolved, persisting or new."""
    left, right = read_accounts(spark, data_dir)
    findings = VersionedTable(spark, new_scratch_path(spark, "findings"))
    initial_version = findings.write(repair.compute_findings(left, right, ACCOUNT_KEY))
    return repair.recompare_fixed(
        findings,
        initial_version + 1,
        left,
        read_table(spark, data_dir, "account_fixes"),
        ACCOUNT_KEY,
    )


def mismatch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return when each mismatch opened, closed and reopened as corrections were applied day by day."""
    history = build_finding_history(
        *read_accounts(spark, data_dir),
        read_table(spark, data_dir, "account_fixes"),
        ACCOUNT_KEY,
    )
    return persist_as_parquet(history, new_scratch_path(spark, "history"))


def sign_off_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's final status after corrections, ID remapping and reviews, and persist the open items."""
    event_logs = (
        read_table(spark, data_dir, f"account_{name}")
        for name in ("fixes", "moves", "reviews")
    )
    return sign_off(
        *read_accounts(spark, data_dir),
        "account_id",
        *event_logs,
        new_scratch_path(spark, "sign-off"),
    ).statuses
