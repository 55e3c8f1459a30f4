"""Jobs that replay full tables through the streaming monitors in batches, restarting the monitors in between."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpart.queries.tables import (
    ACCOUNT_KEY,
    POSTING_KEY,
    POSTING_KEY_SCHEMA,
    POSTING_SCHEMA,
    read_accounts,
    read_sides,
    read_table,
)
from counterpart.runtime.workspace import new_scratch_path
from counterpart.sources.archive import FILE_KEY
from counterpart.sources.manifest import collect_manifest_entries
from counterpart.streaming import monitors
from counterpart.streaming.base import Monitor
from counterpart.streaming.replay import replay


def _replay_ledgers(
    spark: SparkSession, data_dir: str, consumers: list[Monitor], columns: list[str]
) -> None:
    """Replay the given columns of both ledgers through the monitors, batched by load date in arbitrary order."""
    ledgers = [df.select(*columns) for df in read_sides(spark, data_dir, "postings")]
    replay(consumers, ledgers, together=[F.col("loaded_at").cast("date")])


def stream_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the differing cells of the migrated accounts as they arrive."""
    left, right = read_accounts(spark, data_dir)
    monitor = monitors.CellMonitor(new_scratch_path(spark, "cells"), left, ACCOUNT_KEY)
    replay([monitor], [right], together=ACCOUNT_KEY)
    return monitor.read()


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, records and rejects per dataset and side as export files are ingested."""
    entries = collect_manifest_entries(read_table(spark, data_dir, "manifest_lines"))
    monitor = monitors.IntakeMonitor(spark, new_scratch_path(spark, "intake"), entries)
    replay([monitor], [read_table(spark, data_dir, "export_lines")], together=FILE_KEY)
    return monitor.read()


def stream_open_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose row counts still differ between the two feeds, quarantining rows with null keys."""
    break_monitor = monitors.BreakMonitor(
        spark, new_scratch_path(spark, "breaks"), POSTING_KEY_SCHEMA
    )
    null_key_monitor = monitors.NullKeyMonitor(
        spark, new_scratch_path(spark, "null-keys"), POSTING_SCHEMA, POSTING_KEY
    )
    _replay_ledgers(spark, data_dir, [break_monitor, null_key_monitor], ["*"])
    return break_monitor.read()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both feeds' row counts and amounts per hour of event time."""
    monitor = monitors.HourlyTotalsMonitor(
        spark, new_scratch_path(spark, "hours"), "posted_at", "amount"
    )
    _replay_ledgers(spark, data_dir, [monitor], ["posted_at", "amount", "loaded_at"])
    return monitor.read()


def stream_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each key that reached the right side over an hour after the left, or never arrived."""
    monitor = monitors.LagMonitor(
        spark, new_scratch_path(spark, "lag"), POSTING_KEY_SCHEMA, "loaded_at"
    )
    _replay_ledgers(spark, data_dir, [monitor], [*POSTING_KEY, "loaded_at"])
    return monitor.read()


def stream_fix_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each corrected account's current comparison status as the corrections stream in."""
    left = read_table(spark, data_dir, "accounts_left")
    monitor = monitors.FixMonitor(new_scratch_path(spark, "fixes"), left, ACCOUNT_KEY)
    replay(
        [monitor], [read_table(spark, data_dir, "account_fixes")], together=["fix_id"]
    )
    return monitor.read()
