"""Tests for stored tables, repairs and streaming monitors under failures and retries."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from counterpart.plans import repair
from counterpart.plans.sign_off import sign_off
from counterpart.runtime.storage import FileSystem
from counterpart.runtime.workspace import get_shared_folder, create_small_df
from counterpart.sources.archive import ARCHIVE_SCHEMA
from counterpart.sources.manifest import ManifestEntry
from counterpart.sources.tables import AppendTable, UpsertTable, VersionedTable
from counterpart.streaming.monitors import (
    BreakMonitor,
    CellMonitor,
    FixMonitor,
    HourlyTotalsMonitor,
    IntakeMonitor,
    LagMonitor,
    NullKeyMonitor,
)
from tests.support import assert_same_rows

ROW_SCHEMA = "k int, v string"
FIX_SCHEMA = f"fix_id int, op string, issued_at int, {ROW_SCHEMA}"


class InputStream:
    """A Parquet-backed streaming source that tests can append rows to."""

    def __init__(self, spark, path, schema):
        path.mkdir()
        self.spark = spark
        self.folder = str(path)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def deliver(self, *rows):
        create_small_df(self.spark, rows, self.schema).coalesce(1).write.parquet(
            self.folder, mode="append"
        )


def fail_after(func):
    def wrapper(*args):
        func(*args)
        raise OSError("stopped before the batch was marked as done")

    return wrapper


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_failed_merge_preserves_previous_version_and_retry_succeeds(spark, tmp_path):
    table = UpsertTable.create(
        create_small_df(spark, [(1, "a"), (2, "b"), (3, "c")], ROW_SCHEMA),
        tmp_path / "table",
        ["k"],
    )
    rejects_table = VersionedTable(spark, tmp_path / "rejects")
    fix_rows = [
        (1, "upsert", 5, 1, None),
        (2, "upsert", 4, 1, "older"),
        (3, "delete", 1, 2, None),
        (4, "noop", 9, 3, "x"),
    ]
    fixes_df = create_small_df(spark, fix_rows + fix_rows[:1], FIX_SCHEMA)

    failing_expr = F.when(F.col("k") == 1, F.raise_error("lost")).otherwise(F.col("v"))
    failing_df = fixes_df.repartition(2).withColumn("v", failing_expr)
    with pytest.raises(PySparkException):
        repair.merge_feed(table, failing_df, rejects_table)
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, "c")])

    for _ in range(2):
        assert_same_rows(
            repair.merge_feed(table, fixes_df, rejects_table), [(1, None), (3, "c")]
        )
    assert_same_rows(rejects_table.read(), fix_rows[3:])


def test_version_without_success_marker_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.write(spark.range(1))
    no_marker_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "v00000001-stopped"))
    assert (table.latest(), table.read().count()) == (0, 1)
    with pytest.raises(FileNotFoundError):
        table.read(1)


def test_synchronize_raises_if_patch_is_not_applied(spark, tmp_path, monkeypatch):
    left_df = create_small_df(spark, [(1, "a"), (2, "b"), (4, "d")], ROW_SCHEMA)
    target_table = UpsertTable.create(
        create_small_df(spark, [(1, "A"), (2, "x"), (3, "c")], ROW_SCHEMA),
        tmp_path / "copy",
        ["k"],
    )
    with monkeypatch.context() as patched, pytest.raises(repair.SyncVerificationError):
        patched.setattr(target_table, "upsert", lambda rows, version, present: None)
        repair.synchronize(left_df, target_table, str(tmp_path / "lost patch"))
    patch_df = repair.synchronize(left_df, target_table, str(tmp_path / "patch"))
    assert_same_rows(
        patch_df, [("update", 2, "b"), ("delete", 3, None), ("insert", 4, "d")]
    )
    assert_same_rows(target_table.read(), [(1, "A"), (2, "b"), (4, "d")])


def test_recompare_fixed_is_idempotent(spark, tmp_path):
    left_df = create_small_df(spark, [(1, "a"), (2, "b"), (3, "c")], ROW_SCHEMA)
    findings_table = VersionedTable(spark, tmp_path)
    findings_table.write(
        repair.compute_findings(
            left_df, create_small_df(spark, [(1, "x"), (2, "x")], ROW_SCHEMA), ["k"]
        )
    )
    fixes_df = create_small_df(
        spark, [(1, "delete", 1, 1, None), (2, "upsert", 1, 2, "y")], FIX_SCHEMA
    )
    expected = [
        (1, "v", "RESOLVED", True),
        (1, "*", "NEW", True),
        (2, "v", "PERSISTING", True),
        (3, "*", "PERSISTING", False),
    ]
    for _ in range(2):
        assert_same_rows(
            repair.recompare_fixed(findings_table, 1, left_df, fixes_df, ["k"]),
            expected,
        )
    assert len(list(tmp_path.iterdir())) == 2
    assert_same_rows(findings_table.read(), [(1, "*"), (2, "v"), (3, "*")])


def test_upsert_is_idempotent_across_replays_and_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ROW_SCHEMA, ["k"], snapshot_every=2)
    steps = [
        ([(1, "a"), (2, "b")], [(1, "a"), (2, "b")]),
        ([(1, None), (3, "c")], [(2, "b"), (3, "c")]),
        ([(1, "back"), (2, None)], [(1, "back"), (3, "c")]),
    ]
    for batch_id, (changes, expected) in enumerate(steps):
        for _ in range(2):
            table.upsert(
                create_small_df(spark, changes, ROW_SCHEMA), batch_id, F.isnotnull("v")
            )
            assert_same_rows(table.read(), expected)


def test_create_raises_if_table_exists(spark, tmp_path):
    UpsertTable.create(spark.range(1), tmp_path, ["id"])
    with pytest.raises(FileExistsError):
        UpsertTable.create(spark.range(2), tmp_path, ["id"])


def test_breaks_close_and_reopen_without_double_counting_after_crash(
    spark, tmp_path, monkeypatch
):
    left = InputStream(spark, tmp_path / "left", ROW_SCHEMA)
    right = InputStream(spark, tmp_path / "right", ROW_SCHEMA)
    monitor = BreakMonitor(spark, str(tmp_path / "breaks"), "k int")

    def run_monitor():
        monitor.start(left.stream, right.stream).awaitTermination()
        return monitor.read()

    left.deliver((1, "a"), (2, "b"), (None, "no key"))
    assert_same_rows(run_monitor(), [(1, 1, 0), (2, 1, 0)])

    right.deliver((1, "a"))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(monitor.table, "upsert", fail_after(monitor.table.upsert))
        run_monitor()
    assert_same_rows(run_monitor(), [(2, 1, 0)])

    right.deliver((1, "a"))
    assert_same_rows(run_monitor(), [(1, 1, 2), (2, 1, 0)])

    null_key_monitor = NullKeyMonitor(
        spark, str(tmp_path / "null keys"), ROW_SCHEMA, ["k"]
    )
    null_key_monitor.start(left.stream, right.stream).awaitTermination()
    assert_same_rows(null_key_monitor.read(), [("left", None, "no key")])


def test_lag_alert_is_updated_and_cleared_as_matching_records_arrive(spark, tmp_path):
    left, right = (
        InputStream(spark, tmp_path / side, "k int, at string")
        for side in ("left", "right")
    )
    monitor = LagMonitor(spark, str(tmp_path / "lag"), "k int", "at")
    left.deliver((1, "2024-03-10 01:30:00"))
    steps = [
        (None, [("NEVER", None)]),
        ("2024-03-10 02:30:00.000001", [("LATE", 3600)]),
        ("2024-03-10 02:30:00", []),
    ]
    for arrival_time, expected in steps:
        right.deliver((1, arrival_time))
        monitor.start(left.stream, right.stream).awaitTermination()
        assert_same_rows(monitor.read().select("status", "lag_seconds"), expected)


def test_intake_monitor_reclassifies_lines_when_first_file_arrives_late(
    spark, tmp_path, monkeypatch
):
    source = InputStream(spark, tmp_path / "lines", ARCHIVE_SCHEMA)
    monitor = IntakeMonitor(
        spark, str(tmp_path / "intake"), [ManifestEntry("d", ("a",))]
    )
    source.deliver(
        *[
            ("d", 1, "part-1", *line)
            for line in enumerate(["a,b", "1,2", "3,4", "5,6,7"])
        ]
    )
    monitor.start(source.stream).awaitTermination()
    assert_same_rows(monitor.read(), [("d", 1, 1, 2, 1)])

    source.deliver(("d", 1, "part-0", 1, "a,b,c"))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(monitor.tallies, "write", fail_after(monitor.tallies.write))
        monitor.start(source.stream).awaitTermination()
    monitor.start(source.stream).awaitTermination()
    assert_same_rows(monitor.read(), [("d", 1, 2, 1, 2)])


ONE, TWO, FOUR = (datetime(2024, 3, 10, hour) for hour in (1, 2, 4))
TIMESTAMPED_SCHEMA = "k int, at timestamp_ntz, amount double"
# Per monitor: (factory taking a path and the reference DataFrame, source schema, two input batches, expected rows).
CRASH_SCENARIOS = {
    "cells": (
        lambda path, reference_df: CellMonitor(path, reference_df, ["k"]),
        ROW_SCHEMA,
        [[[(1, "x")]], [[(2, "y"), (9, "new")]]],
        [(1, "v", "a", "x"), (2, "v", "b", "y"), (9, "*", None, None)],
    ),
    "fixes": (
        lambda path, reference_df: FixMonitor(path, reference_df, ["k"]),
        FIX_SCHEMA.replace("fix_id int", "fix_id bigint"),
        [
            [[(1, "upsert", 5, 1, "x"), (2, "delete", 5, 2, None)]],
            [[(3, "upsert", 6, 1, "A"), (4, "upsert", 1, 2, "b")]],
        ],
        [(1, 3, "SAME", 0), (2, 2, "ONLY_LEFT", None)],
    ),
    "hours": (
        lambda path, reference_df: HourlyTotalsMonitor(
            reference_df.sparkSession, path, "at", "amount"
        ),
        TIMESTAMPED_SCHEMA,
        [[[(1, ONE, 1.0)], [(1, ONE, 2.0)]], [[(2, ONE, 4.0)], [(2, TWO, 8.0)]]],
        [(ONE, 2, 1, 500, 200), (TWO, 0, 1, 0, 800)],
    ),
    "lag": (
        lambda path, reference_df: LagMonitor(
            reference_df.sparkSession, path, "k int", "at"
        ),
        TIMESTAMPED_SCHEMA,
        [
            [[(1, ONE, 0.0), (2, ONE, 0.0)], []],
            [[(3, ONE, 0.0)], [(1, TWO, 0.0), (2, FOUR, 0.0)]],
        ],
        [(2, "LATE", ONE, FOUR, 10800), (3, "NEVER", ONE, None, None)],
    ),
}


@pytest.mark.parametrize(
    "make, schema, deliveries, expected", CRASH_SCENARIOS.values(), ids=CRASH_SCENARIOS
)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, make, schema, deliveries, expected
):
    sources = [
        InputStream(spark, tmp_path / f"feed{index}", schema)
        for index in range(len(deliveries[0]))
    ]

    def run_new_monitor(batch=()):
        for source, rows in zip(sources, batch):
            source.deliver(*rows)
        monitor = make(
            str(tmp_path / "monitor"),
            create_small_df(spark, [(1, "a"), (2, "b")], ROW_SCHEMA),
        )
        monitor.start(*(source.stream for source in sources)).awaitTermination()
        return monitor.read()

    run_new_monitor(deliveries[0])
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(VersionedTable, "write", fail_after(VersionedTable.write))
        run_new_monitor(deliveries[1])
    assert_same_rows(run_new_monitor(), expected)


def test_append_table_compacts_batches_and_is_idempotent_on_replay(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert_same_rows(table.read(), zip(range(batch_id + 1)))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3


def test_batch_does_not_list_previous_versions(spark, tmp_path, monkeypatch):
    left = InputStream(spark, tmp_path / "left", ROW_SCHEMA)
    right = InputStream(spark, tmp_path / "right", ROW_SCHEMA)
    left.deliver((1, "a"))
    monitor = BreakMonitor(spark, str(tmp_path / "breaks"), "k int")
    counts_table = VersionedTable(spark, tmp_path / "tallies", remember=True)
    with monkeypatch.context() as patched:
        patched.delattr(FileSystem, "find")
        monitor.start(left.stream, right.stream).awaitTermination()
        assert counts_table.read(counts_table.write(spark.range(3))).count() == 3
    assert_same_rows(monitor.read(), [(1, 1, 0)])


def test_three_way_merge_persists_all_conflicts_including_deleted_rows(spark, tmp_path):
    base_rows = [(1, "a", 0), (2, "b", 0), (3, "c", 0), (4, "d", 0)]
    left_rows = [(1, "A", 0), (2, "left", 0), (5, "new", 1)]
    right_rows = [(1, "a", 1), (2, None, 0), (3, "c", 0), (4, "d", 9), (5, "new", 2)]
    input_dfs = (
        create_small_df(spark, rows, f"{ROW_SCHEMA}, n int")
        for rows in (base_rows, left_rows, right_rows)
    )
    merged_df = repair.merge_versions(*input_dfs, ["k"], str(tmp_path))
    assert_same_rows(merged_df, [(1, "A", 1, 0), (2, "left", 0, 1), (5, "new", 1, 1)])
    expected_conflicts = [
        (2, "v", "b", "left", None),
        (4, "*", '{"v":"d","n":0}', None, '{"v":"d","n":9}'),
        (5, "*", None, '{"v":"new","n":1}', '{"v":"new","n":2}'),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "conflicts")), expected_conflicts
    )


@pytest.mark.parametrize("reviewed_at, passed", [(4, False), (5, True)])
def test_sign_off_passes_only_if_latest_fix_was_reviewed(
    spark, tmp_path, reviewed_at, passed
):
    left_df = create_small_df(spark, [(1, "a"), (2, "b")], ROW_SCHEMA)
    right_df = create_small_df(spark, [(1, "A"), (7, "x")], ROW_SCHEMA)
    log_dfs = (
        create_small_df(spark, [(1, "upsert", 5, 7, "y")], FIX_SCHEMA),
        create_small_df(
            spark, [(1, 2, 7, 0)], "move_id int, old_id int, new_id int, moved_at int"
        ),
        create_small_df(
            spark,
            [(1, 2, reviewed_at, "harmless")],
            "review_id int, k int, reviewed_at int, verdict string",
        ),
    )
    assert sign_off(left_df, right_df, "k", *log_dfs, str(tmp_path)).passed == passed
    open_rows_df, changed_cells_df, summary_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("open_rows", "changed_cells", "summary")
    )
    assert_same_rows(open_rows_df, [] if passed else [(2, 7, "CHANGED", 1)])
    assert_same_rows(changed_cells_df, [] if passed else [(2, 7, "v", "b", "y")])
    assert_same_rows(
        summary_df.filter("n_rows > 0"),
        [("SAME", 1, passed), ("ACCEPTED" if passed else "CHANGED", 1, passed)],
    )
