"""Streaming reconciliation monitors. ``key_schema`` is the DDL of the key columns, e.g. ``"id bigint, part int"``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from counterpart.functions.names import column, all_not_null, quote, quote_all
from counterpart.functions.rules import Rules
from counterpart.functions.times import (
    MICROS_PER_SECOND,
    truncate_to_hour,
    micros_between,
)
from counterpart.operators.amounts import compute_side_totals
from counterpart.operators.cells import differing_cells, row_status
from counterpart.operators.intake import (
    merge_width_counts,
    summarize_side_counts,
    count_lines_by_width,
)
from counterpart.operators.pairing import pair_with_reference
from counterpart.operators.patches import DELETE, OP, get_latest_fixes
from counterpart.operators.sides import (
    IS_LEFT,
    count_sides_by,
    on_left,
    on_right,
    union_sides,
)
from counterpart.runtime import storage
from counterpart.runtime.workspace import create_small_df
from counterpart.sources.archive import ARCHIVE_SCHEMA
from counterpart.sources.manifest import ManifestEntry
from counterpart.sources.tables import AppendTable, HashPartitionedCopy, VersionedTable
from counterpart.streaming.base import KeyedMonitor, Monitor


class CellMonitor(Monitor):
    """Compares each incoming row with a static reference table and appends the differing cells.

    A row whose primary key is missing from the reference table yields one finding with column name ``*``.
    The query is stateless. The reference table is copied under ``base_path`` once, hash-partitioned by key,
    and each micro-batch reads only the partitions for its keys.
    """

    def __init__(
        self,
        base_path: str,
        reference_df: DataFrame,
        keys: Sequence[str],
        rules: Rules | None = None,
    ):
        super().__init__(reference_df.sparkSession, base_path)
        self.keys, self.rules = keys, rules
        self.trusted = HashPartitionedCopy(
            reference_df, keys, storage.join(base_path, "trusted")
        )
        key_schema = reference_df.select(*quote_all(keys)).schema.toDDL()
        schema = (
            f"{key_schema}, column_name string, left_value string, right_value string"
        )
        self.findings = AppendTable(self.spark, self.table_path, schema)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._check)

    def _check(self, batch_df: DataFrame, batch_id: int) -> None:
        # Findings are stored by batch ID, so a replayed batch overwrites its previous output.
        pairs = pair_with_reference(self.trusted.parts_for, batch_df, self.keys)
        self.findings.write(
            differing_cells(pairs, self.rules, unpaired_too=True), batch_id
        )

    def read(self) -> DataFrame:
        return self.findings.read()


class NullKeyMonitor(Monitor):
    """Quarantines rows with a null in any key column from two streams, tagging each with its ``side``."""

    def __init__(
        self, spark: SparkSession, base_path: str, row_schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, base_path)
        self.row_schema, self.keys = row_schema, keys

    def _writer(self, left: DataFrame, right: DataFrame) -> DataStreamWriter:
        side = F.when(F.col(IS_LEFT), "left").otherwise("right")
        null_key_df = (
            union_sides(left, right)
            .filter(~all_not_null(self.keys))
            .select(side.alias("side"), *quote_all(left.columns))
        )
        return null_key_df.writeStream.format("parquet").option("path", self.table_path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"side string, {self.row_schema}").parquet(
            self.table_path
        )


class BreakMonitor(KeyedMonitor):
    """Tracks reconciliation breaks: keys whose running row counts differ between two streams.

    A break is deleted once the counts match and may reappear later. Rows with a null in any key column
    are skipped; use :class:`NullKeyMonitor` to capture them.
    """

    def __init__(self, spark: SparkSession, base_path: str, key_schema: str):
        keys = StructType.fromDDL(key_schema).names
        super().__init__(
            spark, base_path, f"{key_schema}, left_rows bigint, right_rows bigint", keys
        )

    def _aggregate(self, left: DataFrame, right: DataFrame) -> DataFrame:
        keys_not_null = all_not_null(self.keys)
        return count_sides_by(
            left.filter(keys_not_null), right.filter(keys_not_null), self.keys
        )

    def _belongs(self) -> Column:
        return F.col("left_rows") != F.col("right_rows")


class HourlyTotalsMonitor(KeyedMonitor):
    """Tracks two streams' row counts and totals in cents per clock hour of ``time_col`` to expose ongoing outages."""

    def __init__(self, spark: SparkSession, base_path: str, time_col: str, amount: str):
        schema = "hour_start timestamp_ntz, left_rows bigint, right_rows bigint, left_cents bigint, right_cents bigint"
        super().__init__(spark, base_path, schema, ["hour_start"])
        self.time, self.amount = time_col, amount

    def _aggregate(self, left: DataFrame, right: DataFrame) -> DataFrame:
        has_timestamp = F.isnotnull(quote(self.time))
        group_keys = {"hour_start": truncate_to_hour(column(self.time))}
        return compute_side_totals(
            left.filter(has_timestamp),
            right.filter(has_timestamp),
            group_keys,
            self.amount,
        )


class LagMonitor(KeyedMonitor):
    """Alerts on keys that reach the right stream more than ``max_seconds`` after the left, or are still missing.

    The ``status`` is LATE or NEVER. Lag uses the key's earliest ``arrival_col`` value on each side, so an
    out-of-order row can update or clear an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        key_schema: str,
        arrival_col: str,
        max_seconds: int = 3600,
    ):
        alert_schema = "status string, left_loaded_at timestamp_ntz, right_loaded_at timestamp_ntz, lag_seconds bigint"
        super().__init__(
            spark,
            base_path,
            f"{key_schema}, {alert_schema}",
            StructType.fromDDL(key_schema).names,
        )
        self.arrival = arrival_col
        self.max_seconds = max_seconds

    def _aggregate(self, left: DataFrame, right: DataFrame) -> DataFrame:
        required_cols = [*self.keys, self.arrival]
        arrival = column(self.arrival).cast("timestamp_ntz")
        grouped = (
            union_sides(left, right, required_cols)
            .filter(all_not_null(required_cols))
            .groupBy(*quote_all(self.keys))
        )
        return grouped.agg(
            F.min(on_left(arrival)).alias("left_loaded_at"),
            F.min(on_right(arrival)).alias("right_loaded_at"),
        )

    def _rows(self, updates_df: DataFrame) -> DataFrame:
        return (
            updates_df.withColumn(
                "_lag",
                micros_between(F.col("left_loaded_at"), F.col("right_loaded_at")),
            )
            .withColumn("lag_seconds", F.expr(f"_lag div {MICROS_PER_SECOND}"))
            .withColumn(
                "status", F.when(F.isnull("right_loaded_at"), "NEVER").otherwise("LATE")
            )
        )

    def _belongs(self) -> Column:
        is_overdue = F.isnull("right_loaded_at") | (
            F.col("_lag") > self.max_seconds * MICROS_PER_SECOND
        )
        return F.isnotnull("left_loaded_at") & is_overdue


class FixMonitor(KeyedMonitor):
    """Tracks the ``fix_id`` of the latest fix for each key and compares that fix with the reference table.

    The ``status`` is SAME, CHANGED or ONLY_RIGHT after an upsert, and ONLY_LEFT or GONE after a delete.
    The reference table is stored as a hash-partitioned copy, as in :class:`CellMonitor`.
    """

    def __init__(
        self,
        base_path: str,
        reference_df: DataFrame,
        keys: Sequence[str],
        rules: Rules | None = None,
    ):
        key_schema = reference_df.select(*quote_all(keys)).schema.toDDL()
        schema = f"{key_schema}, fix_id bigint, status string, n_differing int"
        super().__init__(reference_df.sparkSession, base_path, schema, keys)
        self.trusted = HashPartitionedCopy(
            reference_df, keys, storage.join(base_path, "trusted")
        )
        self.rules = rules

    def _aggregate(self, fixes: DataFrame) -> DataFrame:
        return get_latest_fixes(fixes, self.keys)

    def _rows(self, updates_df: DataFrame) -> DataFrame:
        pairs = pair_with_reference(
            self.trusted.parts_for, updates_df, self.keys, carry=["fix_id", OP]
        )
        status_df = row_status(pairs, self.rules)
        is_delete = F.col(OP) == DELETE
        delete_status = F.when(F.col("status") == "ONLY_RIGHT", "GONE").otherwise(
            "ONLY_LEFT"
        )
        return status_df.withColumns(
            {
                "status": F.when(is_delete, delete_status).otherwise(F.col("status")),
                "n_differing": F.when(~is_delete, F.col("n_differing")),
            }
        )


class IntakeMonitor(Monitor):
    """Tracks file, record and malformed line counts per dataset and side as export files are ingested.

    The input is a line archive stream in which each file arrives within a single micro-batch. A late file may
    sort first and change a side's expected width (field count), so counts are stored for every observed width.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, entries: Sequence[ManifestEntry]
    ):
        super().__init__(spark, base_path)
        self.entries = entries
        self.tallies = VersionedTable(spark, self.table_path, remember=True)

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        self.tallies.refresh()
        return lines.writeStream.foreachBatch(self._take_in)

    def _take_in(self, lines: DataFrame, batch_id: int) -> None:
        width_counts = count_lines_by_width(lines, self.entries)
        # Merge with the version preceding this batch, not the latest one, so that replays are idempotent.
        previous_version = self.tallies.latest(before=batch_id)
        if previous_version is not None:
            width_counts = merge_width_counts(
                width_counts.unionByName(self.tallies.read(previous_version))
            )
        self.tallies.write(width_counts, batch_id)

    def read(self) -> DataFrame:
        self.tallies.refresh()
        if self.tallies.latest() is None:
            return summarize_side_counts(
                count_lines_by_width(
                    create_small_df(self.spark, [], ARCHIVE_SCHEMA), self.entries
                )
            )
        return summarize_side_counts(self.tallies.read())
