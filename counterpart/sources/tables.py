"""Parquet tables that support updates without overwriting data in place."""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from math import inf
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from counterpart.functions.names import column, quote_all
from counterpart.runtime import storage


class VersionedTable:
    """A table with numbered versions, each stored in its own folder under ``path``.

    A version is committed once Spark writes its ``_SUCCESS`` marker. A failed write therefore
    leaves the previous version current, and the retry uses a new folder.
    Concurrent writers are not supported. A long-running writer can set ``remember`` to cache the version listing
    instead of fetching it on every read; it then sees other writers' versions only after :meth:`refresh`.
    """

    def __init__(self, spark: SparkSession, path: str, remember: bool = False):
        self.spark = spark
        self.path = str(path)
        self._files = storage.FileSystem(spark, path)
        self._remembered = self._listed() if remember else None

    def folders(self) -> dict[int, str]:
        """Return a mapping from each committed version to its glob-escaped path."""
        return self._listed() if self._remembered is None else dict(self._remembered)

    def refresh(self) -> None:
        """Update the cached listing with versions committed by other writers."""
        if self._remembered is not None:
            self._remembered.update(self._listed())

    def _listed(self) -> dict[int, str]:
        committed = (
            marker.removesuffix("/_SUCCESS")
            for marker in self._files.find(self.path, "v*-*/_SUCCESS")
        )
        return {
            int(folder.rpartition("/v")[2].partition("-")[0]): storage.escape_glob(
                folder
            )
            for folder in committed
        }

    def latest(self, before: float = inf) -> int | None:
        """Return the latest committed version lower than ``before``, or None if there is none."""
        return max(
            (version for version in self.folders() if version < before), default=None
        )

    def read(self, version: int | None = None, schema: str | None = None) -> DataFrame:
        """Read the given version, by default the latest. Passing ``schema`` avoids a schema inference job."""
        folders = self.folders()
        version = max(folders, default=0) if version is None else version
        if version not in folders:
            raise FileNotFoundError(f"{self.path} has no complete version {version}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(folders[version])

    def read_all(self, schema: str, after: int = -1, before: float = inf) -> DataFrame:
        """Read the union of all versions strictly between ``after`` and ``before``."""
        folders = [
            folder
            for version, folder in self.folders().items()
            if after < version < before
        ]
        return self.spark.read.schema(schema).parquet(*folders)

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write the DataFrame as the given version, by default the next, and return the version number."""
        if version is None:
            version = max(self.folders(), default=-1) + 1
        folder = storage.join(self.path, storage.unique_name(f"v{version:08d}"))
        df.write.option(storage.MARK_SUCCESS_SETTING, "true").partitionBy(
            *partition_by
        ).parquet(folder, mode="errorifexists")
        if self._remembered is not None:
            self._remembered[version] = storage.escape_glob(folder)
        return version


class AppendTable:
    """A table built by appending numbered batches. Rewriting a batch replaces it.

    Every ``fan_in`` batches are compacted into one block, every ``fan_in`` blocks into a larger one, and so on.
    Reads use the largest available blocks, so they open a few dozen folders regardless of the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fan_in: int = 32,
        n_levels: int = 5,
    ):
        self.spark = spark
        self.schema = schema
        self.fan_in = fan_in
        block_folders = [
            storage.join(path, f"blocks{level}") for level in range(1, n_levels)
        ]
        self._levels = [
            VersionedTable(spark, folder) for folder in (path, *block_folders)
        ]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch and run any compaction that is due. A block's version is the ID of its last batch."""
        self._levels[0].write(df, batch_id)
        for level, (source, target) in enumerate(pairwise(self._levels), start=1):
            if (batch_id + 1) % self.fan_in**level == 0:
                last_compacted = target.latest(before=batch_id)
                target.write(
                    source.read_all(
                        self.schema, -1 if last_compacted is None else last_compacted
                    ),
                    batch_id,
                )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        folders: dict[int, str] = {}
        for level in reversed(self._levels):
            last_compacted = max(folders, default=-1)
            folders |= {
                version: folder
                for version, folder in level.folders().items()
                if version > last_compacted
            }
        return self.spark.read.schema(self.schema).parquet(*folders.values())


class HashPartitionedCopy:
    """A copy of a table, hash-partitioned by key so that a lookup reads at most one partition per key.

    The copy is created lazily on first use and is never refreshed, even if the source table changes.
    """

    MAX_PARTS = 1_000_000

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        path: str,
        rows_per_part: int = 100_000,
    ):
        self.table = table
        self.keys = list(keys)
        self.rows_per_part = rows_per_part
        self._copies = VersionedTable(table.sparkSession, path)
        self._files = storage.FileSystem(table.sparkSession, path)

    def parts_for(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the partitions that the keys in ``keys_df`` hash to."""
        n_partitions, folder, non_empty_ids = self._stored
        requested_ids = {
            partition_id
            for (partition_id,) in keys_df.select(self._part(n_partitions))
            .distinct()
            .collect()
        }
        folders = [
            storage.join(folder, f"_part={partition_id}")
            for partition_id in sorted(requested_ids & non_empty_ids)
        ]
        return keys_df.sparkSession.read.schema(self.table.schema).parquet(*folders)

    @cached_property
    def _stored(self) -> tuple[int, str, set[int]]:
        """The copy's partition count (also its version), folder and non-empty partition IDs. Writes the copy if needed."""
        if self._copies.latest() is None:
            n_partitions = min(
                self.table.count() // self.rows_per_part + 1, self.MAX_PARTS
            )
            partitioned_df = self.table.withColumn(
                "_part", self._part(n_partitions)
            ).repartition("_part")
            self._copies.write(
                partitioned_df.sortWithinPartitions("_part", *quote_all(self.keys)),
                n_partitions,
                ["_part"],
            )
        [(n_partitions, folder)] = self._copies.folders().items()
        partition_paths = self._files.find(
            self._copies.path, f"{folder.rpartition('/')[2]}/_part=*"
        )
        return (
            n_partitions,
            folder,
            {int(path.rpartition("=")[2]) for path in partition_paths},
        )

    def _part(self, n_partitions: int) -> Column:
        schema = self.table.schema
        return F.pmod(
            F.xxhash64(
                *(column(key).try_cast(schema[key].dataType) for key in self.keys)
            ),
            F.lit(n_partitions),
        )


class UpsertTable:
    """A keyed merge-on-read table whose update cost scales with the changed rows, not the table size.

    Each version stores only its changed rows, so rewriting a version is idempotent. Every
    ``snapshot_every`` versions a full snapshot is written, excluding deleted rows. Reads merge
    the latest snapshot with subsequent changes. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ):
        self.path = str(path)
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._names = quote_all(StructType.fromDDL(schema).names)
        self._changes = VersionedTable(spark, storage.join(path, "changes"))
        self._snapshots = VersionedTable(spark, storage.join(path, "snapshots"))

    @classmethod
    def create(cls, df: DataFrame, path: str, keys: Sequence[str]) -> Self:
        """Create a new table with ``df`` as version 0."""
        table = cls(df.sparkSession, path, df.schema.toNullable().toDDL(), keys)
        if table.next_version() > 0:
            raise FileExistsError(f"{path} holds a table already")
        table._snapshots.write(df, 0)
        return table

    def next_version(self) -> int:
        """Return the version number following the latest committed version."""
        return (
            max([*self._changes.folders(), *self._snapshots.folders()], default=-1) + 1
        )

    def upsert(self, df: DataFrame, version: int, is_present: Column) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows not matching ``is_present`` delete their key."""
        metadata_cols = [
            F.lit(version).cast("bigint").alias("_version"),
            is_present.alias("_present"),
        ]
        self._changes.write(df.select(*self._names, *metadata_cols), version)
        if (version + 1) % self.snapshot_every == 0:
            self._snapshots.write(self.read(), version)

    def read(self, before: float = inf) -> DataFrame:
        """Read the table's current state, or its state prior to version ``before``.

        When the change set is small, Spark broadcasts its keys and scans the snapshot without shuffling it.
        """
        snapshot_version = self._snapshots.latest(before)
        changes_schema = f"{self.schema}, _version bigint, _present boolean"
        changes = self._changes.read_all(
            changes_schema, -1 if snapshot_version is None else snapshot_version, before
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(*quote_all(self.keys)).orderBy(F.desc("_version"))
        )
        latest_upserts = (
            changes.withColumn("_age", recency_rank)
            .filter("_age = 1 AND _present")
            .select(*self._names)
        )
        if snapshot_version is None:
            return latest_upserts
        snapshot = self._snapshots.read(snapshot_version, self.schema)
        return latest_upserts.unionByName(
            snapshot.join(changes.select(*quote_all(self.keys)), self.keys, "left_anti")
        )


def overwrite_partition(
    df: DataFrame, table_path: str, partition_col: str, value: int
) -> None:
    """Overwrite the ``partition_col=value`` partition of a plain Parquet table, leaving other partitions unchanged.

    The data is fully written to a staging folder before it replaces the old partition, which is backed up rather
    than deleted. Unlike dynamic partition overwrite, this replaces the partition even if ``df`` is empty.
    """
    fs = storage.FileSystem(df.sparkSession, table_path)
    staging_path = storage.join(table_path, storage.unique_name("_incoming"))
    df.write.parquet(staging_path, mode="errorifexists")
    fs.set_aside(table_path, f"{partition_col}={value}")
    fs.move(staging_path, storage.join(table_path, f"{partition_col}={value}"))
