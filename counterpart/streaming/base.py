"""Base classes for streaming monitors: checkpoint location, output table and trigger handling."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from counterpart.runtime import storage
from counterpart.sources.tables import UpsertTable

AVAILABLE_NOW_TRIGGER = {"availableNow": True}


class Monitor(ABC):
    """A streaming job that maintains an output table under ``base_path``.

    When restarted with the same path, it resumes from its checkpoint without losing or duplicating rows.
    Monitors do not use watermarks, because reconciliation must include all late-arriving rows.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.table_path = storage.join(base_path, "table")
        self.progress_path = storage.join(base_path, "progress")

    def start(
        self, *streams: DataFrame, trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start the query. It stops after processing all available data, unless the trigger is ``processingTime``."""
        return (
            self._writer(*streams)
            .option("checkpointLocation", self.progress_path)
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformation and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""


class KeyedMonitor(Monitor):
    """A monitor that aggregates by key in Spark's state store and upserts the keys updated in each micro-batch.

    Spark partially aggregates each batch before the shuffle, so hot keys do not cause skew.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, base_path)
        self.keys = list(keys)
        self.table = UpsertTable(spark, self.table_path, schema, keys)

    @abstractmethod
    def _aggregate(self, *streams: DataFrame) -> DataFrame:
        """Return the running aggregate for each key."""

    def _rows(self, updates_df: DataFrame) -> DataFrame:
        """Convert a micro-batch of updated aggregates into output rows."""
        return updates_df

    def _belongs(self) -> Column:
        """Return the predicate for rows to upsert. Keys of all other updated rows are deleted."""
        return F.lit(True)

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self._rows(updates_df), batch_id, self._belongs())

    def read(self) -> DataFrame:
        return self.table.read()
