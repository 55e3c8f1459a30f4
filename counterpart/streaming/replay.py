"""Backfill monitors from static tables using the same file stream sources as live runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.runtime import storage
from counterpart.runtime.concurrency import run_concurrently
from counterpart.runtime.workspace import new_scratch_path
from counterpart.streaming.base import Monitor

DEFAULT_NUM_BATCHES = 3


class FileFeed:
    """Stages a table as hash-partitioned batches, to be moved one at a time into the source directory of ``stream``."""

    def __init__(
        self, df: DataFrame, num_batches: int, together: Sequence[Column | str]
    ):
        spark = df.sparkSession
        base_path = new_scratch_path(spark, "feed")
        self._files = storage.FileSystem(spark, base_path)
        self._waiting = storage.join(base_path, "waiting")
        self._landed = storage.join(base_path, "landed")
        batch_index = F.pmod(F.xxhash64(*together), F.lit(num_batches))
        df.withColumn("_delivery", batch_index).write.partitionBy("_delivery").parquet(
            self._waiting
        )
        self._files.make_folder(self._landed)
        self.stream = (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(self._landed)
        )

    def land(self, batch_index: int) -> None:
        """Move a staged batch, if it exists, into the stream's source directory."""
        staged_path = storage.join(self._waiting, f"_delivery={batch_index}")
        if self._files.exists(staged_path):
            self._files.move(staged_path, storage.join(self._landed, str(batch_index)))


def replay(
    monitors: Sequence[Monitor],
    tables: Sequence[DataFrame],
    together: Sequence[Column | str],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Stream the full tables through the monitors, keeping rows with equal ``together`` values in the same batch.

    The monitors process each batch and stop, then resume from their checkpoints for the next one.
    """
    feeds = list(
        run_concurrently(
            tables[0].sparkSession,
            lambda df: FileFeed(df, num_batches, together),
            tables,
        )
    )
    for batch_index in range(num_batches):
        for feed in feeds:
            feed.land(batch_index)
        queries = [
            monitor.start(*(feed.stream for feed in feeds)) for monitor in monitors
        ]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
