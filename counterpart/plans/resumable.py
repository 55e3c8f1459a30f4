"""Run a directory comparison that can be interrupted at any point and resumed.

Progress is tracked in a journal under the output path. A dataset's verdict is recorded only after all its
reports are written, so it acts as the commit marker; a report without a verdict is treated as incomplete.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from counterpart.plans.datasets import DatasetResult, compare_dataset
from counterpart.plans.directories import (
    PREVIEW_ROWS,
    DatasetRules,
    run_entries,
    write_reports,
)
from counterpart.plans.tables import ERROR, Verdict, verdict_schema
from counterpart.runtime import storage
from counterpart.runtime.concurrency import DEFAULT_PARALLELISM
from counterpart.runtime.workspace import create_small_df
from counterpart.sources import reports
from counterpart.sources.manifest import ManifestEntry, read_manifest_file
from counterpart.sources.tables import VersionedTable

JOURNAL_SCHEMA = f"{verdict_schema(Verdict)}, finished_in_run int, note string"


class Journal:
    """Tracks the runs and stored verdicts for one output path."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.folder = storage.join(output, "_journal")

    def start_run(self) -> int:
        """Register a new run and return its 1-based number."""
        fs = storage.FileSystem(self.spark, self.folder)
        run = 1 + sum(1 for _ in fs.find(self.folder, "run-*"))
        fs.make_folder(storage.join(self.folder, f"run-{run}"))
        return run

    def is_finished(self, dataset: str) -> bool:
        return self._table(dataset).latest() is not None

    def record(self, dataset: str, result: DatasetResult, run: int) -> None:
        """Store the verdict, which marks the dataset as finished."""
        row = (dataset, *result.verdict, run, result.note)
        self._table(dataset).write(create_small_df(self.spark, [row], JOURNAL_SCHEMA))

    def verdicts(self, datasets: Sequence[str]) -> DataFrame:
        """Return the stored verdicts for the given datasets, omitting unfinished ones."""
        folders = [
            folder
            for dataset in datasets
            for folder in self._table(dataset).folders().values()
        ]
        return self.spark.read.schema(JOURNAL_SCHEMA).parquet(*folders)

    def _table(self, dataset: str) -> VersionedTable:
        # Hash the dataset name: it comes from the manifest and may not be a valid folder name.
        return VersionedTable(
            self.spark,
            storage.join(self.folder, hashlib.sha256(dataset.encode()).hexdigest()),
        )


def resume_comparison(
    spark: SparkSession,
    root1: str,
    root2: str,
    output: str,
    manifest_folder: str,
    *,
    rules: DatasetRules | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
    preview_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Start or resume the comparison of a manifest's datasets; see :func:`resume_entries`."""
    entries = read_manifest_file(spark, manifest_folder)
    return resume_entries(
        spark,
        root1,
        root2,
        output,
        entries,
        rules=rules,
        parallelism=parallelism,
        preview_rows=preview_rows,
    )


def resume_entries(
    spark: SparkSession,
    root1: str,
    root2: str,
    output: str,
    entries: Sequence[ManifestEntry],
    *,
    rules: DatasetRules | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
    preview_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Compare the entries that have no stored verdict, and return all verdicts with ``finished_in_run``.

    Partial output from an unfinished dataset is moved to ``<output>/_superseded`` and rewritten.
    An entry that does not match its files is marked finished with the status ERROR. A dataset whose job
    failed is also returned as ERROR, but has no run number and is retried on the next run.
    """
    journal = Journal(spark, output)
    fs = storage.FileSystem(spark, output)
    pending = [entry for entry in entries if not journal.is_finished(entry.dataset)]
    run = journal.start_run() if pending else None

    def process_entry(entry: ManifestEntry) -> DatasetResult:
        result = compare_dataset(
            spark, root1, root2, entry, (rules or {}).get(entry.dataset)
        )
        for name in filter(storage.stays_inside, reports.report_names(entry.dataset)):
            fs.set_aside(output, name)
        write_reports(result, output)
        journal.record(entry.dataset, result, run)
        return result

    results = run_entries(
        spark, pending, process_entry, Verdict(ERROR), parallelism, preview_rows
    )
    failed_rows = [
        (dataset, *result.verdict, None, result.note)
        for dataset, result in results.items()
        if not journal.is_finished(dataset)
    ]
    return journal.verdicts([entry.dataset for entry in entries]).union(
        create_small_df(spark, failed_rows, JOURNAL_SCHEMA)
    )
