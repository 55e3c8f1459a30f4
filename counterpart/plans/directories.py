"""Compare two directories of delimited datasets listed in a manifest.

A dataset's two sides are ``<root1>/<dataset>/part-*`` and ``<root2>/<dataset>/part-*``. Datasets are
compared concurrently and independently: a failed dataset gets the status ERROR without affecting the others.
"""

import logging
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpart.functions.rules import Rules
from counterpart.plans.datasets import (
    DatasetResult,
    compare_dataset,
    compare_dataset_by_key,
)
from counterpart.plans.tables import (
    ERROR,
    KeyedVerdict,
    Verdict,
    verdict_schema,
    format_verdict,
)
from counterpart.runtime import storage
from counterpart.runtime.concurrency import DEFAULT_PARALLELISM, run_concurrently
from counterpart.runtime.workspace import create_small_df
from counterpart.sources import reports
from counterpart.sources.manifest import ManifestEntry, read_manifest_file

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

# Maps each dataset to its comparison rules, which are keyed by the column names of side 1.
DatasetRules = Mapping[str, Rules]


def write_reports(result: DatasetResult, output: str) -> None:
    """Write the result's text reports under ``output``."""
    for name, report in result.reports.items():
        reports.write_report(report, storage.join(output, name))


def write_findings(result: DatasetResult, output: str) -> None:
    """Write the findings of a key-based comparison under ``output`` as Parquet."""
    for name, findings in result.reports.items():
        findings.write.parquet(storage.join(output, name), mode="errorifexists")


def compare_directories(
    spark: SparkSession,
    root1: str,
    root2: str,
    output: str,
    manifest_folder: str,
    *,
    rules: DatasetRules | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
    preview_rows: int = PREVIEW_ROWS,
    only: str | None = None,
) -> DataFrame:
    """Compare every dataset in ``<manifest_folder>/properties`` and return one verdict per dataset.

    If the record counts match, records are paired by position in key order and differing cells are written
    to ``<output>/<dataset>``. Otherwise, the keys missing from each side are written to
    ``<output>/<dataset>_notFoundRecordsInFile1`` and ``...2``. A dataset fails if it already has a
    report. Each verdict is printed with a preview of its reports, unless ``preview_rows`` is 0.
    Set ``only`` to MISMATCH or COUNT_MISMATCH to produce that report type and skip computing the other.
    """

    def process_entry(entry: ManifestEntry) -> DatasetResult:
        check_outputs_absent(spark, output, reports.report_names(entry.dataset))
        result = compare_dataset(
            spark, root1, root2, entry, (rules or {}).get(entry.dataset), only
        )
        write_reports(result, output)
        return result

    entries = read_manifest_file(spark, manifest_folder)
    results = run_entries(
        spark, entries, process_entry, Verdict(ERROR), parallelism, preview_rows
    )
    return _build_verdict_table(spark, results, Verdict)


def compare_directories_by_key(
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
    """Like :func:`compare_directories`, but pair records by key regardless of record counts.

    Each dataset's differing cells and unpaired records are written to the Parquet table ``<output>/<dataset>``
    with the columns ``kind``, ``key``, ``occurrence``, ``column_name``, ``left_value`` and ``right_value``.
    """

    def process_entry(entry: ManifestEntry) -> DatasetResult:
        check_outputs_absent(spark, output, [entry.dataset])
        result = compare_dataset_by_key(
            spark, root1, root2, entry, (rules or {}).get(entry.dataset)
        )
        write_findings(result, output)
        return result

    entries = read_manifest_file(spark, manifest_folder)
    results = run_entries(
        spark, entries, process_entry, KeyedVerdict(ERROR), parallelism, preview_rows
    )
    return _build_verdict_table(spark, results, KeyedVerdict)


def run_entries(
    spark: SparkSession,
    entries: Sequence[ManifestEntry],
    job: Callable[[ManifestEntry], DatasetResult],
    failure_verdict: Verdict | KeyedVerdict,
    parallelism: int,
    preview_rows: int,
) -> dict[str, DatasetResult]:
    """Run ``job`` for every entry, isolating failures, and print each result as it becomes available."""

    def run_safely(entry: ManifestEntry) -> DatasetResult:
        try:
            return job(entry)
        except Exception as exc:
            log.exception("dataset %s failed", entry.dataset)
            summary = str(exc).strip().partition("\n")[0]
            return DatasetResult(
                failure_verdict, note=f"{type(exc).__name__}: {summary}"
            )

    def run_with_preview(entry: ManifestEntry) -> tuple[DatasetResult, str]:
        result = run_safely(entry)
        return result, (
            "\n".join(_format_preview(entry.dataset, result, preview_rows))
            if preview_rows
            else ""
        )

    results = {}
    for (result, preview), entry in zip(
        run_concurrently(spark, run_with_preview, entries, parallelism), entries
    ):
        results[entry.dataset] = result
        if preview:
            _safe_print(preview)
    return results


def read_mismatch_reports(
    spark: SparkSession, output: str, entries: Iterable[ManifestEntry]
) -> DataFrame:
    """Read the entries' mismatch reports into one DataFrame of ``dataset`` and ``line``."""
    fs = storage.FileSystem(spark, output)
    folders = {entry.dataset: storage.join(output, entry.dataset) for entry in entries}
    report_dfs = (
        reports.read_report(spark, folder).select(F.lit(dataset), "line")
        for dataset, folder in folders.items()
        if fs.exists(folder)
    )
    return reduce(
        DataFrame.union,
        report_dfs,
        create_small_df(spark, [], "dataset string, line string"),
    )


def read_missing_key_reports(
    spark: SparkSession, output: str, entries: Iterable[ManifestEntry]
) -> DataFrame:
    """Read the entries' missing-key reports into one DataFrame of ``dataset``, ``folder`` and ``key_text``."""
    fs = storage.FileSystem(spark, output)

    def iter_reports() -> Iterator[DataFrame]:
        for entry in entries:
            for name in (
                entry.dataset + suffix
                for suffix in reports.MISSING_KEY_SUFFIXES.values()
            ):
                if fs.exists(storage.join(output, name)):
                    keys_df = reports.read_report(
                        spark, storage.join(output, name), len(entry.key_columns)
                    )
                    yield keys_df.select(F.lit(entry.dataset), F.lit(name), "line")

    return reduce(
        DataFrame.union,
        iter_reports(),
        create_small_df(spark, [], "dataset string, folder string, key_text string"),
    )


def check_outputs_absent(
    spark: SparkSession, output: str, names: Iterable[str]
) -> None:
    """Raise if any output already exists, so the job fails before the comparison rather than at write time."""
    fs = storage.FileSystem(spark, output)
    for name in names:
        if fs.exists(storage.join(output, name)):
            raise FileExistsError(
                f"the report {storage.join(output, name)} exists already"
            )


def _format_preview(
    dataset: str, result: DatasetResult, max_rows: int
) -> Iterator[str]:
    note = f" ({result.note})" if result.note else ""
    yield f"{dataset}: {format_verdict(result.verdict)}{note}"
    for name, report in result.reports.items():
        yield f"  {name}:"
        try:
            for row in report.take(max_rows):
                yield "    " + reports.COLUMN_SEPARATOR.join(
                    "" if value is None else str(value) for value in row
                )
        except Exception:
            log.exception("the report %s is written but could not be previewed", name)


def _safe_print(text: str) -> None:
    """Print text, escaping unencodable characters. Print failures do not affect verdicts or reports."""
    encoding = getattr(sys.stdout, "encoding", None) or "utf-8"
    try:
        print(text.encode(encoding, "backslashreplace").decode(encoding))
    except (OSError, ValueError):
        log.exception("a preview could not be printed")


def _build_verdict_table(
    spark: SparkSession,
    results: Mapping[str, DatasetResult],
    verdict_type: type[Verdict] | type[KeyedVerdict],
) -> DataFrame:
    rows = [
        (dataset, *result.verdict, result.note) for dataset, result in results.items()
    ]
    return create_small_df(spark, rows, f"{verdict_schema(verdict_type)}, note string")
