"""Compare the two sides of a delimited dataset: ``<root1>/<dataset>/part-*`` and ``<root2>/<dataset>/part-*``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from counterpart.functions.names import require_columns
from counterpart.functions.rules import Rules
from counterpart.operators.pairing import OCCURRENCE
from counterpart.operators.schemas import conform_by_position
from counterpart.operators.skew import get_hot_key_threshold
from counterpart.plans.tables import (
    COUNT_MISMATCH,
    ERROR,
    MISMATCH,
    NOT_COMPARED,
    Comparison,
    KeyedVerdict,
    Side,
    Verdict,
    compare_sides,
    compare_sides_by_key,
)
from counterpart.runtime import storage
from counterpart.runtime.concurrency import run_concurrently
from counterpart.runtime.workspace import persist_with_metrics, temporary_folder
from counterpart.sources import reports
from counterpart.sources.delimited import ParsedSides, DelimitedFiles, inspect_sides
from counterpart.sources.manifest import OK, ManifestEntry


class InvalidEntry(Exception):
    """Raised when a manifest entry fails validation against the files. Not retryable."""


@dataclass(frozen=True)
class DatasetResult:
    """Result for one dataset: its verdict, the reports to write keyed by folder name, and a human-readable note."""

    verdict: Verdict | KeyedVerdict
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
    note: str | None = None


@dataclass(frozen=True)
class DatasetPair:
    """Both sides of a dataset, cast to side 1's types. Columns are positional, as header names may repeat or be empty."""

    left: Side
    right: Side
    # Maps each positional column to its header name on side 1.
    header: Mapping[str, str | None]
    # Key columns in manifest order; may contain duplicates.
    listed_keys: list[str]

    @property
    def keys(self) -> list[str]:
        """The deduplicated key columns."""
        return list(dict.fromkeys(self.listed_keys))

    def positional_rules(self, rules: Rules | None) -> Rules:
        """Map rules keyed by header name to the loaded positional columns."""
        rules = rules or {}
        require_columns(list(self.header.values()), rules)
        return {
            column: rules[self.header[column]]
            for column in self.left.rows.columns
            if self.header[column] in rules
        }

    def column_label(self) -> Column:
        """Look up the header name for a finding's positional ``column_name``."""
        labels = F.map_from_arrays(
            F.lit(list(self.header)), F.lit(list(self.header.values()))
        )
        return F.try_element_at(labels, "column_name")

    def skipped_note(self, comparison: Comparison) -> str | None:
        """Return a note listing any skipped columns, so that a MATCH is not assumed to cover them."""
        names = [str(self.header[name]) for name in comparison.skipped_columns]
        return f"skipped for their type: {', '.join(names)}" if names else None


@dataclass(frozen=True)
class OpenedDataset:
    """A validated dataset that has been scanned once but not yet cast. See :class:`DatasetPair` for the fields."""

    contents: ParsedSides
    header: Mapping[str, str | None]
    listed_keys: list[str]


def open_dataset(
    spark: SparkSession, root1: str, root2: str, entry: ManifestEntry
) -> OpenedDataset:
    """Inspect the files on both sides. Raises :class:`InvalidEntry` if the manifest entry fails validation."""
    if not storage.stays_inside(entry.dataset):
        raise InvalidEntry("NAME_LEAVES_ROOT")
    folders = [storage.join(root, entry.dataset) for root in (root1, root2)]
    sides = [
        DelimitedFiles(spark, folder, entry.delimiter, entry.has_header)
        for folder in folders
    ]
    names1, names2 = run_concurrently(spark, lambda files: files.names, sides)
    status = entry.check(names1, names2)
    if status != OK:
        raise InvalidEntry(status)
    contents = inspect_sides(sides)
    keys = [contents.schema.names[position] for position in entry.key_positions(names1)]
    return OpenedDataset(contents, dict(zip(contents.schema.names, names1)), keys)


@contextmanager
def load_pair(dataset: OpenedDataset, keys_only: bool = False) -> Iterator[DatasetPair]:
    """Yield both sides cast to side 1's types. The pair is valid only within the context.

    Key-only loads need a single pass, and small inputs are cheaper to reparse than to persist. Other inputs are
    parsed once and staged as Parquet to make key scans cheap. The staged copy is released on exit.
    """
    (raw_dfs, counts, schema), keys = dataset.contents, dataset.listed_keys
    spark = raw_dfs[0].sparkSession
    schema = StructType(
        [column for column in schema if column.name in keys or not keys_only]
    )
    typed_dfs = [
        conform_by_position(df.select(*schema.names), schema) for df in raw_dfs
    ]
    if keys_only or sum(counts) < get_hot_key_threshold(spark):
        yield DatasetPair(*map(Side, typed_dfs, counts), dataset.header, keys)
        return
    with temporary_folder(spark, "parsed") as folder:

        def persist_side(index: int) -> Side:
            df, metrics = persist_with_metrics(
                typed_dfs[index],
                Side.measures(keys),
                storage.join(folder, f"side{index + 1}"),
            )
            return Side(df, **metrics)

        yield DatasetPair(
            *run_concurrently(spark, persist_side, range(2)), dataset.header, keys
        )


def compare_dataset(
    spark: SparkSession,
    root1: str,
    root2: str,
    entry: ManifestEntry,
    rules: Rules | None = None,
    only: str | None = None,
) -> DatasetResult:
    """Compare by position if the record counts match, otherwise find missing keys. Does not write reports.

    If the counts differ, only the key columns are parsed. Set ``only`` to MISMATCH or COUNT_MISMATCH to return
    NOT_COMPARED for a dataset whose counts rule out that status.
    """
    try:
        dataset = open_dataset(spark, root1, root2, entry)
    except InvalidEntry as error:
        return DatasetResult(Verdict(ERROR), note=str(error))
    count1, count2 = dataset.contents.counts
    if only not in (None, MISMATCH if count1 == count2 else COUNT_MISMATCH):
        return DatasetResult(Verdict(NOT_COMPARED, count1, count2))
    with load_pair(dataset, keys_only=count1 != count2) as pair:
        comparison = compare_sides(
            pair.left, pair.right, pair.keys, pair.positional_rules(rules)
        )
    return DatasetResult(
        comparison.verdict,
        _build_text_reports(entry.dataset, pair, comparison),
        pair.skipped_note(comparison),
    )


def compare_dataset_by_key(
    spark: SparkSession,
    root1: str,
    root2: str,
    entry: ManifestEntry,
    rules: Rules | None = None,
) -> DatasetResult:
    """Compare records by key, regardless of record counts. Builds a single findings report but does not write it."""
    try:
        dataset = open_dataset(spark, root1, root2, entry)
    except InvalidEntry as error:
        return DatasetResult(KeyedVerdict(ERROR), note=str(error))
    with load_pair(dataset) as pair:
        return compare_pair_by_key(entry.dataset, pair, rules)


def compare_pair_by_key(
    dataset: str, pair: DatasetPair, rules: Rules | None = None
) -> DatasetResult:
    """Compare an already loaded pair by key. See :func:`compare_dataset_by_key`."""
    comparison = compare_sides_by_key(
        pair.left, pair.right, pair.keys, pair.positional_rules(rules)
    )
    key = reports.format_key(pair.left.rows.schema, pair.listed_keys)
    findings = comparison.findings.select(
        "kind",
        key.alias("key"),
        OCCURRENCE,
        pair.column_label().alias("column_name"),
        "left_value",
        "right_value",
    )
    return DatasetResult(
        comparison.verdict, {dataset: findings}, pair.skipped_note(comparison)
    )


def _build_text_reports(
    dataset: str, pair: DatasetPair, comparison: Comparison
) -> dict[str, DataFrame]:
    """Build the reports for the comparison's verdict, keyed by folder name."""
    findings = comparison.findings
    keys = pair.listed_keys
    if comparison.verdict.status == MISMATCH:
        return {
            dataset: reports.format_mismatch_lines(
                findings, pair.left.rows.schema, keys, pair.column_label()
            )
        }
    if comparison.verdict.status == COUNT_MISMATCH:
        return {
            dataset
            + suffix: reports.format_key_columns(
                findings.filter(F.col("missing_from") == side), keys
            )
            for side, suffix in reports.MISSING_KEY_SUFFIXES.items()
        }
    return {}
