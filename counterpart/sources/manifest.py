r"""Read and write the manifest, a file named ``properties`` that lists the datasets to compare.

After the header, each line has the format ``key columns~dataset~delimiter~header flag``::

    keys~dataset~delimiter~header
    depot,parcel_no~shipments~|~true
    _c0~meter_reads~\t~false
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterpart.functions.barriers import evaluate_once
from counterpart.functions.fields import is_blank, split_fields
from counterpart.functions.text import fold_name
from counterpart.runtime import storage

# Manifest file name, field separator, key column separator and escape sequence for a tab delimiter.
MANIFEST_FILE = "properties"
FIELD_SEPARATOR = "~"
KEY_SEPARATOR = ","
ESCAPED_TAB = "\\t"

MAX_ENTRIES = 100_000
OK = "OK"

# A side's column names in order; an empty name in a header is None.
ColumnNames = Sequence[str | None]


@dataclass(frozen=True)
class ManifestEntry:
    """Comparison settings for one dataset."""

    dataset: str
    key_columns: tuple[str, ...]
    delimiter: str = ","
    has_header: bool = True

    def key_positions(self, columns: ColumnNames) -> list[int] | None:
        """Return the key column positions, matched case-insensitively, or None if any key is missing or ambiguous."""
        normalized_names = [
            None if name is None else fold_name(name) for name in columns
        ]
        normalized_keys = [fold_name(key) for key in self.key_columns]
        if any(normalized_names.count(key) != 1 for key in normalized_keys):
            return None
        return [normalized_names.index(key) for key in normalized_keys]

    def check(self, columns1: ColumnNames | None, columns2: ColumnNames | None) -> str:
        """Validate both sides' columns and return the first error code, or ``OK``. Pass None for a side with no data."""
        if columns1 is None:
            return "NO_FILES" if columns2 is None else "NO_FILES_1"
        if columns2 is None:
            return "NO_FILES_2"
        if self.key_positions(columns1) is None:
            return "UNKNOWN_KEY"
        return "TOO_FEW_COLUMNS" if len(columns2) < len(columns1) else OK


def parse_manifest(lines: DataFrame) -> DataFrame:
    """Parse the manifest's ``line_no`` and ``line`` columns into one row per dataset with a 1-based ``position``.

    A line is dropped unless it has four non-empty fields, the last being true or false. Entries are
    deduplicated by dataset, keeping the first. Positions are assigned after filtering and deduplication.
    """
    position = F.row_number().over(Window.orderBy("line_no")).alias("position")
    return _deduplicate_entries(lines).select(
        "dataset", position, "key_columns", "delimiter", "has_header"
    )


def collect_manifest_entries(lines: DataFrame) -> list[ManifestEntry]:
    """Collect the entries in file order. The driver needs them to decide which jobs to run."""
    rows = _deduplicate_entries(lines).orderBy("line_no").take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        raise ValueError(
            f"the manifest lists more than {MAX_ENTRIES} datasets; split it into several"
        )
    return [
        ManifestEntry(
            row.dataset, tuple(row.key_columns), row.delimiter, row.has_header
        )
        for row in rows
    ]


def read_manifest_file(spark: SparkSession, folder: str) -> list[ManifestEntry]:
    """Read the manifest entries from ``<folder>/properties``."""
    raw_df = spark.read.text(
        storage.escape_glob(storage.join(folder, MANIFEST_FILE)), wholetext=True
    )
    return collect_manifest_entries(
        raw_df.select(
            F.posexplode(F.split("value", r"\r\n|\r|\n")).alias("line_no", "line")
        )
    )


def write_manifest_file(
    spark: SparkSession, folder: str, entries: Sequence[ManifestEntry]
) -> None:
    """Write the entries to a new ``<folder>/properties`` that round-trips through :func:`read_manifest_file`."""
    lines = [("keys", "dataset", "delimiter", "header")]
    for entry in entries:
        delimiter = ESCAPED_TAB if entry.delimiter == "\t" else entry.delimiter
        lines.append(
            (
                KEY_SEPARATOR.join(entry.key_columns),
                entry.dataset,
                delimiter,
                str(entry.has_header).lower(),
            )
        )
    text = "".join(
        FIELD_SEPARATOR.join(map(_quote_field, fields)) + "\n" for fields in lines
    )
    storage.FileSystem(spark, folder).write_text(
        storage.join(folder, MANIFEST_FILE), text
    )


def _quote_field(value: str) -> str:
    """Quote a field if needed. Trailing backslashes go after the closing quote so that they do not escape it."""
    if FIELD_SEPARATOR not in value and not value.startswith('"'):
        return value
    stripped = value.rstrip("\\")
    return '"' + stripped.replace('"', '\\"') + '"' + value[len(stripped) :]


def _deduplicate_entries(lines: DataFrame) -> DataFrame:
    """Parse the lines after the header and return each dataset's first valid entry with its ``line_no``."""
    non_blank_lines = lines.filter(~is_blank(F.col("line")))
    data_lines = non_blank_lines.filter(
        F.col("line_no") > non_blank_lines.agg(F.min("line_no")).scalar()
    )
    keys, dataset, delimiter, header_flag = (
        F.get("fields", position) for position in range(4)
    )
    is_valid = (
        (F.size("fields") == 4)
        & ~F.array_contains("fields", "")
        & F.lower(header_flag).isin("true", "false")
    )
    return (
        data_lines.select(
            "line_no",
            evaluate_once(split_fields(F.col("line"), FIELD_SEPARATOR)).alias("fields"),
        )
        .filter(is_valid)
        .groupBy(dataset.alias("dataset"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by("fields", "line_no").alias("fields"),
        )
        .select(
            "dataset",
            "line_no",
            F.transform(F.split(keys, KEY_SEPARATOR), lambda key: F.trim(key)).alias(
                "key_columns"
            ),
            F.when(delimiter == ESCAPED_TAB, "\t")
            .otherwise(delimiter)
            .alias("delimiter"),
            (F.lower(header_flag) == "true").alias("has_header"),
        )
    )
