"""Compare two directories without a manifest by inferring each dataset's layout and key."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from counterpart.functions.names import matching_names
from counterpart.operators.intake import detect_layouts
from counterpart.operators.profiles import find_best_key
from counterpart.plans.datasets import (
    DatasetPair,
    InvalidEntry,
    DatasetResult,
    compare_pair_by_key,
    load_pair,
    open_dataset,
)
from counterpart.plans.directories import (
    PREVIEW_ROWS,
    check_outputs_absent,
    run_entries,
    write_findings,
)
from counterpart.plans.tables import ERROR, KeyedVerdict, verdict_schema
from counterpart.runtime import storage
from counterpart.runtime.concurrency import DEFAULT_PARALLELISM
from counterpart.runtime.workspace import create_small_df
from counterpart.sources.archive import capture_lines
from counterpart.sources.manifest import (
    KEY_SEPARATOR,
    MAX_ENTRIES,
    ManifestEntry,
    write_manifest_file,
)

# Subfolder of the output path where the inferred manifest is written.
MANIFEST_FOLDER = "_manifest"


def draft_entries(lines: DataFrame) -> list[ManifestEntry]:
    """Build a manifest entry, without key columns, for each dataset in a line archive with a detectable layout."""
    layouts = detect_layouts(lines).orderBy("dataset").take(MAX_ENTRIES + 1)
    if len(layouts) > MAX_ENTRIES:
        raise ValueError(f"the roots hold more than {MAX_ENTRIES} datasets")
    return [
        ManifestEntry(layout.dataset, (), layout.delimiter, layout.has_header)
        for layout in layouts
    ]


def compare_without_manifest(
    spark: SparkSession,
    root1: str,
    root2: str,
    output: str,
    *,
    parallelism: int = DEFAULT_PARALLELISM,
    preview_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Infer each dataset's delimiter, header flag and key, compare by key, and return the settings and verdicts.

    The key is the one or two columns that unambiguously pair the most records. Findings are written as in
    :func:`compare_directories_by_key`, and datasets with a key are listed in ``<output>/_manifest/properties`` for
    later runs. A dataset that fails or has no key gets the status ERROR without affecting the others.
    """
    check_outputs_absent(spark, output, [MANIFEST_FOLDER])
    entries = {
        entry.dataset: entry
        for entry in draft_entries(capture_lines(spark, root1, root2))
    }

    def process_entry(entry: ManifestEntry) -> DatasetResult:
        check_outputs_absent(spark, output, [entry.dataset])
        try:
            with load_pair(open_dataset(spark, root1, root2, entry)) as pair:
                keys = _find_key(pair)
                entries[entry.dataset] = replace(
                    entry, key_columns=tuple(pair.header[key] for key in keys)
                )
                result = compare_pair_by_key(
                    entry.dataset, replace(pair, listed_keys=keys)
                )
        except InvalidEntry as exc:
            return DatasetResult(KeyedVerdict(ERROR), note=str(exc))
        write_findings(result, output)
        return result

    results = run_entries(
        spark,
        list(entries.values()),
        process_entry,
        KeyedVerdict(ERROR),
        parallelism,
        preview_rows,
    )
    keyed_entries = [entry for entry in entries.values() if entry.key_columns]
    write_manifest_file(spark, storage.join(output, MANIFEST_FOLDER), keyed_entries)
    rows = [
        (
            entry.dataset,
            *result.verdict,
            result.note,
            entry.delimiter,
            entry.has_header,
            _format_key_columns(entry),
        )
        for entry, result in zip(entries.values(), results.values())
    ]
    schema = f"{verdict_schema(KeyedVerdict)}, note string, delimiter string, has_header boolean, key_columns string"
    layout_columns = ["dataset", "delimiter", "has_header", "key_columns"]
    return create_small_df(spark, rows, schema).select(
        *layout_columns, *KeyedVerdict._fields, "note"
    )


def _format_key_columns(entry: ManifestEntry) -> str | None:
    return KEY_SEPARATOR.join(entry.key_columns) or None


def _find_key(pair: DatasetPair) -> list[str]:
    """Return the best join key among the columns that a manifest can reference unambiguously."""
    names = [name for name in pair.header.values() if name is not None]
    candidate_columns = [
        column
        for column, name in pair.header.items()
        if name
        and KEY_SEPARATOR not in name
        and name == name.strip(" ")
        and len(matching_names(names, name)) == 1
    ]
    if keys := find_best_key(pair.left.rows, pair.right.rows, candidate_columns):
        return keys
    raise InvalidEntry("NO_KEY")
