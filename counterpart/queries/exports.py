"""Jobs on the file exports, which are stored as a line archive together with their manifest."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from counterpart.operators import intake
from counterpart.operators.pairing import OCCURRENCE
from counterpart.plans import directories, discovery, loading
from counterpart.plans.tables import COUNT_MISMATCH, MISMATCH
from counterpart.queries.tables import PRODUCT_KEY, read_table
from counterpart.runtime import storage
from counterpart.runtime.concurrency import run_concurrently
from counterpart.runtime.workspace import new_scratch_path, persist_as_parquet
from counterpart.sources.archive import SIDES, ComparisonPaths, restore_files
from counterpart.sources.delimited import DelimitedFiles
from counterpart.sources.manifest import (
    ManifestEntry,
    collect_manifest_entries,
    parse_manifest,
    read_manifest_file,
)

INVOICE_SCHEMA = (
    "invoice_id bigint, customer string, issued_on date, paid_at timestamp_ntz, line_count int, "
    "total double, settled boolean, bank_ref decimal(38,0), remark string"
)


def _read_archive(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[ManifestEntry]]:
    return read_table(spark, data_dir, "export_lines"), collect_manifest_entries(
        read_table(spark, data_dir, "manifest_lines")
    )


def restore_exports(
    spark: SparkSession, data_dir: str
) -> tuple[ComparisonPaths, list[ManifestEntry]]:
    """Restore the archive to two roots and a manifest folder in the shared workspace, and read the manifest."""
    paths = _restore_roots(spark, data_dir)
    return paths, read_manifest_file(spark, paths.manifest_folder)


def _restore_roots(spark: SparkSession, data_dir: str) -> ComparisonPaths:
    lines, manifest = (
        read_table(spark, data_dir, name) for name in ("export_lines", "manifest_lines")
    )

    def iter_datasets_with_header() -> Iterator[str]:
        yield from (
            entry.dataset
            for entry in collect_manifest_entries(manifest)
            if entry.has_header
        )

    return restore_files(
        lines, new_scratch_path(spark, "exports"), iter_datasets_with_header(), manifest
    )


def _restore_dataset(lines: DataFrame, dataset: str) -> dict[int, DelimitedFiles]:
    """Restore one CSV dataset that has a header and return its files, keyed by side."""
    spark = lines.sparkSession
    paths = restore_files(
        lines.filter(F.col("dataset") == dataset),
        new_scratch_path(spark, dataset),
        [dataset],
    )
    roots = zip(SIDES, (paths.root1, paths.root2))
    return {
        side: DelimitedFiles(spark, storage.join(root, dataset)) for side, root in roots
    }


def _write_reports(
    spark: SparkSession, data_dir: str, status: str
) -> tuple[str, list[ManifestEntry]]:
    paths, entries = restore_exports(spark, data_dir)
    output_dir = new_scratch_path(spark, "reports")
    folders = (paths.root1, paths.root2, output_dir, paths.manifest_folder)
    directories.compare_directories(spark, *folders, preview_rows=0, only=status)
    return output_dir, entries


def compare_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both roots using the manifest, write and preview the reports, and return each dataset's result."""
    paths = _restore_roots(spark, data_dir)
    output_dir = new_scratch_path(spark, "reports")
    results = directories.compare_directories(
        spark, paths.root1, paths.root2, output_dir, paths.manifest_folder
    )
    return results.drop("note")


def compare_directories_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both roots with records paired by key, reporting missing records and differing cells per dataset."""
    paths = _restore_roots(spark, data_dir)
    output_dir = new_scratch_path(spark, "findings")
    results = directories.compare_directories_by_key(
        spark,
        paths.root1,
        paths.root2,
        output_dir,
        paths.manifest_folder,
        preview_rows=0,
    )
    return results.drop("note")


def compare_without_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both roots without the manifest, inferring each dataset's layout and key from its content."""
    lines = read_table(spark, data_dir, "export_lines")
    datasets_with_header = [
        entry.dataset for entry in discovery.draft_entries(lines) if entry.has_header
    ]
    paths = restore_files(
        lines, new_scratch_path(spark, "exports"), datasets_with_header
    )
    output_dir = new_scratch_path(spark, "findings")
    return discovery.compare_without_manifest(
        spark, paths.root1, paths.root2, output_dir, preview_rows=0
    ).drop("note")


def write_mismatch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one line per differing cell for datasets with equal record counts, and read the reports back."""
    return directories.read_mismatch_reports(
        spark, *_write_reports(spark, data_dir, MISMATCH)
    )


def write_missing_key_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unmatched keys for datasets with different record counts, and read the reports back."""
    return directories.read_missing_key_reports(
        spark, *_write_reports(spark, data_dir, COUNT_MISMATCH)
    )


def compare_text_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the text export of the product catalogue against its source table."""
    export = _restore_dataset(
        read_table(spark, data_dir, "export_lines").filter("side = 2"), "products"
    )[2]
    return loading.check_export(
        read_table(spark, data_dir, "products_left"), export, PRODUCT_KEY
    ).drop(OCCURRENCE)


def load_typed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sides of the invoices into one typed table so that later comparisons can skip text parsing."""
    files = _restore_dataset(read_table(spark, data_dir, "export_lines"), "invoices")
    schema = StructType.fromDDL(INVOICE_SCHEMA)
    table_path = new_scratch_path(spark, "invoices")
    list(
        run_concurrently(
            spark,
            lambda side: loading.load_side(files[side], schema, table_path, side),
            SIDES,
        )
    )
    return loading.read_loaded_table(spark, table_path, schema)


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manifest into one typed entry per dataset, dropping malformed lines."""
    return parse_manifest(read_table(spark, data_dir, "manifest_lines"))


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each entry against the files: folders exist, key columns resolve, and side 2 has enough columns."""
    return intake.validate_entries(*_read_archive(spark, data_dir))


def read_delimited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed records of each dataset in the manifest, split on that dataset's delimiter."""
    return intake.ParsedArchive(*_read_archive(spark, data_dir)).records()


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines with their source location and rejection reason, partitioned by dataset and side."""
    malformed = intake.ParsedArchive(*_read_archive(spark, data_dir)).malformed_lines()
    return persist_as_parquet(
        malformed,
        new_scratch_path(spark, "quarantine"),
        partition_by=["dataset", "side"],
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each side's schema for every dataset in the manifest, using all of its records."""
    return intake.ParsedArchive(*_read_archive(spark, data_dir)).column_types()


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in column presence, names and inferred types between the two sides of each dataset."""
    return intake.detect_schema_drift(infer_column_types(spark, data_dir))


def record_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both sides' record counts as a quick first check, and count the lines dropped as malformed."""
    return intake.compare_record_counts(*_read_archive(spark, data_dir))


def input_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all files under both roots with their sizes, flagging those that a comparison would skip."""
    return intake.build_file_inventory(*_read_archive(spark, data_dir))


def detect_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each folder's delimiter, column count and header flag from its content, as a draft for the manifest."""
    return intake.detect_layouts(read_table(spark, data_dir, "export_lines"))
