"""Pre-comparison checks that inventory a line archive and verify that it can be parsed.

Each check covers all datasets in one job. Manifest entries become literals in the query plan, so
unlisted datasets are filtered out at the scan and each delimiter's pattern is compiled once.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpart.functions.barriers import evaluate_once
from counterpart.functions.fields import (
    count_fields,
    count_raw_fields,
    field_values,
    is_blank,
    literal_pattern,
    split_fields,
)
from counterpart.functions.parsing import compatible_types, narrowest_type
from counterpart.functions.text import fold_case
from counterpart.operators.sides import sum_or_zero
from counterpart.runtime.workspace import broadcast_if_small, create_small_df
from counterpart.sources.archive import (
    FILE_KEY,
    LINE_KEY,
    SIDES,
    get_first_lines,
    is_data_file,
)
from counterpart.sources.manifest import ManifestEntry

# Delimiters tried by layout detection, in tie-break order.
CANDIDATE_DELIMITERS = (",", "|", ";", "\t", "~")

_SIDE_KEYS = ["dataset", "side"]


def _dataset_in(entries: Sequence[ManifestEntry]) -> Column:
    return F.col("dataset").isin(*[entry.dataset for entry in entries])


def _has_header(entries: Sequence[ManifestEntry]) -> Column:
    return _dataset_in([entry for entry in entries if entry.has_header])


def _filter_listed_data_lines(
    lines: DataFrame, entries: Sequence[ManifestEntry]
) -> DataFrame:
    return lines.filter(
        _dataset_in(entries) & F.col("side").isin(*SIDES) & is_data_file()
    )


def _apply_with_delimiter(
    entries: Sequence[ManifestEntry], func: Callable[[Column, str], Column]
) -> Column:
    """Apply ``func(line, delimiter)`` using the delimiter of each line's dataset."""
    entries_by_delimiter = defaultdict(list)
    for entry in entries:
        entries_by_delimiter[entry.delimiter].append(entry)
    # With no entries there are no lines either, but the result column still needs a data type.
    groups = entries_by_delimiter.items() or [(",", [])]
    return F.coalesce(
        *[
            F.when(_dataset_in(group), func(F.col("line"), delimiter))
            for delimiter, group in groups
        ]
    )


def _layouts(
    first_lines: DataFrame, entries: Sequence[ManifestEntry], fields: Column
) -> DataFrame:
    """Return the ``width`` and column ``names`` per dataset and side: at most two rows per manifest entry."""
    first_per_side = (
        first_lines.groupBy(*_SIDE_KEYS)
        .agg(F.min_by("line", "file_name").alias("line"))
        .withColumn("fields", fields)
    )
    default_names = F.transform("fields", lambda _, index: F.concat(F.lit("_c"), index))
    names = F.when(_has_header(entries), field_values(F.col("fields"))).otherwise(
        default_names
    )
    return first_per_side.select(
        *_SIDE_KEYS, F.size("fields").alias("width"), names.alias("names")
    )


class ParsedArchive:
    """The listed datasets of an archive, split into fields. The constructor finds the first line of every file."""

    def __init__(self, lines: DataFrame, entries: Sequence[ManifestEntry]):
        listed_lines = _filter_listed_data_lines(lines, entries)
        first_lines = broadcast_if_small(get_first_lines(listed_lines))
        self._entries = entries
        self._fields = _apply_with_delimiter(entries, split_fields)
        self._layouts = _layouts(first_lines, entries, self._fields)
        self._data_lines = (
            listed_lines.filter(~is_blank(F.col("line")))
            .join(
                first_lines.filter(_has_header(entries)).select(*LINE_KEY),
                LINE_KEY,
                "left_anti",
            )
            .join(F.broadcast(self._layouts.drop("names")), _SIDE_KEYS)
        )

    def records(self) -> DataFrame:
        """Return ``dataset``, ``side`` and ``fields`` for data lines with as many fields as their side's first line."""
        return self._well_formed().select(
            *_SIDE_KEYS, field_values(F.col("fields")).alias("fields")
        )

    def malformed_lines(self) -> DataFrame:
        """Return the raw data lines whose field count is wrong, with ``expected_fields`` and ``found_fields``."""
        field_count = evaluate_once(
            _apply_with_delimiter(self._entries, count_fields)
        ).alias("found_fields")
        with_counts = self._data_lines.select(
            *LINE_KEY, "line", F.col("width").alias("expected_fields"), field_count
        )
        return with_counts.filter("found_fields != expected_fields")

    def column_types(self) -> DataFrame:
        """Return the ``column_name`` and narrowest type that fits all records, per dataset, side and ``position``."""
        values = self._well_formed().select(
            *_SIDE_KEYS, F.posexplode("fields").alias("position", "text")
        )
        type_masks = values.groupBy(*_SIDE_KEYS, "position").agg(
            F.bit_and(compatible_types(F.col("text"))).alias("fitting")
        )
        columns = self._layouts.select(
            *_SIDE_KEYS, F.posexplode("names").alias("position", "column_name")
        )
        typed_columns = columns.join(type_masks, [*_SIDE_KEYS, "position"], "left")
        return typed_columns.select(
            *_SIDE_KEYS,
            "position",
            "column_name",
            narrowest_type(F.col("fitting")).alias("inferred_type"),
        )

    def _well_formed(self) -> DataFrame:
        return self._data_lines.withColumn(
            "fields", evaluate_once(self._fields)
        ).filter("size(fields) = width")


def detect_schema_drift(column_types: DataFrame) -> DataFrame:
    """Compare the two sides' :meth:`ParsedArchive.column_types` and classify the ``drift`` at each position."""
    side_aggs = [
        F.max(F.when(F.col("side") == side, F.col(source_col))).alias(f"{prefix}{side}")
        for side in SIDES
        for prefix, source_col in (("name", "column_name"), ("type", "inferred_type"))
    ]
    has_both_sides = F.bool_or(F.isnotnull("type1") & F.isnotnull("type2")).over(
        Window.partitionBy("dataset")
    )
    name_changed = ~F.equal_null(fold_case(F.col("name1")), fold_case(F.col("name2")))
    type_changed = F.col("type1") != F.col("type2")
    drift = (
        F.when(F.isnull("type2"), "ONLY_IN_1")
        .when(F.isnull("type1"), "ONLY_IN_2")
        .when(name_changed & type_changed, "NAME_AND_TYPE")
        .when(name_changed, "NAME")
        .when(type_changed, "TYPE")
        .otherwise("NONE")
    )
    positions = column_types.groupBy("dataset", "position").agg(*side_aggs)
    return (
        positions.withColumns({"drift": drift, "both_sides": has_both_sides})
        .filter("both_sides")
        .drop("both_sides")
    )


def validate_entries(lines: DataFrame, entries: Sequence[ManifestEntry]) -> DataFrame:
    """Return the ``finding`` from :meth:`ManifestEntry.check` and both sides' widths for each entry."""
    layouts = _layouts(
        get_first_lines(_filter_listed_data_lines(lines, entries)),
        entries,
        _apply_with_delimiter(entries, split_fields),
    )
    column_names = {
        (layout.dataset, layout.side): layout.names for layout in layouts.collect()
    }
    findings = []
    for entry in entries:
        names_per_side = [column_names.get((entry.dataset, side)) for side in SIDES]
        findings.append(
            (
                entry.dataset,
                entry.check(*names_per_side),
                *[len(names) if names else None for names in names_per_side],
            )
        )
    return create_small_df(
        lines.sparkSession,
        findings,
        "dataset string, finding string, width1 int, width2 int",
    )


def count_lines_by_width(
    lines: DataFrame, entries: Sequence[ManifestEntry]
) -> DataFrame:
    """Count the data lines of complete files per dataset, side and ``width``, in a single pass.

    The expected width depends on the side's first file, which may not have been processed yet,
    so every width is kept. ``first_file`` is the first file that starts with this width and
    ``n_files`` is the number of such files. Blank lines have a null width. See :func:`merge_width_counts`.
    """
    width = F.when(
        ~is_blank(F.col("line")), _apply_with_delimiter(entries, count_fields)
    )
    per_file = (
        _filter_listed_data_lines(lines, entries)
        .groupBy(*FILE_KEY, width.alias("width"))
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("line_no"))
    )
    is_non_blank = F.isnotnull("width")
    starts_file = (
        F.row_number().over(
            Window.partitionBy(*FILE_KEY).orderBy(~is_non_blank, "line_no")
        )
        == 1
    )
    n_headers = (starts_file & _has_header(entries)).cast("int")
    return merge_width_counts(
        per_file.select(
            *_SIDE_KEYS,
            "width",
            starts_file.cast("int").alias("n_files"),
            F.when(is_non_blank, F.col("n_lines") - n_headers)
            .otherwise(0)
            .alias("n_lines"),
            F.when(is_non_blank & starts_file, F.col("file_name")).alias("first_file"),
        )
    )


def merge_width_counts(width_counts: DataFrame) -> DataFrame:
    """Merge the :func:`count_lines_by_width` results of disjoint sets of files."""
    return width_counts.groupBy(*_SIDE_KEYS, "width").agg(
        F.sum("n_files").alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        F.min("first_file").alias("first_file"),
    )


def summarize_side_counts(width_counts: DataFrame) -> DataFrame:
    """Return ``n_files``, ``n_records`` and ``n_malformed`` per dataset and side."""
    n_records = F.coalesce(F.min_by("n_lines", "first_file"), F.lit(0))
    return width_counts.groupBy(*_SIDE_KEYS).agg(
        F.sum("n_files").alias("n_files"),
        n_records.alias("n_records"),
        (F.sum("n_lines") - n_records).alias("n_malformed"),
    )


def compare_record_counts(
    lines: DataFrame, entries: Sequence[ManifestEntry]
) -> DataFrame:
    """Return both sides' record and malformed line counts per entry, and whether the record counts match."""
    listed_datasets = create_small_df(
        lines.sparkSession, [(entry.dataset,) for entry in entries], "dataset string"
    )
    counts = summarize_side_counts(count_lines_by_width(lines, entries)).unionByName(
        listed_datasets, allowMissingColumns=True
    )
    totals = [
        sum_or_zero(F.when(F.col("side") == side, F.col(source_col))).alias(
            f"{prefix}{side}"
        )
        for prefix, source_col in (("count", "n_records"), ("malformed", "n_malformed"))
        for side in SIDES
    ]
    return (
        counts.groupBy("dataset")
        .agg(*totals)
        .withColumn("counts_equal", F.col("count1") == F.col("count2"))
    )


def build_file_inventory(
    lines: DataFrame, entries: Sequence[ManifestEntry]
) -> DataFrame:
    """List every file with its size and ``role``: NOT_DATA, UNLISTED or DATA."""
    sizes = lines.groupBy(*FILE_KEY).agg(
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("line") + 1).alias("n_bytes"),
    )
    role = (
        F.when(~is_data_file(), "NOT_DATA")
        .when(_dataset_in(entries), "DATA")
        .otherwise("UNLISTED")
    )
    return sizes.select(*FILE_KEY, role.alias("role"), "n_lines", "n_bytes")


def detect_layouts(lines: DataFrame) -> DataFrame:
    """Infer each dataset's delimiter, width and header flag, as a draft for the manifest.

    Picks the most frequent combination of delimiter and width, among widths above one. A dataset has a header
    if, in every file, all fields of the first line start with an ASCII letter or an underscore.
    """
    data_lines = lines.filter(is_data_file() & ~is_blank(F.col("line")))
    widths = [
        count_raw_fields(F.col("line"), delimiter) for delimiter in CANDIDATE_DELIMITERS
    ]
    candidate_widths = data_lines.select(
        "dataset", F.posexplode(F.array(*widths)).alias("candidate", "width")
    )
    sort_key = F.struct(
        (-F.col("count")).alias("fewest_last"), "candidate", "width", "count"
    )
    best_layouts = (
        candidate_widths.groupBy("dataset", "candidate", "width")
        .count()
        .groupBy("dataset")
        .agg(
            F.min(F.when(F.col("width") > 1, sort_key)).alias("winner"),
            F.sum(F.when(F.col("candidate") == 0, F.col("count"))).alias("n_lines"),
        )
        .filter(F.isnotnull("winner"))
    )
    non_header_patterns = [
        rf"(?:\A|{literal_pattern(delimiter)})(?![A-Za-z_])"
        for delimiter in CANDIDATE_DELIMITERS
    ]
    header_flags = F.array(
        *[F.bool_and(~F.col("line").rlike(pattern)) for pattern in non_header_patterns]
    )
    headers = (
        get_first_lines(data_lines)
        .groupBy("dataset")
        .agg(header_flags.alias("only_names"))
    )
    return best_layouts.join(headers, "dataset").select(
        "dataset",
        F.get(F.lit(list(CANDIDATE_DELIMITERS)), "winner.candidate").alias("delimiter"),
        "winner.width",
        F.get("only_names", "winner.candidate").alias("has_header"),
        "n_lines",
        F.col("winner.count").alias("n_fitting"),
    )
