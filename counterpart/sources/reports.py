"""Format, write and read the text reports of a directory comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from counterpart.functions.names import column, quote_all
from counterpart.functions.parsing import TEMPORAL_TYPES
from counterpart.functions.rules import NULL_TEXT
from counterpart.runtime import storage
from counterpart.sources.delimited import positional_names

# Fixed report format: separators for file columns, mismatch line fields and composite key values, the constant
# third field of every mismatch line, and the folder suffix for each side's missing-key report.
COLUMN_SEPARATOR = "|"
FIELD_SEPARATOR = "~"
KEY_SEPARATOR = "|"
CONSTANT_FIELD = "1"
MISSING_KEY_SUFFIXES = {
    "left": "_notFoundRecordsInFile1",
    "right": "_notFoundRecordsInFile2",
}

_CSV_OPTIONS = {
    "sep": COLUMN_SEPARATOR,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def report_names(dataset: str) -> list[str]:
    """Return all possible report folder names for a dataset."""
    return [dataset, *(dataset + suffix for suffix in MISSING_KEY_SUFFIXES.values())]


def _temporal_columns(schema: StructType) -> list[str]:
    return [
        field.name for field in schema if isinstance(field.dataType, TEMPORAL_TYPES)
    ]


def _fill_null_text(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(NULL_TEXT))


def format_key(schema: StructType, keys: Sequence[str]) -> Column:
    """A row's key in one text: doubles unrounded, timestamps like ``2024-01-05 00:00:00.0``, null as ``null``."""

    def format_column(name: str) -> Column:
        text = column(name).cast("string")
        is_timestamp = isinstance(
            schema[name].dataType, (TimestampType, TimestampNTZType)
        )
        return F.regexp_replace(text, r"(:\d\d)\z", "$1.0") if is_timestamp else text

    return F.concat_ws(
        KEY_SEPARATOR, *[_fill_null_text(format_column(name)) for name in keys]
    )


def format_mismatch_lines(
    mismatches: DataFrame, schema: StructType, keys: Sequence[str], column_label: Column
) -> DataFrame:
    """Format each mismatched cell as a ``line``: ``column~key~1~side 2 value~side 1 value``.

    ``schema`` describes the compared table. Downstream consumers rely on one exception to the format:
    if both values are non-null dates or timestamps, side 1's value comes first.
    """
    temporal_cols = _temporal_columns(schema)
    both_temporal = (
        F.col("column_name").isin(*temporal_cols)
        & F.isnotnull("left_value")
        & F.isnotnull("right_value")
    )
    left = _fill_null_text("left_value")
    right = _fill_null_text("right_value")
    values = F.when(both_temporal, F.array(left, right)).otherwise(F.array(right, left))
    fields = [
        _fill_null_text(column_label),
        format_key(schema, keys),
        F.lit(CONSTANT_FIELD),
        values,
    ]
    return mismatches.select(F.concat_ws(FIELD_SEPARATOR, *fields).alias("line"))


def format_key_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format the key columns for a missing-key report: doubles unrounded, timestamps truncated to dates."""
    temporal_cols = _temporal_columns(df.schema)
    string_cols = [
        (column(key).cast("date") if key in temporal_cols else column(key)).cast(
            "string"
        )
        for key in keys
    ]
    if len(string_cols) == 1:
        # A single null column would produce an empty line, which the writer drops; an empty string is written as "".
        string_cols = [F.coalesce(string_cols[0], F.lit(""))]
    return df.select(*string_cols).toDF(*positional_names(len(keys)))


def write_report(report: DataFrame, folder: str) -> None:
    """Write delimited text without a header, failing if the report already exists."""
    report.write.options(**_CSV_OPTIONS).csv(folder, mode="errorifexists")


def read_report(spark: SparkSession, folder: str, n_columns: int = 1) -> DataFrame:
    """Read a report with ``n_columns`` columns as one ``line`` per row, with CSV quoting removed.

    The files are read as text because the CSV source would skip a key that consists only of spaces.
    """
    names = positional_names(n_columns)
    fields = F.from_csv(
        "value", ", ".join(f"{name} string" for name in names), _CSV_OPTIONS
    )
    parsed_df = (
        spark.read.text(storage.escape_glob(folder))
        .select(fields.alias("fields"))
        .select("fields.*")
    )
    return parsed_df.select(
        F.array_join(F.array(*quote_all(names)), COLUMN_SEPARATOR, "").alias("line")
    )
