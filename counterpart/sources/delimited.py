"""Read a folder of delimited ``part-*`` files."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from counterpart.functions.barriers import evaluate_once
from counterpart.functions.fields import (
    count_fields,
    field_value,
    is_blank,
    split_fields,
)
from counterpart.functions.names import quote_all
from counterpart.functions.parsing import (
    INFERRED_TYPES,
    compatible_types,
    narrowest_type,
)
from counterpart.functions.reuse import built_once
from counterpart.runtime import storage
from counterpart.runtime.workspace import broadcast_if_small, create_small_df

# Only files with this prefix contain data; the folder may also contain markers, logs and stale copies.
DATA_FILE_PREFIX = "part-"


def positional_names(n_columns: int) -> list[str]:
    """Return default column names for data without a header."""
    return [f"_c{position}" for position in range(n_columns)]


@dataclass(frozen=True)
class DelimitedFiles:
    """Reader for the delimited files on one side of a dataset."""

    spark: SparkSession
    folder: str
    delimiter: str = ","
    has_header: bool = True

    @cached_property
    def _first(self) -> Row | None:
        """The first non-blank ``line`` of the first file that has one, with its parsed ``fields``."""
        fs = storage.FileSystem(self.spark, self.folder)
        for path in fs.find(self.folder, f"{DATA_FILE_PREFIX}*", skip_empty_files=True):
            non_blank_lines = (
                self.spark.read.text(storage.escape_glob(path))
                .filter(_is_non_blank())
                .toDF("line")
            )
            first_row = non_blank_lines.withColumn(
                "fields", _fields(self.delimiter)
            ).first()
            if first_row is not None:
                return first_row
        return None

    @property
    def names(self) -> list[str | None] | None:
        """The column names, which determine the dataset's column count, or None if there is no data."""
        if self._first is None:
            return None
        fields = self._first.fields
        return (
            [name or None for name in fields]
            if self.has_header
            else positional_names(len(fields))
        )

    def records(self, n_columns: int | None = None) -> DataFrame:
        """Return the well-formed records as string columns ``_c0``, ``_c1`` and so on.

        Lines whose field count differs from ``n_columns`` (by default, that of the first line) are dropped.
        """
        needs_check = self.has_header and self._first is not None
        return self._records(
            not needs_check
            or _collect_column_stats([self._tallies(0, typed=False)])[
                0, 0
            ].plain_headers,
            n_columns,
        )

    def _records(
        self, consistent_headers: bool, n_columns: int | None = None
    ) -> DataFrame:
        n_columns = n_columns or len(self.names or [None])
        df = self._data_lines(consistent_headers).withColumn(
            "fields", evaluate_once(_fields(self.delimiter))
        )
        return (
            df.filter(F.size("fields") == n_columns)
            .select(*map(_field_at, range(n_columns)))
            .toDF(*positional_names(n_columns))
        )

    @cached_property
    def _lines(self) -> DataFrame:
        """Each non-blank ``line`` with its ``file`` hash, ``split`` offset and a ``serial`` increasing within the split."""
        pattern = storage.join(storage.escape_glob(self.folder), f"{DATA_FILE_PREFIX}*")
        lines = self.spark.read.text(pattern).filter(_is_non_blank())
        metadata_exprs = [
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS split",
        ]
        return lines.selectExpr(
            "value AS line", *metadata_exprs, "monotonically_increasing_id() AS serial"
        )

    def _tallies(self, side: int, typed: bool) -> DataFrame:
        """Build the input for :func:`_collect_column_stats`.

        Every line yields a row for ``position`` 0. If ``typed`` is set, records are exploded to one row per field.
        """
        is_header = (
            F.col("line") == self._first.line if self.has_header else F.lit(False)
        )
        n_fields = F.size("fields") if typed else _field_count(self.delimiter)
        fields = (
            evaluate_once(_fields(self.delimiter))
            if typed
            else F.lit(None).cast("array<string>")
        )
        lines = self._lines.select(
            "*", is_header.alias("is_header"), fields.alias("fields")
        )
        lines = lines.withColumn(
            "is_record", ~F.col("is_header") & (n_fields == len(self.names))
        )
        explode_expr = (
            "posexplode_outer(IF(is_record, fields, NULL)) AS (position, text)"
        )
        return lines.selectExpr(
            f"{side} AS side",
            "file",
            "split",
            "serial",
            "is_header",
            "is_record",
            explode_expr,
        )

    def _data_lines(self, consistent_headers: bool) -> DataFrame:
        """Return the non-blank lines, excluding each file's header.

        If headers differ between files or also occur as records, each file's header is identified by position and
        one matching line is removed per file. Only lines that match a header are shuffled for this step.
        """
        if self._first is None:
            return create_small_df(self.spark, [], "line string")
        lines = self._lines.select("line")
        if not self.has_header:
            return lines
        if consistent_headers:
            return lines.filter(F.col("line") != self._first.line)
        first_lines = self._lines.groupBy("file").agg(
            F.min_by("line", F.struct("split", "serial")).alias("line")
        )
        headers = broadcast_if_small(first_lines.select("line"))
        records_matching_header = lines.join(headers, "line", "left_semi").exceptAll(
            headers
        )
        return lines.join(headers, "line", "left_anti").union(records_matching_header)


class ParsedSides(NamedTuple):
    """String records and row counts for each side, with the schema inferred from side 1."""

    records: list[DataFrame]
    counts: list[int]
    schema: StructType


def inspect_sides(sides: Sequence[DelimitedFiles]) -> ParsedSides:
    """Check headers, count records and infer the schema for non-empty sides, usually in a single job."""
    stats = _collect_column_stats(
        [reader._tallies(side, typed=side == 0) for side, reader in enumerate(sides)]
    )
    consistent_headers = [
        not reader.has_header or stats[side, 0].plain_headers
        for side, reader in enumerate(sides)
    ]
    records = [
        reader._records(is_consistent)
        for reader, is_consistent in zip(sides, consistent_headers)
    ]
    counts = [
        stats[side, 0].n_records if consistent_headers[side] else df.count()
        for side, df in enumerate(records)
    ]
    types = {position: row.type for (side, position), row in stats.items() if side == 0}
    return ParsedSides(
        records,
        counts,
        (
            _build_schema(records[0], types)
            if consistent_headers[0]
            else infer_schema(records[0])
        ),
    )


def _collect_column_stats(cell_dfs: Sequence[DataFrame]) -> dict[tuple[int, int], Row]:
    """Collect the inferred ``type`` per side and position, plus ``n_records`` and ``plain_headers`` at position 0.

    ``plain_headers`` is true if headers are consistent: every file starts with the side's first line and never
    repeats it. If a side's headers are inconsistent, its other statistics are invalid.
    """
    grouped_cells = reduce(DataFrame.union, cell_dfs).groupBy(
        "side", "file", F.zeroifnull("position").alias("position")
    )
    file_stats = grouped_cells.agg(
        F.expr(
            "(min_by(is_header, IF(split = 0, serial, NULL)) AND count_if(is_header) = 1) <=> true AS plain"
        ),
        F.count_if("is_record").alias("n_records"),
        F.bit_and(_compatible_types()).alias("fitting"),
    )
    side_stats = file_stats.groupBy("side", "position").agg(
        F.bool_and("plain").alias("plain_headers"),
        F.sum("n_records").alias("n_records"),
        _narrowest_type().alias("type"),
    )
    return {(row.side, row.position): row for row in side_stats.collect()}


def infer_schema(records: DataFrame) -> StructType:
    """Infer the narrowest type compatible with all values of each string column, in one pass over all records."""
    values = records.select(
        F.posexplode(F.array(*quote_all(records.columns))).alias("position", "text")
    )
    types = dict(
        values.withColumn("fitting", _compatible_types())
        .groupBy("position")
        .agg(_narrowest_type())
        .collect()
    )
    return _build_schema(records, types)


def _build_schema(records: DataFrame, types: dict[int, str]) -> StructType:
    return StructType(
        [
            StructField(name, INFERRED_TYPES[types.get(position, "string")])
            for position, name in enumerate(records.columns)
        ]
    )


@built_once
def _is_non_blank() -> Column:
    return ~is_blank(F.col("value"))


@built_once
def _fields(delimiter: str) -> Column:
    return split_fields(F.col("line"), delimiter)


@built_once
def _field_count(delimiter: str) -> Column:
    return count_fields(F.col("line"), delimiter)


@built_once
def _field_at(place: int) -> Column:
    return field_value(F.get("fields", place))


@built_once
def _compatible_types() -> Column:
    return compatible_types(F.col("text"))


@built_once
def _narrowest_type() -> Column:
    return narrowest_type(F.bit_and("fitting"))
