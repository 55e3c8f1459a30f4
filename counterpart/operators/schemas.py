"""Handle schema drift by conforming a table to the reference schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    FloatType,
    NumericType,
    StructField,
    StructType,
)

from counterpart.functions.names import (
    column,
    matching_names,
    all_not_null,
    non_key_columns,
    quote_all,
    resolve_name,
)
from counterpart.functions.parsing import convert, widen, wider_type
from counterpart.functions.reuse import built_once
from counterpart.functions.rules import STANDARD, Rules
from counterpart.functions.text import fold_case
from counterpart.operators.cells import column_struct
from counterpart.runtime.workspace import create_small_df


@built_once
def _convert_field(source: StructField, target: StructField) -> Column:
    return convert(column(source.name), source.dataType, target.dataType)


def conform_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and convert each column to match the ``schema`` field at the same position.

    Unconvertible values and missing columns become null; extra columns are dropped.
    """
    source_fields = df.schema.fields
    values = [
        _convert_field(source, target) for source, target in zip(source_fields, schema)
    ]
    values += [
        F.lit(None).cast(target.dataType)
        for target in schema.fields[len(source_fields) :]
    ]
    return df.select(*[value.alias(name) for value, name in zip(values, schema.names)])


def widen_numbers(
    left: DataFrame, right: DataFrame, rules: Rules | None = None
) -> tuple[DataFrame, DataFrame]:
    """Widen numeric columns to a common type wherever casting to the left type could hide a difference.

    Columns are matched by position. Applies to left decimals and floats, and to columns with a numeric or exact rule.
    """
    wider_types = {}
    for position, (left_field, right_field) in enumerate(
        zip(left.schema, right.schema)
    ):
        rule, types = (rules or {}).get(left_field.name, STANDARD), (
            left_field.dataType,
            right_field.dataType,
        )
        precision_sensitive = (
            rule.exact
            or rule.is_numeric
            or isinstance(left_field.dataType, (DecimalType, FloatType))
        )
        if (
            precision_sensitive
            and left_field.dataType != right_field.dataType
            and all(isinstance(data_type, NumericType) for data_type in types)
        ):
            wider_types[position] = wider_type(*types)

    def widen_columns(df: DataFrame) -> DataFrame:
        names = df.columns
        return df.withColumns(
            {
                names[position]: widen(column(names[position]), data_type)
                for position, data_type in wider_types.items()
            }
        )

    return (widen_columns(left), widen_columns(right)) if wider_types else (left, right)


def match_column_names(left: DataFrame, right: DataFrame) -> dict[str, str]:
    """Map the left name of each shared column to its right name, ignoring case. Raises on ambiguous matches."""
    left_names = left.columns
    right_names = right.columns
    return {
        resolve_name(left_names, name): resolve_name(right_names, name)
        for name in left_names
        if matching_names(right_names, name)
    }


@dataclass(frozen=True)
class NameAlignment:
    """Two tables projected to their shared columns, using the left table's column order and types."""

    left: DataFrame
    right: DataFrame
    only_left: list[str]
    only_right: list[str]
    # One row per shared ``column_name``; ``n_unconverted`` counts the right values that became null on conversion.
    unconverted: DataFrame


def conform_by_name(
    left: DataFrame, right: DataFrame, rules: Rules | None = None
) -> NameAlignment:
    """Match columns by name, ignoring case, and convert the right values to the left types.

    :func:`widen_numbers` is applied first; values that still cannot be converted become null.
    """
    name_mapping = match_column_names(left, right)
    if not name_mapping:
        raise ValueError("the tables have no column name in common")
    left_shared, right_shared = widen_numbers(
        left.select(*quote_all(name_mapping)),
        right.select(*quote_all(name_mapping.values())),
        rules,
    )
    right_shared = right_shared.toDF(*name_mapping)
    converted = {
        target.name: _convert_field(source, target)
        for source, target in zip(right_shared.schema, left_shared.schema)
    }
    unconverted_counts = [
        column_struct(name, n_unconverted=F.count(column(name)) - F.count(value))
        for name, value in converted.items()
    ]
    return NameAlignment(
        left=left_shared,
        right=right_shared.select(
            *[value.alias(name) for name, value in converted.items()]
        ),
        only_left=[name for name in left.columns if name not in name_mapping],
        only_right=[
            name for name in right.columns if name not in name_mapping.values()
        ],
        unconverted=right_shared.agg(
            F.array(*unconverted_counts).alias("losses")
        ).select(F.inline("losses")),
    )


def map_columns(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer the left-to-right column mapping from the values alone.

    Rows are paired on keys that occur exactly once in each table. Two columns match on a pair if their
    formatted values are equal ignoring case. Each ``left_column`` maps to the ``right_column`` with the most
    matches (``n_agree``), provided these cover at least half of the ``n_filled`` pairs with a non-null left value.
    """
    left_names = non_key_columns(left, keys)
    right_names = sorted(non_key_columns(right, keys))
    left_rows = _normalize_unique_rows(left, keys, left_names, "lefts")
    right_rows = _normalize_unique_rows(right, keys, right_names, "rights")
    pairs = left_rows.join(right_rows, list(keys))

    # Group each pair's values by text, so only matching columns are combined. An extra sentinel right position
    # matches every non-null left value, so its count gives ``n_filled``.
    position = F.col("_place")
    n_left = len(left_names)
    is_sentinel = F.col("right_place") == len(right_names)
    match_counts = (
        pairs.select(
            *quote_all(keys),
            F.posexplode(F.concat("lefts", "rights")).alias("_place", "_text")
        )
        .filter(F.isnotnull("_text"))
        .groupBy(*quote_all(keys), "_text")
        .agg(
            F.collect_list(F.when(position < n_left, position)).alias("_lefts"),
            F.array_append(
                F.collect_list(F.when(position >= n_left, position - n_left)),
                len(right_names),
            ).alias("_rights"),
        )
        .select(F.explode("_lefts").alias("left_place"), "_rights")
        .select("left_place", F.explode("_rights").alias("right_place"))
        .groupBy("left_place", "right_place")
        .count()
    )
    best_matches = match_counts.groupBy("left_place").agg(
        F.max(F.when(is_sentinel, F.col("count"))).alias("n_filled"),
        F.max(F.when(~is_sentinel, F.col("count"))).alias("n_agree"),
        F.min_by(
            "right_place",
            F.when(~is_sentinel, F.struct(-F.col("count"), "right_place")),
        ).alias("right_place"),
    )
    left_columns = create_small_df(
        left.sparkSession, enumerate(left_names), "left_place int, left_column string"
    )
    meets_threshold = F.col("n_agree") * 2 >= F.col("n_filled")
    right_column = F.when(
        meets_threshold, F.get(F.lit(right_names).cast("array<string>"), "right_place")
    )
    mapped = left_columns.join(best_matches, "left_place", "left")
    return mapped.select(
        "left_column", right_column.alias("right_column"), "n_filled", "n_agree"
    ).fillna(0)


def _normalize_unique_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], alias: str
) -> DataFrame:
    """Return the row values as an array of case-folded strings for each key that occurs exactly once."""
    schema = df.schema
    strings = F.array(
        *[
            fold_case(STANDARD.show(column(name), schema[name].dataType))
            for name in columns
        ]
    )
    normalized = df.filter(all_not_null(keys)).select(
        *quote_all(keys), strings.cast("array<string>").alias(alias)
    )
    per_key = normalized.groupBy(*quote_all(keys)).agg(
        F.count("*").alias("_rows"), F.first(alias).alias(alias)
    )
    return per_key.filter("_rows = 1").drop("_rows")
