"""Three-way diff and merge of two table versions and their common ancestor, the *base*. All three share a primary key."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.functions.barriers import filter_with_barrier
from counterpart.functions.names import (
    alias_columns,
    all_of,
    any_of,
    named_struct,
    non_key_columns,
    quote_all,
    check_key_collisions,
)
from counterpart.functions.rules import EXACT, Rules
from counterpart.operators.cells import WHOLE_ROW, PairedColumn, resolve_column_rules

VERSIONS = ("base", "left", "right")
# Value reported in a row-level finding for each version that contains the row.
PRESENT = "present"

_ROW_COLUMNS = [f"{version}_row" for version in VERSIONS]
_VALUE_COLUMNS = [f"{version}_value" for version in VERSIONS]


def align_versions(
    base: DataFrame, left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join the versions into ``base_row``, ``left_row`` and ``right_row`` structs, null for a missing key."""
    check_key_collisions(
        keys, [*_ROW_COLUMNS, *_VALUE_COLUMNS, "column_name", "changed_by"]
    )
    row_struct = F.struct(*quote_all(non_key_columns(base, keys)))
    dfs = (
        df.select(*quote_all(keys), row_struct.alias(name))
        for df, name in zip((base, left, right), _ROW_COLUMNS)
    )
    return reduce(lambda acc, df: acc.join(df, list(keys), "full"), dfs)


def changed_cells(versions: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return the cells that differ between any two versions, with all three values and the side that changed them.

    ``changed_by`` is LEFT, RIGHT, BOTH_ALIKE, CONFLICT, or NEITHER if both sides are within tolerance of the base
    but differ from each other. A key missing from any version yields one row-level finding named ``*``.
    """
    columns = [
        column for column in _value_columns(versions, rules) if column.is_compared
    ]

    def differs(column: PairedColumn, row_a: Column, row_b: Column) -> Column:
        return column.rule.differs(
            row_a[column.name], row_b[column.name], column.data_type
        )

    flags = [
        F.array(*(differs(column, *pair) for pair in _row_pairs()))
        for column in columns
    ]
    flagged_df = _drop_identical_rows(versions).withColumn(
        "_flags", F.array(*flags).cast("array<array<boolean>>")
    )
    flags_by_column = [F.col("_flags")[index] for index in range(len(columns))]
    row_flags = [
        (row_a.isNull() != row_b.isNull())
        | any_of(cell_flags[pair_index] for cell_flags in flags_by_column)
        for pair_index, (row_a, row_b) in enumerate(_row_pairs())
    ]
    cell_findings = [
        _build_finding(column.name, cell_flags, _make_formatter(column))
        for column, cell_flags in zip(columns, flags_by_column)
    ]
    row_finding = _build_finding(
        WHOLE_ROW, F.array(*row_flags), lambda row: F.when(row.isNotNull(), PRESENT)
    )

    left_changed, right_changed, sides_differ = (
        F.col("_differences")[pair_index] for pair_index in range(3)
    )
    changed_by = (
        F.when(
            left_changed & right_changed,
            F.when(sides_differ, "CONFLICT").otherwise("BOTH_ALIKE"),
        )
        .when(left_changed, "LEFT")
        .when(right_changed, "RIGHT")
        .otherwise("NEITHER")
    )
    findings = _explode_findings(flagged_df, cell_findings, row_finding).filter(
        left_changed | right_changed | sides_differ
    )
    return findings.select(
        *_key_columns(versions),
        "column_name",
        changed_by.alias("changed_by"),
        *_VALUE_COLUMNS,
    )


def merge_rows(versions: DataFrame) -> DataFrame:
    """Merge the changes from both sides and report ``n_conflicts`` per row. Values are compared exactly.

    Takes the right version where the left equals the base, and the left otherwise. Keys present in all three
    versions are merged cell by cell. Others are resolved as whole rows and dropped if the chosen version has no row.
    """
    names = [column.name for column in _value_columns(versions)]
    rows = [F.col(name) for name in _ROW_COLUMNS]

    def resolve(base: Column, left: Column, right: Column) -> Column:
        return F.when(base.eqNullSafe(left), right).otherwise(left)

    def flag_conflict(*values: Column) -> Column:
        return all_of(~a.eqNullSafe(b) for a, b in combinations(values, 2)).cast("int")

    merged_cells = named_struct(
        {name: resolve(*(row[name] for row in rows)) for name in names}
    )
    n_conflicts = sum(
        (flag_conflict(*(row[name] for row in rows)) for name in names), F.lit(0)
    )
    merge_columns = {
        "_merged": F.when(_in_all_three(), merged_cells).otherwise(resolve(*rows)),
        "n_conflicts": F.when(_in_all_three(), n_conflicts).otherwise(
            flag_conflict(*rows)
        ),
    }
    merged_df = filter_with_barrier(
        versions.select(*_key_columns(versions), *alias_columns(merge_columns)),
        F.isnotnull("_merged"),
    )
    return merged_df.select(*_key_columns(versions), "_merged.*", "n_conflicts")


def find_merge_conflicts(versions: DataFrame) -> DataFrame:
    """Return the :func:`merge_rows` conflicts: cells, or whole rows as JSON under ``*``, where all three versions differ."""

    def compare_pairwise(get_value: Callable[[Column], Column]) -> Column:
        return F.array(
            *(
                ~get_value(row_a).eqNullSafe(get_value(row_b))
                for row_a, row_b in _row_pairs()
            )
        )

    columns = _value_columns(
        versions, dict.fromkeys(versions.schema[_ROW_COLUMNS[0]].dataType.names, EXACT)
    )
    cell_findings = [
        _build_finding(
            column.name,
            compare_pairwise(itemgetter(column.name)),
            _make_formatter(column),
        )
        for column in columns
    ]
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    row_finding = _build_finding(
        WHOLE_ROW,
        compare_pairwise(lambda row: row),
        lambda row: F.to_json(row, json_options),
    )
    findings = _explode_findings(
        _drop_identical_rows(versions), cell_findings, row_finding
    )
    return findings.filter(F.array_min("_differences")).select(
        *_key_columns(versions), "column_name", *_VALUE_COLUMNS
    )


def _key_columns(versions: DataFrame) -> list[str]:
    return quote_all(non_key_columns(versions, _ROW_COLUMNS))


def _value_columns(
    versions: DataFrame, rules: Rules | None = None
) -> list[PairedColumn]:
    return resolve_column_rules(versions.schema[_ROW_COLUMNS[0]].dataType, rules)


def _row_pairs() -> list[tuple[Column, Column]]:
    """Return the pairs of row structs in the order (base, left), (base, right), (left, right)."""
    return list(combinations(map(F.col, _ROW_COLUMNS), 2))


def _in_all_three() -> Column:
    return all_of(map(F.isnotnull, _ROW_COLUMNS))


def _drop_identical_rows(versions: DataFrame) -> DataFrame:
    return filter_with_barrier(
        versions, any_of(~row_a.eqNullSafe(row_b) for row_a, row_b in _row_pairs()[:2])
    )


def _make_formatter(column: PairedColumn) -> Callable[[Column], Column]:
    return lambda row: column.rule.show(row[column.name], column.data_type)


def _build_finding(
    name: str, differences: Column, formatter: Callable[[Column], Column]
) -> Column:
    values = {
        value_column: formatter(F.col(row_column))
        for value_column, row_column in zip(_VALUE_COLUMNS, _ROW_COLUMNS)
    }
    finding = named_struct(
        {"column_name": F.lit(name), "_differences": differences, **values}
    )
    return F.when(F.array_max(differences), finding)


def _explode_findings(
    versions: DataFrame, cell_findings: Sequence[Column], row_finding: Column
) -> DataFrame:
    return versions.select(
        "*",
        F.inline(
            F.when(_in_all_three(), F.array(*cell_findings)).otherwise(
                F.array(row_finding)
            )
        ),
    )
