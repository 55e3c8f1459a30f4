"""Cell-level comparison of paired rows."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from counterpart.functions.barriers import filter_with_barrier
from counterpart.functions.names import (
    any_of,
    named_struct,
    quote,
    quote_all,
    check_key_collisions,
    require_columns,
)
from counterpart.functions.reuse import built_once
from counterpart.functions.rules import STANDARD, Rule, Rules
from counterpart.operators.pairing import (
    IN_LEFT,
    IN_RIGHT,
    LEFT_ROW,
    RIGHT_ROW,
    is_paired,
    left_value,
    pair_id_columns,
    right_value,
)

# Placeholder column name for row-level findings.
WHOLE_ROW = "*"


@dataclass(frozen=True)
class Cell:
    """Left and right values of the same type, with their comparison rule."""

    left: Column
    right: Column
    data_type: DataType
    rule: Rule

    def differs(self) -> Column:
        return self.rule.differs(self.left, self.right, self.data_type)

    def is_tolerated(self) -> Column:
        """Return whether the values are not identical but still match under the rule."""
        return ~F.equal_null(self.left, self.right) & ~self.differs()

    def printed(self) -> dict[str, Column]:
        """Return both values formatted for reports."""
        return {
            "left_value": self.rule.show(self.left, self.data_type),
            "right_value": self.rule.show(self.right, self.data_type),
        }


@dataclass(frozen=True)
class PairedColumn:
    """A column of the paired rows, with its comparison rule."""

    name: str
    data_type: DataType
    rule: Rule

    @property
    def is_compared(self) -> bool:
        return self.rule.compares(self.data_type)

    def cell(self) -> Cell:
        return Cell(
            left_value(self.name), right_value(self.name), self.data_type, self.rule
        )


# Selects the cells to report. Must never match identical values.
CellPredicate = Callable[[Cell], Column]
# Returns a cell's output fields. Field names and types must be the same for all cells.
CellProjection = Callable[[Cell], Mapping[str, Column]]


def resolve_column_rules(
    schema: StructType, rules: Rules | None = None
) -> list[PairedColumn]:
    """Return each column with its rule, in schema order. Raises if a rule's column is missing or incompatible."""
    rules = rules or {}
    require_columns(schema.names, rules)
    for name, rule in rules.items():
        if not rule.fits(schema[name].dataType):
            raise ValueError(
                f"{rule} cannot be applied to {name!r} of type {schema[name].dataType.simpleString()}"
            )
    return [
        PairedColumn(field.name, field.dataType, rules.get(field.name, STANDARD))
        for field in schema
    ]


def paired_columns(pairs: DataFrame, rules: Rules | None = None) -> list[PairedColumn]:
    """Return all value columns of the paired rows."""
    return resolve_column_rules(pairs.schema[LEFT_ROW].dataType, rules)


def compared_columns(
    pairs: DataFrame, rules: Rules | None = None
) -> list[PairedColumn]:
    """Return the columns to compare, excluding ignored columns and skipped types."""
    return [column for column in paired_columns(pairs, rules) if column.is_compared]


def skipped_columns(schema: StructType, rules: Rules | None = None) -> list[str]:
    """Return the names of columns that are skipped because of their type rather than explicitly ignored."""
    return [
        column.name
        for column in resolve_column_rules(schema, rules)
        if not column.rule.ignore and not column.is_compared
    ]


def get_cell(pairs: DataFrame, name: str, rule: Rule = STANDARD) -> Cell:
    """A pair's cell in one column. Raises if there is no such column."""
    return next(
        column.cell()
        for column in paired_columns(pairs, {name: rule})
        if column.name == name
    )


def column_struct(name: str, /, **fields: Column) -> Column:
    """Build a struct of ``column_name`` and the given fields."""
    return named_struct({"column_name": F.lit(name), **fields})


def explode_cells(
    pairs: DataFrame,
    columns: Sequence[PairedColumn],
    predicate: CellPredicate,
    projection: CellProjection,
    unpaired_too: bool = False,
) -> DataFrame:
    """Return one row per cell matching ``predicate``, with the pair ids, ``column_name`` and ``projection`` fields.

    If ``unpaired_too`` is set, each unpaired row produces one row with column name ``*`` and null fields.

    Identical cells, usually the vast majority, are dropped first. The remaining values are projected into a slot
    shared by all columns with the same type and rule, and the rule is applied to the slot. Each rule thus appears
    in the plan once rather than once per column, which keeps the generated code small enough for the JVM to compile.
    """
    id_cols = quote_all(pair_id_columns(pairs))
    slots = _build_slots(columns)
    slot_exprs = [expr for slot in slots for expr in slot.values()]
    cells_df = _explode_unequal_positions(pairs, columns, unpaired_too).selectExpr(
        *id_cols, "_place", *slot_exprs
    )
    is_whole_row = F.col("_place") == len(columns)
    filtered_df = filter_with_barrier(
        cells_df, is_whole_row | any_of(predicate(slot.cell) for slot in slots)
    )

    fields = defaultdict(list)
    for slot in slots:
        in_slot = F.col("_place").isin(*slot.places)
        for name, value in projection(slot.cell).items():
            fields[name].append(F.when(in_slot, value))
    check_key_collisions(pair_id_columns(pairs), ["column_name", *fields])
    column_name = F.get(
        F.lit([*(column.name for column in columns), WHOLE_ROW]), "_place"
    )
    output_cols = [
        F.coalesce(*branches).alias(name) for name, branches in fields.items()
    ]
    return filtered_df.select(*id_cols, column_name.alias("column_name"), *output_cols)


def differing_cells(
    pairs: DataFrame, rules: Rules | None = None, unpaired_too: bool = False
) -> DataFrame:
    """Return one row per differing cell, with the pair ids, ``column_name``, ``left_value`` and ``right_value``.

    If ``unpaired_too`` is set, each unpaired row produces one finding with column name ``*`` and null values.
    """
    return explode_cells(
        pairs, compared_columns(pairs, rules), Cell.differs, Cell.printed, unpaired_too
    )


def all_findings(pairs: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return differing cells and unpaired rows, labeled by ``kind``: CELL, ONLY_LEFT or ONLY_RIGHT."""
    check_key_collisions(pair_id_columns(pairs), ["kind"])
    kind = _unpaired_status().otherwise("CELL")
    findings = differing_cells(
        pairs.select(kind.alias("kind"), "*"), rules, unpaired_too=True
    )
    return findings.withColumn(
        "column_name", F.when(F.col("kind") == "CELL", F.col("column_name"))
    )


def any_differs(pairs: DataFrame, rules: Rules | None = None) -> Column:
    """Return whether a pair has at least one differing cell."""
    return any_of(column.cell().differs() for column in compared_columns(pairs, rules))


def row_status(pairs: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return ``status`` (SAME, CHANGED, ONLY_LEFT or ONLY_RIGHT), ``n_differing`` and ``differing_columns`` per pair.

    Column names are comma-separated in schema order. The count and names are null for unpaired rows.
    """
    # Subexpression elimination evaluates an expression used twice in one projection once, in its own generated method.
    diff_flags = {
        column.name: column.cell().differs()
        for column in compared_columns(pairs, rules)
    }
    diff_count = F.array_size(
        F.array_remove(F.array(F.lit(False), *diff_flags.values()), False)
    )
    diff_names = F.concat_ws(
        ",", *[F.when(flag, name) for name, flag in diff_flags.items()]
    )
    return pairs.withColumns({"_count": diff_count, "_names": diff_names}).select(
        *quote_all(pair_id_columns(pairs)),
        _unpaired_status()
        .when(F.col("_count") > 0, "CHANGED")
        .otherwise("SAME")
        .alias("status"),
        F.when(is_paired(), F.col("_count")).alias("n_differing"),
        F.when(is_paired(), F.col("_names")).alias("differing_columns"),
    )


def find_changed_rows(pairs: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return the :func:`row_status` of pairs with at least one differing cell."""
    return filter_with_barrier(row_status(pairs, rules), F.col("n_differing") > 0)


@dataclass(frozen=True)
class _SlotCell(Cell):
    """A cell backed by two named columns. Most tables use the same few slots, so their expressions are cached."""

    names: tuple[str, str]

    def differs(self) -> Column:
        return _columns_differ(*self.names, self.data_type, self.rule)

    def printed(self) -> dict[str, Column]:
        left, right = (
            _format_column(name, self.data_type, self.rule) for name in self.names
        )
        return {"left_value": left, "right_value": right}


@built_once
def _columns_differ(left: str, right: str, data_type: DataType, rule: Rule) -> Column:
    return rule.differs(F.col(left), F.col(right), data_type)


@built_once
def _format_column(name: str, data_type: DataType, rule: Rule) -> Column:
    return rule.show(F.col(name), data_type)


@dataclass(frozen=True)
class _Slot:
    """Two shared columns that hold a cell's values if its column position is in ``places``, and nulls otherwise."""

    number: int
    places: Sequence[int]
    cell: Cell

    def values(self) -> Iterator[str]:
        """Yield the SQL expressions that populate the slot from a row of :func:`_explode_unequal_positions`."""
        for side in ("left", "right"):
            branches = " ".join(f"WHEN {pos} THEN _{side}{pos}" for pos in self.places)
            expr = f"CASE _place {branches} END" if branches else "CAST(NULL AS DOUBLE)"
            yield f"{expr} AS _{side}_slot{self.number}"


def _build_slots(columns: Sequence[PairedColumn]) -> list[_Slot]:
    """Build one slot per (type, rule) combination. With no columns, a placeholder slot provides the output schema."""
    positions_by_type_and_rule = {} if columns else {(DoubleType(), STANDARD): []}
    for pos, column in enumerate(columns):
        positions_by_type_and_rule.setdefault(
            (column.data_type, column.rule), []
        ).append(pos)
    slots = []
    for slot_index, ((data_type, rule), positions) in enumerate(
        positions_by_type_and_rule.items()
    ):
        names = f"_left_slot{slot_index}", f"_right_slot{slot_index}"
        slots.append(
            _Slot(
                slot_index,
                positions,
                _SlotCell(*map(F.col, names), data_type, rule, names),
            )
        )
    return slots


def _explode_unequal_positions(
    pairs: DataFrame, columns: Sequence[PairedColumn], unpaired_too: bool
) -> DataFrame:
    """Return one row per pair and unequal column position (``_place``); ``len(columns)`` denotes the whole row.

    Values are flattened into ``_left0``, ``_right0``, etc., since Spark would otherwise carry the entire struct.
    """
    value_exprs = [
        f"{row}.{quote(column.name)} AS _{side}{pos}"
        for pos, column in enumerate(columns)
        for side, row in (("left", LEFT_ROW), ("right", RIGHT_ROW))
    ]
    position_exprs = [
        "-1",
        *(f"IF(_left{pos} <=> _right{pos}, -1, {pos})" for pos in range(len(columns))),
    ]
    unequal_positions = F.when(
        is_paired(), F.expr(f"array_remove(array({', '.join(position_exprs)}), -1)")
    )
    if unpaired_too:
        unequal_positions = unequal_positions.otherwise(F.lit([len(columns)]))
    return pairs.selectExpr("*", *value_exprs).withColumn(
        "_place", F.explode(unequal_positions)
    )


def _unpaired_status() -> Column:
    return F.when(~F.col(IN_RIGHT), "ONLY_LEFT").when(~F.col(IN_LEFT), "ONLY_RIGHT")
