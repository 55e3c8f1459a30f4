"""Type-specific mismatch analysis: measure and classify cell differences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from counterpart.functions.names import any_of, quote, quote_all
from counterpart.functions.numbers import to_cents, is_finite, round_exact
from counterpart.functions.rules import EXACT, STANDARD, Rule, Rules
from counterpart.functions.text import normalize_nfc, fold_case
from counterpart.functions.times import micros_between
from counterpart.operators.cells import (
    Cell,
    PairedColumn,
    get_cell,
    explode_cells,
    compared_columns,
    paired_columns,
)
from counterpart.operators.pairing import is_paired, pair_id_columns


def compute_double_diffs(pairs: DataFrame, rule: Rule = STANDARD) -> DataFrame:
    """Return the mismatched cells of all double columns as rounded values, with their ``gap`` (right minus left)."""

    def round_values(cell: Cell) -> dict[str, Column]:
        return {
            "left_value": round_exact(cell.left, rule.places),
            "right_value": round_exact(cell.right, rule.places),
        }

    left = F.col("left_value")
    right = F.col("right_value")
    diff = F.when(
        is_finite(left) & is_finite(right), round_exact(right - left, rule.places)
    )
    return explode_cells(
        pairs, _columns_of_type(pairs, rule, DoubleType), Cell.differs, round_values
    ).withColumn("gap", diff)


def compute_numeric_diffs(pairs: DataFrame, rules: Rules) -> DataFrame:
    """Return the mismatched cells of numeric columns that have a rule, with the ``gap`` between the compared values.

    The gap is right minus left, computed exactly and then cast to double. It is null unless both values are finite.
    """

    def compute_diff(cell: Cell) -> dict[str, Column]:
        left, right = (
            cell.rule.rounded(value, cell.data_type)
            for value in (cell.left, cell.right)
        )
        if isinstance(cell.data_type, (DoubleType, FloatType)):
            return {
                "gap": F.when(
                    is_finite(left) & is_finite(right),
                    cell.rule.rounded(right - left, DoubleType()),
                )
            }
        return {"gap": F.try_subtract(right, left).cast("double")}

    columns_with_rules = [
        column for column in compared_columns(pairs, rules) if column.name in rules
    ]
    numeric_columns = [
        column
        for column in columns_with_rules
        if isinstance(column.data_type, NumericType)
    ]
    return explode_cells(pairs, numeric_columns, Cell.differs, compute_diff)


def classify_numeric_mismatches(pairs: DataFrame, small_cents: int = 5) -> DataFrame:
    """Return the unrounded mismatched cells of all double columns, each with the first ``kind`` that applies.

    The kinds are ONE_NULL, OUT_OF_RANGE (NaN, infinite or too large), ZEROED, SIGN_FLIPPED, SMALL (at most
    ``small_cents`` apart), POINT_MOVED (decimal shift of up to three places, e.g. units vs. cents) and OTHER.
    """
    columns = _columns_of_type(pairs, STANDARD, DoubleType)
    cells = explode_cells(
        pairs,
        columns,
        Cell.differs,
        lambda cell: {"left_value": cell.left, "right_value": cell.right},
    )
    cents_cols = {
        "_left": to_cents(F.col("left_value")),
        "_right": to_cents(F.col("right_value")),
    }
    left, right = map(F.col, cents_cols)
    # The smaller value may have been rounded, so allow an error of half the factor after scaling.
    is_decimal_shift = any_of(
        (smaller != 0) & (F.abs(smaller * factor - larger) <= factor // 2)
        for factor in (10, 100, 1000)
        for smaller, larger in ((left, right), (right, left))
    )
    kind = (
        F.when(F.isnull("left_value") | F.isnull("right_value"), "ONE_NULL")
        .when(F.isnull(left) | F.isnull(right), "OUT_OF_RANGE")
        .when(right == 0, "ZEROED")
        .when(right == -left, "SIGN_FLIPPED")
        .when(F.abs(right - left) <= small_cents, "SMALL")
        .when(is_decimal_shift, "POINT_MOVED")
        .otherwise("OTHER")
    )
    return cells.withColumns(cents_cols).withColumn("kind", kind).drop(*cents_cols)


def find_day_shifts(pairs: DataFrame, timestamp_col: str) -> DataFrame:
    """Return the pairs whose ``timestamp_col`` falls on different days, with the shift in days and microseconds."""
    cell = get_cell(pairs, timestamp_col)
    left_day = cell.left.cast("date")
    right_day = cell.right.cast("date")
    return pairs.filter(is_paired() & cell.differs()).select(
        *quote_all(pair_id_columns(pairs)),
        left_day.alias("left_day"),
        right_day.alias("right_day"),
        F.datediff(right_day, left_day).alias("days_apart"),
        micros_between(cell.left, cell.right).alias("shift_micros"),
    )


def count_timestamp_shifts(pairs: DataFrame, timestamp_col: str) -> DataFrame:
    """For each exact shift in ``timestamp_col``, return the pair count, how many change day, and the date range.

    A wrong time zone shows up as one shift shared by many rows, whereas a day-level comparison reports only
    the rows near midnight.
    """
    cell = get_cell(pairs, timestamp_col)
    shift = micros_between(cell.left, cell.right)
    return (
        pairs.filter(cell.left != cell.right)
        .groupBy(shift.alias("shift_micros"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(cell.differs()).alias("n_other_day"),
            F.min(cell.left.cast("date")).alias("first_day"),
            F.max(cell.left.cast("date")).alias("last_day"),
        )
    )


def classify_text_mismatches(pairs: DataFrame) -> DataFrame:
    """Return the mismatched cells of all string columns, each with the first ``kind`` that applies.

    The kinds are ONE_NULL, SPACING (leading or trailing spaces), UNICODE_FORM, TRUNCATED (the right value is a
    prefix of the left) and OTHER. All checks are case-insensitive.
    """
    cells = explode_cells(
        pairs, _columns_of_type(pairs, STANDARD, StringType), Cell.differs, Cell.printed
    )
    left = F.col("left_value")
    right = F.col("right_value")
    normalized_cols = {
        "_left": fold_case(left),
        "_right": fold_case(right),
        "_composed_left": normalize_nfc(left),
        "_composed_right": normalize_nfc(right),
    }
    kind = (
        F.when(F.isnull(left) | F.isnull(right), "ONE_NULL")
        .when(F.trim("_left") == F.trim("_right"), "SPACING")
        .when(
            fold_case(F.col("_composed_left")) == fold_case(F.col("_composed_right")),
            "UNICODE_FORM",
        )
        .when(F.startswith("_left", "_right"), "TRUNCATED")
        .otherwise("OTHER")
    )
    return (
        cells.withColumns(normalized_cols)
        .withColumn("kind", kind)
        .drop(*normalized_cols)
    )


def find_exact_mismatches(pairs: DataFrame) -> DataFrame:
    """Return the mismatched cells of all integer, boolean and decimal columns, with no tolerance applied."""
    columns = _columns_of_type(pairs, EXACT, IntegralType, BooleanType, DecimalType)
    return explode_cells(pairs, columns, Cell.differs, Cell.printed)


def count_tolerated_cells(
    pairs: DataFrame, key: str, rules: Rules | None = None
) -> DataFrame:
    """Count the cells that differ within tolerance, by column and ``reason``, with the smallest ``key`` of each."""
    columns = [
        column for column in paired_columns(pairs, rules) if not column.rule.ignore
    ]
    tolerated = explode_cells(
        pairs,
        columns,
        Cell.is_tolerated,
        lambda cell: {"reason": _tolerance_reason(cell)},
    )
    return tolerated.groupBy("column_name", "reason").agg(
        F.count("*").alias("n_cells"), F.min(quote(key)).alias(f"first_{key}")
    )


def _columns_of_type(pairs: DataFrame, rule: Rule, *types: type) -> list[PairedColumn]:
    """Return the paired columns of the given types, with ``rule`` assigned to each."""
    matching_columns = (
        column
        for column in paired_columns(pairs)
        if isinstance(column.data_type, types)
    )
    return [
        PairedColumn(column.name, column.data_type, rule) for column in matching_columns
    ]


def _tolerance_reason(cell: Cell) -> Column:
    if not cell.rule.compares(cell.data_type):
        return F.lit("SKIPPED_TYPE")
    if isinstance(cell.data_type, StringType):
        return F.when(
            F.isnull(cell.left) | F.isnull(cell.right), "NULL_TEXT"
        ).otherwise("CASE")
    return F.lit(
        "ROUNDING" if isinstance(cell.data_type, NumericType) else "TIME_OF_DAY"
    )
