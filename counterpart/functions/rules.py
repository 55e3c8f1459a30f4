"""Rules for comparing cells and formatting them in reports."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from counterpart.functions.numbers import MAX_DECIMALS, exceeds_tolerance, round_exact
from counterpart.functions.parsing import TEMPORAL_TYPES
from counterpart.functions.text import fold_case

# The case-insensitive marker that exports write for a missing value; it compares equal to null.
NULL_TEXT = "null"
STANDARD_DECIMALS, STANDARD_TOLERANCE = 2, 0.01

_FLOATING_TYPES = (DoubleType, FloatType)
_COMPARED_TYPES = (DoubleType, StringType, IntegralType, BooleanType, *TEMPORAL_TYPES)


@dataclass(frozen=True)
class Rule:
    """Comparison settings for one column. The defaults are the standard rules:

    * two nulls match and a null differs from any non-null value except the string ``NULL``;
    * doubles are rounded to two decimal places and differ if they are then more than 0.01 apart;
      NaN and each infinity match only themselves;
    * dates and timestamps are compared by calendar day;
    * strings are compared untrimmed and, unless ``case_sensitive``, ignoring case;
    * integers and booleans are compared exactly;
    * other types, such as decimals and floats, are skipped.

    If ``decimals`` or ``tolerance`` is set, numbers of any type differ if they are more than the tolerance apart.
    Floats are first rounded like doubles, decimals are rounded only if ``decimals`` is set, and integers never are.
    ``exact`` requires strict equality and applies to any type. ``ignore`` excludes the column.
    """

    decimals: int | None = None
    tolerance: float | Decimal | None = None
    case_sensitive: bool = False
    exact: bool = False
    ignore: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.places <= MAX_DECIMALS:
            raise ValueError(
                f"decimals must lie between 0 and {MAX_DECIMALS}, not {self.decimals}"
            )
        if not self._limit.is_finite() or self._limit < 0:
            raise ValueError(
                f"the tolerance must be finite and not negative, not {self.tolerance}"
            )
        if self.exact and self.is_numeric:
            raise ValueError("an exact rule can have neither decimals nor a tolerance")

    @property
    def is_numeric(self) -> bool:
        """Whether ``decimals`` or ``tolerance`` is set."""
        return self.decimals is not None or self.tolerance is not None

    @property
    def places(self) -> int:
        """The number of decimal places that doubles and floats are rounded to."""
        return STANDARD_DECIMALS if self.decimals is None else self.decimals

    @property
    def _limit(self) -> Decimal:
        return Decimal(
            str(STANDARD_TOLERANCE if self.tolerance is None else self.tolerance)
        )

    def fits(self, data_type: DataType) -> bool:
        """Check whether all of the rule's options are compatible with this type."""
        requirements = [
            (self.is_numeric, NumericType),
            (self.case_sensitive, StringType),
        ]
        return self.ignore or all(
            isinstance(data_type, expected)
            for enabled, expected in requirements
            if enabled
        )

    def compares(self, data_type: DataType) -> bool:
        """Check whether the rule compares cells of this type rather than skipping them."""
        return not self.ignore and (
            self.exact or self.is_numeric or isinstance(data_type, _COMPARED_TYPES)
        )

    def differs(self, left: Column, right: Column, data_type: DataType) -> Column:
        """Check whether two cells differ; never null. Identical cells skip rounding and case folding."""
        if not self.compares(data_type):
            return F.lit(False)
        identical = F.equal_null(left, right)
        if self.exact or (
            isinstance(data_type, (IntegralType, BooleanType)) and not self.is_numeric
        ):
            return ~identical
        if isinstance(data_type, NumericType):
            mismatch = F.coalesce(
                self._numbers_apart(left, right, data_type), F.lit(True)
            )
        elif isinstance(data_type, StringType):
            mismatch = self._strings_apart(left, right)
        else:
            mismatch = ~F.equal_null(left.cast("date"), right.cast("date"))
        return F.when(identical, False).otherwise(mismatch)

    def rounded(self, number: Column, data_type: NumericType) -> Column:
        """Normalize a number for comparison, returning a double for floating-point types and a decimal otherwise."""
        if isinstance(data_type, _FLOATING_TYPES):
            return (
                number.cast("double")
                if self.exact
                else round_exact(number.cast("double"), self.places)
            )
        if isinstance(data_type, IntegralType):
            return number.cast("decimal(19, 0)")
        return number if self.decimals is None else F.bround(number, self.decimals)

    def show(self, value: Column, data_type: DataType) -> Column:
        """Format the cell as a string at its comparison precision, preserving nulls."""
        if not self.exact and (isinstance(data_type, DoubleType) or self.is_numeric):
            value = self.rounded(value, data_type)
        elif not self.exact and isinstance(data_type, TEMPORAL_TYPES):
            value = value.cast("date")
        return value if isinstance(data_type, StringType) else value.cast("string")

    def _numbers_apart(
        self, left: Column, right: Column, data_type: NumericType
    ) -> Column:
        left = self.rounded(left, data_type)
        right = self.rounded(right, data_type)
        if not isinstance(data_type, _FLOATING_TYPES):
            return exceeds_tolerance(left, right, self._limit)
        # Rounded values differ by whole rounding steps, so a threshold midway between steps is robust to float error.
        return (
            F.abs(left - right)
            > (int(self._limit.scaleb(self.places)) + 0.5) / 10**self.places
        )

    def _strings_apart(self, left: Column, right: Column) -> Column:
        null_marker = F.lit(NULL_TEXT)
        mismatch = F.coalesce(fold_case(left), null_marker) != F.coalesce(
            fold_case(right), null_marker
        )
        return F.coalesce(left != right, mismatch) if self.case_sensitive else mismatch


STANDARD = Rule()
EXACT = Rule(exact=True)
IGNORE = Rule(ignore=True)

# Rules keyed by column name; unlisted columns use the standard rules.
Rules = Mapping[str, Rule]
