"""Strict parsing and type inference for numbers, timestamps and booleans.

Type inference and conversion share these patterns, so converting a column to its inferred type never
loses a value. Spark's own casts are more lenient: they trim, and accept ``yes`` or ``2024-1``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)\z"
)
DATETIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)

# Candidate types for inference, narrowest first.
INFERRED_TYPES: dict[str, DataType] = {
    "integer": IntegerType(),
    "long": LongType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(INFERRED_TYPES)}


def parse(text: Column, target: DataType) -> Column:
    """Parse the text as ``target``, returning null for invalid values."""
    if isinstance(target, StringType):
        return text
    if isinstance(target, IntegralType) or (
        isinstance(target, DecimalType) and target.scale == 0
    ):
        pattern = INTEGER_PATTERN
    elif isinstance(target, FractionalType):
        pattern = DECIMAL_PATTERN
    elif isinstance(target, TEMPORAL_TYPES):
        pattern = DATETIME_PATTERN
    elif isinstance(target, BooleanType):
        pattern = BOOLEAN_PATTERN
    else:
        raise ValueError(f"text cannot be read as {target.simpleString()}")
    return F.when(text.rlike(pattern), text.try_cast(target))


def convert(value: Column, source: DataType, target: DataType) -> Column:
    """Convert a value from ``source`` to ``target``, returning null for invalid values and on overflow."""
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, TEMPORAL_TYPES) and isinstance(target, TEMPORAL_TYPES):
        return value.cast(target)
    if isinstance(source, NumericType) and isinstance(target, NumericType):
        converted = value.try_cast(target)
        return (
            F.when(converted == value, converted)
            if isinstance(target, IntegralType)
            else converted
        )
    return parse(value.cast("string"), target)


def wider_type(left: NumericType, right: NumericType) -> NumericType:
    """Return a common type wide enough for both. If that needs more than 38 digits, the scale is preserved."""
    if left == right:
        return left
    if any(isinstance(dtype, (FloatType, DoubleType)) for dtype in (left, right)):
        return DoubleType()
    if all(isinstance(dtype, IntegralType) for dtype in (left, right)):
        return LongType()
    decimal_types = [
        dtype if isinstance(dtype, DecimalType) else DecimalType(19, 0)
        for dtype in (left, right)
    ]
    scale = max(dtype.scale for dtype in decimal_types)
    return DecimalType(
        min(38, max(dtype.precision - dtype.scale for dtype in decimal_types) + scale),
        scale,
    )


def widen(value: Column, target: NumericType) -> Column:
    """Cast a number to a type from :func:`wider_type`. Overflow fails the job instead of returning null."""
    overflow = F.raise_error(
        f"a number does not fit {target.simpleString()}; cast both columns to one type"
    )
    return F.when(F.isnotnull(value), F.coalesce(value.try_cast(target), overflow))


def _type_mask(*names: str) -> int:
    return sum(_TYPE_BITS[name] for name in (*names, "string"))


def compatible_types(text: Column) -> Column:
    """Return a bitmask of the candidate types that the text can be parsed as; null for null or empty text.

    Aggregating with ``bit_and`` gives the types compatible with every value in a column. Cheap checks run first,
    so a typical value is matched against only one regex.
    """
    size = F.octet_length(text)
    maybe_timestamp = size.isin(10, 19) & (F.substring(text, 5, 1) == "-")
    is_timestamp = maybe_timestamp & F.isnotnull(
        parse(text, INFERRED_TYPES["timestamp"])
    )
    word_mask = (
        F.when(text.isin("NaN", "Infinity"), _type_mask("double"))
        .when((size <= 5) & text.rlike(BOOLEAN_PATTERN), _type_mask("boolean"))
        .otherwise(_type_mask())
    )
    # Digits, signs and the decimal point all sort before the letters.
    return (
        F.when(F.isnull(text) | (size == 0), None)
        .when(text >= "A", word_mask)
        .when(is_timestamp, _type_mask("timestamp"))
        .when(
            ~text.contains(".") & text.rlike(INTEGER_PATTERN),
            _compatible_integer_types(text),
        )
        .when(text.rlike(DECIMAL_PATTERN), _type_mask("double"))
        .otherwise(_type_mask())
    )


def _compatible_integer_types(text: Column) -> Column:
    """Return the type bitmask for an integer string, preferring length checks because failed casts are slow."""
    size = F.octet_length(text)
    digits = F.octet_length(F.regexp_replace(text, r"\A[+-]?0*", ""))
    value = text.try_cast("bigint")
    return (
        F.when(size <= 9, _type_mask("integer", "long", "decimal", "double"))
        .when((size > 38) & (digits > 38), _type_mask("double"))
        .when(
            (size > 18) & ((digits > 19) | F.isnull(value)),
            _type_mask("decimal", "double"),
        )
        .when(
            F.shiftright(value, 31).isin(0, -1),
            _type_mask("integer", "long", "decimal", "double"),
        )
        .otherwise(_type_mask("long", "decimal", "double"))
    )


def narrowest_type(mask: Column) -> Column:
    """Return the narrowest type name in a :func:`compatible_types` bitmask; string if there were no values."""
    return F.coalesce(
        *[F.when(mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()],
        F.lit("string"),
    )
