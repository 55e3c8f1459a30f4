"""Text column expressions shared by multiple operators."""

import base64
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from counterpart.functions.literals import nested_literal
from counterpart.functions.names import column

WHITE_SPACE = " \t\n\x0b\x0c\r"
FINGERPRINT_BYTES = 16


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing nulls with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def utf8_or_empty(name: str) -> Column:
    """Return the named string or binary column as bytes, replacing nulls with empty bytes."""
    return text_or_empty(name).cast("binary")


def fingerprint(value: Column) -> Column:
    """Return the first 128 bits of the value's SHA-256 hash, for use as a join or grouping key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, FINGERPRINT_BYTES)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total_length(spans: Column, start: str = "start", end: str = "end") -> Column:
    """Sum the lengths of an array of spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span[end] - span[start],
    )


def count_up_to(bounds: Sequence[bytes], key: Column) -> Column:
    """Count the sorted bounds that are less than or equal to the binary key, using binary search."""
    bounds_array = binary_literals(bounds)
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def binary_literals(values: Sequence[bytes]) -> Column:
    """Return the values as a single ``array<binary>`` literal."""
    return nested_literal(
        [base64.b64encode(value).decode() for value in values], "array<binary>"
    )
