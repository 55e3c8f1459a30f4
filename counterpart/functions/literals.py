"""Embed large literals in a query plan."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: Sequence, data_type: str) -> Column:
    """Build one literal from nested lists and dicts. ``F.lit`` would make several JVM calls per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def matrix_literal(rows: Sequence[Sequence[float]]) -> Column:
    """Build one literal from a numeric matrix."""
    return nested_literal(rows, "array<array<double>>")
