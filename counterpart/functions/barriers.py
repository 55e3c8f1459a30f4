"""Optimizer barriers that prevent expensive expressions from being evaluated more than once per row.

The optimizer inlines a column's expression into every filter on that column. It also infers constraints from
a filter for every combination of the aliases above it, which never finishes for a predicate on all columns
of a wide table. Neither optimization crosses a generator.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream steps do not re-evaluate it. Use at most one per ``select``."""
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def filter_with_barrier(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, behind a barrier so the condition can reference any number of columns."""
    # Evaluate the condition in its own projection because Spark does not prune struct fields that a generator reads.
    flagged = df.withColumn("_kept", condition)
    return (
        flagged.withColumn("_kept", evaluate_once(F.col("_kept")))
        .filter("_kept")
        .drop("_kept")
    )
