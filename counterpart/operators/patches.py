"""Build and deduplicate change records for a keyed table.

A change record is a full row with an ``op``. A ``delete`` removes its key; any other op upserts the row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.functions.barriers import filter_with_barrier
from counterpart.functions.names import non_key_columns, quote_all
from counterpart.functions.rules import Rules
from counterpart.operators.cells import any_differs
from counterpart.operators.pairing import (
    IN_LEFT,
    IN_RIGHT,
    LEFT_ROW,
    is_paired,
    pair_by_primary_key,
)

OP = "op"
DELETE, UPSERT = "delete", "upsert"
# When a key has several fixes, the latest by these columns takes precedence.
FIX_ORDER = ("issued_at", "fix_id")


def build_sync_patch(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rules: Rules | None = None
) -> DataFrame:
    """Return the inserts, updates and deletes that sync ``right`` to ``left``, ignoring tolerated differences."""
    pairs = pair_by_primary_key(left, right, keys, "full")
    op = (
        F.when(~F.col(IN_RIGHT), "insert")
        .when(~F.col(IN_LEFT), DELETE)
        .otherwise("update")
    )
    changed = filter_with_barrier(pairs, ~is_paired() | any_differs(pairs, rules))
    return changed.select(op.alias(OP), *quote_all(keys), f"{LEFT_ROW}.*")


def is_valid_fix() -> Column:
    """Return whether the op is exactly ``upsert`` or ``delete``, the two allowed in a feed. Never null."""
    return F.coalesce(F.col(OP).isin(UPSERT, DELETE), F.lit(False))


def get_latest_fixes(fixes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest valid fix for each key, regardless of arrival order. ``fixes`` may be a stream.

    Uses an aggregate instead of a ranking window, so partial aggregation reduces each key's fixes before the shuffle.
    """
    latest_fix = F.max_by(
        F.struct(*quote_all(non_key_columns(fixes, keys))), F.struct(*FIX_ORDER)
    )
    per_key = (
        fixes.filter(is_valid_fix())
        .groupBy(*quote_all(keys))
        .agg(latest_fix.alias("_fix"))
    )
    return per_key.select(*quote_all(keys), "_fix.*")


def is_upsert() -> Column:
    """Return whether the change inserts or updates a row rather than deleting it."""
    return F.col(OP) != DELETE
