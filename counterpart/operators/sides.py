"""Union the left and right tables so that a single shuffle co-locates matching rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.functions.names import quote_all
from counterpart.operators.bloom import key_hash, prefilter_by_key_hashes
from counterpart.runtime.workspace import (
    get_broadcast_threshold,
    persist_with_metrics,
    estimate_size_bytes,
)

IS_LEFT = "_is_left"


def union_sides(
    left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Union both tables with an ``IS_LEFT`` flag; ``columns`` defaults to the left table's columns."""
    selected = quote_all(left.columns if columns is None else columns)
    return left.select(*selected, F.lit(True).alias(IS_LEFT)).union(
        right.select(*selected, F.lit(False).alias(IS_LEFT))
    )


def count_left() -> Column:
    """Return an aggregate that counts the left rows in the union."""
    return F.count_if(IS_LEFT)


def count_right() -> Column:
    """Return an aggregate that counts the right rows in the union."""
    return F.count_if(~F.col(IS_LEFT))


def rows_per_side() -> list[Column]:
    """Return both row count aggregates, aliased as ``left_rows`` and ``right_rows``."""
    return [count_left().alias("left_rows"), count_right().alias("right_rows")]


def on_left(value: Column) -> Column:
    """Return ``value`` for left rows and null for right rows."""
    return F.when(F.col(IS_LEFT), value)


def on_right(value: Column) -> Column:
    """Return ``value`` for right rows and null for left rows."""
    return F.when(~F.col(IS_LEFT), value)


def right_minus_left(value: Column) -> Column:
    """Return an aggregate for the sum of ``value`` over right rows minus its sum over left rows."""
    return sum_or_zero(F.when(F.col(IS_LEFT), -1).otherwise(1) * value)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def count_sides_by(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the ``left_rows`` and ``right_rows`` counts grouped by ``columns``.

    Counts are partially aggregated before the shuffle, so a frequent value shuffles one row per input partition.
    """
    return (
        union_sides(left, right, columns)
        .groupBy(*quote_all(columns))
        .agg(*rows_per_side())
    )


def prefilter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], predicate: Column
) -> list[DataFrame]:
    """Filter both tables to a superset of the rows whose keys satisfy ``predicate``, an aggregate over the union.

    Use this before a shuffle of full rows when only a few keys are needed. The matching key hashes are broadcast,
    or a Bloom filter of them if they exceed the broadcast threshold. Neither path shuffles full rows.
    """
    per_key = (
        union_sides(left, right)
        .groupBy(*quote_all(keys))
        .agg(predicate.alias("_wanted"))
    )
    hashes = per_key.filter("_wanted").select(key_hash(keys).alias("_key_hash"))
    hashes, metrics = persist_with_metrics(
        hashes, {"size": estimate_size_bytes(hashes.schema), "n_keys": F.count("*")}
    )
    if metrics["size"] > get_broadcast_threshold(left.sparkSession):
        return prefilter_by_key_hashes([left, right], keys, hashes, metrics["n_keys"])
    return [
        side.join(
            F.broadcast(hashes), key_hash(keys) == F.col("_key_hash"), "left_semi"
        )
        for side in (left, right)
    ]
