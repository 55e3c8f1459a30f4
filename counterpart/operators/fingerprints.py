"""Locate differences using digests, so that identical parts of two tables never need to be joined."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpart.functions.digests import multiset_digest, row_hash_chunks
from counterpart.functions.names import (
    alias_columns,
    all_of,
    any_of,
    column,
    all_not_null,
    quote_all,
)
from counterpart.operators.sides import (
    prefilter_by_keys,
    right_minus_left,
    rows_per_side,
    union_sides,
)

DEFAULT_WIDTHS = (16_777_216, 1_048_576, 65_536, 4_096, 256)
# Capped because a single task processes all the narrowest ranges within each widest range.
MAX_WIDTH_RATIO = 1 << 20


def fingerprint_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``digest`` per group for one side. Only partial sums are shuffled, never rows."""
    return df.groupBy(*quote_all(group_cols)).agg(
        F.count("*").alias("n_rows"), multiset_digest(df.columns).alias("digest")
    )


def compare_fingerprints(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two results of :func:`fingerprint_groups` and flag the groups that are ``identical``."""
    quoted_cols = quote_all(group_cols)
    join_condition = all_of(
        F.equal_null(f"l.{name}", f"r.{name}") for name in quoted_cols
    )
    joined = left.alias("l").join(right.alias("r"), join_condition, "full")
    return joined.select(
        *[
            F.coalesce(f"l.{name}", f"r.{name}").alias(unquoted_name)
            for name, unquoted_name in zip(quoted_cols, group_cols)
        ],
        F.zeroifnull("l.n_rows").alias("left_rows"),
        F.zeroifnull("r.n_rows").alias("right_rows"),
        F.col("l.digest").alias("left_digest"),
        F.col("r.digest").alias("right_digest"),
        F.equal_null("l.digest", "r.digest").alias("identical"),
    )


def drop_identical_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Drop the keys whose row hashes match on both sides. Pairing by key still finds the same differences.

    Only keys and hashes are shuffled. When the tables are wide and nearly equal, the downstream
    comparison then shuffles only a small fraction of the data.
    """
    checksum_differs = any_of(
        diff != 0 for diff in _checksum_diff_aggs(left.columns).values()
    )
    # Rows with a null in their key never pair, so they must be reported even if identical on both sides.
    return prefilter_by_keys(left, right, keys, checksum_differs | ~all_not_null(keys))


def find_differing_ranges(
    left: DataFrame, right: DataFrame, key: str, widths: Sequence[int] = DEFAULT_WIDTHS
) -> DataFrame:
    """Return the ranges of an integer key, at each width, in which the tables are not identical.

    A single scan reduces both tables to a checksum difference per narrowest range. Then, from widest to
    narrowest, ranges with matching checksums are pruned and only the rest are checked at the next width.
    """
    widths = sorted(widths, reverse=True)
    if (
        any(wide % narrow for wide, narrow in zip(widths, widths[1:]))
        or widths[0] > MAX_WIDTH_RATIO * widths[-1]
    ):
        raise ValueError(
            f"each width must divide the next larger one, within a factor of {MAX_WIDTH_RATIO} overall"
        )

    def get_range_start(value: Column, width: int) -> Column:
        return value - F.pmod(value, F.lit(width).cast("bigint"))

    checksum_diffs = _checksum_diff_aggs(left.columns)
    leaf_groups = union_sides(left, right).groupBy(
        get_range_start(column(key), widths[-1]).alias("leaf")
    )
    candidates = leaf_groups.agg(*rows_per_side(), *alias_columns(checksum_diffs))

    partition_cols = []
    for width in widths:
        partition_cols.append(f"start{width}")
        range_window = Window.partitionBy(*partition_cols)
        counts = [
            F.sum(name).over(range_window).alias(name)
            for name in ("left_rows", "right_rows")
        ]
        range_summary = F.struct(
            F.lit(width).cast("bigint").alias("width"),
            F.col(partition_cols[-1]).alias("range_start"),
            *counts,
        )
        checksum_differs = any_of(
            F.sum(name).over(range_window) != 0 for name in checksum_diffs
        )
        candidates = (
            candidates.withColumn(
                partition_cols[-1], get_range_start(F.col("leaf"), width)
            )
            .withColumns({f"range{width}": range_summary, "is_off": checksum_differs})
            .filter("is_off")
        )
    return candidates.select(
        F.inline(F.array(*[f"range{width}" for width in widths]))
    ).distinct()


def _checksum_diff_aggs(columns: Sequence[str]) -> dict[str, Column]:
    """Build aggregates over the unioned sides that are all zero if both contain the same multiset of rows."""
    return {
        f"balance{index}": right_minus_left(chunk)
        for index, chunk in enumerate(row_hash_chunks(columns))
    }
