"""Key-level checks: missing keys, duplicate keys and row count reconciliation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.functions.names import (
    all_not_null,
    quote,
    quote_all,
    check_key_collisions,
)
from counterpart.functions.text import fold_case
from counterpart.operators.ordering import with_running_sums
from counterpart.operators.pairing import (
    IN_LEFT,
    LEFT_ROW,
    OCCURRENCE,
    RIGHT_ROW,
    is_paired,
    pair_by_key,
)
from counterpart.operators.sides import (
    IS_LEFT,
    count_sides_by,
    count_left,
    count_right,
    prefilter_by_keys,
    union_sides,
    sum_or_zero,
)
from counterpart.operators.skew import (
    find_hot_keys,
    join_in_tiles,
    salted_left_join,
    repeat_rows,
)
from counterpart.runtime.workspace import materialize_and_count


def count_missing_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], count_col: str = "n_rows"
) -> DataFrame:
    """Return each missing key with ``missing_from`` (left or right) and the other side's row count in ``count_col``.

    Nulls never match, so a key containing a null counts as missing even if both sides have such rows.
    """
    check_key_collisions(keys, ["missing_from", count_col])
    per_key = union_sides(left, right, keys).groupBy(*quote_all(keys))
    counts = per_key.agg(count_left().alias("_lefts"), count_right().alias("_rights"))
    unmatched = counts.filter((F.least("_lefts", "_rights") == 0) | ~all_not_null(keys))
    unpivot_expr = F.stack(F.lit(2), F.lit("right"), "_lefts", F.lit("left"), "_rights")
    unpivoted = unmatched.select(
        unpivot_expr.alias("missing_from", count_col), *quote_all(keys)
    )
    return unpivoted.filter(F.col(count_col) > 0).select(
        "missing_from", *quote_all(keys), count_col
    )


def missing_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``missing_from`` and the key for every row whose key is missing from the other side.

    Equivalent to an anti join in each direction, but needs only one shuffle of pre-aggregated keys.
    """
    return repeat_rows(count_missing_keys(left, right, keys, "_copies"), "_copies")


def find_duplicate_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys duplicated on either side, with each side's total and distinct row counts."""
    left, right = prefilter_by_keys(
        left, right, keys, F.greatest(count_left(), count_right()) > 1
    )
    versions = count_sides_by(left, right, left.columns).filter(all_not_null(keys))
    per_key = versions.groupBy(*quote_all(keys)).agg(
        F.sum("left_rows").alias("left_rows"),
        F.sum("right_rows").alias("right_rows"),
        F.count_if(F.col("left_rows") > 0).alias("left_versions"),
        F.count_if(F.col("right_rows") > 0).alias("right_versions"),
    )
    return per_key.filter(F.greatest("left_rows", "right_rows") > 1)


def compare_row_multisets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare without a key: return each distinct row whose count differs between the sides, with both counts."""
    return count_sides_by(left, right, left.columns).filter("left_rows != right_rows")


def break_down_row_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Break down each side's row count into null keys, missing keys, surplus duplicates and paired rows."""
    key_not_null = all_not_null(keys)

    def build_breakdown(side: str, side_count: Column, other_count: Column) -> Column:
        paired_count = F.least(side_count, other_count)
        return F.struct(
            F.lit(side).alias("side"),
            sum_or_zero(side_count).alias("n_rows"),
            sum_or_zero(F.when(~key_not_null, side_count)).alias("null_key_rows"),
            sum_or_zero(F.when(key_not_null & (other_count == 0), side_count)).alias(
                "missing_key_rows"
            ),
            sum_or_zero(
                F.when(key_not_null & (other_count > 0), side_count - paired_count)
            ).alias("surplus_rows"),
            sum_or_zero(F.when(key_not_null, paired_count)).alias("paired_rows"),
        )

    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    breakdowns = F.array(
        build_breakdown("left", left_rows, right_rows),
        build_breakdown("right", right_rows, left_rows),
    )
    return (
        count_sides_by(left, right, keys)
        .agg(breakdowns.alias("sides"))
        .select(F.inline("sides"))
    )


@dataclass(frozen=True)
class ParentTables:
    """Each side's parent table, referenced by the foreign key ``key``, and the reason to report for a missing parent."""

    left: DataFrame
    right: DataFrame
    key: str
    reason: str = "PARENT_ABSENT"


def find_unpaired_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    parents: ParentTables | None = None,
) -> DataFrame:
    """Return the full rows that remain unpaired after pairing by key, each with its ``side`` and ``reason``.

    The first applicable reason is used: NULL_KEY; SURPLUS_REPEAT, if the other side has fewer occurrences of
    the key; ``parents.reason``, if the other side is also missing the parent row; otherwise KEY_ABSENT.
    """
    filtered_sides = prefilter_by_keys(
        left, right, keys, (count_left() != count_right()) | ~all_not_null(keys)
    )
    unpaired = pair_by_key(*filtered_sides, keys, keep_unpaired=True).filter(
        ~is_paired()
    )
    row_id_cols = [*keys, OCCURRENCE]
    source_row = F.when(F.col(IN_LEFT), F.col(LEFT_ROW)).otherwise(F.col(RIGHT_ROW))
    rows, n_rows = materialize_and_count(
        unpaired.select(
            F.col(IN_LEFT).alias(IS_LEFT),
            *quote_all(row_id_cols),
            source_row.alias("_row"),
        )
    )

    # A key is absent from the other side if and only if its first occurrence is unpaired.
    join_keys = [IS_LEFT, *keys]
    absent_keys = rows.filter(F.col(OCCURRENCE) == 1).select(
        *quote_all(join_keys), F.lit(True).alias("_key_absent")
    )
    flattened = rows.select("*", "_row.*").drop("_row")
    flagged = salted_left_join(
        flattened,
        absent_keys,
        join_keys,
        find_hot_keys(rows, join_keys, n_rows),
        row_id_cols,
    )
    reason = F.when(~all_not_null(keys), "NULL_KEY").when(
        F.isnull("_key_absent"), "SURPLUS_REPEAT"
    )
    if parents is not None:
        parent_join_keys = [IS_LEFT, parents.key]
        other_side_parents = (
            union_sides(parents.right, parents.left, [parents.key])
            .distinct()
            .withColumn("_parent", F.lit(True))
        )
        flagged = salted_left_join(
            flagged,
            other_side_parents,
            parent_join_keys,
            find_hot_keys(flattened, parent_join_keys, n_rows),
            row_id_cols,
        )
        reason = reason.when(F.isnull("_parent"), parents.reason)
    side = F.when(F.col(IS_LEFT), "left").otherwise("right")
    reason = reason.otherwise("KEY_ABSENT")
    return flagged.select(
        side.alias("side"), reason.alias("reason"), *quote_all(left.columns)
    )


def find_missing_ranges(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Collapse the missing keys ``(*group_cols, sequence_col)`` into ranges, split only by keys present on both sides.

    Missing keys share a range if and only if the same number of shared keys precedes them in their group.
    """
    keys = [*group_cols, sequence_col]
    counts = count_sides_by(left, right, keys).filter(all_not_null(keys))
    missing_from = F.when(F.col("right_rows") == 0, "right").when(
        F.col("left_rows") == 0, "left"
    )
    flagged = counts.select(*quote_all(keys), missing_from.alias("missing_from"))
    hot_keys = find_hot_keys(union_sides(left, right, group_cols), group_cols)
    with_shared_count = with_running_sums(
        flagged,
        group_cols,
        [sequence_col],
        {"shared": F.isnull("missing_from").cast("int")},
        hot_keys,
    )
    ranges = with_shared_count.filter(F.isnotnull("missing_from")).groupBy(
        "missing_from", *quote_all(group_cols), "shared"
    )
    return ranges.agg(
        F.min(quote(sequence_col)).alias(f"first_{sequence_col}"),
        F.max(quote(sequence_col)).alias(f"last_{sequence_col}"),
        F.count("*").alias("n_keys"),
    ).drop("shared")


def find_near_miss_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Find left and right variants of a string key that differ only in case or surrounding spaces, with the ``cause``.

    At least one of the two must be unmatched, that is, absent from the other table. Variants present in both
    tables are never joined with each other, so every joined pair is an output row. A key with very
    many variants is joined in tiles.
    """
    variants = (
        count_sides_by(left, right, [key])
        .toDF("text", "left_rows", "right_rows")
        .filter(F.isnotnull("text"))
    )
    variants, n_variants = materialize_and_count(
        variants.withColumn("folded", fold_case(F.trim("text")))
    )
    is_unmatched = F.least("left_rows", "right_rows") == 0

    def select_side(side: str, lane: Column) -> DataFrame:
        side_variants = variants.filter(F.col(f"{side}_rows") > 0)
        return side_variants.select(
            "folded",
            lane.alias("lane"),
            F.col("text").alias(f"{side}_text"),
            f"{side}_rows",
        )

    # Join key "lane": 1 joins unmatched left variants to all right ones, 2 joins the rest to unmatched right ones.
    left_variants = select_side("left", F.when(is_unmatched, 1).otherwise(2))
    right_variants = select_side(
        "right", F.explode(F.when(is_unmatched, F.lit([1, 2])).otherwise(F.lit([1])))
    )
    left_text = F.col("left_text")
    right_text = F.col("right_text")
    cause = (
        F.when(fold_case(left_text) == fold_case(right_text), "CASE")
        .when(F.trim(left_text) == F.trim(right_text), "SPACES")
        .otherwise("BOTH")
    )
    return join_in_tiles(
        left_variants, right_variants, ["folded", "lane"], max_repeats=n_variants
    ).select(
        left_text.alias(f"left_{key}"),
        right_text.alias(f"right_{key}"),
        cause.alias("cause"),
        "left_rows",
        "right_rows",
    )
