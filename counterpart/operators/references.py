"""Referential integrity checks: find orphaned foreign keys and the side on which they occur."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpart.functions.names import column, all_not_null, quote
from counterpart.operators.sides import IS_LEFT, union_sides

TablePair = tuple[DataFrame, DataFrame]


def find_orphan_references(
    children: TablePair, parents: TablePair, key: str
) -> DataFrame:
    """Return the non-null values of ``key`` that are in a side's child table but missing from its parent table.

    ``origin`` is INHERITED if the key is orphaned on both sides, INTRODUCED if only on the right, and CLEARED if only
    on the left. ``left_rows`` and ``right_rows`` count the child rows; ``in_left_parents`` and ``in_right_parents``
    flag where the parent exists. One aggregation replaces all joins, so a hot key is reduced before the shuffle.
    """
    is_parent = column("_is_parent")
    is_left = F.col(IS_LEFT)
    child_keys, parent_keys = (
        union_sides(*sides, [key]) for sides in (children, parents)
    )
    unioned = child_keys.withColumn("_is_parent", F.lit(False)).union(
        parent_keys.withColumn("_is_parent", F.lit(True))
    )
    key_stats = (
        unioned.filter(all_not_null([key]))
        .groupBy(quote(key))
        .agg(
            F.count_if(~is_parent & is_left).alias("left_rows"),
            F.count_if(~is_parent & ~is_left).alias("right_rows"),
            F.bool_or(is_parent & is_left).alias("in_left_parents"),
            F.bool_or(is_parent & ~is_left).alias("in_right_parents"),
        )
    )
    is_left_orphan, is_right_orphan = (
        (F.col(f"{side}_rows") > 0) & ~F.col(f"in_{side}_parents")
        for side in ("left", "right")
    )
    origin = (
        F.when(is_left_orphan & is_right_orphan, "INHERITED")
        .when(is_right_orphan, "INTRODUCED")
        .otherwise("CLEARED")
    )
    return key_stats.filter(is_left_orphan | is_right_orphan).select(
        quote(key), origin.alias("origin"), *key_stats.columns[1:]
    )
