"""Generate candidate pairs for record linkage with adaptive blocking, avoiding a cross join.

A *blocking* is an ordering of the columns. Rows with the same value in its first column form a block, in which every
left row is paired with every right row. Only blocks found to be oversized are split by the subsequent columns.
Every column comes first in some blocking, so two rows that share one rare value are paired no matter how many other
values differ. Pairs that share only oversized blocks are handled by :mod:`counterpart.learning.rivals`.
"""

import random
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpart.functions.literals import nested_literal
from counterpart.operators.sides import IS_LEFT, count_left, count_right, union_sides
from counterpart.operators.skew import find_hot_keys, salted_left_join
from counterpart.runtime.workspace import persist_with_metrics

# Blocks with more rows than this on either side are split by additional columns.
MAX_BLOCK_SIDE = 32

_COLUMN_ORDERS = 3


def plan_blockings(column_scores: Sequence[float]) -> list[list[int]]:
    """Return the column order for each blocking, given each column's discriminating power."""
    indices = range(len(column_scores))
    orders = [sorted(indices, key=lambda index: -column_scores[index])]
    orders += [
        random.Random(seed).sample(indices, len(indices))
        for seed in range(1, _COLUMN_ORDERS)
    ]
    rotations = (
        tuple(order[start:] + order[:start]) for order in orders for start in indices
    )
    return list(map(list, dict.fromkeys(rotations)))


def candidate_pairs(
    left: DataFrame, right: DataFrame, column_scores: Sequence[float], n_rows: int
) -> DataFrame:
    """Return the distinct ``left_content`` and ``right_content`` pairs of rows that share a block.

    Each input has one row per distinct ``content``, with its ``texts``. ``n_rows`` is an upper bound on their
    combined row count.
    """
    blockings = plan_blockings(column_scores)
    orders = nested_literal(blockings, "array<array<int>>")
    leading = nested_literal([columns[0] for columns in blockings], "array<int>")
    key_indices = F.slice(orders[F.col("blocking")], 1, F.col("width"))
    block_key = F.xxhash64(
        "blocking", F.transform(key_indices, lambda index: F.col("cells")[index])
    )
    hashes = F.transform("texts", lambda text: F.xxhash64(text)).alias("cells")
    exploded = (
        union_sides(left, right)
        .select("*", hashes)
        .select("*", F.posexplode(leading).alias("blocking", "first"))
    )
    pending = exploded.filter(F.isnotnull(F.get("texts", F.col("first"))))
    pending = pending.select(
        IS_LEFT, "content", "cells", "blocking", F.lit(1).alias("width")
    )

    pair_dfs = []
    n_pending = n_rows * len(blockings)
    step = 1
    while not pair_dfs or n_pending:
        keyed = pending.withColumn("block", block_key)
        block_sizes = keyed.groupBy("block").agg(
            count_left().alias("lefts"), count_right().alias("rights")
        )
        is_oversized = (F.greatest("lefts", "rights") > MAX_BLOCK_SIDE).alias("crowded")
        two_sided = block_sizes.filter("lefts > 0 AND rights > 0").select(
            "block", is_oversized
        )
        joined = salted_left_join(
            keyed,
            two_sided,
            ["block"],
            find_hot_keys(keyed, ["block"], n_pending),
            ["content"],
        )
        joined, metrics = persist_with_metrics(
            joined.filter(F.isnotnull("crowded")), {"n_open": F.count_if("crowded")}
        )
        lefts, rights = (
            joined.filter(~F.col("crowded") & (F.col(IS_LEFT) == is_left))
            for is_left in (True, False)
        )
        pair_dfs.append(
            lefts.alias("l")
            .join(rights.alias("r"), "block")
            .select("l.content", "r.content")
        )

        # Widen the blocking key exponentially, but never skip the width that excludes exactly one column.
        next_width = F.greatest(
            F.col("width") + 1,
            F.least(F.col("width") + step, F.lit(len(column_scores) - 1)),
        )
        pending = (
            joined.filter("crowded")
            .withColumn("width", next_width)
            .select(*pending.columns)
        )
        n_pending, step = metrics["n_open"], 2 * step
    return (
        reduce(DataFrame.union, pair_dfs)
        .toDF("left_content", "right_content")
        .distinct()
    )
