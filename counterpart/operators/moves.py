"""Resolve key remappings so that rows can be compared after their ids change."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpart.functions.names import column, non_key_columns, quote, quote_all
from counterpart.operators.pairing import IN_LEFT, IN_RIGHT, LEFT_ROW, RIGHT_ROW
from counterpart.operators.skew import find_hot_keys, salted_left_join
from counterpart.runtime.workspace import (
    broadcast_if_small,
    persist_iteration,
    materialize,
)


def resolve_moves(moves: DataFrame) -> DataFrame:
    """Resolve each old id to its ``final_id`` from a log of ``move_id``, ``old_id``, ``new_id`` and ``moved_at``.

    Only the latest move per id applies; a move to null or to the id itself makes the id final. ``hops`` is the
    number of moves followed. A path that enters a cycle is flagged ``circular``, with null ``final_id`` and ``hops``.

    Uses pointer jumping: each iteration extends every open path by its target's path, so a chain of n moves
    takes about log2(n) iterations. The shortest acyclic open path always closes in the next iteration, so
    if an iteration closes no paths, all remaining ones are circular.

    The union of all iterations is materialized. Otherwise Spark would repeat a downstream semi or anti join,
    including the plan of its other side, for each union branch, and run all those copies in the same few tasks.
    """
    latest_moves = moves.groupBy("old_id").agg(
        F.max_by("new_id", F.struct("moved_at", "move_id")).alias("new_id")
    )
    target = F.coalesce("new_id", "old_id")
    is_final = target == F.col("old_id")
    paths, n_open = _checkpoint_and_count_open(
        latest_moves.select(
            "old_id",
            target.alias("target"),
            (~is_final).cast("bigint").alias("hops"),
            is_final.alias("closed"),
        )
    )
    closed_paths: list[DataFrame] = []
    prev_n_open = None
    while n_open not in (0, prev_n_open):
        all_paths = reduce(DataFrame.union, closed_paths, paths)
        closed_paths.append(paths.filter("closed"))
        prev_n_open = n_open
        paths, n_open = _checkpoint_and_count_open(
            _extend_paths(paths.filter("NOT closed"), n_open, all_paths)
        )

    is_closed = F.col("closed")
    resolved = reduce(DataFrame.union, closed_paths, paths).select(
        "old_id",
        F.when(is_closed, F.col("target")).alias("final_id"),
        F.when(is_closed, F.col("hops")).cast("int").alias("hops"),
        (~is_closed).alias("circular"),
    )
    return materialize(resolved)


def _checkpoint_and_count_open(paths: DataFrame) -> tuple[DataFrame, int]:
    return persist_iteration(paths, ~F.col("closed"))


def _extend_paths(
    open_paths: DataFrame, n_open: int, all_paths: DataFrame
) -> DataFrame:
    """Extend each open path by its target's path. Merged ids can make any target a hot key in any iteration."""
    hot_keys = find_hot_keys(open_paths, ["target"], n_open)
    next_paths = all_paths.toDF("target", "next_target", "next_hops", "next_closed")
    return salted_left_join(
        open_paths, next_paths, ["target"], hot_keys, spread_by=["old_id"]
    ).select(
        "old_id",
        F.coalesce("next_target", "target").alias("target"),
        (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
        F.coalesce("next_closed", F.lit(True)).alias("closed"),
    )


def pair_across_moves(
    left: DataFrame, right: DataFrame, key: str, resolved_moves: DataFrame
) -> DataFrame:
    """Pair each left row with the right row that matches its remapped primary key, ``target_id``.

    ``resolved_moves`` maps ``old_id`` to ``final_id``, as returned by :func:`resolve_moves`. A key without a
    final id maps to itself, and several left rows may share a target.
    """
    row_struct = F.struct(*quote_all(non_key_columns(left, [key])))
    left_rows = left.select(
        quote(key), F.lit(True).alias(IN_LEFT), row_struct.alias(LEFT_ROW)
    )
    right_rows = right.select(
        column(key).alias("target_id"),
        F.lit(True).alias(IN_RIGHT),
        row_struct.alias(RIGHT_ROW),
    )
    acyclic_moves = resolved_moves.filter(F.isnotnull("final_id"))
    id_mapping = broadcast_if_small(
        acyclic_moves.select("old_id", "final_id").toDF(key, "target_id")
    )
    remapped = left_rows.join(id_mapping, key, "left").withColumn(
        "target_id", F.coalesce("target_id", quote(key))
    )
    pairs = salted_left_join(
        remapped,
        right_rows,
        ["target_id"],
        find_hot_keys(id_mapping, ["target_id"]),
        spread_by=[key],
    )
    return pairs.select(
        quote(key),
        "target_id",
        IN_LEFT,
        F.isnotnull(IN_RIGHT).alias(IN_RIGHT),
        LEFT_ROW,
        RIGHT_ROW,
    )
