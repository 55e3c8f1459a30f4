"""Closest-first matching for chains, in which each match depends on the previous one.

In an evenly spaced group with alternating sides, the first match determines the second, the second the third, and
so on to any length. An *instant* is the set of rows on one side with the same timestamp. Two adjacent instants with
equal row counts start a chain if they prefer each other, and the next two continue it if only the previous pair
blocked them. Chain membership is computed with a running count over every second instant, not an iteration per pair.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpart.functions.names import named_struct
from counterpart.operators.ordering import number_rows, with_running_sums
from counterpart.operators.sides import IS_LEFT
from counterpart.operators.skew import (
    find_hot_keys,
    get_hot_key_threshold,
    salted_left_join,
)

# Number of preceding and following instants needed to evaluate an instant.
_NEIGHBOUR_RADIUS = 4


def find_chained_instants(
    df: DataFrame, group_cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Return the group columns, ``time``, side and ``pair`` number of each instant that belongs to a chain.

    The rows of two paired instants match each other in id order.
    """
    instant_keys = [*group_cols, "time", IS_LEFT]
    aggs = [
        F.count("*").alias("n_rows"),
        F.min("id").alias("least_id"),
        F.max("id").alias("greatest_id"),
    ]
    instants = number_rows(
        df.groupBy(*instant_keys).agg(*aggs), group_cols, ["time", IS_LEFT], "place"
    )

    chain_keys = [*group_cols, "direction", "parity"]
    break_flag = (~F.col("starts") & ~F.col("continues")).cast("int")
    segmented = with_running_sums(
        _links(instants, group_cols, max_gap),
        chain_keys,
        ["step"],
        {"stretch": break_flag},
    )
    links = segmented.filter("starts OR continues")
    run_keys = [*chain_keys, "stretch"]
    chain_starts = (
        links.filter("starts").groupBy(*run_keys).agg(F.min("step").alias("first_step"))
    )
    reachable = salted_left_join(
        links, chain_starts, run_keys, find_hot_keys(links, run_keys), ["step"]
    ).filter("step >= first_step")

    pairs = reachable.select(
        *group_cols, F.least("place", F.col("place") - F.col("direction")).alias("pair")
    ).distinct()
    pair_members = pairs.withColumn(
        "place", F.explode(F.array("pair", F.col("pair") + 1))
    )
    return instants.join(pair_members, [*group_cols, "place"]).select(
        *instant_keys, "pair"
    )


def _links(instants: DataFrame, group_cols: Sequence[str], max_gap: int) -> DataFrame:
    """Flag, per instant and direction, whether the instant and its predecessor start or continue a chain."""
    tile_size = max(get_hot_key_threshold(instants.sparkSession), 2 * _NEIGHBOUR_RADIUS)
    tile_ids = [
        F.floor((F.col("place") + offset) / tile_size)
        for offset in (0, -_NEIGHBOUR_RADIUS, _NEIGHBOUR_RADIUS)
    ]
    tile_window = Window.partitionBy(*group_cols, "tile").orderBy("place")
    current = F.struct("time", IS_LEFT, "n_rows", "least_id", "greatest_id")
    neighbours = F.array(
        *(
            F.lead(current, offset).over(tile_window) if offset else current
            for offset in range(-_NEIGHBOUR_RADIUS, _NEIGHBOUR_RADIUS + 1)
        )
    )
    overlapping_tiles = instants.withColumn(
        "tile", F.explode(F.array_distinct(F.array(*tile_ids)))
    )
    with_neighbours = overlapping_tiles.withColumn("around", neighbours).filter(
        F.col("tile") == tile_ids[0]
    )

    def build_link(direction: int) -> Column:
        def instant_at(offset: int) -> Column:
            return F.col("around")[_NEIGHBOUR_RADIUS + direction * offset]

        is_compatible = (instant_at(0)[IS_LEFT] != instant_at(-1)[IS_LEFT]) & (
            instant_at(0)["n_rows"] == instant_at(-1)["n_rows"]
        )
        is_candidate = F.coalesce(
            is_compatible & (_time_gap(instant_at(0), instant_at(-1)) <= max_gap),
            F.lit(False),
        ) & _prefers_partner(instant_at, 0, -1, 1)
        no_closer_match = F.coalesce(
            _time_gap(instant_at(-1), instant_at(0))
            < _time_gap(instant_at(-1), instant_at(-4)),
            F.lit(True),
        )
        fields = {
            "direction": F.lit(direction),
            "step": direction * F.col("place"),
            "starts": is_candidate & _prefers_partner(instant_at, -1, 0, -2),
            "continues": is_candidate & no_closer_match,
        }
        return named_struct(fields)

    return with_neighbours.select(
        *group_cols,
        "place",
        (F.col("place") % 2).alias("parity"),
        F.inline(F.array(build_link(1), build_link(-1)))
    )


def _time_gap(a: Column, b: Column) -> Column:
    return F.abs(a["time"] - b["time"])


def _prefers_partner(
    instant_at: Callable[[int], Column],
    offset: int,
    partner_offset: int,
    alternative_offset: int,
) -> Column:
    """Check whether an instant ranks all rows at ``partner_offset`` above every row in the opposite direction."""
    current = instant_at(offset)
    partner = instant_at(partner_offset)
    alternative = instant_at(alternative_offset)
    wins_tiebreak = (alternative[IS_LEFT] == partner[IS_LEFT]) & (
        partner["greatest_id"] < alternative["least_id"]
    )
    margin = _time_gap(current, alternative) - _time_gap(current, partner)
    return F.isnull(alternative) | (margin > 0) | ((margin == 0) & wins_tiebreak)
