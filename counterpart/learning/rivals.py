"""Use prefix filtering to find every pair that could outscore the current links of both its rows.

A row's *tokens* are its values and the words in its strings, sorted in one global order, rarest first. Each token
that a pair does not share lowers the upper bound on its match weight. A row therefore emits tokens only until that
bound falls below its threshold, and the first token shared by any qualifying pair is in both rows' prefixes.

Rows with strong links emit a few rare tokens. Others may emit common ones, whose rows are cross-joined in tiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpart.functions.barriers import filter_with_barrier
from counterpart.functions.literals import matrix_literal
from counterpart.operators.sides import IS_LEFT, count_left, count_right, union_sides
from counterpart.operators.skew import find_hot_keys, join_in_tiles, salted_left_join
from counterpart.runtime.workspace import materialize, materialize_and_count

# Floating-point tolerance, since summing the same weights in a different order can change the result.
_ROUNDING = 1e-6
# Token kinds. Every row ends with the same _ANY sentinel, to cover pairs that qualify without sharing anything.
_VALUE, _WORD, _ANY = range(3)


@dataclass(frozen=True)
class ColumnWeights:
    """A column's match weight at each agreement level. ``shared_word`` is set only for string columns."""

    missing: float
    different: float
    shared_word: float | None
    equal: float

    @property
    def unequal(self) -> float:
        """The maximum weight for two unequal values."""
        return (
            self.different
            if self.shared_word is None
            else max(self.different, self.shared_word)
        )

    def bounds(self, has_nulls: bool) -> list[float]:
        """Return upper bounds on the weight against any value, an unequal value, and one with no shared word."""
        no_overlap = max(self.different, self.missing) if has_nulls else self.different
        return [
            max(no_overlap, self.unequal, self.equal),
            max(no_overlap, self.unequal),
            no_overlap,
        ]


def split_words(text: Column) -> Column:
    return F.split(F.trim(text), " ")


def find_competing_pairs(
    left: DataFrame, right: DataFrame, weights: Sequence[ColumnWeights], n_rows: int
) -> DataFrame:
    """Return a superset of the (``left_content``, ``right_content``) pairs whose weight reaches both rows' ``floor``.

    Each input has one row per distinct ``content``, with its ``texts``. Their combined size is at most ``n_rows``.
    """
    prefix_tokens = materialize(
        _explode_prefix_tokens(union_sides(left, right), weights)
    )
    left_tokens, right_tokens = (
        prefix_tokens.filter(F.col(IS_LEFT) == (side == "left")).select(
            "token",
            *(
                F.col(name).alias(f"{side}_{name}")
                for name in ("content", "cells", "floor")
            ),
        )
        for side in ("left", "right")
    )
    upper_bound = F.lit(_ROUNDING)
    for index, weight in enumerate(weights):
        is_equal = F.get("left_cells", index) == F.get("right_cells", index)
        upper_bound += (
            F.when(is_equal, max(weight.equal, weight.unequal))
            .when(~is_equal, weight.unequal)
            .otherwise(weight.missing)
        )
    candidates = join_in_tiles(left_tokens, right_tokens, ["token"], n_rows)
    return filter_with_barrier(
        candidates, upper_bound >= F.greatest("left_floor", "right_floor")
    ).select("left_content", "right_content")


def _explode_prefix_tokens(
    df: DataFrame, weights: Sequence[ColumnWeights]
) -> DataFrame:
    """Emit each row, with its hashed ``cells``, once per ``token`` that could be a competing pair's first match."""
    tokens, n_tokens = materialize_and_count(_explode_tokens(df, weights))
    indices_with_nulls = {
        row.place
        for row in tokens.filter(F.isnull("token")).select("place").distinct().collect()
    }
    bounds = [
        weight.bounds(index in indices_with_nulls)
        for index, weight in enumerate(weights)
    ]
    tokens = tokens.filter(F.isnotnull("token"))
    pair_counts = tokens.groupBy("token").agg(
        (count_left() * count_right()).alias("n_pairs")
    )
    with_counts = salted_left_join(
        tokens,
        pair_counts,
        ["token"],
        find_hot_keys(tokens, ["token"], n_tokens),
        ["content"],
    )

    # A value is never more frequent than its words, so it sorts first. Only the last word rules out a shared word.
    sort_keys = ["n_pairs", "kind", "token"]
    is_last = F.isnull(
        F.lead("token").over(
            Window.partitionBy(IS_LEFT, "content", "place").orderBy(*sort_keys)
        )
    )
    column_bounds = F.get(matrix_literal(bounds), F.col("place"))
    kind = F.col("kind")
    loss = (
        F.when(kind == _VALUE, column_bounds[0] - column_bounds[1])
        .when((kind == _WORD) & is_last, column_bounds[1] - column_bounds[2])
        .otherwise(0.0)
    )
    preceding_tokens = (
        Window.partitionBy(IS_LEFT, "content")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_weight = F.lit(_ROUNDING)
    for index, weight in enumerate(weights):
        max_weight += F.when(F.isnull(F.get("cells", index)), weight.missing).otherwise(
            bounds[index][0]
        )
    upper_bound = max_weight - F.zeroifnull(F.sum("loss").over(preceding_tokens))
    with_bounds = (
        with_counts.repartition(IS_LEFT, "content")
        .withColumn("loss", loss)
        .withColumn("reach", upper_bound)
    )
    return with_bounds.filter("reach >= floor AND n_pairs > 0").select(
        IS_LEFT, "token", "content", "cells", "floor"
    )


def _explode_tokens(df: DataFrame, weights: Sequence[ColumnWeights]) -> DataFrame:
    """Explode to one row per ``token``, with its ``kind`` and column index (``place``). Nulls yield null tokens."""
    string_indices = [
        index for index, weight in enumerate(weights) if weight.shared_word is not None
    ]

    def make_token(index: Column, kind: int, text: Column) -> Column:
        token_hash = F.when(F.isnotnull(text), F.xxhash64(index, F.lit(kind), text))
        return F.struct(
            index.alias("place"), F.lit(kind).alias("kind"), token_hash.alias("token")
        )

    def tokenize_cell(text: Column, index: Column) -> Column:
        words = F.when(
            index.isin(string_indices) & F.isnotnull(text),
            F.array_distinct(split_words(text)),
        ).otherwise(F.array())
        return F.concat(
            F.array(make_token(index, _VALUE, text)),
            F.transform(words, lambda word: make_token(index, _WORD, word)),
        )

    tokens = F.concat(
        F.flatten(F.transform("texts", tokenize_cell)),
        F.array(make_token(F.lit(len(weights)), _ANY, F.lit(""))),
    )
    cell_hashes = F.transform(
        "texts", lambda text: F.when(F.isnotnull(text), F.xxhash64(text))
    )
    return df.withColumn("cells", cell_hashes).select(
        IS_LEFT, "content", "cells", "floor", F.inline(tokens)
    )
