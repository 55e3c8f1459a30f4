"""Exact Jaccard similarity join on the token sets of left and right rows, without a cross join.

Uses prefix filtering (Chaudhuri et al. 2006; Wang, Li and Feng 2012). With each set's tokens sorted by
ascending frequency, two sets that share k tokens also share one of the first ``size - k + 1`` tokens of
each, and two of the first ``size - k + 2``. Only sets that share such a signature are compared.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.functions.names import column
from counterpart.functions.text import word_set
from counterpart.operators.sides import IS_LEFT, union_sides, sum_or_zero
from counterpart.operators.skew import (
    find_hot_keys,
    join_in_tiles,
    salted_left_join,
    get_tile_size,
)
from counterpart.runtime.workspace import (
    persist_with_metrics,
    materialize,
    materialize_and_count,
    get_shuffle_partitions,
)

# Sets up to this size use token pairs as signatures. Larger sets would have too many pairs and use single tokens.
_SMALL_SET_SIZE = 16


def find_similar_rows(
    left: DataFrame,
    right: DataFrame,
    key: str,
    text_columns: Sequence[str],
    threshold: float = 0.6,
) -> DataFrame:
    """Return all ``left_id``, ``right_id`` pairs whose Jaccard ``similarity`` on ``text_columns`` meets the threshold.

    Rows with identical token sets are grouped for the search and expanded again in the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    tokens = F.array_sort(word_set(*map(column, text_columns)))
    tokenized_df, n_rows = materialize_and_count(
        union_sides(left, right, [key, *text_columns]).select(
            IS_LEFT, column(key).alias("id"), tokens.alias("words")
        )
    )
    token_sets, metrics = persist_with_metrics(
        _group_by_token_set(tokenized_df, n_rows),
        {"n_words": sum_or_zero(F.size("words"))},
    )

    signatures = _signatures(
        materialize(_sort_tokens_by_frequency(token_sets, metrics["n_words"])),
        Fraction(str(threshold)),
    )
    left_signatures, right_signatures = (
        _select_side(signatures, side, "set_id") for side in ("left", "right")
    )
    candidates = (
        join_in_tiles(
            left_signatures, right_signatures, ["signature"], max_repeats=n_rows
        )
        .drop("signature")
        .distinct()
    )

    n_shared = F.size(F.array_intersect("left_words", "right_words"))
    matches = (
        candidates.join(
            _select_side(token_sets, "left", "set_id", "words", "ids"), "left_set_id"
        )
        .join(
            _select_side(token_sets, "right", "set_id", "words", "ids"), "right_set_id"
        )
        .withColumn(
            "similarity",
            n_shared / (F.size("left_words") + F.size("right_words") - n_shared),
        )
        .filter(F.col("similarity") >= threshold)
    )
    # The last join puts all matches of a right set in one partition, so repartition before exploding to avoid skew.
    repartitioned_df = matches.repartition(
        get_shuffle_partitions(left.sparkSession), "left_set_id", "right_set_id"
    )
    exploded_df = repartitioned_df.withColumn("left_id", F.explode("left_ids"))
    return exploded_df.select(
        "left_id", F.explode("right_ids").alias("right_id"), "similarity"
    )


def _select_side(df: DataFrame, side: str, *names: str) -> DataFrame:
    """Filter to one side's rows and prefix the given column names with that side."""
    side_df = df.filter(F.col(IS_LEFT) == (side == "left")).drop(IS_LEFT)
    return side_df.withColumnsRenamed({name: f"{side}_{name}" for name in names})


def _group_by_token_set(df: DataFrame, n_rows: int) -> DataFrame:
    """Group each side by ``words`` and collect the row ``ids``, using the smallest as the ``set_id``.

    A very frequent token set is split across several rows to bound the size of ``ids``.
    """
    group_keys = [IS_LEFT, "words"]
    group_counts = df.groupBy(*group_keys).count()
    counted_df = salted_left_join(
        df,
        group_counts,
        group_keys,
        find_hot_keys(df, group_keys, n_rows),
        spread_by=["id"],
    )
    bucket = F.pmod(
        F.xxhash64("id"), F.ceil(F.col("count") / get_tile_size(df.sparkSession))
    )
    grouped = counted_df.groupBy(*group_keys, bucket.alias("part"))
    return grouped.agg(
        F.min("id").alias("set_id"), F.collect_list("id").alias("ids")
    ).drop("part")


def _sort_tokens_by_frequency(token_sets: DataFrame, n_tokens: int) -> DataFrame:
    """Return the non-empty sets with their tokens sorted by the number of sets that contain them."""
    tokens = token_sets.select(IS_LEFT, "set_id", F.explode("words").alias("word"))
    frequencies = tokens.groupBy("word").count()
    counted_df = salted_left_join(
        tokens,
        frequencies,
        ["word"],
        find_hot_keys(tokens, ["word"], n_tokens),
        spread_by=["set_id"],
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "word"))).getField(
        "word"
    )
    return counted_df.groupBy(IS_LEFT, "set_id").agg(sorted_tokens.alias("words"))


def _signatures(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate signature hashes such that any two sets that meet the threshold share at least one."""

    def scale(count: Column, ratio: Fraction) -> Column:
        return count.cast("bigint") * ratio.numerator / ratio.denominator

    size = F.size("words")
    min_partner_size = F.ceil(scale(size, threshold))
    max_partner_size = F.floor(scale(size, 1 / threshold))
    long_prefix = F.slice("words", 1, (size - min_partner_size + 1).cast("int"))
    single_tokens = token_sets.filter(max_partner_size > _SMALL_SET_SIZE).withColumn(
        "word", F.explode(long_prefix)
    )

    # Including both set sizes in the signature fixes the required overlap and keeps the prefix short, so
    # rows that share only frequent tokens, such as an address, do not become candidates. An empty token
    # is appended so that a single-token set still produces a pair.
    partner_sizes = F.sequence(
        min_partner_size, F.least(max_partner_size, F.lit(_SMALL_SET_SIZE))
    )
    partner_size = F.col("partner_size")
    min_overlap = F.ceil(scale(size + partner_size, threshold / (1 + threshold)))
    sizes = F.when(F.col(IS_LEFT), F.array(size, partner_size)).otherwise(
        F.array(partner_size, size)
    )
    token_pairs = (
        token_sets.filter(size <= _SMALL_SET_SIZE)
        .withColumn("partner_size", F.explode(partner_sizes))
        .withColumn(
            "prefix",
            F.slice(
                F.array_append("words", ""), 1, (size - min_overlap + 2).cast("int")
            ),
        )
        .select("*", F.posexplode("prefix").alias("place", "word"))
        .withColumn(
            "second_word",
            F.explode(F.slice("prefix", F.col("place") + 2, _SMALL_SET_SIZE)),
        )
    )
    return token_pairs.select(
        IS_LEFT, "set_id", F.xxhash64(sizes, "word", "second_word").alias("signature")
    ).union(single_tokens.select(IS_LEFT, "set_id", F.xxhash64("word")))
