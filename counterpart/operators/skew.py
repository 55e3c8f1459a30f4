"""Data skew handling: keep tasks small when one key accounts for a large share of the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpart.functions.names import (
    alias_columns,
    column,
    quote,
    quote_all,
    unique_column_name,
)
from counterpart.operators.sides import count_sides_by
from counterpart.runtime.workspace import (
    materialize,
    materialize_and_count,
    get_shuffle_partitions,
)

# Approximate row count below which a key is never split across tasks.
HOT_ROWS_SETTING = "spark.counterpart.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

MAX_LISTED_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_HOT_PARTITION_SHARE = 0.25
# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 4
# A tile outputs the cross product of its sides, so each side is limited to a fraction of the hot key threshold.
_TILE_SIDES_PER_HOT_KEY = 50


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the number of rows per key that a single task can safely process."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def get_tile_size(spark: SparkSession) -> int:
    """Return the approximate number of rows per side that a single task may cross join."""
    return max(2, get_hot_key_threshold(spark) // _TILE_SIDES_PER_HOT_KEY)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with too many rows for one task, most frequent first.

    Used only to choose between two equivalent, exact strategies, so sampling error and hash collisions
    cannot affect results. ``complete`` is false if there were too many hot keys to list.
    """

    hashes: tuple[int, ...] = ()
    complete: bool = True

    def __bool__(self) -> bool:
        return bool(self.hashes) or not self.complete

    def listed(self, keys: Sequence[str]) -> Column:
        """Return whether a row's key hash is in ``hashes``."""
        return F.xxhash64(*quote_all(keys)).isin(*self.hashes)

    def may_be_hot(self, keys: Sequence[str]) -> Column:
        """Return whether a row's key is listed, or true for all rows if the list is incomplete."""
        return self.listed(keys) if self.complete else F.lit(True)

    def route(
        self,
        df: DataFrame,
        keys: Sequence[str],
        default_transform: Callable[[DataFrame], DataFrame],
        skew_transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``skew_transform`` to the rows that may have a hot key and ``default_transform`` to the rest."""
        if not self.complete:
            return skew_transform(df)
        if not self.hashes:
            return default_transform(df)
        is_hot = self.listed(keys)
        return default_transform(df.filter(~is_hot)).unionByName(
            skew_transform(df.filter(is_hot))
        )


ANY_KEY_MAY_BE_HOT = HotKeys(complete=False)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: int | None = None,
    partition_share: float = _HOT_PARTITION_SHARE,
) -> HotKeys:
    """Detect hot keys from a small sample, reading only the key columns.

    A key is hot if its row count reaches both :func:`get_hot_key_threshold` and ``partition_share`` of an
    average shuffle partition; smaller keys barely slow their task. ``n_rows`` is an optional upper bound
    on the row count. If it is below the threshold, the scan is skipped.
    """
    spark = df.sparkSession
    threshold = get_hot_key_threshold(spark)
    if n_rows is not None and n_rows < threshold:
        return HotKeys()
    min_sample_count = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    sample_df = df.select(F.xxhash64(*quote_all(keys)).alias("hash")).sample(
        min_sample_count / threshold, seed=0
    )
    frequent_keys = (
        sample_df.rollup("hash").count().filter(F.col("count") >= min_sample_count)
    )
    # Take two extra rows: one for the rollup's grand total and one to detect truncation.
    counts = dict(frequent_keys.orderBy(F.desc("count")).take(MAX_LISTED_KEYS + 2))
    skew_cutoff = counts.pop(None, 0) / get_shuffle_partitions(spark) * partition_share
    hashes = [key_hash for key_hash, count in counts.items() if count >= skew_cutoff]
    return HotKeys(
        tuple(hashes[:MAX_LISTED_KEYS]), complete=len(hashes) <= MAX_LISTED_KEYS
    )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must be unique on the join keys.

    Rows with a hot key are salted by a hash of the ``spread_by`` columns, which should distinguish them,
    and the matching lookup row is replicated once per salt. If ``hot_keys`` is incomplete, the hot keys
    are computed from exact counts and broadcast instead.
    """
    if not hot_keys:
        return df.join(lookup_df, list(keys), "left")
    salt = unique_column_name(df, "_salt")
    if hot_keys.complete:
        df, lookup_df = (
            side.withColumn(salt, hot_keys.listed(keys)) for side in (df, lookup_df)
        )
    else:
        hashes = F.broadcast(_find_large_key_hashes(df, keys).toDF(salt))
        df, lookup_df = (
            side.join(
                hashes, F.xxhash64(*quote_all(keys)) == F.col(salt), "left"
            ).withColumn(salt, F.isnotnull(salt))
            for side in (df, lookup_df)
        )
    n_salts = F.when(
        F.col(salt), _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn(salt, F.pmod(F.hash(*quote_all(spread_by)), n_salts))
    replicated_df = lookup_df.withColumn(
        salt, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt], "left").drop(salt)


def _find_large_key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return hashes of the hot keys that fill a quarter of an average shuffle partition (at most four per partition)."""
    spark = df.sparkSession
    min_count = max(
        get_hot_key_threshold(spark),
        df.count() / get_shuffle_partitions(spark) * _HOT_PARTITION_SHARE,
    )
    counts = df.groupBy(F.xxhash64(*quote_all(keys)).alias("hash")).count()
    return materialize(counts.filter(F.col("count") >= min_count).select("hash"))


def join_in_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_repeats: int
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, each with at most ``max_repeats`` rows per key.

    Each side's rows for a frequent key are hashed into buckets of bounded size. Every pair of left and
    right buckets is joined as a separate tile, which distributes the key's output across many tasks.
    """
    tile_size = get_tile_size(left.sparkSession)
    if max_repeats <= tile_size:
        return left.join(right, list(keys))
    left = materialize(left)
    right = materialize(right)
    frequent_keys = count_sides_by(left, right, keys).filter(
        F.greatest("left_rows", "right_rows") > tile_size
    )
    n_buckets = {
        f"_{side}_parts": F.ceil(F.col(f"{side}_rows") / tile_size)
        for side in ("left", "right")
    }
    tiled_keys, n_tiled_keys = materialize_and_count(
        frequent_keys.filter(F.least("left_rows", "right_rows") > 0).select(
            *quote_all(keys), *alias_columns(n_buckets)
        )
    )
    if not n_tiled_keys:
        return left.join(right, list(keys))

    tile_columns = ["_left_part", "_right_part"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        joined_df = salted_left_join(
            df, tiled_keys, keys, find_hot_keys(df, keys), df.columns
        ).fillna(1, list(n_buckets))
        bucket = F.pmod(F.xxhash64(*quote_all(df.columns)), F.col(f"_{side}_parts"))
        other_buckets = F.sequence(F.lit(0), F.col(f"_{other_side}_parts") - 1)
        tiled_df = joined_df.withColumn(f"_{side}_part", bucket).withColumn(
            f"_{other_side}_part", F.explode(other_buckets)
        )
        # The inputs are much smaller than the output, so Spark must not derive the partition count from their size.
        return tiled_df.drop(*n_buckets).repartition(
            get_shuffle_partitions(df.sparkSession), *quote_all(keys), *tile_columns
        )

    return (
        assign_tiles(left, "left", "right")
        .join(assign_tiles(right, "right", "left"), [*keys, *tile_columns])
        .drop(*tile_columns)
    )


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Replicate each row by its ``count`` column, which must be positive, splitting large counts across tasks."""
    batch_size = F.lit(get_hot_key_threshold(df.sparkSession))
    output_columns = [quote(name) for name in df.columns if name != count]
    n_copies = F.least(column(count) - F.col("_done"), batch_size).cast("int")
    # Without an explicit partition count, Spark would coalesce these few rows into one task before the explode.
    return (
        df.withColumn(
            "_done", F.explode(F.sequence(F.lit(0), column(count) - 1, batch_size))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *output_columns, "_done")
        .select(
            *output_columns,
            F.explode(F.array_repeat(F.lit(True), n_copies)).alias("_copy"),
        )
        .drop("_copy")
    )
