"""Split-block Bloom filters stored as DataFrames with one row per block, so they need not fit on one machine."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.functions.names import all_of, all_not_null, quote_all
from counterpart.runtime.workspace import get_broadcast_threshold, materialize

# Maximum scans per table when prefiltering. Beyond this, extra keys raise the false positive rate instead.
MAX_SCANS = 8

# A block has eight 64-bit words and a key sets one bit in each. At 40 keys per block
# (13 bits per key), the false positive rate is about 1 in 300.
_WORD_COLUMNS = [f"word{word_index}" for word_index in range(8)]
_KEYS_PER_BLOCK = 40
_BYTES_PER_BLOCK = 8 * (len(_WORD_COLUMNS) + 2)
_MIN_BLOCKS_PER_SCAN = 16


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter using about two bytes per key. Keys containing nulls are skipped."""
    keys_df = df.select(*quote_all(keys)).filter(all_not_null(keys))
    n_blocks = (
        keys_df.agg(F.approx_count_distinct(key_hash(keys))).first()[0]
        // _KEYS_PER_BLOCK
        + 1
    )
    return _build_blocks(keys_df, key_hash(keys), n_blocks).withColumn(
        "n_blocks", F.lit(n_blocks).cast("bigint")
    )


def find_absent_keys(df: DataFrame, keys: Sequence[str], bloom: DataFrame) -> DataFrame:
    """Return the distinct keys that are definitely absent from a stored :func:`build_bloom_filter` result.

    False positives cause a few absent keys to be missed. A small filter is broadcast, so only absent keys are
    shuffled. A large one is joined by block after deduplicating the keys, so a hot key cannot skew the join.
    """
    keys_df = df.select(*quote_all(keys)).filter(all_not_null(keys))
    first_block = bloom.select("n_blocks").first()
    if first_block is None:
        return keys_df.distinct()
    if first_block.n_blocks * _BYTES_PER_BLOCK <= get_broadcast_threshold(
        df.sparkSession
    ):
        bloom = F.broadcast(bloom)
    else:
        keys_df = keys_df.distinct()
    return _join_filter_blocks(
        keys_df, keys, bloom, first_block.n_blocks, "left_anti"
    ).distinct()


def prefilter_by_key_hashes(
    dfs: Sequence[DataFrame], keys: Sequence[str], hashes: DataFrame, n_hashes: int
) -> list[DataFrame]:
    """Filter each DataFrame, without shuffling it, to rows whose :func:`key_hash` is in the single-column ``hashes``.

    A few false positives remain. A filter above the broadcast threshold is applied in chunks, one scan per chunk.
    """
    blocks_per_scan = max(
        _MIN_BLOCKS_PER_SCAN,
        get_broadcast_threshold(hashes.sparkSession) // _BYTES_PER_BLOCK,
    )
    n_blocks = min(n_hashes // _KEYS_PER_BLOCK + 1, MAX_SCANS * blocks_per_scan)
    n_scans = math.ceil(n_blocks / blocks_per_scan)
    blocks = materialize(_build_blocks(hashes.toDF("hash"), F.col("hash"), n_blocks))

    def apply_filter(df: DataFrame) -> DataFrame:
        chunks = (
            F.broadcast(blocks.filter(F.col("block") % n_scans == scan))
            for scan in range(n_scans)
        )
        *earlier_dfs, last_df = (
            _join_filter_blocks(df, keys, chunk, n_blocks, "left_semi")
            for chunk in chunks
        )
        return reduce(DataFrame.union, map(materialize, earlier_dfs), last_df)

    return [apply_filter(df) for df in dfs]


def key_hash(keys: Sequence[str]) -> Column:
    """Compute the 64-bit hash that determines a key's block and bit positions in a filter."""
    return F.xxhash64(*quote_all(keys))


def _with_block_and_bits(df: DataFrame, hash_col: Column, n_blocks: int) -> DataFrame:
    """Add each row's block index and the hash that selects its bits within that block."""
    return df.withColumns(
        {"_block": F.pmod(hash_col, F.lit(n_blocks)), "_bits": F.xxhash64(hash_col)}
    )


def _bit_mask(word_index: int) -> Column:
    """Return a key's single-bit mask for the word at ``word_index``, selected by six bits of ``_bits``."""
    return F.expr(
        f"shiftleft(1L, CAST(shiftright(_bits, {6 * word_index}) & 63 AS INT))"
    )


def _build_blocks(df: DataFrame, hash_col: Column, n_blocks: int) -> DataFrame:
    words = [F.bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS)]
    return (
        _with_block_and_bits(df, hash_col, n_blocks)
        .groupBy(F.col("_block").alias("block"))
        .agg(*words)
    )


def _join_filter_blocks(
    df: DataFrame, keys: Sequence[str], blocks: DataFrame, n_blocks: int, how: str
) -> DataFrame:
    has_bits = [
        F.col(f"bloom.{word}").bitwiseAND(_bit_mask(i)) != 0
        for i, word in enumerate(_WORD_COLUMNS)
    ]
    in_filter = (F.col("_block") == F.col("bloom.block")) & all_of(has_bits)
    return (
        _with_block_and_bits(df, key_hash(keys), n_blocks)
        .join(blocks.alias("bloom"), in_filter, how)
        .drop("_block", "_bits")
    )
