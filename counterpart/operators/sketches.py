"""Low-cost estimates to run before, or instead of, a full comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpart.functions.digests import in_hash_sample
from counterpart.functions.names import all_not_null, quote_all
from counterpart.functions.rules import Rules
from counterpart.operators.pairing import pair_by_primary_key
from counterpart.operators.summaries import summarize_column_mismatches

# 2**17 registers: a standard error of 0.3 percent from a sketch of at most 128 KiB.
SKETCH_PRECISION = 17


def sketch_keys(df: DataFrame, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Build a fixed-size HyperLogLog ``sketch`` for each set of ``key_columns``, ignoring keys that contain nulls."""
    sketches = [
        F.struct(
            F.lit(",".join(keys)).alias("key_columns"),
            F.hll_sketch_agg(
                F.when(all_not_null(keys), F.xxhash64(*quote_all(keys))),
                SKETCH_PRECISION,
            ).alias("sketch"),
        )
        for keys in key_sets
    ]
    return df.agg(F.array(*sketches).alias("sketches")).select(F.inline("sketches"))


def estimate_overlap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Estimate the left, right, union and intersection key cardinalities from two :func:`sketch_keys` results."""
    joined_df = left.alias("l").join(right.alias("r"), "key_columns")
    cardinalities = joined_df.select(
        "key_columns",
        F.hll_sketch_estimate("l.sketch").alias("left_keys"),
        F.hll_sketch_estimate("r.sketch").alias("right_keys"),
        F.hll_sketch_estimate(F.hll_union("l.sketch", "r.sketch")).alias("union_keys"),
    )
    return cardinalities.withColumn(
        "shared_keys", F.expr("greatest(left_keys + right_keys - union_keys, 0)")
    )


def estimate_mismatch_rates(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    fraction: float = 0.1,
    rules: Rules | None = None,
) -> DataFrame:
    """Estimate each column's mismatch rate by sampling a ``fraction`` of the primary keys.

    Sampling is by key hash, so both sides keep the same keys and only the sample is shuffled.
    """
    is_sampled = in_hash_sample(keys, fraction, "mismatch rates")
    summary = summarize_column_mismatches(
        pair_by_primary_key(left.filter(is_sampled), right.filter(is_sampled), keys),
        rules,
    )
    return summary.select(
        "column_name",
        F.col("n_pairs").alias("n_sampled"),
        "n_mismatches",
        F.col("mismatch_rate").alias("estimated_rate"),
    )
