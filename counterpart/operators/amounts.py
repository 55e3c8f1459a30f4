"""Reconcile monetary amounts. Amounts are summed as integer cents, so totals do not depend on summation order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpart.functions.names import column, all_not_null, quote, quote_all
from counterpart.functions.numbers import to_cents, is_valid_amount
from counterpart.operators.cells import get_cell
from counterpart.operators.ordering import with_running_sums
from counterpart.operators.pairing import (
    is_paired,
    left_value,
    pair_unique_keys,
    right_value,
)
from counterpart.operators.sides import (
    count_sides_by,
    on_left,
    on_right,
    right_minus_left,
    rows_per_side,
    union_sides,
    sum_or_zero,
)
from counterpart.operators.skew import find_hot_keys


def _with_cents(df: DataFrame, amount: str) -> DataFrame:
    return df.withColumn("_cents", to_cents(column(amount)))


def _with_amount_diff(pairs: DataFrame, amount: str) -> DataFrame:
    """Add ``gap``, the absolute difference in cents between a pair's amounts; null unless both are valid."""
    return pairs.withColumn(
        "gap", F.abs(to_cents(right_value(amount)) - to_cents(left_value(amount)))
    )


def compute_side_totals(
    left: DataFrame, right: DataFrame, groups: Mapping[str, Column], amount: str
) -> DataFrame:
    """Compute each side's row count and total cents per group, without pairing rows. Supports streaming inputs."""
    combined_df = _with_cents(union_sides(left, right), amount)
    return combined_df.groupBy(
        *[expr.alias(name) for name, expr in groups.items()]
    ).agg(
        *rows_per_side(),
        sum_or_zero(on_left(F.col("_cents"))).alias("left_cents"),
        sum_or_zero(on_right(F.col("_cents"))).alias("right_cents"),
    )


def reconcile_totals(
    left: DataFrame, right: DataFrame, groups: Mapping[str, Column], amount: str
) -> DataFrame:
    """Return :func:`compute_side_totals` with a ``balanced`` flag, true when both counts and sums match exactly."""
    is_balanced = F.expr("left_rows = right_rows AND left_cents = right_cents")
    return compute_side_totals(left, right, groups, amount).withColumn(
        "balanced", is_balanced
    )


def sweep_tolerances(
    pairs: DataFrame, amount: str, tolerances: Sequence[int]
) -> DataFrame:
    """For each tolerance in cents, count the pairs that exceed it and sum the differences it would suppress."""
    diff = F.col("gap")
    metrics = [
        F.struct(
            F.lit(tolerance).alias("tolerance_cents"),
            F.count(diff).alias("n_compared"),
            F.count_if(diff > tolerance).alias("n_over"),
            sum_or_zero(F.when(diff <= tolerance, diff)).alias("hidden_cents"),
        )
        for tolerance in tolerances
    ]
    return (
        _with_amount_diff(pairs, amount)
        .agg(F.array(*metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def compute_diff_quantiles(
    pairs: DataFrame,
    amount: str,
    group: str,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of the differences above one cent, per left-side value of ``group``.

    Each result is an observed difference with a rank error of at most ``1 / accuracy`` of the group size.
    """
    diffs_df = (
        _with_amount_diff(pairs, amount)
        .filter("gap > 1")
        .select(left_value(group).alias(group), "gap")
    )
    quantiles = F.percentile_approx(
        "gap", [percentile / 100 for percentile in percentiles], accuracy
    )
    quantiles_df = diffs_df.groupBy(quote(group)).agg(
        F.count("*").alias("n_pairs"), quantiles.alias("gaps")
    )
    diff_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "gaps")
    exploded_df = quantiles_df.select(
        "*", F.explode(diff_by_percentile).alias("percent", "gap_cents")
    )
    return exploded_df.select(quote(group), "percent", "n_pairs", "gap_cents")


def rank_largest_diffs(
    pairs: DataFrame, key: str, amount: str, limit: int = 100
) -> DataFrame:
    """Rank the values of key column ``key`` by total absolute difference in cents over changed and unpaired rows."""
    cell = get_cell(pairs, amount)
    # Missing or invalid amounts count as zero, so one expression covers both changed and unpaired rows.
    abs_diff = F.abs(
        F.zeroifnull(to_cents(cell.right)) - F.zeroifnull(to_cents(cell.left))
    )
    mismatched_df = pairs.filter(
        F.isnotnull(quote(key)) & (~is_paired() | cell.differs())
    )
    totals_df = (
        mismatched_df.select(
            quote(key), is_paired().alias("paired"), abs_diff.alias("at_stake")
        )
        .groupBy(quote(key))
        .agg(
            sum_or_zero(F.when(F.col("paired"), F.col("at_stake"))).alias(
                "changed_cents"
            ),
            sum_or_zero(F.when(~F.col("paired"), F.col("at_stake"))).alias(
                "unpaired_cents"
            ),
            F.sum("at_stake").alias("total_cents"),
        )
    )
    sort_order = [F.desc("total_cents"), quote(key)]
    top_df = totals_df.filter("total_cents > 0").orderBy(*sort_order).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*"
    )


def compute_ks_distance(
    left: DataFrame, right: DataFrame, group: str, amount: str
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov ``distance`` per group and the smallest amount attaining it.

    The data is heavily skewed toward a few groups, so running sums are computed in slices for every group.
    """
    keys = [group, "_cents"]
    counts = count_sides_by(
        _with_cents(left, amount), _with_cents(right, amount), keys
    ).filter(all_not_null(keys))
    cumulative_df = with_running_sums(
        counts,
        [group],
        ["_cents"],
        {"lefts": F.col("left_rows"), "rights": F.col("right_rows")},
    )

    def to_decimal(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    # Cross-multiply the two empirical CDFs to compare integers, so ties are exact.
    numerator = F.abs(
        to_decimal("lefts") * to_decimal("rights_total")
        - to_decimal("rights") * to_decimal("lefts_total")
    )
    peaks = (
        cumulative_df.filter(F.least("lefts_total", "rights_total") > 0)
        .groupBy(
            quote(group),
            F.col("lefts_total").alias("left_rows"),
            F.col("rights_total").alias("right_rows"),
        )
        .agg(
            F.max(
                F.struct(
                    numerator.alias("numerator"),
                    (-F.col("_cents")).alias("negated_cents"),
                )
            ).alias("peak")
        )
    )
    distance = F.col("peak.numerator").cast("double") / (
        to_decimal("left_rows") * to_decimal("right_rows")
    ).cast("double")
    at_cents = -F.col("peak.negated_cents")
    return peaks.select(
        quote(group),
        "left_rows",
        "right_rows",
        distance.alias("distance"),
        at_cents.alias("at_cents"),
    )


def find_diverging_totals(
    left: DataFrame,
    right: DataFrame,
    group: Sequence[str],
    order_by: str,
    amount: str,
    tolerance_cents: int = 1,
) -> DataFrame:
    """Find groups whose running totals, ordered by ``order_by``, differ by more than the tolerance at any point.

    This detects systematic bias that cell comparison misses because each individual difference is within tolerance.
    """
    keys = [*group, order_by]
    combined_df = _with_cents(union_sides(left, right, [*keys, amount]), amount).filter(
        all_not_null(keys)
    )
    diffs_df = combined_df.groupBy(*quote_all(keys)).agg(
        right_minus_left(F.col("_cents")).alias("gap")
    )
    cumulative_df = with_running_sums(
        diffs_df,
        group,
        [order_by],
        {"gap": F.col("gap")},
        find_hot_keys(combined_df, group),
    )
    diverging_groups = cumulative_df.filter(F.abs("gap") > tolerance_cents).groupBy(
        *quote_all(group)
    )
    return diverging_groups.agg(
        F.min(quote(order_by)).alias(f"first_{order_by}"),
        F.count("*").alias("n_entries_off"),
        F.max(F.abs("gap")).alias("peak_gap_cents"),
        F.max("gap_total").alias("final_gap_cents"),
    )


def fit_drift(
    left: DataFrame, right: DataFrame, keys: Sequence[str], group: str, amount: str
) -> DataFrame:
    """Fit a least-squares regression of right amounts on left amounts, per left-side value of ``group``.

    A slope other than 1 suggests an incorrect rate, and a nonzero intercept suggests a fee. Only keys that
    are unique on both sides are used, since pairing rows with duplicate keys is ambiguous.
    """
    required_cols = quote_all([*keys, group, amount])
    pairs = pair_unique_keys(
        left.select(*required_cols), right.select(*required_cols), keys
    )
    points = pairs.select(
        left_value(group).alias(group),
        left_value(amount).alias("x"),
        right_value(amount).alias("y"),
    )
    valid_df = points.filter(
        F.isnotnull(quote(group))
        & is_valid_amount(F.col("x"))
        & is_valid_amount(F.col("y"))
    )
    slope = F.regr_slope("y", "x")
    r_squared = F.try_divide(slope * F.covar_pop("x", "y"), F.var_pop("y"))
    regression_df = valid_df.groupBy(quote(group)).agg(
        F.count("*").alias("n_pairs"),
        F.round(slope, 6).alias("slope"),
        F.round(F.regr_intercept("y", "x"), 2).alias("intercept"),
        F.when(F.min("y") < F.max("y"), F.round(r_squared, 6)).alias("r_squared"),
        (F.min("x") < F.max("x")).alias("_varies"),
    )
    return regression_df.filter("_varies").drop("_varies")
