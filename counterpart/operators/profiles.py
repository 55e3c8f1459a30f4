"""Profile the columns of both tables without pairing rows."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterpart.functions.names import column, all_not_null, quote_all
from counterpart.functions.rules import STANDARD
from counterpart.operators.cells import column_struct
from counterpart.operators.sides import (
    IS_LEFT,
    count_sides_by,
    rows_per_side,
    union_sides,
    sum_or_zero,
)
from counterpart.runtime import storage
from counterpart.runtime.workspace import (
    persist_with_metrics,
    materialize,
    persist_as_parquet,
    temporary_folder,
)

_SIDES = ("left", "right")


def profile_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the null count, exact distinct count, minimum and maximum for each column and side.

    Each column is aggregated in a separate union branch, which reads and shuffles only that column.
    """
    value = F.col("value")
    side_values = {side: F.when(F.col(f"{side}_rows") > 0, value) for side in _SIDES}
    null_counts = [
        sum_or_zero(F.when(F.isnull(value), F.col(f"{side}_rows"))).alias(
            f"{side}_nulls"
        )
        for side in _SIDES
    ]
    distinct_counts = [
        F.count(side_values[side]).alias(f"{side}_distinct") for side in _SIDES
    ]
    bounds = {
        f"{side}_{stat}": agg_fn(side_values[side])
        for stat, agg_fn in (("min", F.min), ("max", F.max))
        for side in _SIDES
    }
    metric_exprs = [
        *null_counts,
        *distinct_counts,
        *[bound.alias(name) for name, bound in bounds.items()],
    ]

    profiles = []
    for field in left.schema:
        metrics = (
            count_sides_by(left, right, [field.name])
            .toDF("value", "left_rows", "right_rows")
            .agg(*metric_exprs)
        )
        formatted = metrics.withColumns(
            {name: STANDARD.show(F.col(name), field.dataType) for name in bounds}
        )
        profiles.append(formatted.select(F.lit(field.name).alias("column_name"), "*"))
    return reduce(DataFrame.union, profiles)


def compute_value_frequencies(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the frequency of each value in ``columns`` per side, as a count and as a fraction of the rows."""
    schema = left.schema
    unioned = union_sides(left, right, columns)
    values = F.array(
        *[
            column_struct(
                name, value=STANDARD.show(column(name), schema[name].dataType)
            )
            for name in columns
        ]
    )
    counts = (
        unioned.select(IS_LEFT, F.inline(values))
        .groupBy("column_name", "value")
        .agg(*rows_per_side())
    )
    counts, cell_counts = persist_with_metrics(
        counts, {side: sum_or_zero(f"{side}_rows") for side in _SIDES}
    )
    shares = {
        f"{side}_share": F.try_divide(
            f"{side}_rows", F.lit(cell_counts[side] // len(columns))
        )
        for side in _SIDES
    }
    presence = F.when(F.col("right_rows") == 0, "ONLY_LEFT").when(
        F.col("left_rows") == 0, "ONLY_RIGHT"
    )
    return counts.withColumns({**shares, "presence": presence.otherwise("BOTH")})


def rank_candidate_keys(
    left: DataFrame, right: DataFrame, columns: Sequence[str], max_width: int = 2
) -> DataFrame:
    """Rank every combination of up to ``max_width`` of the given columns by how many rows it pairs unambiguously.

    ``left_unique`` and ``right_unique`` count the key values without nulls that occur exactly once on that side;
    ``n_pairable`` counts those that occur exactly once on each. Rows equal in all ``columns``, as most left and right
    rows are, are pre-aggregated and persisted. Each candidate is then counted in a separate union branch that reads
    only its columns, so no task holds more values than it has read rows. Strings are shuffled as 128-bit digests.
    """
    digests = {
        name: F.unhex(F.md5(column(name)))
        for name in columns
        if dict(left.dtypes)[name] == "string"
    }
    left, right = left.withColumns(digests), right.withColumns(digests)
    candidates = [
        candidate
        for width in range(1, max_width + 1)
        for candidate in combinations(columns, width)
    ]
    with temporary_folder(left.sparkSession, "candidates") as folder:
        row_counts = persist_as_parquet(
            count_sides_by(left, right, columns), storage.join(folder, "merged")
        )
        scored = materialize(
            reduce(
                DataFrame.union,
                (
                    _count_unique_values(row_counts, candidate)
                    for candidate in candidates
                ),
            )
        )
    return scored.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_pairable"), "key_columns"))
    )


def _count_unique_values(row_counts: DataFrame, candidate: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness counts for a candidate key from pre-aggregated ``left_rows`` and ``right_rows``."""
    sums = [F.sum(f"{side}_rows").alias(f"{side}_rows") for side in _SIDES]
    key_counts = (
        row_counts.filter(all_not_null(candidate))
        .groupBy(*quote_all(candidate))
        .agg(*sums)
    )
    unique_in_left = F.col("left_rows") == 1
    unique_in_right = F.col("right_rows") == 1
    return key_counts.agg(
        F.lit(",".join(candidate)).alias("key_columns"),
        F.count_if(unique_in_left).alias("left_unique"),
        F.count_if(unique_in_right).alias("right_unique"),
        F.count_if(unique_in_left & unique_in_right).alias("n_pairable"),
    )


def find_best_key(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> list[str]:
    """Return the one- or two-column key with the most one-to-one matches, excluding values with nulls.

    Ties favor fewer and then earlier columns; the result is empty if there is no such match. A composite key cannot
    pair more rows than either column's overlap, so only columns that could beat the best single one are combined.
    """
    single_scores = _score_candidate_keys(left, right, [(name,) for name in columns])
    best_single_score = max((score for score, _ in single_scores.values()), default=0)
    eligible_columns = [
        name
        for (name,), (_, overlap) in single_scores.items()
        if overlap > best_single_score
    ]
    scores = single_scores | _score_candidate_keys(
        left, right, list(combinations(eligible_columns, 2))
    )
    nonzero_scores = {
        candidate: score for candidate, (score, _) in scores.items() if score
    }
    return list(max(nonzero_scores, key=nonzero_scores.get, default=()))


def _score_candidate_keys(
    left: DataFrame, right: DataFrame, candidates: Sequence[tuple]
) -> dict[tuple, tuple[int, int]]:
    """Return each candidate's one-to-one match count and maximum pairable rows. Only hashes are shuffled."""
    if not candidates:
        return {}
    hashes = F.array(
        *(
            F.when(all_not_null(candidate), F.xxhash64(*quote_all(candidate)))
            for candidate in candidates
        )
    )
    values = (
        union_sides(left, right)
        .select(IS_LEFT, F.posexplode(hashes).alias("candidate", "value"))
        .dropna()
    )
    per_candidate = (
        values.groupBy("candidate", "value").agg(*rows_per_side()).groupBy("candidate")
    )
    unique_in_both = (F.col("left_rows") == 1) & (F.col("right_rows") == 1)
    scored = per_candidate.agg(
        F.count_if(unique_in_both), F.sum(F.least("left_rows", "right_rows"))
    )
    scores_by_index = {index: tuple(metrics) for index, *metrics in scored.collect()}
    return {
        candidate: scores_by_index.get(index, (0, 0))
        for index, candidate in enumerate(candidates)
    }
