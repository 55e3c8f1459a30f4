"""Per-group minimum covariance determinant (MCD) estimation using only native Spark expressions.

Starting from each group's medians, a concentration step keeps the half of the points with the smallest Mahalanobis
distances and computes their mean and covariance, lowering the determinant until it converges (Rousseeuw and Van
Driessen, "A fast algorithm for the minimum covariance determinant estimator", 1999). Every covariance is regularized
by adding the identity matrix, so a near-constant coordinate still tolerates deviations of about one unit.

A group's points are never sorted or collected. Tasks aggregate moments into narrow distance bands, and the
closest half is computed from those partial aggregates.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpart.functions.names import alias_columns, named_struct
from counterpart.llm.lookup import Lookup

MAX_STEPS = 30

_LOG_DETERMINANT_TOLERANCE = 0.01
_REWEIGHT_QUANTILE = 0.975
_BANDS_PER_LOG_UNIT = 32
# Quantizing to this grid makes sums exact (and so independent of row order) and bounds the memory used by medians.
_GRID = 64


def fit_mcd(points_df: DataFrame, n_dims: int, min_points: int) -> Lookup:
    """Fit a model for each group with at least ``min_points`` points.

    The input has ``group`` and ``point`` (array of doubles) columns. Each model has a ``center``, a flattened
    ``precision`` matrix, and the covariance's ``log_determinant``. The standard reweighting step is applied last,
    refitting on all points that the raw estimate does not flag as outliers.
    """
    quantized = F.array(
        *(F.rint(F.col("point")[i] * _GRID) / _GRID for i in range(n_dims))
    )
    points_df = points_df.select("group", quantized.alias("point"))
    models = _init_median_models(points_df, n_dims, min_points)
    for _ in range(MAX_STEPS):
        models = _concentration_step(_with_distances(points_df, models, n_dims), n_dims)
        if models.table.filter(
            F.col("previous") - F.col("log_determinant") > _LOG_DETERMINANT_TOLERANCE
        ).isEmpty():
            break
    is_inlier = F.col("distance") <= chi_square_quantile(_REWEIGHT_QUANTILE, n_dims)
    moments_df = (
        _with_distances(points_df, models, n_dims)
        .filter(is_inlier)
        .groupBy("group")
        .agg(*_summed_moments(n_dims))
    )
    return _models_from_moments(moments_df, n_dims, _REWEIGHT_QUANTILE)


def squared_distance(point: Column, model: Column, n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of a point from a model's center."""
    deltas = [point[i] - model["center"][i] for i in range(n_dims)]
    precision = model["precision"]
    return sum(
        (1 if i == j else 2) * precision[i * n_dims + j] * deltas[i] * deltas[j]
        for i, j in _upper_triangle_indices(n_dims)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared distance within which a normally distributed point falls with the given probability."""
    low, high = 0.0, 10.0 * dof + 200
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    powers = (dof / 2 + term for term in range(int(x) + 50))
    return math.fsum(
        math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))


def _moments(n_dims: int) -> dict[str, Column]:
    x = [F.col("point")[i] for i in range(n_dims)]
    products = {f"sum_{i}_{j}": x[i] * x[j] for i, j in _upper_triangle_indices(n_dims)}
    return {"n": F.lit(1.0), **{f"sum_{i}": x[i] for i in range(n_dims)}, **products}


def _summed_moments(n_dims: int) -> list[Column]:
    sums = {name: F.sum(value) for name, value in _moments(n_dims).items()}
    return alias_columns(sums | {"previous": F.max("model.log_determinant")})


def _with_distances(points_df: DataFrame, models: Lookup, n_dims: int) -> DataFrame:
    distance = squared_distance(F.col("point"), F.col("model"), n_dims)
    return models.matching(points_df, F.col("group"), "model").withColumn(
        "distance", distance
    )


def _init_median_models(points_df: DataFrame, n_dims: int, min_points: int) -> Lookup:
    center = F.array(*(F.median(F.col("point")[i]) for i in range(n_dims)))
    identity = F.array(
        *(F.lit(float(i == j)) for i in range(n_dims) for j in range(n_dims))
    )
    initial_model = {
        "center": center,
        "precision": identity,
        "log_determinant": F.lit(math.inf),
        "n": F.count("*"),
    }
    return Lookup(
        points_df.groupBy("group")
        .agg(*alias_columns(initial_model))
        .filter(F.col("n") >= min_points),
        "group",
    )


def _concentration_step(distances_df: DataFrame, n_dims: int) -> Lookup:
    """Refit each group's model on the closest half of its points. The band at the cutoff is weighted pro rata."""
    band = F.floor(F.log1p(F.abs("distance")) * _BANDS_PER_LOG_UNIT)
    bands_df = distances_df.groupBy("group", band.alias("band")).agg(
        *_summed_moments(n_dims)
    )
    group_window = Window.partitionBy("group")
    support_size = (F.sum("n").over(group_window) + (n_dims + 1)) / 2
    n_preceding = F.sum("n").over(group_window.orderBy("band")) - F.col("n")
    weighted_df = bands_df.withColumn(
        "taken", F.least(F.lit(1.0), (support_size - n_preceding) / F.col("n"))
    ).filter("taken > 0")
    sums = {name: F.sum(F.col("taken") * F.col(name)) for name in _moments(n_dims)}
    return _models_from_moments(
        weighted_df.groupBy("group").agg(
            *alias_columns(sums | {"previous": F.max("previous")})
        ),
        n_dims,
        0.5,
    )


def _models_from_moments(
    moments_df: DataFrame, n_dims: int, support_fraction: float
) -> Lookup:
    """Build models from the moments of the closest ``support_fraction`` of points, with a consistency correction."""
    consistency_factor = support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )
    mean = [F.col(f"sum_{i}") / F.col("n") for i in range(n_dims)]
    entries = {
        (i, j): consistency_factor
        * (F.col(f"sum_{i}_{j}") / F.col("n") - mean[i] * mean[j])
        + float(i == j)
        for i, j in _upper_triangle_indices(n_dims)
    }
    covariance = F.array(
        *(entries[min(i, j), max(i, j)] for i in range(n_dims) for j in range(n_dims))
    )
    inverse = _invert(covariance, n_dims)
    models_df = moments_df.select(
        "group", "previous", F.array(*mean).alias("center"), inverse.alias("inverse")
    )
    return Lookup(models_df.select("group", "previous", "center", "inverse.*"), "group")


def _invert(matrix: Column, size: int) -> Column:
    """Return the inverse and log determinant of a positive definite matrix, using in-place Gauss-Jordan elimination."""

    def make_state(entries: Column, log_determinant: Column) -> Column:
        return named_struct({"precision": entries, "log_determinant": log_determinant})

    def eliminate(acc: Column, k: Column) -> Column:
        entries = acc["precision"]
        pivot = entries[k * (size + 1)]

        def update_entry(entry: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            pivot_row_value = (
                F.when(j == k, 1.0).otherwise(entries[k * size + j]) / pivot
            )
            other_row_value = (
                F.when(j == k, 0.0).otherwise(entry)
                - entries[i * size + k] * pivot_row_value
            )
            return F.when(i == k, pivot_row_value).otherwise(other_row_value)

        return make_state(
            F.transform(entries, update_entry), acc["log_determinant"] + F.log(pivot)
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(size - 1)), make_state(matrix, F.lit(0.0)), eliminate
    )
