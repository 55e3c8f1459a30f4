"""Cluster mismatched rows with k-means, using a binary vector of which columns differ.

Rows are first aggregated into distinct mismatch patterns with counts, and all iterations run on those.
Centroids are ratios of integer counts and initialization is deterministic, so the same input gives the
same clusters regardless of partitioning, which MLlib's k-means does not guarantee.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.functions.barriers import filter_with_barrier
from counterpart.functions.literals import matrix_literal
from counterpart.functions.names import quote_all
from counterpart.functions.rules import Rules
from counterpart.operators.cells import compared_columns
from counterpart.operators.pairing import is_paired, pair_id_columns
from counterpart.runtime.workspace import broadcast_if_small, materialize


def cluster_mismatches(
    pairs: DataFrame, max_clusters: int = 8, rules: Rules | None = None
) -> DataFrame:
    """Return each mismatched pair's ``pattern``, ``cluster`` and squared ``distance`` to the cluster centroid."""
    columns = compared_columns(pairs, rules)
    id_columns = quote_all(pair_id_columns(pairs))
    # Encode each row's vector as a bit string, which is a cheap grouping and join key.
    bit_string = F.concat(*[column.cell().differs().cast("int") for column in columns])
    encoded = pairs.filter(is_paired()).select(*id_columns, bit_string.alias("digits"))
    mismatches = materialize(
        filter_with_barrier(encoded, F.col("digits").contains("1"))
    )
    vector = F.split("digits", "").cast("array<int>")
    patterns = materialize(
        mismatches.groupBy("digits").count().withColumn("vector", vector)
    )

    centroids = _init_centroids(patterns, max_clusters)
    previous = None
    while centroids and centroids != previous:
        centroids, previous = (
            _compute_centroids(_assign_clusters(patterns, centroids), len(columns)),
            centroids,
        )

    mismatched_names = [
        F.when(F.get("vector", index) == 1, column.name)
        for index, column in enumerate(columns)
    ]
    pattern = F.concat_ws(",", *mismatched_names).alias("pattern")
    assignments = _assign_clusters(patterns, centroids).select(
        "digits", pattern, "cluster", "distance"
    )
    return mismatches.join(broadcast_if_small(assignments), "digits").drop("digits")


def _init_centroids(patterns: DataFrame, max_clusters: int) -> list[list[float]]:
    """Seed with the most frequent pattern, then greedily add the one with the largest count-weighted distance."""
    centroids: list[list[float]] = []
    while len(centroids) < max_clusters:
        distances = (
            _assign_clusters(patterns, centroids)
            if centroids
            else patterns.withColumn("distance", F.lit(1.0))
        )
        farthest = (
            distances.filter("distance > 0")
            .orderBy(F.desc(F.col("count") * F.col("distance")), "digits")
            .first()
        )
        if farthest is None:
            break
        centroids.append([float(bit) for bit in farthest["vector"]])
    return centroids


def _assign_clusters(
    patterns: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the index of the nearest centroid and the squared distance to it. Ties go to the lower index."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "vector", centroid, lambda x, mean: (x - mean) * (x - mean)
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    distances = F.transform(matrix_literal(centroids), squared_distance)
    min_distance = F.array_min("_distances")
    assignment = {
        "cluster": (F.array_position("_distances", min_distance) - 1).cast("int"),
        "distance": min_distance,
    }
    return (
        patterns.withColumn("_distances", distances)
        .withColumns(assignment)
        .drop("_distances")
    )


def _compute_centroids(assignments: DataFrame, n_columns: int) -> list[list[float]]:
    """Return the centroids of the non-empty clusters, ordered by cluster index."""
    mean = F.array(
        *[
            F.sum(F.get("vector", index) * F.col("count")) / F.sum("count")
            for index in range(n_columns)
        ]
    )
    return [
        centroid
        for _, centroid in sorted(assignments.groupBy("cluster").agg(mean).collect())
    ]
