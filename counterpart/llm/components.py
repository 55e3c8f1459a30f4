"""Connected components for graphs of any size, using only aggregations and joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpart.llm.lookup import Lookup
from counterpart.runtime.workspace import persist_iteration


def connected_components(edges: DataFrame) -> Lookup:
    """Map each ``node`` to the smallest id in its ``component``, given edges as two id columns.

    The node with the smallest id in each component is omitted from the result.

    Every node takes its smallest neighbor as its parent. The edge to the parent is then redirected to the grandparent,
    and every other edge to the parents of its endpoints, until only star graphs remain (Liu and Tarjan, "Simple
    concurrent labeling algorithms for connected components", 2019). The edge count never grows, chain lengths halve
    on each iteration, and partial aggregation reduces a high-degree node's neighbors to a minimum before the shuffle.
    """
    oriented_df, _ = persist_iteration(_orient_edges(edges))
    while True:
        parents = Lookup(
            oriented_df.groupBy("node").agg(F.min("target").alias("component")), "node"
        )
        joined_df = parents.attach(
            parents.attach(oriented_df, F.col("node"), "own"), F.col("target"), "next"
        )
        new_src = F.when(
            F.col("target") == F.col("own.component"), F.col("node")
        ).otherwise(F.col("own.component"))
        new_dst = F.coalesce("next.component", "target")
        is_changed = (new_src != F.col("node")) | (new_dst != F.col("target"))
        updated_df = _orient_edges(
            joined_df.select(new_src, new_dst, is_changed.alias("moved"))
        )
        oriented_df, n_changed = persist_iteration(updated_df, F.col("moved"))
        if not n_changed:
            return parents


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient the first two columns from the larger id (``node``) to the smaller (``target``), dropping self-loops."""
    extra_columns = edges.columns[2:]
    pairs_df = edges.toDF("a", "b", *extra_columns).filter("a != b")
    return pairs_df.select(
        F.greatest("a", "b").alias("node"),
        F.least("a", "b").alias("target"),
        *extra_columns
    )
