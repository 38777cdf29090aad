"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.shuffles import with_group_aggregates
from starmill.session import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, the smallest reachable id.

    The smallest node of each component is omitted. Duplicate edges, self-loops and edges with a null
    endpoint are ignored. Each iteration is materialized in the shared directory, and a node's
    neighborhood is never collected into a single task.
    """
    id_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("other")
    )
    edges_df = materialize(edges_df.filter(F.col("node") != F.col("other")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("other", "component")


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the pairs in place, setting each root to the smallest index in its set.

    Running this locally lets a task emit one edge per row instead of every matching pair.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges_df.select(F.inline(F.array(F.struct("node", "other"), reverse_edge)))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors_df = with_group_aggregates(
        _symmetrize_edges(edges_df), ["node"], "other", smallest=F.min("other")
    )
    larger_df = neighbors_df.filter(F.col("other") > F.col("node"))
    rewired_df = larger_df.select(
        F.col("other").alias("node"), F.least("node", "smallest").alias("other")
    )
    return rewired_df.distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    neighbors_df = with_group_aggregates(
        edges_df, ["node"], "other", smallest=F.min("other")
    )
    source = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return neighbors_df.select(
        source.alias("node"), F.col("smallest").alias("other")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    nodes = _symmetrize_edges(edges_df).groupBy("node")
    nodes = nodes.agg(F.min("other").alias("smallest"), F.count("*").alias("degree"))
    return not nodes.filter(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).count()
