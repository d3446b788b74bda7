"""Distributed union-find using DataFrame operations.

The forest is a (node, root) table with no rows for the roots themselves. Nodes can have any type
that Spark can sort, and the root of a tree is always its smallest node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from mixlens.plans.joins import lookup
from mixlens.plans.staging import stage_counted


def find(df: DataFrame, forest: DataFrame, node_col: str, output_col: str) -> DataFrame:
    """Look up the root of each row's ``node_col`` and store it in ``output_col``."""
    joined = lookup(df, forest.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node directly at its root. Each pointer-jumping pass divides the depth by 3."""
    while True:
        ancestors = find(
            find(parents, parents, "root", "root"), parents, "root", "further"
        )
        updated = ancestors.selectExpr(
            "node", "further AS root", "further != root AS moved"
        )
        parents, num_changed = stage_counted(updated, col("moved"))
        parents = parents.drop("moved")
        if not num_changed:
            return parents


def union_components(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Merge the components connected by each edge (node, other), starting from ``forest``.

    Each iteration attaches every root to its smallest adjacent root, compresses paths and drops
    edges within a component. The number of unfinished components at least halves every two
    iterations. Every step is staged, so losing an executor requires recomputing at most one step.
    """
    while True:
        if forest is not None:
            edges = find(find(edges, forest, "node", "node"), forest, "other", "other")
        oriented_edges = edges.filter("node != other").selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS other"
        )
        edges, num_edges = stage_counted(oriented_edges)
        new_parents = edges.groupBy("node").agg(F.min("other").alias("root"))
        if not num_edges:
            return new_parents if forest is None else forest
        forest = _compress_paths(
            new_parents if forest is None else forest.unionByName(new_parents)
        )
