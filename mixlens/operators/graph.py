"""Iterative graph algorithms on integer item ids.

An edge is an (item, partner) row. Every algorithm runs to convergence and stages its state after
each iteration, so losing an executor costs at most one iteration.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
)

from mixlens.operators.cooccurrence import Links
from mixlens.plans.joins import lookup, union_all
from mixlens.plans.staging import (
    run_concurrently,
    stage,
    stage_counted,
    stage_with_metrics,
)

# Number of pointers each node follows per iteration of ``connected_components``.
POINTER_HOPS = 4
# An edge table is compacted once this fraction of its edges has been visited.
COMPACTION_THRESHOLD = 0.2


class UnvisitedEdges:
    """An edge table whose edges are each traversed once and removed lazily by compaction."""

    def __init__(self, edges: DataFrame):
        self.rows, self.size = stage_counted(edges)
        self._spent, self._spent_nodes = 0, []

    def of(self, nodes: DataFrame) -> DataFrame:
        """Return the edges incident to ``nodes``, whose only column is the endpoint to join on."""
        return lookup(self.rows, nodes, nodes.columns, "left_semi")

    def spend(self, nodes: DataFrame, edge_count: int) -> None:
        """Mark the edges incident to ``nodes`` as visited, compacting the table if needed."""
        self._spent += edge_count
        self._spent_nodes.append(nodes)
        if self._spent > COMPACTION_THRESHOLD * self.size:
            visited = union_all(self._spent_nodes)
            remaining = self.rows
            for endpoint in visited.columns:
                remaining = lookup(
                    remaining, visited.select(endpoint).dropna(), endpoint, "left_anti"
                )
            self.rows, self.size = stage_counted(remaining)
            self._spent, self._spent_nodes = 0, []


def _assign_merge_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each linked item the ``label`` of the nearby item it merges into in this iteration.

    Every node points to the first of itself and its neighbours in a pseudo-random order. These
    pointers form short chains, so nearly all nodes reach their root within a few hops.
    """
    bidirectional = edges.selectExpr(
        "stack(2, item, partner, partner, item) AS (item, partner)"
    )
    item_hash, partner_hash = (
        f"xxhash64({iteration}, {endpoint})" for endpoint in bidirectional.columns
    )
    label_expr = f"min_by(if({item_hash} <= {partner_hash}, item, partner), least({item_hash}, {partner_hash})) AS label"
    labels = pointers = stage(bidirectional.groupBy("item").agg(expr(label_expr)))
    for _ in range(POINTER_HOPS - 1):
        next_hop = lookup(labels, pointers.toDF("label", "further"), "label", "left")
        labels = next_hop.selectExpr("item", "further AS label")
    return stage(labels)


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel endpoints using (item, label) rows, then drop self-loops and duplicate edges."""
    for endpoint in ("item", "partner"):
        endpoint_labels = labels.toDF(endpoint, "label")
        edges = (
            lookup(edges, endpoint_labels, endpoint, "left")
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    non_loop_edges = edges.filter("item != partner")
    ordered = non_loop_edges.select(
        least("item", "partner"), greatest("item", "partner")
    )
    return ordered.toDF("item", "partner").distinct()


def _compose_labels(mappings: list[DataFrame]) -> DataFrame:
    """Compose (item, label) mappings in order. Labels missing from the next mapping are kept."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = lookup(mapping, labels.toDF("label", "later"), "label", "left")
        labels = stage(joined.select("item", coalesce("later", "label").alias("label")))
    return labels


def connected_components(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each item's ``component`` (the smallest item connected to it) and component_size.

    Edges are needed in only one direction. Randomized contraction merges neighbours until no edges
    remain (Bögeholz, Brand and Todor, "In-database connected component analysis"). The graph
    shrinks by a constant factor per iteration, regardless of its diameter.
    """
    mappings = [items.selectExpr("item", "item AS label")]
    edges, edge_count = stage_counted(edges.select("item", "partner"))
    while edge_count:
        mappings.append(_assign_merge_labels(edges, len(mappings)))
        edges, edge_count = stage_counted(_contract_edges(edges, mappings[-1]))
    labels = _compose_labels(mappings)
    components = labels.groupBy("label").agg(
        F.min("item").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(labels, components, "label").drop("label")


def breadth_first_search(start: DataFrame, links: Links) -> DataFrame:
    """Return each reachable item's distance (``hops``) and smallest predecessor (``via``).

    ``links`` must contain both directions. A neighbour of the frontier is then either unvisited or
    in one of the last two levels, so each iteration checks only those instead of all visited items.
    """
    edges = UnvisitedEdges(links.pairs)
    levels = [stage(start.selectExpr("item", "0 AS hops", "bigint(NULL) AS via"))]
    for hops in count(1):
        frontier = levels[-1].select("item")
        outgoing = edges.of(frontier).withColumn("is_edge", lit(True))
        if links.classes is not None:
            outgoing = union_all([outgoing, links.through_giants(frontier)])
        reached, metrics = stage_with_metrics(
            outgoing.groupBy("partner")
            .agg(lit(hops), F.min("item"), F.count("is_edge"))
            .toDF("item", "hops", "via", "edges"),
            edges=F.sum("edges"),
        )
        unvisited = reached.drop("edges").join(
            union_all(levels[-2:]), "item", "left_anti"
        )
        level, level_size = stage_counted(unvisited)
        if not level_size:
            return union_all(levels)
        levels.append(level)
        edges.spend(frontier, metrics["edges"])


def find_chain_ends(successors: DataFrame) -> DataFrame:
    """Follow (item, partner) pointers to the mutual pair in which every chain must end.

    Adds ``end``, the smaller item of that pair, and ``hops``, the distance to the pair. Pointer
    jumping doubles the distance covered each iteration, so n items take log2(n) iterations.
    """
    successors = stage(successors)
    is_mutual = col("back") == col("item")
    partner_successors = successors.selectExpr("item AS partner", "partner AS back")
    chains = lookup(successors, partner_successors, "partner").select(
        "item",
        "partner",
        when(is_mutual, least("item", "partner"))
        .otherwise(col("partner"))
        .alias("end"),
        when(is_mutual, 0).otherwise(1).alias("hops"),
        is_mutual.alias("arrived"),
    )
    while True:
        chains, unresolved_count = stage_counted(chains, ~col("arrived"))
        if not unresolved_count:
            return chains.drop("arrived")
        next_hop = chains.selectExpr(
            "item AS end", "end AS further", "hops AS more", "arrived"
        )
        chains = lookup(chains.drop("arrived"), next_hop, "end").selectExpr(
            "item", "partner", "further AS end", "hops + more AS hops", "arrived"
        )


def find_bipartite_core(
    members: DataFrame, min_items: int, min_playlists: int
) -> DataFrame:
    """Find the largest subset of (pid, item) edges in which both sides meet their minimum degree.

    A node's slack is its degree minus the minimum. Items and playlists with negative slack are
    pruned alternately until an iteration changes nothing. Each iteration traverses only the edges
    of the nodes that were just pruned.
    """
    edges = UnvisitedEdges(members.select("pid", "item"))
    min_degree = {"pid": min_items, "item": min_playlists}

    def compute_slack(side: str) -> DataFrame:
        return stage(
            edges.rows.groupBy(side).agg(
                (F.count("*") - min_degree[side]).alias("slack")
            )
        )

    initial_slacks = run_concurrently(
        members.sparkSession, [partial(compute_slack, side) for side in min_degree]
    )
    slack = dict(zip(min_degree, initial_slacks))
    side, other_side = "pid", "item"
    while True:
        pruned = slack[other_side].filter("slack < 0").select(other_side)
        slack[other_side] = slack[other_side].filter("slack >= 0")
        decrements = slack[side].join(
            edges.of(stage(pruned)).groupBy(side).count(), side, "left"
        )
        updated, metrics = stage_with_metrics(
            decrements.withColumn("slack", expr("slack - nvl(count, 0)")),
            failing=count_if(col("slack") < 0),
            edges=expr("nvl(sum(count), 0)"),
        )
        slack[side] = updated.drop("count")
        if not metrics["failing"]:
            return lookup(
                edges.of(slack["item"].select("item")), slack["pid"], "pid", "left_semi"
            )
        edges.spend(pruned, metrics["edges"])
        side, other_side = other_side, side
