"""Detect genre-like artist communities using label propagation.

Labels propagate over the bipartite artist-playlist graph, so every edge contributes without
generating artist pairs. Each node adopts the label whose edge count most exceeds the count expected
by chance (Barber and Clark, "Detecting network communities by propagating labels under
constraints"), which prevents high-degree artists from collapsing all genres into one community.
Whole communities merge by the same criterion (Liu and Murata, 2010). Every label change increases
modularity and every merge removes a label, so the algorithm converges.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, struct

from mixlens.operators.baskets import build_artist_baskets
from mixlens.plans.joins import hint_shuffle_hash_if_large, lookup
from mixlens.plans.ranking import first_per_group
from mixlens.plans.routes import EDGE, Routes
from mixlens.plans.staging import stage, stage_counted, stage_with_metrics

log = logging.getLogger(__name__)


class _BipartiteGraph(NamedTuple):
    """Outgoing ``routes`` for each side of the graph (pid and item), with edge and node counts."""

    routes: dict[str, Routes]
    links: int
    nodes: int

    def lookup(
        self, df: DataFrame, state: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Join node or label state, hinting a shuffle hash join for large graphs.

        A broadcast join would collect the state again on every iteration.
        """
        return lookup(df, hint_shuffle_hash_if_large(state, self.nodes), on, how)


def _compute_community_volumes(nodes: DataFrame, name: str) -> DataFrame:
    return nodes.groupBy("label").agg(F.sum("degree").cast("double").alias(name))


def _update_labels(
    graph: _BipartiteGraph, nodes: DataFrame, neighbors: DataFrame
) -> tuple[DataFrame, int]:
    """Assign each node on one side the neighboring label with the highest modularity gain.

    Returns the updated nodes (id, degree, label) and the number whose label changed.
    """
    node_col = nodes.columns[0]
    neighbor_col = neighbors.columns[0]
    neighbor_labels = graph.lookup(
        neighbors, _compute_community_volumes(neighbors, "volume"), "label"
    )
    messages = graph.routes[neighbor_col].carrying(
        neighbor_labels.selectExpr(f"{neighbor_col} AS node", "label", "volume")
    )
    label_counts = messages.groupBy(
        col("receiver").alias(node_col), "label", "volume"
    ).count()
    candidates = graph.lookup(
        label_counts, nodes.withColumnRenamed("label", "present"), node_col
    )
    gain = expr(f"count - degree * volume / {graph.links}")
    is_unchanged = expr("label <=> present")
    best_labels = first_per_group(
        candidates, [node_col], [gain.desc(), is_unchanged.desc(), "label"]
    )
    updated_nodes, changed_count = stage_counted(
        best_labels.select(node_col, "degree", "label", "present"), ~is_unchanged
    )
    return updated_nodes.drop("present"), changed_count


def _find_community_merges(
    graph: _BipartiteGraph, playlists: DataFrame, items: DataFrame
) -> DataFrame:
    """Return (label, into) pairs that merge a community into a larger one.

    A merge is skipped if its target is itself proposed for merging in this iteration.
    """
    messages = graph.routes["pid"].carrying(
        playlists.selectExpr("pid AS node", "label AS into")
    )
    community_edges = (
        graph.lookup(messages.selectExpr("receiver AS item", "into"), items, "item")
        .filter("NOT label <=> into")
        .selectExpr("stack(2, label, into, into, label) AS (label, into)")
        .groupBy("label", "into")
        .count()
    )
    volumes = _compute_community_volumes(playlists, "lists").join(
        _compute_community_volumes(items, "items"), "label", "full"
    )
    volumes = stage(volumes.fillna(0))
    for endpoint in ("label", "into"):
        community_edges = graph.lookup(
            community_edges,
            volumes.toDF(endpoint, f"{endpoint}_lists", f"{endpoint}_items"),
            endpoint,
        )
    gain = expr(
        f"count - (label_lists * into_items + into_lists * label_items) / {graph.links}"
    )
    best_targets = first_per_group(
        community_edges.filter(gain > 0), ["label"], [gain.desc(), "into"]
    )
    target_is_larger = "array(into_lists + into_items, -into) > array(label_lists + label_items, -label)"
    proposed_merges = stage(
        best_targets.filter(target_is_larger).select("label", "into")
    )
    return graph.lookup(
        proposed_merges,
        proposed_merges.selectExpr("label AS into"),
        "into",
        "left_anti",
    )


def _apply_community_merges(
    graph: _BipartiteGraph, nodes: DataFrame, merges: DataFrame
) -> DataFrame:
    joined = graph.lookup(nodes, merges, "label", "left")
    return stage(
        joined.withColumn("label", coalesce("into", "label")).select(*nodes.columns)
    )


def _build_routes(members: DataFrame, senders: DataFrame, receiver: str) -> Routes:
    sender = senders.columns[0]
    edges = lookup(members, senders, sender).select(sender, receiver, lit(1), "degree")
    return Routes.of(edges.toDF(*EDGE))


def propagate_labels(members: DataFrame, max_iterations: int) -> DataFrame:
    """Return the degree and community ``label`` of each item in ``members`` (pid, item).

    Iterates until convergence, or logs a warning if ``max_iterations`` is reached first.
    """
    degree = count("*").alias("degree")
    items, metrics = stage_with_metrics(
        members.groupBy("item").agg(degree), links=F.sum("degree"), items=count("*")
    )
    playlists, playlist_count = stage_counted(members.groupBy("pid").agg(degree))
    routes = {
        "pid": _build_routes(members, playlists, "item"),
        "item": _build_routes(members, items, "pid"),
    }
    graph = _BipartiteGraph(
        routes, metrics["links"] or 1, metrics["items"] + playlist_count
    )
    items = items.withColumn("label", col("item"))
    playlists = playlists.selectExpr("*", "bigint(NULL) AS label")
    try:
        for _ in range(max_iterations):
            playlists, _ = _update_labels(graph, playlists, items)
            items, changed_count = _update_labels(graph, items, playlists)
            merges, merge_count = stage_counted(
                _find_community_merges(graph, playlists, items)
            )
            if merge_count:
                playlists, items = (
                    _apply_community_merges(graph, nodes, merges)
                    for nodes in (playlists, items)
                )
            elif not changed_count:
                return items
    finally:
        for side_routes in routes.values():
            side_routes.release()
    log.warning("The communities have not settled after %d iterations", max_iterations)
    return items


def detect_artist_communities(
    entries: DataFrame, tracks: DataFrame, max_iterations: int
) -> DataFrame:
    """Return each artist's playlist count, ``community`` and ``community_size``.

    A community is identified by the URI of its artist that appears in the most playlists.
    """
    baskets = build_artist_baskets(entries, tracks).staged()
    artists = propagate_labels(baskets.members, max_iterations)
    communities = artists.groupBy("label").agg(
        max_by("item", struct("degree", -col("item"))).alias("community"),
        count("*").alias("community_size"),
    )
    assignments = lookup(artists, communities, "label").selectExpr(
        "item", "degree AS playlists", "community", "community_size"
    )
    return baskets.to_uris(assignments, item="artist_uri", community="community")
