"""Jobs that run multi-hop algorithms on the co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from mixlens.operators import communities, graph, walks
from mixlens.operators.baskets import Baskets, build_track_baskets
from mixlens.operators.cooccurrence import find_top_partners, find_strong_links
from mixlens.operators.target import DEFAULT_TARGET
from mixlens.sources.tables import read_entries, read_tables


def _read_baskets(spark: SparkSession, input_root: str) -> Baskets:
    return build_track_baskets(read_entries(spark, input_root))


def track_families(
    spark: SparkSession, input_root: str, min_shared: int = 3, min_jaccard: float = 0.2
) -> DataFrame:
    """Find the connected components of the track co-occurrence graph.

    An edge joins two tracks that share at least ``min_shared`` playlists and have a Jaccard
    similarity of at least ``min_jaccard``. Returns every track_uri with its ``family`` (the
    smallest URI in its component) and family_size.
    """
    baskets = _read_baskets(spark, input_root)
    edges = find_strong_links(baskets, min_shared, min_jaccard, once=True).spanning()
    components = graph.connected_components(baskets.items, edges)
    families = baskets.to_uris(components, item="track_uri", component="family")
    return families.withColumnRenamed("component_size", "family_size")


def similar_track_chains(spark: SparkSession, input_root: str) -> DataFrame:
    """Follow the chain from each track, always moving to the track sharing the most playlists.

    Every chain ends in a two-track cycle. Returns track_uri, next_track, end_track (the smaller
    URI in the cycle) and ``hops`` (the distance to the cycle).
    """
    baskets = _read_baskets(spark, input_root)
    successors = find_top_partners(baskets, ["playlists"], 1).select("item", "partner")
    chains = graph.find_chain_ends(successors)
    return baskets.to_uris(
        chains, item="track_uri", partner="next_track", end="end_track"
    )


def track_hops_from_target(
    spark: SparkSession,
    input_root: str,
    target: str = DEFAULT_TARGET,
    min_shared: int = 3,
) -> DataFrame:
    """Compute each track's distance from the target using breadth-first search.

    An edge joins two tracks that share at least ``min_shared`` playlists. Returns each reachable
    track_uri with ``hops`` and ``via``, its predecessor on a shortest path from the target.
    """
    baskets = _read_baskets(spark, input_root)
    distances = graph.breadth_first_search(
        baskets.item_of(target), find_strong_links(baskets, min_shared)
    )
    return baskets.to_uris(distances, item="track_uri", via="via")


def track_pagerank(
    spark: SparkSession, input_root: str, damping: float = 0.85, iterations: int = 10
) -> DataFrame:
    """Compute each track's PageRank, with edges weighted by shared playlist count.

    Runs exactly ``iterations`` steps. Dangling nodes (tracks that share no playlist) distribute
    their score across all tracks. Returns track_uri and score; the scores sum to 1.
    """
    baskets = _read_baskets(spark, input_root)
    scores = walks.pagerank(baskets, damping, iterations)
    return baskets.to_uris(scores, item="track_uri")


def target_random_walk(
    spark: SparkSession,
    input_root: str,
    target: str = DEFAULT_TARGET,
    damping: float = 0.85,
    iterations: int = 10,
) -> DataFrame:
    """Score direct and indirect proximity to the target using a random walk with restart.

    Each step moves from a track to one of its playlists and then to a track in that playlist, or
    restarts at the target with probability 1 - ``damping``. Returns each track_uri reachable in
    ``iterations`` steps, scored by the probability that the walk ends there.
    """
    baskets = _read_baskets(spark, input_root)
    scores = walks.walk_with_restart(baskets, target, damping, iterations)
    return baskets.to_uris(scores, item="track_uri")


def playlist_track_core(
    spark: SparkSession, input_root: str, min_tracks: int = 5, min_playlists: int = 5
) -> DataFrame:
    """Find the bipartite core of the playlist-track graph.

    The core is the largest subgraph in which every playlist has at least ``min_tracks`` tracks and
    every track appears in at least ``min_playlists`` playlists, so counts within it have enough
    support to be reliable. Returns pid and track_uri.
    """
    baskets = _read_baskets(spark, input_root)
    core = graph.find_bipartite_core(baskets.members, min_tracks, min_playlists)
    return baskets.to_uris(core.select("pid", "item"), item="track_uri")


def artist_communities(
    spark: SparkSession, input_root: str, max_iterations: int = 100
) -> DataFrame:
    """Detect genre-like artist communities from shared playlists.

    Runs label propagation over all playlists until convergence, which usually takes a few
    iterations, and logs a warning if it does not converge. Returns artist_uri, playlists,
    community (identified by its most frequently listed artist) and community_size.
    """
    entries, tracks = read_tables(spark, input_root, "tracks_in_playlist", "tracks")
    return communities.detect_artist_communities(entries, tracks, max_iterations)
