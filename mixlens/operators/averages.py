"""Compute the average number of tracks an artist contributes to a playlist.

The catalog may contain duplicate keys. There are two strategies for crediting an entry to artists:

* ``join``: every matching track row and artist row counts, so duplicates multiply the count;
* ``lookup``: the entry counts once, for its track's resolved artist, if present in ``artists``.

Both produce credits (track_uri, artist_uri, weight). Duplicates are pre-aggregated into a weight
before the join with the entries, so heavily duplicated catalog rows never cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide, when

from mixlens.functions.draws import deterministic_uniform
from mixlens.operators.catalog import get_track_artists
from mixlens.operators.playlists import get_max_followers
from mixlens.plans.joins import hint_shuffle_hash_if_large, lookup, stage_dimension


def join_credits(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Weight each (track, artist) pair by its row count in a join of tracks and artists."""
    artist_row_counts = artists.groupBy("artist_uri").count()
    return stage_dimension(
        lookup(tracks, artist_row_counts, "artist_uri")
        .groupBy("track_uri", "artist_uri")
        .agg(F.sum("count").alias("weight"))
    )


def lookup_credits(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Credit each track once to its resolved artist, if that artist exists in ``artists``."""
    artist_uris = artists.select("artist_uri").distinct()
    matched_tracks = lookup(
        get_track_artists(tracks), artist_uris, "artist_uri", "left_semi"
    )
    return hint_shuffle_hash_if_large(matched_tracks, tracks.count()).withColumn(
        "weight", lit(1).cast("long")
    )


CREDIT_STRATEGIES = {"join": join_credits, "lookup": lookup_credits}


def compute_tracks_per_artist(entries: DataFrame, credits: DataFrame) -> DataFrame:
    """Return ``tracks`` and ``value`` (tracks per artist) per playlist with a credited entry."""
    return (
        lookup(entries, credits, "track_uri")
        .groupBy("pid", "artist_uri")
        .agg(F.sum("weight").alias("tracks"))
        .groupBy("pid")
        .agg(
            F.sum("tracks").alias("tracks"),
            (F.sum("tracks") / count("*")).alias("value"),
        )
    )


def average_tracks_per_artist(entries: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the unweighted mean across playlists as one ``result`` row, null if there are none."""
    return compute_tracks_per_artist(entries, credits).agg(avg("value").alias("result"))


def count_tracks_by_artist(
    entries: DataFrame,
    tracks: DataFrame,
    artists: DataFrame,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Count tracks per playlist and artist under both strategies in one pass over the entries.

    ``chosen`` (track_uri, artist_uri) maps each track to its artist for the lookup strategy and
    defaults to the minimum artist_uri. Returns pid, artist_uri, join_count and lookup_count.
    """
    chosen = get_track_artists(tracks) if chosen is None else chosen
    chosen = chosen.selectExpr("track_uri", "artist_uri AS chosen")
    credits = lookup(join_credits(tracks, artists), chosen, "track_uri").selectExpr(
        "track_uri", "artist_uri", "weight", "artist_uri = chosen AS is_chosen"
    )
    return (
        lookup(entries, stage_dimension(credits), "track_uri")
        .groupBy("pid", "artist_uri")
        .agg(
            F.sum("weight").alias("join_count"),
            count_if("is_chosen").alias("lookup_count"),
        )
    )


def compare_playlist_means(counts: DataFrame) -> DataFrame:
    """Compare each playlist's join and lookup means, given ``count_tracks_by_artist`` output."""
    lookup_mean = try_divide(F.sum("lookup_count"), count_if(col("lookup_count") > 0))
    means = counts.groupBy("pid").agg(
        (F.sum("join_count") / count("*")).alias("join_mean"),
        lookup_mean.alias("lookup_mean"),
    )
    return means.withColumn("agree", col("join_mean").eqNullSafe(col("lookup_mean")))


def average_by_variant(counts: DataFrame) -> DataFrame:
    """Average ``count_tracks_by_artist`` output into one (variant, result) row per strategy."""
    means = compare_playlist_means(counts).agg(
        *(avg(f"{strategy}_mean").alias(strategy) for strategy in CREDIT_STRATEGIES)
    )
    return means.unpivot([], list(CREDIT_STRATEGIES), "variant", "result")


def average_by_segment(
    entries: DataFrame, credits: DataFrame, playlists: DataFrame
) -> DataFrame:
    """Average tracks per artist by length and follower band, with subtotals labeled ``all``."""
    track_count = col("tracks")
    follower_count = col("followers")
    bands = {
        "length_band": when(track_count < 10, "1-9")
        .when(track_count < 50, "10-49")
        .otherwise("50+"),
        "follower_band": when(follower_count < 2, "0-1")
        .when(follower_count < 10, "2-9")
        .when(follower_count >= 10, "10+")
        .otherwise("unknown"),
    }
    return (
        compute_tracks_per_artist(entries, credits)
        .join(get_max_followers(playlists), "pid", "left")
        .withColumns(bands)
        .cube(*bands)
        .agg(count("*").alias("playlists"), avg("value").alias("result"))
        .fillna("all", list(bands))
    )


def estimate_average_from_sample(
    entries: DataFrame, credits: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Estimate the average by sampling whole playlists, each with probability ``fraction``.

    Sampling happens before any shuffle.
    """
    sampled_entries = entries.filter(deterministic_uniform("pid", seed=seed) < fraction)
    return compute_tracks_per_artist(sampled_entries, credits).agg(
        count("*").alias("sampled"), avg("value").alias("estimate")
    )
