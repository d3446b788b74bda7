"""Compute playlist profiles, track popularity and artist reach."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from mixlens.operators.catalog import with_artist
from mixlens.plans.joins import lookup, stage_dimension
from mixlens.plans.partitioning import repartition_unless_skewed, measure_spread
from mixlens.plans.staging import stage


def contents(entries: DataFrame) -> DataFrame:
    """Return the distinct (pid, track_uri) rows with a non-null track_uri."""
    return (
        entries.filter(col("track_uri").isNotNull())
        .select("pid", "track_uri")
        .distinct()
    )


def get_max_followers(playlists: DataFrame) -> DataFrame:
    """Return each playlist's maximum follower count as ``followers``."""
    return playlists.groupBy("pid").agg(F.max("num_followers").alias("followers"))


def _weighted_mode(value_col: str, weight_col: str) -> Column:
    """Build an aggregate for the highest-weighted non-null value; ties go to the smallest value."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(weight_col), value_col))
    )


def rank_tracks_by_popularity(entries: DataFrame) -> DataFrame:
    """Rank tracks by playlist count, with the cumulative share of tracks at least as popular.

    Ranks are computed on a histogram of playlist counts. Its rows are distinct counts that sum to
    at most the number of entries, so a trillion entries produce fewer than 1.5 million rows.
    """
    track_counts = stage(
        entries.filter(col("track_uri").isNotNull())
        .groupBy("track_uri")
        .agg(count("*").alias("entries"), count_distinct("pid").alias("playlists"))
    )
    rank_window = Window.orderBy(desc("playlists"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    memberships = F.sum(col("playlists") * col("count"))
    histogram = (
        track_counts.groupBy("playlists")
        .count()
        .select(
            "playlists",
            (F.sum("count").over(rank_window) - col("count") + 1).alias(
                "popularity_rank"
            ),
            (memberships.over(rank_window) / memberships.over(full_window)).alias(
                "cumulative_share"
            ),
        )
    )
    ranked = lookup(track_counts, histogram, "playlists")
    return ranked.select(*track_counts.columns, "popularity_rank", "cumulative_share")


def compute_artist_reach(
    entries: DataFrame, tracks: DataFrame, playlists: DataFrame
) -> DataFrame:
    """Compute each artist's entry count, playlist count, total playlist followers and top track."""
    entry_counts = with_artist(entries, tracks).groupBy("artist_uri", "pid").count()
    reach = (
        lookup(
            entry_counts, stage_dimension(get_max_followers(playlists)), "pid", "left"
        )
        .groupBy("artist_uri")
        .agg(
            F.sum("count").alias("entries"),
            count("*").alias("playlists"),
            (F.sum("count") / count("*")).alias("tracks_per_playlist"),
            coalesce(F.sum("followers"), lit(0)).alias("followers"),
        )
    )
    top_tracks = (
        with_artist(contents(entries).groupBy("track_uri").count(), tracks)
        .groupBy("artist_uri")
        .agg(_weighted_mode("track_uri", "count").alias("top_track"))
    )
    return reach.join(top_tracks, "artist_uri")


def profiles(playlists: DataFrame, entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute length, duration, distinct counts and top artist for all playlists, even if empty."""
    track_metadata = tracks.groupBy("track_uri").agg(
        F.min("artist_uri").alias("artist_uri"),
        F.max(when(col("duration_ms") > 0, col("duration_ms"))).alias("duration_ms"),
    )
    enriched = lookup(entries, track_metadata, "track_uri", "left")
    by_artist = (
        repartition_unless_skewed(enriched, "pid", measure_spread(entries, "pid"))
        .groupBy("pid", "artist_uri")
        .agg(
            count("*").alias("entries"),
            count_distinct("track_uri").alias("tracks"),
            F.sum("duration_ms").alias("duration_ms"),
        )
    )
    top_artist_entries = F.max(when(col("artist_uri").isNotNull(), col("entries")))
    playlist_stats = by_artist.groupBy("pid").agg(
        F.sum("entries").alias("entries"),
        F.sum("tracks").alias("distinct_tracks"),
        count("artist_uri").alias("distinct_artists"),
        F.sum("duration_ms").alias("duration_ms"),
        _weighted_mode("artist_uri", "entries").alias("top_artist"),
        (top_artist_entries / F.sum("entries")).alias("top_artist_share"),
    )
    return playlist_stats.join(
        playlists.select("pid").distinct(), "pid", "full"
    ).fillna(0, ["entries", "distinct_tracks", "distinct_artists", "duration_ms"])
