"""Views of the track and artist catalog, whose keys are not guaranteed to be unique.

Deduplication keeps the minimum value for each key, so results do not depend on row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, min_by, struct

from mixlens.functions.names import normalize_track_title
from mixlens.plans.joins import lookup, stage_dimension
from mixlens.plans.staging import stage


def get_track_artists(tracks: DataFrame) -> DataFrame:
    """Return the minimum artist_uri for each track that has an artist."""
    tracks_with_artist = tracks.filter(col("artist_uri").isNotNull())
    return tracks_with_artist.groupBy("track_uri").agg(
        F.min("artist_uri").alias("artist_uri")
    )


def get_track_names(tracks: DataFrame) -> DataFrame:
    """Return one track_name per track."""
    return tracks.groupBy("track_uri").agg(F.min("track_name").alias("track_name"))


def get_artist_names(artists: DataFrame) -> DataFrame:
    """Return one artist_name per artist."""
    return artists.groupBy("artist_uri").agg(F.min("artist_name").alias("artist_name"))


def with_artist(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add artist_uri to each entry, dropping entries whose track has no artist."""
    return lookup(entries, stage_dimension(get_track_artists(tracks)), "track_uri")


def resolve_track_artist_details(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return each track's resolved artist, candidate count and any details from ``artists``."""
    resolved_artists = tracks.groupBy("track_uri").agg(
        F.min("artist_uri").alias("artist_uri"),
        count_distinct("artist_uri").alias("candidates"),
    )
    artist_names = get_artist_names(artists).withColumn("listed", lit(True))
    return lookup(resolved_artists, artist_names, "artist_uri", "left").select(
        "track_uri",
        "artist_uri",
        "candidates",
        col("listed").isNotNull().alias("artist_known"),
        "artist_name",
    )


def enrich_entries(
    entries: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Join each entry to every matching track row and artist row.

    The two catalog tables are joined first, so the large entries table is shuffled at most once.
    """
    track_details = lookup(tracks, artists, "artist_uri")
    return lookup(entries, track_details, "track_uri").select(
        "pid",
        "track_name",
        "duration_ms",
        "artist_uri",
        "album_uri",
        "album_name",
        "artist_name",
    )


def find_reissue_groups(tracks: DataFrame, entries: DataFrame) -> DataFrame:
    """Find tracks that share an artist and a normalized title.

    Each track gets its group's ``main_uri`` (the URI in the most playlists) and ``song_playlists``
    (the number of distinct playlists containing any track in the group).
    """
    song_keys = ["artist_uri", "title"]
    normalized_tracks = (
        tracks.groupBy("track_uri")
        .agg(
            F.min("artist_uri").alias("artist_uri"),
            normalize_track_title(F.min("track_name")).alias("title"),
        )
        .filter("artist_uri IS NOT NULL AND title != ''")
    )
    reissued_songs = normalized_tracks.groupBy(*song_keys).count().filter("count > 1")
    reissue_tracks = stage(
        lookup(normalized_tracks, reissued_songs, song_keys, "left_semi")
    )
    playlist_tracks = (
        lookup(entries, reissue_tracks, "track_uri")
        .select(*song_keys, "track_uri", "pid")
        .distinct()
    )
    main_uris = (
        playlist_tracks.unionByName(reissue_tracks, allowMissingColumns=True)
        .groupBy(*song_keys, "track_uri")
        .agg(count("pid").alias("playlists"))
        .groupBy(*song_keys)
        .agg(
            min_by("track_uri", struct(-col("playlists"), "track_uri")).alias(
                "main_uri"
            )
        )
    )
    playlist_counts = playlist_tracks.groupBy(*song_keys).agg(
        count_distinct("pid").alias("song_playlists")
    )
    songs = main_uris.join(playlist_counts, song_keys, "left").fillna(
        {"song_playlists": 0}
    )
    return lookup(reissue_tracks, songs, song_keys).select(
        "track_uri", *song_keys, "main_uri", "song_playlists"
    )
