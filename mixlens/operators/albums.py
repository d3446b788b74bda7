"""Find complete albums within playlists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, min_by

from mixlens.operators.baskets import compute_basket_sizes, build_track_baskets
from mixlens.plans.joins import lookup
from mixlens.plans.staging import stage


def find_complete_albums(
    entries: DataFrame, tracks: DataFrame, min_tracks: int
) -> DataFrame:
    """Find playlists containing every catalog track of an album with ``min_tracks`` or more.

    Each album is checked only against playlists that contain its rarest track. This avoids a join
    explosion when a popular track appears on thousands of compilations and in many playlists.

    Returns pid, album_uri, album_tracks and playlist_share.
    """
    baskets = build_track_baskets(entries).staged()
    album_tracks = tracks.filter("album_uri != ''").selectExpr(
        "album_uri", "track_uri AS uri"
    )
    album_items = stage(
        album_tracks.distinct().join(baskets.items, "uri", "left").drop("uri")
    )
    rarest_tracks = (
        album_items.groupBy("album_uri")
        .agg(
            count("*").alias("album_tracks"),
            count("item").alias("played_tracks"),
            min_by("item", "entries").alias("item"),
        )
        .filter(f"album_tracks >= {min_tracks} AND played_tracks = album_tracks")
        .drop("played_tracks")
    )
    # min_by breaks ties nondeterministically, so stage the result to keep it stable across retries.
    candidates = (
        lookup(
            baskets.members.join(stage(rarest_tracks), "item"),
            compute_basket_sizes(baskets.members),
            "pid",
        )
        .filter("size >= album_tracks")
        .select("pid", "size", "album_uri", "album_tracks")
    )
    required_tracks = candidates.join(album_items.drop("entries"), "album_uri")
    return (
        lookup(required_tracks, baskets.members, ["pid", "item"])
        .groupBy(*candidates.columns)
        .count()
        .filter("count = album_tracks")
        .selectExpr(
            "pid", "album_uri", "album_tracks", "album_tracks / size AS playlist_share"
        )
    )
