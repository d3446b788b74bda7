"""Jobs that compute descriptive statistics for playlists, tracks and artists."""

from pyspark.sql import DataFrame, SparkSession

from mixlens.operators import (
    albums,
    catalog,
    cohesion,
    playlists,
    recommend,
    sequences,
    sketches,
)
from mixlens.operators.updates import explode_update_entries
from mixlens.plans.joins import tagged_union
from mixlens.sources.results import resolve_output
from mixlens.sources.tables import read_entries, read_table, read_tables
from mixlens.stores.table_store import TableStore


def _read_entries_and_tracks(spark: SparkSession, input_root: str) -> list[DataFrame]:
    return read_tables(spark, input_root, "tracks_in_playlist", "tracks")


def track_popularity(spark: SparkSession, input_root: str) -> DataFrame:
    """Rank all tracks by playlist count and compute their cumulative share of appearances.

    Returns track_uri, entries, playlists, popularity_rank (ties share a rank) and cumulative_share:
    the fraction of all playlist appearances accounted for by tracks at least as popular.
    """
    return playlists.rank_tracks_by_popularity(read_entries(spark, input_root))


def artist_reach(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute each artist's playlist count, total playlist followers and top track.

    Returns artist_uri, entries, playlists, tracks_per_playlist, ``followers`` (summed over those
    playlists) and top_track (the artist's track that appears in the most playlists).
    """
    metadata = read_table(spark, input_root, "playlists")
    return playlists.compute_artist_reach(
        *_read_entries_and_tracks(spark, input_root), metadata
    )


def playlist_profile(spark: SparkSession, input_root: str) -> DataFrame:
    """Summarise each playlist's length, duration, diversity and top artist.

    Returns pid, entries, distinct_tracks, distinct_artists, duration_ms, top_artist and
    top_artist_share. Empty playlists have zero counts, and missing durations are ignored.
    """
    metadata = read_table(spark, input_root, "playlists")
    return playlists.profiles(metadata, *_read_entries_and_tracks(spark, input_root))


def playlist_cohesion(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute each playlist's cohesion score and identify its outlier track.

    A track pair is supported if it also co-occurs in another playlist. Returns each pid with two or
    more distinct_tracks, its ``cohesion`` (the fraction of supported pairs), odd_track (the track
    in the fewest supported pairs) and odd_fit (that track's supported pair count).
    """
    return cohesion.compute_playlist_cohesion(read_entries(spark, input_root))


def next_track_transitions(spark: SparkSession, input_root: str) -> DataFrame:
    """Count transitions between consecutive tracks.

    Self-transitions and transitions across position gaps are excluded. Returns track1, track2,
    transitions, and their ``share`` of all transitions from track1.
    """
    return sequences.count_transitions(read_entries(spark, input_root))


def artist_runs(spark: SparkSession, input_root: str, min_length: int = 3) -> DataFrame:
    """Find runs of consecutive tracks by one artist, which raise the tracks-per-artist average.

    A position gap or a track with no artist ends a run. Returns pid, first_pos, artist_uri,
    run_length (at least ``min_length``) and distinct_tracks.
    """
    return sequences.find_artist_runs(
        *_read_entries_and_tracks(spark, input_root), min_length
    )


def whole_albums_in_playlists(
    spark: SparkSession, input_root: str, min_tracks: int = 3
) -> DataFrame:
    """Find playlists that contain a complete album, and the album's share of each playlist.

    An album is the set of catalog tracks sharing an album_uri, and must have at least
    ``min_tracks`` tracks. Returns pid, album_uri, album_tracks and playlist_share.
    """
    return albums.find_complete_albums(
        *_read_entries_and_tracks(spark, input_root), min_tracks
    )


def playlist_name_top_tracks(
    spark: SparkSession, input_root: str, min_playlists: int = 3, limit: int = 10
) -> DataFrame:
    """Recommend tracks for a name-only (cold-start) playlist from similarly named playlists.

    Names are normalized to their lowercase words to form a name_key. For each name_key with at
    least ``min_playlists`` playlists, returns the top ``limit`` tracks by playlist count: rank,
    track_uri, track_playlists and name_playlists.
    """
    metadata, entries = read_tables(
        spark, input_root, "playlists", "tracks_in_playlist"
    )
    return recommend.top_tracks_by_name(metadata, entries, min_playlists, limit)


def approx_playlist_quantiles(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of playlist length, followers and track popularity.

    Returns measure, percentile, the exact ``population``, and an ``estimate`` with a rank error of
    at most 0.01 percent.
    """
    entries, metadata = read_tables(
        spark, input_root, "tracks_in_playlist", "playlists"
    )
    return sketches.compute_playlist_quantiles(entries, metadata, (25, 50, 75, 90, 99))


def approx_artist_reach(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Estimate each artist's distinct playlist count across stored playlists and the update feed.

    Each run appends one sketch per artist and source to ``reach_sketches``, then estimates from all
    stored sketches. Playlists seen in earlier runs are not double-counted. Returns artist_uri and
    playlists, with a standard error of about 1 percent.
    """
    appearances = {
        "stored": catalog.with_artist(*_read_entries_and_tracks(spark, input_root)),
        "delivered": explode_update_entries(
            read_table(spark, input_root, "playlist_updates"), "pid"
        ),
    }
    sketch_dfs = {
        source: sketches.build_reach_sketches(df) for source, df in appearances.items()
    }
    store = TableStore(
        spark,
        resolve_output(spark, input_root, output_root),
        {"reach_sketches": "source string, artist_uri string, sketch binary"},
    )
    store.commit({"reach_sketches": tagged_union(sketch_dfs, "source")})
    return sketches.estimate_reach(store.read("reach_sketches"))
