"""Jobs that measure how many tracks an artist contributes to a playlist.

The per-playlist metric is credited entries divided by distinct artists: 1 for a playlist with no
repeated artist, and higher for one made of albums. The overall average is the unweighted mean
across playlists. See ``operators.averages`` for the join and lookup strategies.
"""

from pyspark.sql import DataFrame, SparkSession

from mixlens.operators import averages, catalog
from mixlens.sources.files import join_path
from mixlens.sources.results import publish, resolve_output
from mixlens.sources.tables import read_entries, read_tables


def _read_catalog(spark: SparkSession, input_root: str) -> list[DataFrame]:
    return read_tables(spark, input_root, "tracks", "artists")


def _run_average_job(
    spark: SparkSession, input_root: str, output_root: str | None, way: str
) -> DataFrame:
    output_dir = join_path(
        resolve_output(spark, input_root, output_root), "avg_tracks_per_artist", way
    )
    credits_df = averages.CREDIT_STRATEGIES[way](*_read_catalog(spark, input_root))
    average_df = averages.average_tracks_per_artist(
        read_entries(spark, input_root), credits_df
    )
    return publish(average_df, output_dir)


def avg_tracks_per_artist_join(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Average tracks per artist across playlists, counting every matching catalog row.

    Entries with an unknown track or artist are dropped. Returns one row with ``result`` (null if no
    entries remain) and writes it as CSV to ``avg_tracks_per_artist/join``.
    """
    return _run_average_job(spark, input_root, output_root, "join")


def avg_tracks_per_artist_lookup(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Average tracks per artist across playlists, counting each entry at most once.

    An entry is credited to its track's minimum artist URI, if that exists in ``artists``, so
    duplicate catalog rows have no effect. Returns one row with ``result`` (null if no entry is
    credited) and writes it as CSV to ``avg_tracks_per_artist/lookup``.
    """
    return _run_average_job(spark, input_root, output_root, "lookup")


def playlist_artist_counts(spark: SparkSession, input_root: str) -> DataFrame:
    """Count tracks per playlist and artist using both the join and lookup strategies.

    Returns pid, artist_uri, join_count and lookup_count. The counts differ only where the catalog
    has duplicate keys, and lookup_count is 0 for an artist that the lookup never selects.
    """
    return averages.count_tracks_by_artist(
        read_entries(spark, input_root), *_read_catalog(spark, input_root)
    )


def playlist_artist_means(spark: SparkSession, input_root: str) -> DataFrame:
    """Compare each playlist's mean tracks per artist under the join and lookup strategies.

    Returns pid, join_mean, lookup_mean (null if the lookup credits no entry) and agree.
    """
    return averages.compare_playlist_means(playlist_artist_counts(spark, input_root))


def avg_tracks_per_artist_by_segment(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute the lookup average by playlist length and follower count, with subtotals.

    Returns length_band, follower_band, playlists and result. Subtotal rows use the band ``all``.
    """
    entries_df, playlists_df = read_tables(
        spark, input_root, "tracks_in_playlist", "playlists"
    )
    credits_df = averages.lookup_credits(*_read_catalog(spark, input_root))
    return averages.average_by_segment(entries_df, credits_df, playlists_df)


def approx_avg_tracks_per_artist(
    spark: SparkSession, input_root: str, chance: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the lookup average from a reproducible random sample of whole playlists.

    Each playlist is sampled with probability ``chance``. Returns one row with the number of
    playlists ``sampled`` and the ``estimate``.
    """
    credits_df = averages.lookup_credits(*_read_catalog(spark, input_root))
    return averages.estimate_average_from_sample(
        read_entries(spark, input_root), credits_df, chance, seed
    )


def playlist_track_details(spark: SparkSession, input_root: str) -> DataFrame:
    """Enrich each playlist entry with track, album and artist details.

    Returns one row per matching track row and artist row. Entries missing either match are dropped.
    """
    return catalog.enrich_entries(
        read_entries(spark, input_root), *_read_catalog(spark, input_root)
    )


def track_artist_lookup(spark: SparkSession, input_root: str) -> DataFrame:
    """Resolve each track to a single credited artist and artist name.

    Returns track_uri, artist_uri (the minimum candidate URI), ``candidates`` (the candidate count),
    artist_known and artist_name.
    """
    return catalog.resolve_track_artist_details(*_read_catalog(spark, input_root))
