"""Data quality jobs that detect and repair the duplicates and gaps that distort the analyses."""

from pyspark.sql import DataFrame, SparkSession

from mixlens.operators import audits, catalog, copies, exports, near_copies, repairs
from mixlens.operators.baskets import build_track_baskets
from mixlens.sources.results import resolve_output
from mixlens.sources.tables import (
    read_entries,
    read_flat_tables,
    read_table,
    read_tables,
    write_tables,
)


def catalog_key_conflicts(spark: SparkSession, input_root: str) -> DataFrame:
    """Find duplicate primary keys, which cause the join and lookup averages to differ.

    Checks playlists, tracks and artists. Returns table_name, key_value, row_count and
    ``versions``, the number of distinct rows; 1 means that the rows are exact duplicates.
    """
    tables = {name: read_table(spark, input_root, name) for name in audits.PRIMARY_KEYS}
    return audits.find_key_conflicts(tables)


def orphan_references(spark: SparkSession, input_root: str) -> DataFrame:
    """Find track, artist and playlist keys that have no match in the related table.

    The analyses silently drop these rows. Returns kind (``unknown_track``,
    ``unknown_playlist``, ``unknown_artist`` or ``empty_playlist``), key_value and row_count.
    """
    return audits.find_orphan_keys(read_flat_tables(spark, input_root))


def playlist_position_audit(spark: SparkSession, input_root: str) -> DataFrame:
    """Find playlists whose positions indicate a duplicate load or missing entries.

    A valid playlist of n entries has each position from 0 to n - 1 exactly once. Returns each
    invalid pid with its counts of entries and of missing, repeated and conflicting (multiple
    tracks) positions.
    """
    return audits.find_position_errors(read_entries(spark, input_root))


def repair_collection(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Write a copy of the four tables with unique keys and contiguous positions.

    Playlists, tracks and artists are deduplicated by key. Each position keeps one track that exists
    in the catalog, and positions are renumbered. The join and lookup averages match on the repaired
    tables. Returns the rows of the four Parquet tables, tagged with table_name.
    """
    output_path = resolve_output(spark, input_root, output_root)
    tables = repairs.repaired(read_flat_tables(spark, input_root))
    return exports.union_flat_tables(write_tables(spark, output_path, tables))


def track_reissue_groups(spark: SparkSession, input_root: str) -> DataFrame:
    """Find songs whose counts are split across multiple URIs, and pick a canonical URI for each.

    A song is identified by artist and title, with title case and whitespace normalized. Returns
    each track_uri of these songs with artist_uri, title, main_uri (the URI in the most playlists)
    and song_playlists.
    """
    return catalog.find_reissue_groups(
        *read_tables(spark, input_root, "tracks", "tracks_in_playlist")
    )


def copied_playlists(spark: SparkSession, input_root: str) -> DataFrame:
    """Group playlists with identical track sets, which inflate co-occurrence counts.

    Track order and repeated tracks are ignored. Returns each pid that has a duplicate, with the
    group's first_pid, group_size and distinct_tracks.
    """
    return copies.find_duplicate_playlists(read_entries(spark, input_root))


def approx_similar_playlists(
    spark: SparkSession, input_root: str, min_jaccard: float = 0.8, min_tracks: int = 5
) -> DataFrame:
    """Find near-duplicate playlist pairs, with a false negative rate of at most about 1%.

    Considers playlists with at least ``min_tracks`` tracks. Returns pid1 < pid2 with their exact
    ``shared`` track count and ``jaccard`` index, which is at least ``min_jaccard``. Exact
    duplicates are always found.
    """
    baskets = build_track_baskets(read_entries(spark, input_root)).staged()
    return near_copies.find_similar_playlists(baskets.members, min_jaccard, min_tracks)
