"""Prepare the flat tables for export, either individually ordered or unioned into one table."""

from pyspark.sql import DataFrame

from mixlens.plans.joins import tagged_union
from mixlens.plans.ranking import with_row_number
from mixlens.schemas import ENTRY

# Sort playlists and entries by numeric id, and catalog tables by name. Other columns break all ties.
EXPORT_ORDER = {
    "playlists": ["pid", "playlist_name", "num_followers"],
    "tracks_in_playlist": ["pid", "pos", "track_uri"],
    "tracks": [
        "track_name",
        "track_uri",
        "duration_ms",
        "artist_uri",
        "album_uri",
        "album_name",
    ],
    "artists": ["artist_name", "artist_uri"],
}
_UNION_COLUMNS = [
    "pid",
    "playlist_name",
    "num_followers",
    "track_uri",
    "pos",
    *ENTRY.names[1:],
]


def build_export_records(df: DataFrame, table: str) -> DataFrame:
    """Return a flat table in export order, with a 1-based ``record_no`` column."""
    return with_row_number(df, EXPORT_ORDER[table], "record_no").select(
        "record_no", *df.columns
    )


def union_flat_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union all four flat tables, tagged by table_name, filling missing columns with nulls."""
    return tagged_union(tables).select("table_name", *_UNION_COLUMNS)
