"""Flat tables updated incrementally from a playlist version feed; cost scales with feed size."""

from pyspark.sql import DataFrame, SparkSession

from mixlens.operators import updates
from mixlens.plans.staging import stage
from mixlens.schemas import FLAT_TABLES
from mixlens.stores.table_store import TableStore, build_replacement_changes

PLAYLIST_TABLES = ("playlists", "tracks_in_playlist")
CATALOG_KEYS = {"tracks": "track_uri", "artists": "artist_uri"}
# The last applied version of each playlist. A playlist without a row has never been updated.
APPLIED_VERSIONS_SCHEMA = "pid long, modified_at timestamp_ntz, update_id long"
_SCHEMAS = {
    **FLAT_TABLES,
    "versions": APPLIED_VERSIONS_SCHEMA,
    "files": "file_name string, refusal string",
    "stage": "stage string",
}
_KEYS = {**dict.fromkeys([*PLAYLIST_TABLES, "versions"], ["pid"]), "stage": []}


def open_collection_store(spark: SparkSession, root: str, *names: str) -> TableStore:
    """Open a store of the named tables: flat tables and metadata that tracks applied changes."""
    return TableStore(spark, root, {name: _SCHEMAS[name] for name in names}, _KEYS)


def get_unapplied_versions(store: TableStore, feed: DataFrame) -> DataFrame:
    """Return versions from ``updates.get_latest_versions`` with no equal or newer one stored."""
    latest_df = stage(updates.get_latest_versions(feed))
    return stage(
        updates.filter_newer_versions(
            latest_df, store.read("versions", latest_df.select("pid"))
        )
    )


def build_playlist_upserts(store: TableStore, feed: DataFrame) -> dict[str, DataFrame]:
    """Build the upserts that bring each playlist in the feed to its latest version."""
    versions = get_unapplied_versions(store, feed)
    entries = build_replacement_changes(
        versions.select("pid"), updates.explode_version_entries(versions)
    )
    return {"playlists": versions, "tracks_in_playlist": entries, "versions": versions}


def find_new_catalog_rows(store: TableStore, feed: DataFrame) -> dict[str, DataFrame]:
    """Return the feed's track and artist rows that have no identical row in the store."""
    new_rows = {}
    for name, key in CATALOG_KEYS.items():
        incoming_df = stage(
            updates.extract_catalog_rows(feed, FLAT_TABLES[name].names, key)
        )
        new_rows[name] = stage(
            incoming_df.subtract(store.read(name, incoming_df.select(key)))
        )
    return new_rows
