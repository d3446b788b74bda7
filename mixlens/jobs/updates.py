"""Jobs that apply ``playlist_updates``, a feed of full playlist snapshots, to stored tables.

Versions may arrive late or be duplicated. A playlist's latest version is the most recently modified
one, with null timestamps treated as oldest and ties broken by the highest update_id.

Jobs that persist tables initialize them from the input root. Later calls with the same output root
resume from the last commit, and read and write only the data affected by their feed. Stores track
each playlist's version, so replaying a feed or applying a stale one is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mixlens.operators import history, updates
from mixlens.plans.joins import tagged_union
from mixlens.plans.staging import stage
from mixlens.schemas import FLAT_TABLES
from mixlens.sources.files import join_path
from mixlens.sources.results import resolve_output
from mixlens.sources.tables import read_entries, read_table, read_tables
from mixlens.stores.collection_store import (
    CATALOG_KEYS,
    PLAYLIST_TABLES,
    find_new_catalog_rows,
    open_collection_store,
    build_playlist_upserts,
)
from mixlens.stores.pair_store import PairStore
from mixlens.stores.table_store import TableStore

_HISTORY_SCHEMAS = {
    "deliveries": "pid long, modified_at timestamp_ntz, update_id long, track_uris array<string>",
    "history": """pid long, track_uri string, from_version int, to_version int, added_on date,
        removed_on date""",
}


def merge_catalog_updates(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Merge the feed's tracks and artists into ``catalog``, deduplicating on all columns.

    An existing URI with a new name is appended as a new row, so no stored data is overwritten. A
    failed merge leaves the previous tables readable. Returns both merged tables tagged with
    table_name, with ``is_new`` set on the rows inserted by this call.
    """
    store_path = join_path(resolve_output(spark, input_root, output_root), "catalog")
    store = open_collection_store(spark, store_path, *CATALOG_KEYS)
    feed = read_table(spark, input_root, "playlist_updates")
    if not store.commits:
        store.commit(
            {
                name: read_table(spark, input_root, name).distinct()
                for name in CATALOG_KEYS
            }
        )
    existing_tables = {name: store.read(name) for name in CATALOG_KEYS}
    inserts = find_new_catalog_rows(store, feed)
    store.commit(inserts)
    existing_rows = tagged_union(existing_tables).withColumn("is_new", lit(False))
    merged = existing_rows.unionByName(
        tagged_union(inserts).withColumn("is_new", lit(True))
    )
    return merged.select(
        "table_name", *FLAT_TABLES["tracks"].names, "artist_name", "is_new"
    )


def upsert_playlists(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Upsert the latest version of each playlist in the feed into ``collection``.

    Both tables are updated atomically. Returns the resulting playlists and entries, tagged with
    table_name.
    """
    store_path = join_path(resolve_output(spark, input_root, output_root), "collection")
    store = open_collection_store(spark, store_path, *PLAYLIST_TABLES, "versions")
    feed = read_table(spark, input_root, "playlist_updates")
    if not store.commits:
        store.commit(
            {name: read_table(spark, input_root, name) for name in PLAYLIST_TABLES}
        )
    store.commit(build_playlist_upserts(store, feed))
    return tagged_union({name: store.read(name) for name in PLAYLIST_TABLES})


def refresh_pair_counts(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Incrementally update the shared playlist counts in ``cooccurrence`` and return the changes.

    The first call counts all pairs. Later calls generate pairs only for added and removed tracks
    and write only the changed counts. Use ``PairStore.counts`` to read the stored table. Returns
    track1 < track2, count_before and count_after for each pair whose count changed.
    """
    store = PairStore(
        spark, join_path(resolve_output(spark, input_root, output_root), "cooccurrence")
    )
    if not store.commits:
        store.start(read_entries(spark, input_root))
    return store.apply(read_table(spark, input_root, "playlist_updates"))


def playlist_revision_diff(spark: SparkSession, input_root: str) -> DataFrame:
    """Diff each playlist version in the feed against the previous version.

    A playlist's first version is compared with its stored entries. Returns update_id, pid, version
    (1-based), and the counts of distinct tracks added, removed and kept.
    """
    feed, entries = read_tables(
        spark, input_root, "playlist_updates", "tracks_in_playlist"
    )
    return updates.compute_revision_diffs(feed, entries)


def track_playlist_churn(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute the playlist churn per track that would result from applying the feed.

    Compares each playlist's latest version in the feed with its stored entries. Returns each
    track_uri whose playlist membership changes, with the counts of playlists added, removed and
    kept, and its net_gain.
    """
    feed, entries = read_tables(
        spark, input_root, "playlist_updates", "tracks_in_playlist"
    )
    return updates.compute_track_churn(updates.get_latest_versions(feed), entries)


def playlist_track_history(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Maintain ``track_history``, an SCD Type 2 table of each playlist's track membership.

    The stored entries are version 0. Each call recomputes only the playlists with new versions, so
    a late-arriving version corrects their history. Returns pid, track_uri, from_version,
    to_version (the first version without the track, or null), added_on and removed_on.
    """
    store_path = join_path(
        resolve_output(spark, input_root, output_root), "track_history"
    )
    store = TableStore(spark, store_path, _HISTORY_SCHEMAS, {"history": ["pid"]})
    feed = read_table(spark, input_root, "playlist_updates")
    if not store.commits:
        store.commit(
            {"history": history.build_initial_history(read_entries(spark, input_root))}
        )
    existing_versions = stage(store.read("deliveries", feed.select("pid")))
    incoming_versions = feed.withColumn("track_uris", col("tracks.track_uri")).select(
        *existing_versions.columns
    )
    new_versions = stage(
        incoming_versions.join(
            existing_versions, "update_id", "left_anti"
        ).dropDuplicates(["update_id"])
    )
    initial_tracks = store.read("history", new_versions.select("pid")).filter(
        "from_version = 0"
    )
    all_versions = existing_versions.join(new_versions, "pid", "left_semi").unionByName(
        new_versions
    )
    store.commit(
        {
            "deliveries": new_versions,
            "history": history.build_track_history(initial_tracks, all_versions),
        }
    )
    return store.read("history")
