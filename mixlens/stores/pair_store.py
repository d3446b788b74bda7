"""Store shared-playlist counts for all track pairs and update them as playlists change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, lit

from mixlens.operators import updates
from mixlens.operators.baskets import build_track_baskets
from mixlens.operators.cooccurrence import (
    find_oversized_playlists,
    count_shared_playlists,
)
from mixlens.operators.pair_changes import compute_pair_count_deltas
from mixlens.plans.joins import lookup, union_all
from mixlens.plans.ranking import ordered_ids
from mixlens.plans.staging import stage, stage_counted
from mixlens.plans.stripes import apply_count_deltas
from mixlens.stores.collection_store import (
    APPLIED_VERSIONS_SCHEMA,
    get_unapplied_versions,
)
from mixlens.stores.table_store import (
    TOMBSTONE_COLUMN,
    TableStore,
    build_replacement_changes,
)

# Maximum number of changed items to broadcast when filtering the stored pairs.
MAX_SIFTING_ITEMS = 1_000_000

_PAIR_KEY = ["item", "partner"]
_SCHEMAS = {
    "tracks": "uri string, item long, giants array<long>",
    "pair_counts": "item long, partner long, playlists long",
    "entries": "pid long, track_uri string",
    "versions": APPLIED_VERSIONS_SCHEMA,
    "numbering": "last_item long",
}
_KEYS = {
    "pair_counts": _PAIR_KEY,
    "entries": ["pid"],
    "versions": ["pid"],
    "numbering": [],
}


class PairStore(TableStore):
    """Pair counts, committed atomically with the playlist entries they were computed from.

    Pairs far outnumber entries, so each pair is stored once, as two integer IDs. Track IDs never
    change, and ``tracks`` is append-only.

    Oversized playlists in the first commit are not expanded into pairs. Instead, each track's
    ``giants`` column lists those that contained it, and a pair's total is its stored count plus
    the oversized playlists both tracks list. When an oversized playlist is replaced, negative
    stored counts offset its contribution.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _SCHEMAS, _KEYS)

    def start(self, entries: DataFrame) -> None:
        """Compute the initial pair counts from the entries and write the first commit."""
        baskets = build_track_baskets(entries)
        is_oversized = col("pid").isin(find_oversized_playlists(baskets))
        oversized_by_item = (
            baskets.members.filter(is_oversized)
            .groupBy("item")
            .agg(collect_list("pid"))
        )
        tracks = baskets.items.join(
            oversized_by_item.toDF("item", "giants"), "item", "left"
        )
        counts = count_shared_playlists(
            baskets.with_members(baskets.members.filter(~is_oversized)), once=True
        )
        self._commit(
            baskets.last_item, tracks=tracks, pair_counts=counts, entries=entries
        )

    def counts(self) -> DataFrame:
        """Return the current number of shared ``playlists`` for each pair, with track1 < track2."""
        stored_counts = _resolve_track_uris(
            self.read("pair_counts"), self.read("tracks")
        ).drop("in_giants")
        oversized_entries = self.read("tracks").selectExpr(
            "explode(giants) AS pid", "uri AS track_uri"
        )
        baskets = build_track_baskets(oversized_entries)
        oversized_counts = baskets.to_uris(
            count_shared_playlists(baskets, once=True), item="track1", partner="track2"
        )
        return (
            stored_counts.unionByName(oversized_counts)
            .groupBy("track1", "track2")
            .agg(F.sum("playlists").alias("playlists"))
            .filter("playlists > 0")
        )

    def apply(self, feed: DataFrame) -> DataFrame:
        """Upsert newer playlist versions from the feed and commit the updated counts.

        Returns track1 < track2, count_before and count_after for each pair whose count changed.
        """
        versions = get_unapplied_versions(self, feed)
        new_entries = updates.explode_version_entries(versions)
        old_entries = stage(self.read("entries", versions.select("pid")))
        uris = stage(
            union_all([old_entries, new_entries])
            .selectExpr("track_uri AS uri")
            .dropna()
            .distinct()
        )
        existing_tracks = stage(self.read("tracks", uris))
        new_tracks, last_item = self._numbered(
            uris.join(existing_tracks, "uri", "left_anti")
        )
        tracks = existing_tracks.unionByName(new_tracks)
        deltas = compute_pair_count_deltas(old_entries, new_entries, tracks, last_item)

        changes = stage(self._with_stored_counts(deltas, last_item))
        self._commit(
            last_item,
            tracks=new_tracks,
            pair_counts=changes.selectExpr(
                *_PAIR_KEY,
                "after AS playlists",
                f"if(after = 0, true, NULL) AS {TOMBSTONE_COLUMN}",
            ),
            entries=build_replacement_changes(versions.select("pid"), new_entries),
            versions=versions,
        )
        return _resolve_track_uris(changes, tracks).selectExpr(
            "track1",
            "track2",
            "before + in_giants AS count_before",
            "after + in_giants AS count_after",
        )

    def _commit(self, last_item: int, **tables: DataFrame) -> None:
        last_item_df = self.spark.sql(f"SELECT {last_item}L AS last_item")
        # The initial counts come straight from the aggregation tasks, already sorted by item.
        presorted = [] if self.commits else ["pair_counts"]
        self.commit({**tables, "numbering": last_item_df}, presorted=presorted)

    def _numbered(self, uris: DataFrame) -> tuple[DataFrame, int]:
        """Assign new tracks IDs above all existing ones; also return an upper bound on all IDs."""
        id_offset = self.read("numbering").first().last_item + 1
        indexed_uris, max_index = ordered_ids(uris, ["uri"], "item")
        null_oversized_pids = lit(None).cast("array<long>").alias("giants")
        new_tracks = indexed_uris.select(
            "uri", (col("item") + id_offset).alias("item"), null_oversized_pids
        )
        return new_tracks, id_offset + max_index

    def _with_stored_counts(self, deltas: DataFrame, last_item: int) -> DataFrame:
        """Return each pair's stored count ``before`` and ``after`` applying its ``difference``.

        If there are too many changed items to broadcast, all stored pairs are read: filtering them
        with a shuffle join would cost more than shuffling them as stripes.
        """
        deltas = stage(deltas.sortWithinPartitions("item"))
        changed_items, num_items = stage_counted(deltas.select("item").distinct())
        filter_keys = (
            broadcast(changed_items) if num_items <= MAX_SIFTING_ITEMS else None
        )
        stored_counts = self.read("pair_counts", filter_keys).withColumnRenamed(
            "playlists", "before"
        )
        return apply_count_deltas(stored_counts, deltas, last_item)


def _resolve_track_uris(pairs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Map each pair's IDs to URIs (track1 < track2) and count its shared oversized playlists."""
    count_cols = [name for name in pairs.columns if name not in _PAIR_KEY]
    for side in _PAIR_KEY:
        track_lookup = tracks.select("uri", "item", "giants").toDF(
            f"{side}_uri", side, f"{side}_giants"
        )
        pairs = lookup(pairs, track_lookup, side, "left")
    return pairs.selectExpr(
        "least(item_uri, partner_uri) AS track1",
        "greatest(item_uri, partner_uri) AS track2",
        "coalesce(array_size(array_intersect(item_giants, partner_giants)), 0) AS in_giants",
        *count_cols,
    )
