"""Encode playlists as baskets of item IDs, the compact input for pairwise and graph analyses.

An item is a track or an artist. Replacing its URI with an integer ID makes the many shuffles in
those analyses several times smaller.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from mixlens.operators.catalog import get_track_artists
from mixlens.plans.joins import (
    hint_shuffle_hash_if_large,
    lookup,
    lookup_by_digest,
    stage_dimension,
)
from mixlens.plans.partitioning import (
    KeyDistribution,
    repartition_unless_skewed,
    measure_spread,
)
from mixlens.plans.ranking import with_row_number, ordered_ids
from mixlens.plans.staging import run_concurrently, stage, stage_counted


@dataclass(frozen=True)
class Baskets:
    """Playlists encoded as sets of integer item IDs.

    Attributes:
        members: One row per (pid, item), with its occurrence count (``repeats``) and, optionally,
            the position of its first occurrence (``pos``).
        items: Lookup table from ``item`` ID to ``uri``.
        last_item: Inclusive upper bound on item IDs.
        lengths: Distribution of entry counts per playlist, which are upper bounds on basket sizes
            and ``repeats``.
        is_staged: Whether ``members`` is backed by a materialized table and is cheap to reread.
    """

    members: DataFrame
    items: DataFrame
    last_item: int
    lengths: KeyDistribution
    is_staged: bool = False

    def staged(self) -> Self:
        """Return the baskets with ``members`` materialized for repeated reads."""
        if self.is_staged:
            return self
        return replace(self, members=stage(self.members), is_staged=True)

    def with_members(self, members: DataFrame) -> Self:
        """Return a copy with ``members`` replaced by a filtered or enriched version."""
        return replace(self, members=members)

    def to_uris(self, rows: DataFrame, **column_mapping: str) -> DataFrame:
        """Replace item ID columns with URI columns, e.g. ``to_uris(rows, item="track_uri")``."""
        output_columns = [column_mapping.get(name, name) for name in rows.columns]
        items = hint_shuffle_hash_if_large(self.items, self.last_item)
        for item_col, uri_col in column_mapping.items():
            uri_lookup = items.selectExpr(f"item AS `{item_col}`", "uri AS _uri")
            rows = (
                lookup(rows, uri_lookup, item_col, "left")
                .drop(item_col)
                .withColumnRenamed("_uri", uri_col)
            )
        return rows.select(*output_columns)

    def item_of(self, uri: str) -> DataFrame:
        """Return one row with the URI's ``item`` ID, or no rows if the URI is not in ``items``."""
        return self.items.filter(col("uri") == uri).select("item")


def compute_basket_sizes(members: DataFrame) -> DataFrame:
    """Count the items in each playlist as ``size``."""
    return members.groupBy("pid").agg(count("*").alias("size"))


def compute_item_popularity(members: DataFrame) -> DataFrame:
    """Count the playlists containing each item as ``popularity``."""
    return members.groupBy("item").agg(count("*").alias("popularity"))


def _with_item_ids(
    entries: DataFrame, items: DataFrame, max_item_id: int, complete: bool = True
) -> DataFrame:
    """Add each entry's ``item`` ID. ``complete`` means that ``items`` covers every track."""
    item_ids = items.selectExpr("uri AS track_uri", "item")
    if complete:
        return lookup_by_digest(entries, item_ids, "track_uri", max_item_id)
    return lookup(
        entries, hint_shuffle_hash_if_large(item_ids, max_item_id), "track_uri"
    )


def _aggregate_members(
    entries: DataFrame, lengths: KeyDistribution, with_pos: bool = False
) -> DataFrame:
    """Aggregate entries with item IDs into one row per (pid, item)."""
    partitioned_entries = repartition_unless_skewed(entries, "pid", lengths)
    first_pos = [F.min("pos").alias("pos")] if with_pos else []
    return partitioned_entries.groupBy("pid", "item").agg(
        count("*").alias("repeats"), *first_pos
    )


def _index_items_and_measure_playlists(
    entries: DataFrame, index_items: Callable[[], tuple[DataFrame, int]]
) -> tuple[DataFrame, int, KeyDistribution]:
    """Assign item IDs and measure playlists concurrently; return (items, max_item_id, lengths)."""
    (items, max_item_id), lengths = run_concurrently(
        entries.sparkSession, [index_items, partial(measure_spread, entries, "pid")]
    )
    return items, max_item_id, lengths


def _count_track_entries(entries: DataFrame, min_entries: int = 1) -> DataFrame:
    track_counts = entries.filter("track_uri IS NOT NULL").groupBy("track_uri").count()
    return track_counts.toDF("uri", "entries").filter(col("entries") >= min_entries)


def build_track_baskets(
    entries: DataFrame,
    min_entries: int = 1,
    order: Sequence[Column | str] = ("uri",),
    with_pos: bool = False,
) -> Baskets:
    """Build baskets of the tracks with at least ``min_entries`` entries.

    Item IDs increase with ``order``, which may reference the ``uri`` and ``entries`` columns. By
    default, the smallest URI gets the lowest ID.
    """
    track_counts = _count_track_entries(entries, min_entries)
    index_items = partial(ordered_ids, track_counts, order, "item")
    items, max_item_id, lengths = _index_items_and_measure_playlists(
        entries, index_items
    )
    entries = _with_item_ids(entries, items, max_item_id, complete=min_entries <= 1)
    return Baskets(
        _aggregate_members(entries, lengths, with_pos), items, max_item_id, lengths
    )


def build_frequency_ranked_baskets(entries: DataFrame) -> Baskets:
    """Build track baskets with consecutive item IDs from 1, ordered by descending entry count."""

    def rank_by_frequency() -> tuple[DataFrame, int]:
        return stage_counted(
            with_row_number(
                _count_track_entries(entries), [desc("entries"), "uri"], "item"
            )
        )

    items, max_item_id, lengths = _index_items_and_measure_playlists(
        entries, rank_by_frequency
    )
    entries = _with_item_ids(entries, items, max_item_id)
    return Baskets(_aggregate_members(entries, lengths), items, max_item_id, lengths)


def build_artist_baskets(entries: DataFrame, tracks: DataFrame) -> Baskets:
    """Build baskets of each playlist's artists, with item IDs assigned in URI order.

    IDs are assigned on the catalog side, so the entries are joined only once.
    """
    artists = tracks.selectExpr("artist_uri AS uri").dropna().distinct()
    index_items = partial(ordered_ids, artists, ["uri"], "item")
    items, max_item_id, lengths = _index_items_and_measure_playlists(
        entries, index_items
    )
    track_artist_ids = lookup(
        get_track_artists(tracks).toDF("track_uri", "uri"), items, "uri"
    )
    entries = lookup(
        entries,
        stage_dimension(track_artist_ids.select("track_uri", "item")),
        "track_uri",
    )
    return Baskets(_aggregate_members(entries, lengths), items, max_item_id, lengths)
