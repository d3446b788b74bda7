"""Find playlists with identical track sets without comparing every pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from mixlens.plans.joins import lookup, union_all
from mixlens.plans.staging import stage, stage_counted

# SQL expression for an order-independent hash of a playlist's items.
FINGERPRINT = "bit_xor(xxhash64(item))"


def group_by_content(members: DataFrame) -> DataFrame:
    """Return each pid with its size and ``first_pid``, the smallest pid with identical items.

    ``members`` must have distinct (pid, item) rows. Candidate groups come from an order-independent
    fingerprint, so no playlist is collected into a single row. Each match is then verified item by
    item, and playlists that matched only through a hash collision are regrouped among themselves.
    """
    group_keys = ["size", "fingerprint"]
    pending = stage(
        members.groupBy("pid").agg(
            count("*").alias("size"), expr(FINGERPRINT).alias("fingerprint")
        )
    )
    verified = []
    while True:
        candidates = lookup(
            pending,
            pending.groupBy(*group_keys).agg(F.min("pid").alias("first_pid")),
            group_keys,
        )
        candidates = stage(candidates)
        collisions, collision_count = stage_counted(
            _find_fingerprint_collisions(candidates, members)
        )
        if not collision_count:
            return union_all([*verified, candidates]).select("pid", "size", "first_pid")
        verified.append(candidates.join(collisions, "pid", "left_anti"))
        pending = stage(pending.join(collisions, "pid", "left_semi"))


def _find_fingerprint_collisions(
    candidates: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the pids with an item missing from their ``first_pid`` playlist of the same size."""
    matches = candidates.filter("pid != first_pid").select("pid", "first_pid")
    canonical_members = members.selectExpr("pid AS first_pid", "item")
    canonical_members = lookup(
        canonical_members, matches.select("first_pid").distinct(), "first_pid"
    )
    unmatched = lookup(
        lookup(members, matches, "pid"),
        canonical_members,
        ["first_pid", "item"],
        "left_anti",
    )
    return unmatched.select("pid").distinct()


def with_group_size(groups: DataFrame) -> DataFrame:
    """Add ``group_size``, the number of identical playlists, to ``group_by_content`` output."""
    counts = groups.groupBy("first_pid").agg(count("*").alias("group_size"))
    return lookup(groups, counts, "first_pid")


def _find_duplicate_candidates(playlist_items: DataFrame) -> DataFrame:
    """Return the pids whose minimum and maximum item hashes match those of another playlist.

    Repeated items do not affect these values, so the entries themselves need no shuffle.
    """
    min_max_hashes = [
        agg_fn(xxhash64(lit(seed), "item"))
        for agg_fn in (F.min, F.max)
        for seed in (0, 1)
    ]
    sketches = playlist_items.groupBy("pid").agg(
        xxhash64(*min_max_hashes).alias("sketch")
    )
    duplicate_sketches = sketches.groupBy("sketch").count().filter("count > 1")
    return lookup(sketches, duplicate_sketches, "sketch").select("pid")


def find_duplicate_playlists(entries: DataFrame) -> DataFrame:
    """Return pid, first_pid, group_size and distinct_tracks for each playlist with a duplicate."""
    playlist_items = entries.filter("track_uri IS NOT NULL").selectExpr(
        "pid", "track_uri AS item"
    )
    members = stage(
        lookup(
            playlist_items,
            stage(_find_duplicate_candidates(playlist_items)),
            "pid",
            "left_semi",
        ).distinct()
    )
    duplicates = with_group_size(group_by_content(members)).filter("group_size > 1")
    return duplicates.selectExpr(
        "pid", "first_pid", "group_size", "size AS distinct_tracks"
    )


def deduplicate_playlists(members: DataFrame) -> DataFrame:
    """Keep the members of one playlist per distinct item set, with the group size as ``copies``."""
    groups = group_by_content(members).groupBy(col("first_pid").alias("pid"))
    return lookup(members, groups.agg(count("*").alias("copies")), "pid")
