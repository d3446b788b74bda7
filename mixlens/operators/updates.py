"""Apply a feed of full playlist snapshots, which may arrive late or be duplicated.

Versions of a playlist are ordered by modified_at, with null as the oldest, then by update_id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    struct,
)

from mixlens.plans.joins import lookup
from mixlens.plans.ranking import first_per_group, with_group_row_number

VERSION_ORDER = ("modified_at", "update_id")


def explode_update_entries(updates: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode updates into one row per entry, with ``extra_cols``, pos and the entry's fields."""
    entries = updates.select(*extra_cols, posexplode("tracks").alias("pos", "entry"))
    return entries.select(*extra_cols, "pos", "entry.*")


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest update for each playlist, with ``track_uris`` in place of ``tracks``."""
    versions = updates.withColumn("track_uris", col("tracks.track_uri")).drop("tracks")
    return first_per_group(versions, ["pid"], [desc(name) for name in VERSION_ORDER])


def filter_newer_versions(versions: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep versions whose playlist has either an older ``applied`` version or none."""
    current_versions = applied.select("pid", struct(*VERSION_ORDER).alias("held"))
    is_newer = col("held").isNull() | (struct(*VERSION_ORDER) > col("held"))
    return versions.join(current_versions, "pid", "left").filter(is_newer).drop("held")


def explode_version_entries(versions: DataFrame) -> DataFrame:
    """Explode the output of ``get_latest_versions`` into (pid, track_uri, pos) entries."""
    entries = versions.select("pid", posexplode("track_uris").alias("pos", "track_uri"))
    return entries.select("pid", "track_uri", "pos")


def extract_catalog_rows(
    updates: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Extract distinct catalog table rows from the update entries with a non-null ``key``."""
    return (
        explode_update_entries(updates)
        .filter(col(key).isNotNull())
        .select(*columns)
        .distinct()
    )


def _build_presence_aggregates() -> list[Column]:
    """Build aggregates that flag a track as in the new (``now``) and old (``before``) versions."""
    return [bool_or("newer").alias("now"), bool_or(~col("newer")).alias("before")]


def _build_change_aggregates() -> list[Column]:
    """Build added, removed and kept counts over the flags from ``_build_presence_aggregates``."""
    return [
        count_if(~col("before")).alias("added"),
        count_if(~col("now")).alias("removed"),
        count_if(col("before") & col("now")).alias("kept"),
    ]


def compute_revision_diffs(updates: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the distinct tracks that each version adds, removes and keeps.

    The stored entries are version 0. Each track is emitted for both its own version's diff and the
    next one's, which avoids collecting a playlist's history or contents in a single task.
    """
    distinct_updates = updates.select("update_id", "pid", "modified_at").distinct()
    versions = with_group_row_number(
        distinct_updates, ["pid"], VERSION_ORDER, "version"
    ).select("update_id", "pid", col("version").cast("int"))
    update_entries = updates.select(
        "update_id", explode("tracks.track_uri").alias("track_uri")
    )
    updated_pids = updates.select("pid").distinct()
    stored_entries = lookup(entries, updated_pids, "pid").withColumn("version", lit(0))
    changes = (
        lookup(update_entries, versions, "update_id")
        .unionByName(stored_entries, allowMissingColumns=True)
        .filter(col("track_uri").isNotNull())
        .selectExpr(
            "pid",
            "track_uri",
            "stack(2, version, true, version + 1, false) AS (version, newer)",
        )
        .groupBy("pid", "version", "track_uri")
        .agg(*_build_presence_aggregates())
        .groupBy("pid", "version")
        .agg(*_build_change_aggregates())
    )
    count_cols = ["added", "removed", "kept"]
    diffs = versions.join(changes, ["pid", "version"], "left").fillna(0, count_cols)
    return diffs.select("update_id", "pid", "version", *count_cols)


def compute_track_churn(versions: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the playlists in which each track is added, removed or kept by the latest versions.

    ``versions`` comes from ``get_latest_versions``. Only tracks added to or removed from at least
    one playlist are returned.
    """
    stored_entries = lookup(entries, versions.select("pid"), "pid", "left_semi")
    return (
        stored_entries.withColumn("newer", lit(False))
        .unionByName(explode_version_entries(versions).withColumn("newer", lit(True)))
        .filter(col("track_uri").isNotNull())
        .groupBy("track_uri", "pid")
        .agg(*_build_presence_aggregates())
        .groupBy("track_uri")
        .agg(*_build_change_aggregates())
        .filter("added > 0 OR removed > 0")
        .withColumn("net_gain", col("added") - col("removed"))
    )
