"""Compute when each track was added to and removed from each playlist."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit

from mixlens.operators.updates import VERSION_ORDER
from mixlens.plans.joins import lookup
from mixlens.plans.ranking import with_group_row_number


def build_initial_history(entries: DataFrame) -> DataFrame:
    """Build the track history for playlists that have only version 0."""
    playlist_tracks = (
        entries.filter("track_uri IS NOT NULL").select("pid", "track_uri").distinct()
    )
    return playlist_tracks.selectExpr(
        "*",
        "0 AS from_version",
        "int(NULL) AS to_version",
        "date(NULL) AS added_on",
        "date(NULL) AS removed_on",
    )


def build_track_history(initial_tracks: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per contiguous range of versions in which a playlist contains a track.

    ``initial_tracks`` (pid, track_uri) is version 0, and ``updates`` has one row per later version
    with its ``track_uris``. A track contributes +1 to each version containing it and -1 to the
    next. These cancel out within a range, so only the range boundaries need to be sorted.
    """
    versions = with_group_row_number(
        updates.drop("track_uris"), ["pid"], VERSION_ORDER, "version"
    )
    update_tracks = updates.selectExpr(
        "update_id", "explode(array_distinct(array_compact(track_uris))) AS track_uri"
    )
    versioned_tracks = lookup(update_tracks, versions, "update_id").select(
        "pid", "track_uri", "version"
    )
    boundaries = (
        versioned_tracks.union(initial_tracks.select("pid", "track_uri", lit(0)))
        .selectExpr(
            "pid",
            "track_uri",
            "stack(2, version, 1, version + 1, -1) AS (version, step)",
        )
        .groupBy("pid", "track_uri", "version")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    dated_boundaries = lookup(boundaries, versions, ["pid", "version"], "left")
    version_window = Window.partitionBy("pid", "track_uri").orderBy("version")
    version = col("version").cast("int")
    modified_date = col("modified_at").cast("date")
    return (
        dated_boundaries.filter("version = 0 OR update_id IS NOT NULL")
        .select(
            "pid",
            "track_uri",
            "step",
            version.alias("from_version"),
            lead(version).over(version_window).alias("to_version"),
            modified_date.alias("added_on"),
            lead(modified_date).over(version_window).alias("removed_on"),
        )
        .filter("step = 1")
        .drop("step")
    )
