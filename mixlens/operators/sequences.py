"""Analyse track order within playlists: transitions and same-artist runs.

Positions are partitioned into blocks to bound the size of each window partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, expr

from mixlens.operators.catalog import with_artist
from mixlens.plans.joins import lookup
from mixlens.plans.partitioning import repartition_unless_skewed, measure_spread
from mixlens.plans.staging import stage

# Positions per block.
BLOCK_SIZE = 8192


def _block_id_sql(pos_sql: str) -> str:
    """Return SQL for a block ID. Position 0 is mid-block, so most playlists touch no boundary."""
    return f"floor(({pos_sql}) / {BLOCK_SIZE} + 0.5)"


def slots(entries: DataFrame) -> DataFrame:
    """Keep the smallest non-null track_uri per (pid, pos), deduplicating repeated loads."""
    valid_entries = entries.filter("track_uri IS NOT NULL").withColumn(
        "pos", col("pos").cast("long")
    )
    return valid_entries.groupBy("pid", "pos").agg(
        F.min("track_uri").alias("track_uri")
    )


def count_transitions(entries: DataFrame) -> DataFrame:
    """Count how often track2 directly follows track1, and its share of transitions from track1."""
    # Replicate each block's last row into the next block so lag() works across the boundary.
    blocks_sql = f"explode(sequence({_block_id_sql('pos')}, {_block_id_sql('pos + 1')})) AS block"
    window_sql = "OVER (PARTITION BY pid, block ORDER BY pos)"
    counts = stage(
        slots(repartition_unless_skewed(entries, "pid", measure_spread(entries, "pid")))
        .selectExpr("*", blocks_sql)
        .selectExpr(
            f"lag(track_uri) {window_sql} AS track1",
            "track_uri AS track2",
            f"pos - lag(pos) {window_sql} AS gap",
        )
        .filter("gap = 1 AND track1 != track2")
        .groupBy("track1", "track2")
        .agg(count("*").alias("transitions"))
    )
    outgoing_totals = counts.groupBy("track1").agg(
        F.sum("transitions").alias("leaving")
    )
    return lookup(counts, outgoing_totals, "track1").selectExpr(
        "track1", "track2", "transitions", "transitions / leaving AS share"
    )


def _find_run_segments(artist_entries: DataFrame, min_length: int) -> DataFrame:
    """Find run segments within each block. Segments at a block boundary list ``open_tracks``.

    Uses the gaps-and-islands technique: position and per-artist row number increase together
    within a run, so their difference identifies the run.
    """
    row_number_sql = (
        "row_number() OVER (PARTITION BY pid, artist_uri, block ORDER BY pos)"
    )
    at_boundary_sql = (
        f"{_block_id_sql('first_pos - 1')} != {_block_id_sql('first_pos + run_length')}"
    )
    return (
        artist_entries.selectExpr("*", f"{_block_id_sql('pos')} AS block")
        .selectExpr("*", f"pos - {row_number_sql} AS run")
        .groupBy("pid", "artist_uri", "block", "run")
        .agg(
            F.min("pos").alias("first_pos"),
            count("*").alias("run_length"),
            collect_set("track_uri").alias("tracks"),
        )
        .filter(f"run_length >= {min_length} OR {at_boundary_sql}")
        .selectExpr(
            "pid",
            "int(first_pos) AS first_pos",
            "artist_uri",
            "run_length",
            "bigint(size(tracks)) AS distinct_tracks",
            f"if({at_boundary_sql}, tracks, NULL) AS open_tracks",
        )
    )


def _merge_boundary_segments(boundary_segments: DataFrame) -> DataFrame:
    """Merge segments that meet at a block boundary. Each block has at most two such segments."""
    running_length_sql = (
        "sum(run_length) OVER (PARTITION BY pid, artist_uri ORDER BY first_pos)"
    )
    return (
        boundary_segments.selectExpr(
            "*", f"first_pos + run_length - {running_length_sql} AS run"
        )
        .selectExpr("*", "explode(open_tracks) AS track_uri")
        .groupBy("pid", "artist_uri", "run")
        .agg(
            F.min("first_pos").alias("first_pos"),
            expr("max(first_pos + run_length) - min(first_pos) AS run_length"),
            count_distinct("track_uri").alias("distinct_tracks"),
        )
        .drop("run")
    )


def find_artist_runs(
    entries: DataFrame, tracks: DataFrame, min_length: int
) -> DataFrame:
    """Find maximal runs of at least ``min_length`` consecutive positions by the same artist."""
    segments = stage(
        _find_run_segments(with_artist(slots(entries), tracks), min_length)
    )
    interior_runs = segments.filter("open_tracks IS NULL").drop("open_tracks")
    runs = interior_runs.unionByName(
        _merge_boundary_segments(segments.filter("open_tracks IS NOT NULL"))
    )
    return runs.filter(col("run_length") >= min_length)
