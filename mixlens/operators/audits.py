"""Data quality checks for issues in the flat tables that silently affect analysis results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit

from mixlens.plans.joins import lookup, tagged_union
from mixlens.plans.staging import stage

PRIMARY_KEYS = {"playlists": "pid", "tracks": "track_uri", "artists": "artist_uri"}

# Maps each orphan kind to (key column, source table, referenced table).
FOREIGN_KEY_CHECKS = {
    "unknown_track": ("track_uri", "tracks_in_playlist", "tracks"),
    "unknown_playlist": ("pid", "tracks_in_playlist", "playlists"),
    "unknown_artist": ("artist_uri", "tracks", "artists"),
    "empty_playlist": ("pid", "playlists", "tracks_in_playlist"),
}


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return key_value, row_count and versions (distinct row count) for each duplicate key."""
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(col(key).cast("string").alias("key_value"))
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .filter("row_count > 1")
    )


def find_key_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Run ``find_duplicate_keys`` on playlists, tracks and artists, tagging rows by table_name."""
    return tagged_union(
        {
            name: find_duplicate_keys(tables[name], key)
            for name, key in PRIMARY_KEYS.items()
        }
    )


def find_unmatched_keys(
    source_df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Return key_value and row_count for non-null ``column`` values missing from ``reference_df``.

    Uses a union and a single aggregation, which can spill to disk, to avoid a broadcast or join.
    """
    return (
        source_df.select(column, lit(False).alias("known"))
        .union(reference_df.select(column, lit(True)))
        .filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("row_count"), bool_or("known").alias("known"))
        .filter("NOT known")
        .select(col(column).cast("string").alias("key_value"), "row_count")
    )


def find_orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Run ``find_unmatched_keys`` for every foreign key check, tagging rows by kind."""
    orphans_by_kind = {
        kind: find_unmatched_keys(tables[source_table], tables[reference_table], column)
        for kind, (column, source_table, reference_table) in FOREIGN_KEY_CHECKS.items()
    }
    return tagged_union(orphans_by_kind, "kind")


def _find_playlists_with_invalid_positions(entries: DataFrame) -> DataFrame:
    """Find playlists whose n entries do not occupy positions 0 to n - 1.

    Returns pid, entries and missing_positions. Positions are aggregated into 64-bit masks, so most
    playlists are shuffled as a single row.
    """
    bitmask_stats = entries.groupBy("pid", expr("shiftright(pos, 6) AS word")).agg(
        expr("bit_count(bit_or(shiftleft(1L, pos & 63))) AS filled"),
        count("*").alias("entries"),
        F.max("pos").alias("last"),
    )
    return (
        bitmask_stats.groupBy("pid")
        .agg(
            F.sum("entries").alias("entries"),
            expr("sum(if(word >= 0, filled, 0)) AS filled"),
            expr("greatest(max(last) + 1L, 0) AS expected"),
        )
        .filter("filled != entries OR filled != expected")
        .selectExpr("pid", "entries", "expected - filled AS missing_positions")
    )


def find_position_errors(entries: DataFrame) -> DataFrame:
    """Count missing, duplicate and conflicting positions in playlists not numbered 0 to n - 1."""
    invalid_playlists = stage(_find_playlists_with_invalid_positions(entries))
    duplicate_position_counts = (
        lookup(entries, invalid_playlists, "pid", "left_semi")
        .groupBy("pid", "pos", "track_uri")
        .count()
        .groupBy("pid", "pos")
        .agg(F.sum("count").alias("entries"), count("*").alias("tracks"))
        .groupBy("pid")
        .agg(
            count_if(col("entries") > 1).alias("repeated_positions"),
            count_if(col("tracks") > 1).alias("conflicting_positions"),
        )
    )
    return invalid_playlists.join(duplicate_position_counts, "pid")
