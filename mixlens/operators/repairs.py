"""Fix the data quality issues found by ``operators.audits`` so the flat tables' keys are valid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, lit

from mixlens.operators.audits import PRIMARY_KEYS
from mixlens.operators.sequences import slots
from mixlens.plans.joins import lookup, stage_dimension
from mixlens.plans.partitioning import repartition_unless_skewed, measure_spread
from mixlens.plans.ranking import first_per_group, with_running_total
from mixlens.plans.staging import stage

# Sort columns that decide which duplicate to keep. All are ascending except _DESCENDING_COLUMN.
_DEDUP_ORDER = {
    "playlists": ["num_followers", "playlist_name"],
    "tracks": ["artist_uri", "track_name", "duration_ms", "album_uri", "album_name"],
    "artists": ["artist_name"],
}
_DESCENDING_COLUMN = "num_followers"


def deduplicate_by_key(rows: DataFrame, table_name: str) -> DataFrame:
    """Keep one whole row per playlist, track or artist.

    The choice is consistent with the analyses: the highest follower count for a playlist, the
    smallest artist URI for a track and the smallest name for an artist. Nulls sort last.
    """
    sort_order = [
        desc_nulls_last(name) if name == _DESCENDING_COLUMN else asc_nulls_last(name)
        for name in _DEDUP_ORDER[table_name]
    ]
    return first_per_group(rows, [PRIMARY_KEYS[table_name]], sort_order)


def repair_entries(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Keep one catalog track per position and renumber each playlist's positions from 0."""
    valid_entries = lookup(
        entries, stage_dimension(tracks.select("track_uri").distinct()), "track_uri"
    )
    # The join puts a popular track's entries in one partition, so repartition before sorting.
    valid_entries = repartition_unless_skewed(
        valid_entries, "pid", measure_spread(entries, "pid")
    )
    numbered = with_running_total(stage(slots(valid_entries)), ["pid"], "pos", lit(1))
    return numbered.selectExpr("pid", "track_uri", "int(running_total - 1) AS pos")


def repaired(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the four flat tables with unique keys and contiguous positions."""
    deduplicated = {
        name: deduplicate_by_key(tables[name], name) for name in PRIMARY_KEYS
    }
    entries = repair_entries(tables["tracks_in_playlist"], tables["tracks"])
    return tables | deduplicated | {"tracks_in_playlist": entries}
