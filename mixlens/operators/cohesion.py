"""Measure playlist cohesion from track co-occurrence in other playlists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, struct

from mixlens.operators.baskets import build_track_baskets
from mixlens.operators.cooccurrence import count_recurring_partners


def compute_playlist_cohesion(entries: DataFrame) -> DataFrame:
    """Compute cohesion for each playlist with at least two distinct tracks.

    Returns pid, distinct_tracks, cohesion, odd_track (the track in the fewest recurring pairs) and
    odd_fit (that track's recurring pair count).
    """
    baskets = build_track_baskets(entries).staged()
    cohesion_stats = (
        count_recurring_partners(baskets)
        .groupBy("pid")
        .agg(
            count("*").alias("size"),
            avg("partners").alias("mean"),
            F.min(struct("partners", "item")).alias("odd"),
        )
        .filter("size > 1")
        .selectExpr(
            "pid",
            "size AS distinct_tracks",
            "mean / (size - 1) AS cohesion",
            "odd.item",
            "odd.partners AS odd_fit",
        )
    )
    return baskets.to_uris(cohesion_stats, item="odd_track")
