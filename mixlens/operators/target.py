"""Score co-occurrence with a single target track, in time linear in the number of entries.

If a playlist contains a track m times and the target n times, each counting method scores it as:

* ``pairs``: m * n;
* ``occurrences``: m;
* ``playlists``: 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    sqrt,
    try_divide,
    when,
)

from mixlens.plans.joins import union_all
from mixlens.plans.ranking import first_per_group
from mixlens.plans.staging import run_concurrently, stage

DEFAULT_TARGET = "music:track:5GlassHarborNights0001"
COUNTING_METHODS = ("pairs", "occurrences", "playlists")


def find_target_playlists(entries: DataFrame, target: str) -> DataFrame:
    """Find playlists containing the target, with its count, first position and playlist length."""
    is_target = col("track_uri") == target
    return (
        entries.groupBy("pid")
        .agg(
            count_if(is_target).alias("occurrences"),
            F.min(when(is_target, col("pos"))).alias("first_pos"),
            count("*").alias("entries"),
        )
        .filter("occurrences > 0")
    )


def stage_target_playlists(entries: DataFrame, target: str) -> DataFrame:
    """Stage the target's playlists as pid, track1 (the target) and ``target_rows`` (its count).

    For all but the most popular tracks, the result is small enough to broadcast, which lets
    ``score_partners_in_playlists`` filter the entries without shuffling them.
    """
    return stage(
        entries.filter(col("track_uri") == target)
        .groupBy("pid", col("track_uri").alias("track1"))
        .agg(count("*").alias("target_rows"))
    )


def score_partners_in_playlists(
    entries: DataFrame, target_playlists: DataFrame, countings: Sequence[str]
) -> DataFrame:
    """Score the other tracks in the playlists from ``stage_target_playlists``.

    Returns track1, track2 and one column per counting method.
    """
    unknown_methods = set(countings) - set(COUNTING_METHODS)
    if unknown_methods:
        raise ValueError(
            f"Countings must be among {COUNTING_METHODS}, not {sorted(unknown_methods)}"
        )
    score_aggs = {
        "pairs": F.sum("target_rows"),
        "occurrences": count("*"),
        "playlists": count_distinct("pid"),
    }
    return (
        entries.join(target_playlists, "pid")
        .filter("track_uri != track1")
        .groupBy("track1", col("track_uri").alias("track2"))
        .agg(*(score_aggs[method].alias(method) for method in countings))
    )


def score_partners(
    entries: DataFrame, target: str, countings: Sequence[str] = COUNTING_METHODS
) -> DataFrame:
    """Score each track2 that co-occurs with the target (track1) by the given counting methods."""
    other_entries = entries.filter(col("track_uri") != target)
    return score_partners_in_playlists(
        other_entries, stage_target_playlists(entries, target), countings
    )


def compute_score_deltas(
    existing_entries: DataFrame, new_entries: DataFrame, target: str
) -> DataFrame:
    """Compute the increase in partner scores from appending ``new_entries``.

    ``existing_entries`` holds the earlier entries of the affected playlists, which are scored with
    and without the new entries.
    """
    negated_scores = score_partners(existing_entries, target).withColumns(
        {name: -col(name) for name in COUNTING_METHODS}
    )
    return sum_scores(
        negated_scores,
        score_partners(existing_entries.unionByName(new_entries), target),
    ).filter("pairs > 0")


def sum_scores(*score_tables: DataFrame) -> DataFrame:
    """Sum score tables by track2."""
    return (
        union_all(score_tables)
        .groupBy("track2")
        .agg(*(F.sum(name).alias(name) for name in COUNTING_METHODS))
    )


def find_best_partner(entries: DataFrame, target: str, method: str) -> DataFrame:
    """Return the top-scoring (track1, track2, count) row, if any. Ties go to the smallest URI."""
    scores = score_partners(entries, target, [method]).withColumnRenamed(
        method, "count"
    )
    return scores.orderBy(desc("count"), "track2").limit(1)


def find_best_partner_per_method(scores: DataFrame) -> DataFrame:
    """Return the top-scoring partner per ``counting`` method from ``score_partners`` output."""
    unpivoted = scores.unpivot(["track1", "track2"], None, "counting", "count")
    return first_per_group(unpivoted, ["counting"], [desc("count"), "track2"])


def with_track_names(
    matches: DataFrame,
    tracks: DataFrame,
    target: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join track1 and track2 to their names in every matching catalog row. Drop unknown tracks.

    If track1 is always the same track, pass it as ``target`` to push a filter down to the scan.
    """
    names = tracks.select("track_uri", "track_name")
    track1_names = names if target is None else names.filter(col("track_uri") == target)
    return (
        matches.join(names.toDF("track2", "track2Name"), "track2")
        .join(track1_names.toDF("track1", "track1Name"), "track1")
        .select(*keep, "track1", "track1Name", "track2", "track2Name", "count")
    )


def find_most_similar_track(
    entries: DataFrame, tracks: DataFrame, target: str, method: str = "occurrences"
) -> DataFrame:
    """Return the target's best partner with both names, or no rows if either is not cataloged."""
    return with_track_names(find_best_partner(entries, target, method), tracks, target)


def compute_affinities(entries: DataFrame, target: str) -> DataFrame:
    """Measure how much more often each track co-occurs with the target than expected by chance.

    Returns track_uri, shared, playlists, ``lift`` (observed / expected under independence) and
    ``correlation`` (the phi coefficient, which is null if either track is in every playlist).
    """
    valid_entries = entries.filter("track_uri IS NOT NULL")
    target_playlists = stage_target_playlists(entries, target)
    total_count, target_count = map(
        float,
        run_concurrently(
            entries.sparkSession,
            [valid_entries.select("pid").distinct().count, target_playlists.count],
        ),
    )
    other_entries = (
        valid_entries.filter(col("track_uri") != target)
        .select("pid", "track_uri")
        .distinct()
    )
    shared = col("shared")
    playlists = col("playlists")
    phi_denominator = sqrt(
        playlists
        * (total_count - playlists)
        * target_count
        * (total_count - target_count)
    )
    return (
        other_entries.join(target_playlists, "pid", "left")
        .groupBy("track_uri")
        .agg(count("target_rows").alias("shared"), count("*").alias("playlists"))
        .filter("shared > 0")
        .withColumn("lift", shared * total_count / (playlists * target_count))
        .withColumn(
            "correlation",
            try_divide(
                shared * total_count - playlists * target_count, phi_denominator
            ),
        )
    )
