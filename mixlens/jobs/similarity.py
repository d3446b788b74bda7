"""Jobs that find tracks and artists that co-occur in playlists.

See ``operators.target`` for the three counting methods: pairs, occurrences and playlists. Entries
with a null track are ignored, and ties are broken by the smallest URI.

The ``most_similar_track`` jobs and ``most_similar_all_tracks`` join track names only after
selecting the top match. A track with multiple catalog rows produces multiple result rows. A track
missing from the catalog produces none, with no fallback to the next-best match.
"""

from pyspark.sql import DataFrame, SparkSession

from mixlens.operators import catalog, itemsets, similarity
from mixlens.operators import target as one_track
from mixlens.operators.target import DEFAULT_TARGET
from mixlens.plans.joins import lookup
from mixlens.sources.files import join_path
from mixlens.sources.results import publish, resolve_output
from mixlens.sources.tables import read_entries, read_table, read_tables


def _run_most_similar_job(
    spark: SparkSession,
    input_root: str,
    output_root: str | None,
    target: str,
    result_format: str,
    counting: str,
) -> DataFrame:
    output_path = join_path(
        resolve_output(spark, input_root, output_root), "most_similar_track", counting
    )
    entries, tracks = read_tables(spark, input_root, "tracks_in_playlist", "tracks")
    top_match = one_track.find_most_similar_track(entries, tracks, target, counting)
    return publish(top_match, output_path, result_format)


def most_similar_track_pairs(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    target: str = DEFAULT_TARGET,
    result_format: str = "csv",
) -> DataFrame:
    """Find the track that co-occurs most with the target, counting every pair of entries.

    Each playlist contributes the product of the two tracks' occurrence counts. Writes both tracks,
    their names and the count to ``most_similar_track/pairs``.
    """
    return _run_most_similar_job(
        spark, input_root, output_root, target, result_format, "pairs"
    )


def most_similar_track_occurrences(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    target: str = DEFAULT_TARGET,
    result_format: str = "csv",
) -> DataFrame:
    """Find the track with the most entries in playlists that contain the target.

    Writes both tracks, their names and the count to ``most_similar_track/occurrences``.
    """
    return _run_most_similar_job(
        spark, input_root, output_root, target, result_format, "occurrences"
    )


def most_similar_track_playlists(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    target: str = DEFAULT_TARGET,
    result_format: str = "csv",
) -> DataFrame:
    """Find the track that shares the most playlists with the target.

    Writes both tracks, their names and the count to ``most_similar_track/playlists``.
    """
    return _run_most_similar_job(
        spark, input_root, output_root, target, result_format, "playlists"
    )


def target_playlists(
    spark: SparkSession, input_root: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """List the playlists that contain the target, with its occurrence count and first position.

    Returns pid, occurrences, first_pos, and the playlist's number of entries.
    """
    return one_track.find_target_playlists(read_entries(spark, input_root), target)


def target_cooccurrence(
    spark: SparkSession, input_root: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Score every track that co-occurs with the target, using all three counting methods.

    The most similar track is selected from these scores. Returns track_uri, pairs, occurrences
    and playlists, including for tracks missing from the catalog.
    """
    scores = one_track.score_partners(read_entries(spark, input_root), target)
    return scores.drop("track1").withColumnRenamed("track2", "track_uri")


def target_affinity(
    spark: SparkSession, input_root: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Measure each track's association with the target, adjusted for overall popularity.

    Returns each co-occurring track_uri, the ``shared`` playlist count, its own ``playlists`` count,
    the ``lift`` (1 if the tracks are independent) and the ``correlation``, from -1 to 1.
    """
    return one_track.compute_affinities(read_entries(spark, input_root), target)


def track_pair_counts(spark: SparkSession, input_root: str) -> DataFrame:
    """Build the full co-occurrence table, in both directions and for all three counting methods.

    Returns track1, track2, pairs, occurrences and playlists. The table grows quadratically with
    playlist length, so prefer ``similar_tracks_top_ten`` unless every pair is needed.
    """
    return similarity.cooccurrence_table(read_entries(spark, input_root))


def most_similar_all_tracks(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    counting: str = "pairs",
    result_format: str = "text",
) -> DataFrame:
    """Find the most frequently co-occurring track for every track.

    Returns both tracks, their names and the count, and writes them to a directory named after the
    job, by default as comma-delimited text.
    """
    output_path = join_path(
        resolve_output(spark, input_root, output_root), "most_similar_all_tracks"
    )
    entries, tracks = read_tables(spark, input_root, "tracks_in_playlist", "tracks")
    matches_with_names = one_track.with_track_names(
        similarity.nearest_tracks(entries, counting), tracks
    )
    return publish(matches_with_names, output_path, result_format)


def counting_disagreements(spark: SparkSession, input_root: str) -> DataFrame:
    """List the tracks whose top match differs across the three counting methods.

    Returns track_uri and its top match by_pairs, by_occurrences and by_playlists.
    """
    return similarity.counting_disagreements(read_entries(spark, input_root))


def most_similar_for_requests(
    spark: SparkSession, input_root: str, counting: str = "occurrences"
) -> DataFrame:
    """Find the most similar track for every row of ``target_requests`` in a single batch.

    Returns request_id, track1, track2, track2Name and count. A track that is null, is unknown or
    has no co-occurrences gets a null track2 and a count of 0.
    """
    requests, entries = read_tables(
        spark, input_root, "target_requests", "tracks_in_playlist"
    )
    matches = similarity.partners_of(
        similarity.requested_tracks(requests), entries, counting
    )
    results = similarity.answer_requests(requests, matches)
    track_names = catalog.get_track_names(read_table(spark, input_root, "tracks"))
    results_with_names = lookup(
        results, track_names.toDF("track2", "track2Name"), "track2", "left"
    )
    return results_with_names.select(
        "request_id", "track1", "track2", "track2Name", "count"
    )


def similar_tracks_top_ten(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Write each track's top ``limit`` matches by shared playlists to ``track_neighbours``.

    Returns the written rows: track1, rank (1-based), track2 and shared.
    """
    output_path = join_path(
        resolve_output(spark, input_root, output_root), "track_neighbours"
    )
    top_matches = similarity.nearest_tracks(
        read_entries(spark, input_root), "playlists", limit
    )
    neighbours = top_matches.selectExpr("track1", "rank", "track2", "count AS shared")
    return publish(
        neighbours.sortWithinPartitions("track1", "rank"), output_path, "parquet"
    )


def most_similar_by_overlap(
    spark: SparkSession, input_root: str, min_shared: int = 2
) -> DataFrame:
    """Find each track's top match by Jaccard index, which reduces popularity bias.

    The index is the number of playlists containing both tracks divided by the number containing
    either. Only pairs sharing at least ``min_shared`` playlists are considered. Returns track1,
    track2, shared and jaccard.
    """
    top_matches = similarity.nearest_tracks(
        read_entries(spark, input_root), "jaccard", 1, min_shared
    )
    return top_matches.selectExpr(
        "track1", "track2", "count AS shared", "score AS jaccard"
    )


def most_similar_artists(spark: SparkSession, input_root: str) -> DataFrame:
    """Find each artist's most similar artist by shared playlist count.

    Returns artist1, artist2, their names (null if unknown) and the ``shared`` playlist count.
    """
    tables = read_tables(spark, input_root, "tracks_in_playlist", "tracks", "artists")
    return similarity.nearest_artists(*tables)


def frequent_track_sets(
    spark: SparkSession, input_root: str, min_playlists: int = 20, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` tracks with minimum support ``min_playlists``.

    Returns track_set (sorted, space-delimited URIs), set_size and playlists.
    """
    return itemsets.find_frequent_track_sets(
        read_entries(spark, input_root), min_playlists, max_size
    )


def approx_frequent_pairs(
    spark: SparkSession,
    input_root: str,
    min_playlists: int = 20,
    min_share: float = 0.001,
) -> DataFrame:
    """Find track pairs that meet both the ``min_playlists`` and ``min_share`` support thresholds.

    Infrequent tracks are pruned before pair generation, which is much cheaper than building the
    full co-occurrence table and does not change the result. Returns track1 < track2 and their
    shared playlist count as ``estimate``, which is exact for any input size.
    """
    pairs = similarity.frequent_pairs(
        read_entries(spark, input_root), min_playlists, min_share
    )
    return pairs.withColumnRenamed("playlists", "estimate")


def approx_most_similar_all_tracks(spark: SparkSession, input_root: str) -> DataFrame:
    """Find each track's top match by shared playlists, without materializing all pairs.

    Uses every playlist, so the result is exact: sampling would miss a match that appears in only a
    few of a popular track's playlists. Returns track1, track2 and the ``shared`` playlist count.
    """
    top_matches = similarity.nearest_tracks(
        read_entries(spark, input_root), "playlists"
    )
    return top_matches.selectExpr("track1", "track2", "count AS shared")
