"""Jobs that run the variants of the two core analyses side by side.

On raw CSV files the variants go by number. Each writes headerless CSV to a folder of its own:

1. the tracks per artist by join;
2. the most similar track by pairs;
3. the tracks per artist by lookup, where a track's last line gives its artist;
4. the most similar track by occurrences.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from mixlens.operators import averages
from mixlens.operators import target as one_track
from mixlens.operators.target import DEFAULT_TARGET
from mixlens.plans.joins import tagged_union, union_all
from mixlens.plans.staging import run_concurrently, stage
from mixlens.sources.csv_tables import write_csv
from mixlens.sources.files import join_path
from mixlens.sources.results import resolve_output
from mixlens.sources.tables import read_csv_rows, read_tables

AVERAGE = "avg_tracks_per_artist"
MOST_SIMILAR = "most_similar_track"
# Each number's analysis and variant, which also name its folder below the output root.
NUMBERED_JOBS = {
    1: (AVERAGE, "join"),
    2: (MOST_SIMILAR, "pairs"),
    3: (AVERAGE, "lookup"),
    4: (MOST_SIMILAR, "occurrences"),
}


def _compute_csv_averages(spark: SparkSession, root: str) -> DataFrame:
    entries = read_csv_rows(spark, root, "tracks_in_playlist")
    artists = read_csv_rows(spark, root, "artists")
    tracks = read_csv_rows(spark, root, "tracks", ordered=True)
    last = tracks.groupBy("track_uri").agg(
        max_by("artist_uri", "line_order").alias("artist_uri")
    )
    return averages.average_by_variant(
        averages.count_tracks_by_artist(entries, tracks, artists, chosen=last)
    )


def _find_csv_most_similar(spark: SparkSession, root: str, target: str) -> DataFrame:
    entries = partial(read_csv_rows, spark, root, "tracks_in_playlist")
    holders = one_track.stage_target_playlists(entries(mentioning=target), target)
    scores = one_track.score_partners_in_playlists(
        entries(), holders, ["pairs", "occurrences"]
    )
    winners = one_track.find_best_partner_per_method(scores).withColumnRenamed(
        "counting", "variant"
    )
    # Once staged, the two rows are known to be few, and the catalog is not shuffled to meet them.
    tracks = read_csv_rows(spark, root, "tracks")
    return one_track.with_track_names(stage(winners), tracks, target, keep=["variant"])


def run_numbered_jobs(
    spark: SparkSession,
    input_root: str,
    output_root: str | None,
    numbers: Sequence[int],
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Run some of the ``NUMBERED_JOBS`` on raw CSV files, and return their rows by ``job``.

    The variants of one analysis share a single pass over the entries.
    """
    output = resolve_output(spark, input_root, output_root)
    analyses = {
        AVERAGE: _compute_csv_averages,
        MOST_SIMILAR: partial(_find_csv_most_similar, target=target),
    }
    needed = {NUMBERED_JOBS[number][0] for number in numbers}
    results = {name: stage(analyses[name](spark, input_root)) for name in needed}

    def publish(number: int) -> DataFrame:
        analysis, variant = NUMBERED_JOBS[number]
        rows = results[analysis].filter(col("variant") == variant).drop("variant")
        write_csv(rows, join_path(output, analysis, variant))
        return rows.select(lit(number).alias("job"), "*")

    return union_all(
        run_concurrently(spark, [partial(publish, number) for number in numbers])
    )


def csv_average_job(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Compute the tracks per artist from raw CSV files, by join (job 1) and by lookup (job 3).

    Returns job and result, and writes each result below ``avg_tracks_per_artist``.
    """
    return run_numbered_jobs(spark, input_root, output_root, [1, 3])


def csv_similarity_job(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Find the target's best partner in raw CSV files, by pairs (job 2) and occurrences (job 4).

    Returns job, both tracks with their names, and the count. Writes each job's rows below
    ``most_similar_track``.
    """
    return run_numbered_jobs(spark, input_root, output_root, [2, 4], target)


def job_variant_results(
    spark: SparkSession, input_root: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Put the results of all variants of both core analyses in one table, to compare them.

    On tables without repeats the variants agree, so a difference shows how much the repeats weigh.
    Returns analysis, variant, result (the average, or the winner's score) and the ``winner``.
    """
    entries, *catalog = read_tables(
        spark, input_root, "tracks_in_playlist", "tracks", "artists"
    )
    winners = one_track.find_best_partner_per_method(
        one_track.score_partners(entries, target)
    )
    results = {
        AVERAGE: averages.average_by_variant(
            averages.count_tracks_by_artist(entries, *catalog)
        ),
        MOST_SIMILAR: winners.selectExpr(
            "counting AS variant", "double(count) AS result", "track2 AS winner"
        ),
    }
    return tagged_union(results, "analysis")
