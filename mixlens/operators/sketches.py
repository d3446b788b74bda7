"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from mixlens.operators.playlists import contents, get_max_followers
from mixlens.plans.joins import tagged_union

# 2 ** 13 HyperLogLog registers give a standard error of about 1.2% in at most 8 KB.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_reach_sketches(artist_playlists: DataFrame) -> DataFrame:
    """Aggregate (artist_uri, pid) rows into one HyperLogLog ``sketch`` of pids per artist."""
    return (
        artist_playlists.filter(col("artist_uri").isNotNull())
        .groupBy("artist_uri")
        .agg(hll_sketch_agg("pid", SKETCH_BITS).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's distinct playlist count by merging sketches, which may overlap."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy("artist_uri").agg(estimate.alias("playlists"))


def compute_playlist_quantiles(
    entries: DataFrame, playlists: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of playlist length, follower count and playlists per track."""
    measures = {
        "length": entries.groupBy("pid").count().select("count"),
        "followers": get_max_followers(playlists)
        .select(col("followers").cast("long"))
        .dropna(),
        "popularity": contents(entries).groupBy("track_uri").count().select("count"),
    }
    values = tagged_union(
        {name: df.toDF("value") for name, df in measures.items()}, "measure"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        values.groupBy("measure")
        .agg(
            lit(list(percentiles)).alias("percentile"),
            count("*").alias("population"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .select("measure", "population", inline(arrays_zip("percentile", "estimate")))
        .select("measure", "percentile", "population", "estimate")
    )
