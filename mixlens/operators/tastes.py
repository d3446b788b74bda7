"""Cluster playlists by running k-means on their artist frequency vectors."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from mixlens.in_task import nearest_centres
from mixlens.operators.catalog import get_track_artists
from mixlens.plans.joins import lookup, stage_dimension
from mixlens.plans.partitioning import block_count
from mixlens.plans.ranking import with_row_number
from mixlens.plans.staging import stage, stage_counted, stage_with_metrics

log = logging.getLogger(__name__)

# Target (min, max) number of non-zero vector elements per block.
BLOCK_CELLS = (100_000, 2_000_000)


def build_artist_vectors(
    entries: DataFrame, tracks: DataFrame, max_dimensions: int
) -> DataFrame:
    """Return each pid's distinct_artists and its L2-normalised vector of entry counts per artist.

    Vectors are sparse, with ascending indices in ``slots`` and values in ``shares``. Artists share
    an index only if there are more than ``max_dimensions`` of them, which bounds the centroid size.
    """
    track_artists = stage(get_track_artists(tracks))
    artists = with_row_number(
        track_artists.select("artist_uri").distinct(), ["artist_uri"], "number"
    )
    artists, num_artists = stage_counted(artists)
    if num_artists > max_dimensions:
        log.warning(
            "%d artists share %d dimensions; raise max_dimensions",
            num_artists,
            max_dimensions,
        )
    num_dimensions = max(1, min(num_artists, max_dimensions))
    squared_counts = (
        lookup(
            entries,
            stage_dimension(lookup(track_artists, artists, "artist_uri")),
            "track_uri",
        )
        .groupBy("pid", expr(f"int(number % {num_dimensions}) AS slot"))
        .agg(
            expr("pow(count(*), 2) AS square"),
            count_distinct("number").alias("artists"),
        )
        .groupBy("pid")
        .agg(
            F.sum("artists").alias("distinct_artists"),
            F.sum("square").alias("squares"),
            sort_array(collect_list(struct("slot", "square"))).alias("cells"),
        )
    )
    # Use a single division of exact values so proportional counts give bit-identical vectors.
    normalised = transform("cells.square", lambda square: sqrt(square / col("squares")))
    return squared_counts.select(
        "pid",
        "distinct_artists",
        col("cells.slot").alias("slots"),
        normalised.cast("array<float>").alias("shares"),
    )


def _pack_blocks(vectors: DataFrame, num_nonzeros: int) -> DataFrame:
    """Pack the vectors into one row per block, in the format ``nearest_centres`` expects."""
    num_blocks = block_count(vectors.sparkSession, num_nonzeros, BLOCK_CELLS)
    return (
        vectors.withColumn("block", expr(f"int(pmod(xxhash64(pid), {num_blocks}))"))
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .agg(
            collect_list(struct(*vectors.columns, size("slots").alias("length"))).alias(
                "mix"
            )
        )
        .select(
            "mix.pid", "mix.distinct_artists", "mix.length", "mix.slots", "mix.shares"
        )
        .withColumns({name: flatten(name) for name in ("slots", "shares")})
    )


def _compute_centroids(partial_sums: DataFrame) -> tuple[DataFrame, int]:
    """Sum (cluster, slot, total) rows and return the staged ``centres`` and their checksum."""
    clusters = (
        partial_sums.groupBy("cluster", "slot")
        .agg(expr("float(sum(total)) AS total"))
        .groupBy("cluster")
        .agg(
            collect_list(struct("slot", "total")).alias("cells"),
            expr("bit_xor(xxhash64(cluster, slot, total)) AS checksum"),
        )
        .selectExpr(
            "(cluster, cells.slot AS slots, cells.total AS totals) AS one", "checksum"
        )
    )
    model = clusters.selectExpr(
        "sort_array(collect_list(one)) AS centres", "bit_xor(checksum) AS checksum"
    )
    staged, metrics = stage_with_metrics(model, checksum=F.max("checksum"))
    return staged.select("centres"), metrics["checksum"]


def cluster_playlists(
    vectors: DataFrame, num_clusters: int, max_iterations: int, seed: int
) -> DataFrame:
    """Run k-means on ``build_artist_vectors`` output; return pid, distinct_artists and cluster_id.

    Centroid dimensionality grows with the catalog, so centroids are stored as sparse vectors in a
    staged table that each task reads directly. They are never collected or broadcast.
    """
    vectors, metrics = stage_with_metrics(
        vectors, playlists=count("*"), cells=F.sum(size("slots"))
    )
    if metrics["playlists"] < 2 or num_clusters < 2:
        return vectors.select("pid", "distinct_artists", lit(0).alias("cluster_id"))
    blocks = stage(_pack_blocks(vectors, metrics["cells"])).hint("shuffle_replicate_nl")

    # Sparse vectors are roughly equidistant, so k-means++ style initialisation would not help.
    sample = vectors.orderBy(xxhash64(lit(seed), "pid"), "pid").limit(num_clusters)
    initial_vectors = sample.agg(
        expr("sort_array(collect_set(struct(slots, shares))) AS mixes")
    )
    arrays_sql = f"array_append(mix.slots, {nearest_centres.CLUSTER_SIZE_INDEX}), array_append(mix.shares, 1F)"
    centroids, checksum = _compute_centroids(
        initial_vectors.selectExpr("posexplode(mixes) AS (cluster, mix)").selectExpr(
            "cluster", f"inline(arrays_zip({arrays_sql})) AS (slot, total)"
        )
    )
    for _ in range(max_iterations):
        partial_sums = blocks.crossJoin(centroids).mapInArrow(
            nearest_centres.partial_totals, "cluster int, slot int, total double"
        )
        previous_checksum = checksum
        centroids, checksum = _compute_centroids(partial_sums)
        if checksum == previous_checksum:
            break
    return blocks.crossJoin(centroids).mapInArrow(
        nearest_centres.memberships, "pid long, distinct_artists long, cluster_id int"
    )
