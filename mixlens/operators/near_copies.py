"""Find near-duplicate playlists by Jaccard similarity without an all-pairs comparison.

1. Deduplicate exact copies, so a heavily copied playlist adds no cost until its pairs are emitted.
2. Use MinHash LSH banding (Broder, 1997) to hash likely matches into the same bucket.
3. Split large buckets by prefix filtering on each playlist's rarest tracks, which adds no false
   negatives (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search").
4. Verify the remaining candidates by computing their exact overlap.

Intermediate pairs are (group1, group2), where each value is the first pid in a group of exact
duplicates.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from mixlens.operators.baskets import compute_item_popularity, compute_basket_sizes
from mixlens.operators.copies import group_by_content, with_group_size
from mixlens.plans.joins import lookup
from mixlens.plans.ranking import with_group_row_number
from mixlens.plans.staging import stage, stage_counted
from mixlens.plans.tiles import expand_links, split_groups_into_tiles

# MinHash values per playlist, and the probability of missing a pair exactly at the threshold.
NUM_MINHASHES = 96
MAX_FALSE_NEGATIVE_RATE = 0.01
# Buckets with more playlists than this are split by prefix filtering.
SMALL_BUCKET = 64


def choose_band_layout(min_jaccard: float) -> tuple[int, int]:
    """Return the most selective (bands, hashes per band) within the false negative limit."""
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")

    def count_bands(width: int) -> int:
        if min_jaccard == 1:
            return 1
        return math.ceil(
            math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-(min_jaccard**width))
        )

    valid_widths = (
        width for width in range(1, 17) if count_bands(width) * width <= NUM_MINHASHES
    )
    width = max(valid_widths, default=1)
    return count_bands(width), width


def _assign_lsh_buckets(members: DataFrame, min_jaccard: float) -> DataFrame:
    """Assign each pid to one LSH ``bucket`` per band."""
    num_bands, width = choose_band_layout(min_jaccard)
    minhashes_sql = ", ".join(
        f"min(xxhash64(band * {width} + {i}, item))" for i in range(width)
    )
    return (
        # Co-locate each playlist's rows so partial aggregation finishes nearly all MinHash values.
        members.hint("rebalance", "pid")
        .selectExpr("pid", "item", f"explode(sequence(0, {num_bands - 1})) AS band")
        .groupBy("pid", "band")
        .agg(expr(f"xxhash64({minhashes_sql}) AS bucket"))
        .drop("band")
    )


def _find_pairs_in_small_buckets(bucketed: DataFrame) -> DataFrame:
    return (
        bucketed.groupBy("bucket")
        .agg(collect_list("pid").alias("pids"))
        .selectExpr("explode(pids) AS group1", "pids")
        .selectExpr("group1", "explode(pids) AS group2")
        .filter("group1 < group2")
    )


def _select_prefix_items(members: DataFrame, min_jaccard: float) -> DataFrame:
    """Select a prefix of each playlist's rarest items, long enough to overlap any match's prefix.

    The smaller of two similar playlists must share a higher fraction of its items than the larger.
    Each playlist therefore gets two prefixes: a short one flagged ``as_smaller`` and a longer one.
    """
    with_popularity = lookup(
        members.select("pid", "item"), compute_item_popularity(members), "item"
    )
    ranked = with_group_row_number(
        with_popularity, ["pid"], ["popularity", "item"], "place"
    )
    overlap_ratio = when(col("as_smaller"), 2 / (1 + 1 / min_jaccard)).otherwise(
        min_jaccard
    )
    # The epsilon prevents floating-point rounding from truncating a prefix.
    min_overlap = overlap_ratio * col("size") * (1 - 1e-12)
    return (
        lookup(ranked, compute_basket_sizes(members), "pid")
        .withColumn("as_smaller", explode(lit([True, False])))
        .filter(col("place") <= col("size") - min_overlap + 1)
        .select("pid", "item", "as_smaller")
    )


def _find_pairs_in_large_buckets(
    bucketed: DataFrame, members: DataFrame, min_jaccard: float
) -> DataFrame:
    """Find pairs that share a bucket and a prefix item (see ``_select_prefix_items``)."""
    bucket_members = stage(
        lookup(members, bucketed.select("pid").distinct(), "pid", "left_semi")
    )
    prefixes = stage(
        lookup(
            _select_prefix_items(bucket_members, min_jaccard), bucketed, "pid"
        ).selectExpr(
            "pid", "struct(xxhash64(bucket, item) AS key, as_smaller) AS group"
        )
    )
    groups = stage(prefixes.groupBy("group").agg(count("*").alias("group_size")))
    smaller = _alias_link_side(groups.filter("group.as_smaller"), 1, "group.key")
    larger = _alias_link_side(groups.filter("NOT group.as_smaller"), 2, "group.key")
    links = smaller.join(larger.filter("group_size2 > 1"), "key").drop("key")
    pairs = expand_links(
        links,
        split_groups_into_tiles(lookup(prefixes, groups, "group"), ["group"], "pid"),
    )
    return pairs.toDF("group1", "group2").filter("group1 < group2")


def _alias_link_side(groups: DataFrame, side: int, *extra_exprs: str) -> DataFrame:
    """Alias the group columns as one side of a link, in the schema ``expand_links`` expects."""
    return groups.selectExpr(
        f"group AS group{side}", f"group_size AS group_size{side}", *extra_exprs
    )


def candidates(members: DataFrame, min_jaccard: float) -> DataFrame:
    """Generate distinct candidate pairs of pids, with group1 < group2."""
    bucketed = stage(_assign_lsh_buckets(members, min_jaccard))
    is_large = col("count") > SMALL_BUCKET
    bucket_sizes, num_large = stage_counted(
        bucketed.groupBy("bucket").count().filter("count > 1"), is_large
    )
    bucketed = lookup(bucketed, bucket_sizes, "bucket")
    pairs = _find_pairs_in_small_buckets(bucketed.filter(~is_large))
    if num_large:
        large_bucket_pairs = _find_pairs_in_large_buckets(
            bucketed.filter(is_large), members, min_jaccard
        )
        pairs = pairs.union(large_bucket_pairs)
    return pairs.distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, members: DataFrame, min_jaccard: float
) -> DataFrame:
    """Count each candidate pair's ``shared`` items and keep pairs that meet ``min_jaccard``."""

    def get_side_members(side: str) -> DataFrame:
        side_members = members.selectExpr(f"pid AS {side}", "item")
        return lookup(side_members, pairs.select(side).distinct(), side, "left_semi")

    return (
        lookup(
            get_side_members("group1").join(pairs, "group1"),
            get_side_members("group2"),
            ["group2", "item"],
        )
        .groupBy(*pairs.columns)
        .agg(count("*").alias("shared"))
        .withColumn("jaccard", expr("shared / (size1 + size2 - shared)"))
        .filter(col("jaccard") >= min_jaccard)
        .drop("size1", "size2")
    )


def find_similar_playlists(
    members: DataFrame, min_jaccard: float, min_tracks: int
) -> DataFrame:
    """Find pairs pid1 < pid2 that meet ``min_jaccard``, with exact ``shared`` and ``jaccard``."""
    groups = with_group_size(
        group_by_content(members).filter(col("size") >= min_tracks)
    )
    groups = stage(groups.withColumnRenamed("first_pid", "group"))
    representatives = groups.filter("pid = group")

    pairs = candidates(
        lookup(members, representatives, "pid", "left_semi"), min_jaccard
    )
    for side in (1, 2):
        pairs = lookup(
            pairs,
            _alias_link_side(representatives, side, f"size AS size{side}"),
            f"group{side}",
        )
    size_filter = least("size1", "size2") / greatest("size1", "size2") >= min_jaccard
    similar_pairs = _verify_candidate_pairs(
        stage(pairs.filter(size_filter)), members, min_jaccard
    )

    self_link_exprs = (
        "group AS group2",
        "group_size AS group_size2",
        "size AS shared",
        "1.0D AS jaccard",
    )
    links = stage(
        similar_pairs.unionByName(
            _alias_link_side(
                representatives.filter("group_size > 1"), 1, *self_link_exprs
            )
        )
    )
    expanded = expand_links(links, split_groups_into_tiles(groups, ["group"], "pid"))
    return expanded.toDF("pid1", "pid2", "shared", "jaccard")
