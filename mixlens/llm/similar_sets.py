"""Cluster similar sets from LSH buckets without an all-pairs comparison within each bucket.

Any two similar members of a bucket end up in the same component, and every edge is verified. This
takes two steps, whose cost scales with the member count even if one bucket holds a third of them:

1. Compare each member with its bucket's *pivot*, the most representative member.
2. Two members that are not both similar to the pivot can only be similar to each other if their
   differences from it overlap. Members still in different components are therefore joined on their
   rarest differences, as in prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins
   for near duplicate detection"), and only those candidate pairs are verified. Small pivot groups
   are compared pairwise, which is cheaper than prefix filtering. Variants of one text co-occur
   under many pivots, but only need to be matched under the largest.

With a threshold of p / q, sets X and Y are similar if (q + p) |X xor Y| <= (q - p) (|X| + |Y|).
Let D be a member's symmetric difference with the pivot, and its *excess* be
(q + p) |D| - (q - p) |X|. The condition becomes: 2 (q + p) |Dx and Dy| >= the sum of both excesses.
No excess is below the pivot's, so a sum of at most 0 means step 1 already connected both members.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from mixlens.llm.union_find import find, union_components
from mixlens.plans.joins import lookup, union_all
from mixlens.plans.staging import stage, stage_with_metrics

# Maximum number of unresolved members per pivot for direct pairwise comparison.
SMALL_GROUP_LIMIT = 32


class JaccardVerifier:
    """Check the exact Jaccard similarity of two texts' distinct ``shingles`` against a threshold."""

    def __init__(self, threshold: float, shingles: Callable[[Column], Column]):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self.cost = lit(ratio.denominator + ratio.numerator).cast("long")
        self.allowance = lit(ratio.denominator - ratio.numerator).cast("long")
        self.shingles = shingles

    def compare(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute the symmetric ``differences`` of (node, other) pairs and each node's ``excess``.

        A pair is ``similar`` if the excess is at most ``leeway``, which is (q - p) |other|.
        """
        for side in ("node", "other"):
            pairs = lookup(pairs, texts.toDF(side, f"{side}_text"), side, "left")
        shingle_sets = pairs.select(
            "node",
            "other",
            self.shingles(col("node_text")).alias("own"),
            self.shingles(col("other_text")).alias("others"),
        )
        pair_diffs = shingle_sets.selectExpr(
            "node",
            "other",
            "size(own) AS size",
            "size(others) AS other_size",
            "concat(array_except(own, others), array_except(others, own)) AS differences",
        )
        excess = self.cost * size("differences") - self.allowance * col("size")
        max_excess = self.allowance * col("other_size")
        result_cols = {
            "excess": excess,
            "leeway": max_excess,
            "similar": excess <= max_excess,
        }
        return pair_diffs.withColumns(result_cols).drop("size", "other_size")

    def suffices(self, overlap: Column) -> Column:
        """Check whether sharing ``overlap`` differences would make two members similar.

        Reads the ``excess`` and ``other_excess`` columns.
        """
        return 2 * self.cost * overlap >= col("excess") + col("other_excess")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """Drop singleton buckets and add each remaining bucket's row count as ``members``."""
    sizes = (
        buckets.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    return buckets.join(stage(sizes).hint("shuffle_hash"), "bucket")


def _node_window() -> WindowSpec:
    """Return a window partitioned by node, with its hash first because structs are slow to sort."""
    return Window.partitionBy(F.hash("node"), "node")


def _build_pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each node with the pivots of its buckets, as ``other``.

    A text with many variants falls in the largest buckets, so the pivot is the member with the
    highest total bucket size.
    """
    sized_buckets = buckets if "members" in buckets.columns else shared_buckets(buckets)
    total_size = F.sum("members").over(_node_window())
    members = stage(
        sized_buckets.select("bucket", "node", (-total_size).alias("rank")), hashes=True
    )
    pivots = members.groupBy("bucket").agg(
        F.min(struct("rank", "node"))["node"].alias("other")
    )
    pairs = lookup(members, pivots, "bucket", "left")
    return pairs.filter("NOT node <=> other").select("node", "other").distinct()


def _shared_differences(members: DataFrame) -> DataFrame:
    """Return a row for each ``trait`` that a member shares with a member of another component.

    A trait groups differences that occur in exactly the same members, such as the shingles around
    one changed word, so only one of them needs to be joined. ``reach`` is the cumulative count of a
    member's differences in this trait and all more frequent ones.
    """
    member_cols = ["member", "root", "is_root", "excess", "leeway"]
    member_diffs = (
        members.withColumn("is_root", expr("node = root"))
        .select(*member_cols, "other", explode("differences").alias("shingle"))
        .select(*member_cols, xxhash64("other", "shingle").alias("difference"))
    )
    diff_stats = member_diffs.groupBy("difference").agg(
        count("*").alias("holders"),
        bit_xor(xxhash64("member")).alias("trait"),
        expr("min(xxhash64(root)) != max(xxhash64(root)) AS open"),
    )
    diff_groups = (
        diff_stats.filter("open")
        .groupBy("holders", "trait")
        .agg(F.min("difference").alias("difference"), count("*").alias("weight"))
    )
    frequency_window = Window.partitionBy("member").orderBy(desc("holders"), "trait")
    return member_diffs.join(diff_groups.hint("shuffle_hash"), "difference").select(
        *member_cols, "trait", F.sum("weight").over(frequency_window).alias("reach")
    )


def _pairs_by_rare_differences(members: DataFrame, test: JaccardVerifier) -> DataFrame:
    """Generate cross-component candidate pairs by prefix filtering on the members' differences.

    Two members' overlap is bounded by the smaller ``reach`` of their rarest shared ``trait``. The
    member with the larger excess, which must exceed the pivot's ``leeway``, probes the index.
    Entries with identical filter inputs share an index key and are checked once, so a probe does
    not scan a large component. Roots omit their id from the key, so the same holds for the many
    singleton components.
    """
    shared_diffs = stage(_shared_differences(members))
    key_cols = ["trait", "under", "other_excess", "other_reach"]
    min_excess_sum = expr("excess + greatest(excess, leeway + 1)")
    prefix_index = (
        shared_diffs.filter(2 * test.cost * col("reach") >= min_excess_sum)
        .selectExpr("trait", "if(is_root, NULL, root)", "excess", "reach", "member")
        .toDF(*key_cols, "partner")
    )
    probes = shared_diffs.filter("excess > leeway")
    candidates = probes.join(prefix_index.select(key_cols).distinct(), "trait").filter(
        expr("NOT root <=> under AND other_excess <= excess")
        & test.suffices(least("reach", "other_reach"))
    )
    # Use a struct for a null-safe join: null keys never match, but null struct fields do.
    join_key = struct(*key_cols).alias("kind")
    matched = lookup(
        candidates.select(join_key, "member"),
        prefix_index.select(join_key, "partner"),
        "kind",
    )
    pairs = (
        matched.filter("NOT member <=> partner").select("member", "partner").distinct()
    )
    other_cols = (
        f"{name} AS other_{name}" for name in ("root", "excess", "differences")
    )
    partners = members.selectExpr("member AS partner", *other_cols)
    return (
        pairs.join(members, "member")
        .join(partners, "partner")
        .filter("root != other_root")
    )


def _build_small_group_pairs(members: DataFrame, test: JaccardVerifier) -> DataFrame:
    """Pair each pivot's members with its unresolved (``stray``) members in other components.

    Pairs are pruned if either side has too few differences to reach the required overlap.
    """
    other_cols = (
        f"{name} AS other_{name}" for name in ("root", "excess", "differences")
    )
    unresolved = members.filter("stray").selectExpr("other", *other_cols)
    pairs = members.join(unresolved.hint("shuffle_hash"), "other")
    is_canonical_pair = expr("root < other_root OR root > other_root AND NOT stray")
    max_overlap = least(size("differences"), size("other_differences"))
    return pairs.filter(is_canonical_pair & test.suffices(max_overlap))


def _find_unresolved_members(member_roots: DataFrame) -> DataFrame:
    """Return (member, root, stray, few) rows for pivots that may still connect components.

    A node's ``home`` is its largest pivot, and nodes with the same home are matched there. Each
    pivot can therefore skip pairs within ``guests``, its largest subset of members that share a
    different home. The remaining members are unresolved and flagged ``stray``; ``few`` is true if
    the pivot has at most ``SMALL_GROUP_LIMIT`` of them.
    """
    pivots = member_roots.groupBy("other").agg(
        expr("min(root) != max(root) AS open"), count("*").alias("size")
    )
    largest_pivot = F.max(struct("size", "other")).over(_node_window())["other"]
    assignments = stage(
        lookup(member_roots, pivots.filter("open"), "other").withColumn(
            "home", largest_pivot
        )
    )
    external_counts = (
        assignments.filter("home != other").groupBy("other", "home").count()
    )
    largest_subsets = external_counts.groupBy("other").agg(
        F.max(struct("count", "home")).alias("guests")
    )
    unresolved_count = expr("size - nvl(guests.count, 0)")
    is_unresolved = expr("NOT home <=> guests.home AS stray")
    return (
        lookup(assignments, largest_subsets, "other", "left")
        .filter(unresolved_count > 0)
        .select(
            "member",
            "root",
            is_unresolved,
            (unresolved_count <= SMALL_GROUP_LIMIT).alias("few"),
        )
    )


def _find_remaining_edges(
    comparisons: DataFrame, forest: DataFrame, test: JaccardVerifier
) -> DataFrame | None:
    """Find edges between the roots of similar members that share a pivot but not a component."""
    member_roots = stage(
        find(comparisons.select("member", "node", "other"), forest, "node", "root")
    )
    members, counts = stage_with_metrics(
        comparisons.join(
            _find_unresolved_members(member_roots).hint("shuffle_hash"), "member"
        ),
        few=count_if("few"),
        many=count_if(~col("few")),
    )
    pairs = []
    if counts["few"]:
        pairs.append(_build_small_group_pairs(members.filter("few"), test))
    if counts["many"]:
        pairs.append(_pairs_by_rare_differences(members.filter("NOT few"), test))
    if not pairs:
        return None
    is_similar = test.suffices(
        size(array_intersect("differences", "other_differences"))
    )
    return stage(
        union_all(pairs)
        .filter(is_similar)
        .selectExpr("root AS node", "other_root AS other")
    )


def find_similar_groups(
    buckets: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    test: JaccardVerifier,
) -> DataFrame:
    """Connect the nodes that share a bucket and pass ``test``; return the union-find forest.

    Args:
        buckets: (bucket, node) rows, which should be cheap to scan twice. If they already have the
            bucket size in ``members``, as from ``shared_buckets``, they are scanned only once.
        fetch_texts: Maps a DataFrame of distinct nodes to (node, text) rows. Called once, and only
            for nodes that share a bucket.
    """
    pairs = stage(_build_pivot_pairs(buckets))
    nodes = pairs.select(explode(array("node", "other")).alias("node")).distinct()
    texts = stage(fetch_texts(nodes).select("node", "text"))
    comparisons = stage(
        test.compare(pairs, texts).withColumn("member", monotonically_increasing_id()),
        hashes=True,
    )
    forest = union_components(comparisons.filter("similar").select("node", "other"))
    edges = _find_remaining_edges(comparisons, forest, test)
    return forest if edges is None else union_components(edges, forest)
