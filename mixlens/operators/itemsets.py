"""Frequent itemset mining over playlist tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, desc, explode, lit, sort_array

from mixlens.operators.baskets import compute_basket_sizes, build_track_baskets
from mixlens.operators.cooccurrence import count_shared_playlists
from mixlens.operators.copies import deduplicate_playlists
from mixlens.plans.joins import lookup, union_all
from mixlens.plans.staging import stage, stage_counted


def _item_columns(size: int) -> list[str]:
    return [f"item{index}" for index in range(size)]


def _generate_candidates(frequent_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate the itemsets of ``size`` items whose subsets of ``size - 1`` are all frequent."""
    item_cols = _item_columns(size)
    subsets = frequent_itemsets.select(*item_cols[:-1])
    candidates = lookup(subsets, subsets.toDF(*item_cols[1:]), item_cols[1:-1])
    for excluded_col in item_cols[1:-1]:
        subset_cols = [name for name in item_cols if name != excluded_col]
        candidates = lookup(
            candidates, subsets.toDF(*subset_cols), subset_cols, "left_semi"
        )
    return candidates


def _stage_candidate_members(members: DataFrame, triples: DataFrame) -> DataFrame:
    """Stage the (pid, item, copies) rows that can support candidate triples or larger itemsets.

    All later joins shuffle these rows, so playlists that differ only in non-candidate tracks are
    deduplicated.
    """
    items = stage(
        triples.select(explode(array(*_item_columns(3))).alias("item")).distinct()
    )
    candidate_members = stage(
        lookup(members.select("pid", "item"), items, "item", "left_semi")
    )
    eligible_members = lookup(
        candidate_members,
        compute_basket_sizes(candidate_members).filter("size >= 3"),
        "pid",
        "left_semi",
    )
    return stage(deduplicate_playlists(stage(eligible_members)))


def _extend_prefix_matches(
    matches: DataFrame, itemsets: DataFrame, members: DataFrame, size: int
) -> DataFrame:
    """Extend playlist matches on itemset prefixes from ``size - 1`` items to ``size`` items."""
    *prefix_cols, last_col = _item_columns(size)
    extensions = lookup(
        matches, itemsets.select(*prefix_cols, last_col).distinct(), prefix_cols
    )
    last_items = members.selectExpr("pid", f"item AS {last_col}")
    return lookup(extensions, last_items, ["pid", last_col])


def find_frequent_track_sets(
    entries: DataFrame, min_playlists: int, max_size: int
) -> DataFrame:
    """Find frequent sets of 2 to ``max_size`` tracks, returning track_set, set_size and playlists.

    Itemsets are extended one track at a time, from least to most frequent (Zaki's Eclat).
    Playlists are only matched against candidates, never expanded into all of their subsets, and
    duplicate playlists are matched once.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    baskets = build_track_baskets(
        entries, min_playlists, order=[desc("entries"), "uri"]
    ).staged()
    pairs = count_shared_playlists(baskets, min_shared=min_playlists, once=True)
    itemsets_by_size = {
        2: stage(pairs.selectExpr("partner AS item0", "item AS item1", "playlists"))
    }
    for size in range(3, max_size + 1):
        candidates, candidate_count = stage_counted(
            _generate_candidates(itemsets_by_size[size - 1], size)
        )
        if not candidate_count:
            break
        if size == 3:
            members = _stage_candidate_members(baskets.members, candidates)
            matches = _extend_prefix_matches(
                members.withColumnRenamed("item", "item0"), candidates, members, 2
            )
        matches = _extend_prefix_matches(matches, candidates, members, size)
        if size < max_size:
            matches = stage(matches)
        support_counts = matches.groupBy(*_item_columns(size)).agg(
            F.sum("copies").alias("playlists")
        )
        itemsets_by_size[size] = stage(
            support_counts.filter(col("playlists") >= min_playlists)
        )

    return union_all(
        baskets.to_uris(
            itemsets, **{name: name for name in _item_columns(size)}
        ).select(
            array_join(sort_array(array(*_item_columns(size))), " ").alias("track_set"),
            lit(size).alias("set_size"),
            "playlists",
        )
        for size, itemsets in itemsets_by_size.items()
    )
