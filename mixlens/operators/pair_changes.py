"""Compute co-occurrence count deltas when playlists are replaced by new versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from mixlens.operators.baskets import Baskets
from mixlens.operators.cooccurrence import explode_pair_lists, build_pair_lists
from mixlens.plans.joins import lookup, union_all
from mixlens.plans.partitioning import measure_spread
from mixlens.plans.staging import stage


def _build_signed_baskets(
    old_entries: DataFrame, new_entries: DataFrame, items: DataFrame
) -> DataFrame:
    """Build an old (-1) and a new (+1) basket per playlist, flagging items in both as ``kept``."""
    signed_entries = union_all(
        entries.select("pid", col("track_uri").alias("uri"), lit(sign).alias("sign"))
        for entries, sign in ((old_entries, -1), (new_entries, 1))
    )
    return (
        lookup(signed_entries, items, "uri")
        .groupBy("pid", "item")
        .agg(array_distinct(array(F.min("sign"), F.max("sign"))).alias("signs"))
        .selectExpr(
            "pid", "item", "size(signs) = 2 AS kept", "explode(signs) AS copies"
        )
        .withColumn("pid", struct("pid", "copies"))
    )


def compute_pair_count_deltas(
    old_entries: DataFrame, new_entries: DataFrame, items: DataFrame, max_item_id: int
) -> DataFrame:
    """Return pairs item < partner with a non-zero ``difference`` between new and old counts.

    Pairs are generated only from added and removed tracks, so a small edit to a long playlist is
    cheap and an unchanged version generates none. A pair of two changed tracks is emitted twice. A
    pair with an unchanged track is emitted once, so it gets double weight and the sum is halved.

    ``items`` (uri, item) must map every track in both versions to an ID of at most ``max_item_id``.
    """
    members = stage(_build_signed_baskets(old_entries, new_entries, items)).selectExpr(
        "pid",
        "item",
        "copies",
        "if(kept, 2, 1) AS repeats",
        "if(kept, NULL, 1) AS depth",
    )
    baskets = Baskets(
        members, items, max_item_id, measure_spread(members, "pid"), is_staged=True
    )
    pairs = explode_pair_lists(build_pair_lists(baskets, ["occurrences"]))
    return (
        pairs.groupBy(least("item", "partner"), greatest("item", "partner"))
        .agg(expr("sum(occurrences) DIV 2"))
        .toDF("item", "partner", "difference")
        .filter("difference != 0")
    )
