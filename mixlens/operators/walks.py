"""Random-walk scores on the co-occurrence graph, computed without materializing the graph.

Scores propagate from items to playlists and back, so each iteration is linear in the number of
membership rows, regardless of playlist length.
"""

from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from mixlens.in_task import walk_steps
from mixlens.operators.baskets import Baskets, compute_basket_sizes
from mixlens.plans import routes
from mixlens.plans.joins import lookup
from mixlens.plans.partitioning import block_count
from mixlens.plans.routes import EDGE, Routes
from mixlens.plans.staging import run_concurrently, stage, stage_counted

# Stage the scores at this interval to limit plan size and recomputation after a failure.
ITERATIONS_PER_STAGE = 5


def _propagate_scores(
    scores: DataFrame, inbound: Routes, outbound: Routes, updates: list[Column]
) -> DataFrame:
    """Propagate scores from items to playlists and back, once per expression in ``updates``."""
    scores = scores.withColumnRenamed("item", "node")
    try:
        for iteration, update in enumerate(updates, 1):
            scores = outbound.pass_on(inbound.pass_on(scores)).withColumn(
                "score", update
            )
            if iteration % ITERATIONS_PER_STAGE == 0 or iteration == len(updates):
                scores = stage(scores)
    finally:
        inbound.release()
        outbound.release()
    return scores.withColumnRenamed("node", "item")


def _build_playlist_routes(members: DataFrame) -> tuple[DataFrame, Routes, Routes]:
    """Return the items that share a playlist, plus their inbound and outbound score routes.

    Each playlist is an intermediate node (``pool``). An item sends contributions to its pools and
    receives their totals, which include its own contributions. To cancel these self-loops, it also
    sends their negated sum through a private pool.
    """
    # Shared pools get non-negative IDs and private pools negative IDs, independent of the pids.
    pools, pool_count = stage_counted(
        compute_basket_sizes(members)
        .filter("size > 1")
        .withColumn("pool", monotonically_increasing_id())
    )
    pool_members = members.join(pools, "pid")
    senders, sender_count = stage_counted(
        pool_members.groupBy("item").agg(
            expr("1 / sum(size - 1) AS share"), expr("count(*) AS group_size")
        )
    )
    in_edges = lookup(pool_members, senders, "item").selectExpr(
        "item", "pool", "share", "group_size"
    )
    self_in_edges = senders.selectExpr("item", "-1 - item", "-group_size * share", "1")
    out_edges = pool_members.selectExpr("pool", "item", "1.0D", "size")
    self_out_edges = senders.selectExpr("-1 - item", "item", "1.0D", "1")
    route_builders = [
        partial(Routes.of, in_edges.union(self_in_edges).toDF(*EDGE), sender_count),
        partial(
            Routes.of,
            out_edges.union(self_out_edges).toDF(*EDGE),
            pool_count + sender_count,
        ),
    ]
    return senders.select("item"), *run_concurrently(
        members.sparkSession, route_builders
    )


def pagerank(baskets: Baskets, damping: float, iterations: int) -> DataFrame:
    """Compute each item's PageRank ``score``, with edges weighted by shared playlists."""
    linked_items, inbound, outbound = _build_playlist_routes(baskets.staged().members)

    # Every item gets the base score on top of its edge contributions. Isolated items get only that.
    item_count = baskets.items.count()
    total = max(item_count, 1)
    isolated_count = item_count - linked_items.count()
    base_scores = [1 / total]
    for _ in range(iterations):
        base_scores.append(
            (1 - damping + damping * isolated_count * base_scores[-1]) / total
        )

    updates = [base_score + damping * col("score") for base_score in base_scores[1:]]
    scores = _propagate_scores(
        linked_items.withColumn("score", lit(base_scores[0])),
        inbound,
        outbound,
        updates,
    )
    return (
        baskets.items.select("item")
        .join(scores, "item", "left")
        .fillna({"score": base_scores[-1]})
    )


def _bound_item_degree(baskets: Baskets) -> int:
    """Return an upper bound on the number of playlists containing any one item."""
    if "entries" not in baskets.items.columns:
        return baskets.lengths.total
    return baskets.items.agg(F.max("entries")).first()[0]


def _propagate_through_blocks(
    playlists: DataFrame, contributions: DataFrame, num_blocks: int
) -> DataFrame:
    """Propagate ``contributions`` through the playlist blocks to each item's owning partition."""
    propagate = partial(walk_steps.through_playlists, homes=num_blocks)
    return (
        playlists.groupBy("block")
        .cogroup(
            contributions.repartitionById(num_blocks, "receiver").groupBy("receiver")
        )
        .applyInArrow(
            lambda block, messages: propagate(block, messages),
            walk_steps.MESSAGE_SCHEMA,
        )
        .repartitionById(num_blocks, "receiver")
    )


def _walk_in_blocks(
    baskets: Baskets, start: int, damping: float, iterations: int
) -> DataFrame:
    """Walk cached blocks of whole playlists. Even a hot item sends only one score per block."""
    spark = baskets.members.sparkSession
    num_blocks = block_count(spark, baskets.lengths.total, routes.BLOCK_EDGES)
    playlists = (
        baskets.members.groupBy("pid")
        .agg(collect_list("item").alias("items"))
        .select(pmod(xxhash64("pid"), num_blocks).cast("int").alias("block"), "items")
        .repartitionById(num_blocks, "block")
        .sortWithinPartitions("block")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    advance = partial(walk_steps.next_gifts, start=start, damping=damping)
    finalize = partial(walk_steps.final_scores, start=start, damping=damping)
    try:
        start_degree = playlists.filter(array_contains("items", start)).count()
        contributions = spark.range(num_blocks, numPartitions=1).select(
            col("id").cast("int").alias("receiver"),
            lit(walk_steps.serialize_contribution(start, 1 / start_degree)).alias(
                "parcel"
            ),
        )
        for iteration in range(1, iterations):
            by_receiver = _propagate_through_blocks(
                playlists, contributions, num_blocks
            ).groupBy("receiver")
            contributions = by_receiver.applyInArrow(
                lambda messages: advance(messages), walk_steps.MESSAGE_SCHEMA
            )
            if iteration % ITERATIONS_PER_STAGE == 0:
                contributions = stage(contributions)
        by_receiver = _propagate_through_blocks(
            playlists, contributions, num_blocks
        ).groupBy("receiver")
        return stage(
            by_receiver.applyInArrow(
                lambda messages: finalize(messages), "item long, score double"
            )
        )
    finally:
        playlists.unpersist()


def walk_with_restart(
    baskets: Baskets, start: str, damping: float, iterations: int
) -> DataFrame:
    """Compute a ``score`` for each item reached by a random walk restarting at URI ``start``."""
    initial_scores = baskets.item_of(start).selectExpr("item", "1.0D AS score")
    start_row = initial_scores.first()
    if start_row is None or iterations < 1:
        return initial_scores
    if baskets.lengths.largest <= max(routes.BLOCK_EDGES):
        return _walk_in_blocks(baskets, start_row.item, damping, iterations)
    members = baskets.staged().members

    def build_uniform_routes(sender: str, receiver: str, max_degree: int) -> Routes:
        edges = members.select(sender, receiver).toDF("node", "receiver")
        return Routes.evenly(edges, baskets.lengths.total, max_degree)

    route_builders = [
        partial(build_uniform_routes, "item", "pid", _bound_item_degree(baskets)),
        partial(build_uniform_routes, "pid", "item", baskets.lengths.largest),
    ]
    inbound, outbound = run_concurrently(members.sparkSession, route_builders)
    restart = when(col("node") == start_row.item, 1 - damping).otherwise(0)
    return _propagate_scores(
        initial_scores,
        inbound,
        outbound,
        [restart + damping * col("score")] * iterations,
    )
