"""Split groups and ranges of any size into arrays of bounded length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, explode, least, lit, sequence

from mixlens.plans.joins import lookup
from mixlens.plans.partitioning import get_parallelism

# Target array lengths for ``explode_range`` and ``split_groups_into_tiles``, respectively.
RANGE_CHUNK = 4096
GROUP_TILE = 512


def explode_range(rows: DataFrame, last: Column, name: str) -> DataFrame:
    """Explode each row over the range 1 to ``last`` (>= 1), in chunks to avoid one large array."""
    starts = sequence(
        lit(1).cast("long"), last.cast("long"), lit(RANGE_CHUNK).cast("long")
    )
    start = col("_start")
    return (
        rows.withColumn("_start", explode(starts))
        .withColumn(
            name, explode(sequence(start, least(start + (RANGE_CHUNK - 1), last)))
        )
        .drop("_start")
    )


def split_groups_into_tiles(
    rows: DataFrame, group: Sequence[str], member_col: str
) -> DataFrame:
    """Split groups into bounded arrays, returning the ``group`` columns, tiles, tile and members.

    ``rows`` must have a ``group_size`` column, which determines each group's number of ``tiles``.
    """
    num_tiles = f"ceil(group_size / {GROUP_TILE})"
    tiled = rows.selectExpr(
        "*",
        f"{num_tiles} AS tiles",
        f"pmod(xxhash64({member_col}), {num_tiles}) AS tile",
    )
    return tiled.groupBy(*group, "tiles", "tile").agg(
        collect_list(member_col).alias("members")
    )


def expand_links(links: DataFrame, tiles: DataFrame) -> DataFrame:
    """Expand links between groups into links between their members, with member1 < member2.

    ``tiles`` is the output of ``split_groups_into_tiles`` with a single key column, ``group``.
    ``links`` has group1, group2, group_size1 and group_size2; other columns are passed through.
    A self-link emits each pair of the group's members once. Each pair of tiles is a separate unit
    of work, so the output of a very large group is distributed across all tasks.
    """
    passthrough_cols = [name for name in links.columns if not name.startswith("group")]
    for side in "12":
        join_keys = [f"group{side}", f"tile{side}"]
        last_tile = f"ceil(group_size{side} / {GROUP_TILE}) - 1"
        links = links.selectExpr(
            "*", f"explode(sequence(0L, {last_tile})) AS tile{side}"
        )
        members = tiles.select("group", "tile", "members").toDF(
            *join_keys, f"members{side}"
        )
        links = lookup(links, members, join_keys)
    return (
        links.repartition(
            get_parallelism(links.sparkSession), "group1", "tile1", "group2", "tile2"
        )
        .selectExpr("*", "explode(members1) AS one")
        .selectExpr("*", "explode(members2) AS other")
        .filter("group1 != group2 OR one < other")
        .selectExpr(
            "least(one, other) AS member1",
            "greatest(one, other) AS member2",
            *passthrough_cols,
        )
    )
