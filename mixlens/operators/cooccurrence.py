"""Exact co-occurrence counts of all items, for playlists of any length.

Playlists are converted to stripes (see ``plans.stripes``) according to their size:

* A regular playlist is packed into one row, and its cells are emitted for each of its items.
* A long playlist is split into tiles, and each pair of tiles is processed independently.
* An oversized playlist, whose pairs would far outnumber the table's rows, produces no stripes.
  Instead, each item carries a profile of its repeat counts in all oversized playlists, which
  completes the count of every pair that also co-occurs elsewhere. For pairs that co-occur only in
  oversized playlists, items with equal profiles are interchangeable, so only one representative of
  each equivalence class is paired.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from mixlens.operators.baskets import (
    Baskets,
    compute_item_popularity,
    compute_basket_sizes,
)
from mixlens.operators.target import COUNTING_METHODS
from mixlens.plans.joins import hint_shuffle_hash_if_large, lookup, union_all
from mixlens.plans.partitioning import measure_spread, repartition_by_key
from mixlens.plans.ranking import with_group_row_number
from mixlens.plans.staging import stage, stage_with_metrics
from mixlens.plans.stripes import (
    CellFormat,
    RepetitionStats,
    Stripes,
    fits_one_task,
    estimate_task_count,
    with_copies,
)
from mixlens.plans.tiles import explode_range

MEASURES = (*COUNTING_METHODS, "jaccard")
# Maximum number of members packed into one row.
TILE = 2048
# Approximate tile size for a playlist's item-to-URI maps. Each map lookup is a linear scan.
NAME_TILE_SIZE = 128
# A playlist is oversized if its pair count exceeds the table's row count by this factor.
GIANT_FACTOR = 8
# Aggregating a cell costs about as much as storing this many oversized playlists in its profile.
CELL_COST = 16


class Links(NamedTuple):
    """Links between items, with those arising only from oversized playlists stored per class.

    Attributes:
        pairs: Linked (item, partner) pairs.
        classes: The class representative (``leader``) of each item in an oversized playlist, or
            None if there are no oversized playlists.
        class_pairs: Representatives (item, partner) whose classes are fully connected to each
            other, in both directions. A class may be linked to itself.
    """

    pairs: DataFrame
    classes: DataFrame | None = None
    class_pairs: DataFrame | None = None

    def spanning(self) -> DataFrame:
        """Return (item, partner) edges with the same connectivity as the full set of links."""
        if self.classes is None:
            return self.pairs
        linked_leaders = self.class_pairs.selectExpr("item AS leader").distinct()
        star_edges = lookup(self.classes, linked_leaders, "leader", "left_semi").select(
            "item", "leader"
        )
        return self.pairs.union(self.class_pairs).union(star_edges)

    def through_giants(self, items: DataFrame) -> DataFrame:
        """Return each partner one class link away from ``items``, with its smallest source item."""
        sources = (
            lookup(self.classes, items, "item").groupBy("leader").agg(F.min("item"))
        )
        outgoing = lookup(self.class_pairs, sources.toDF("item", "source"), "item")
        reached = (
            outgoing.groupBy("partner").agg(F.min("source")).toDF("leader", "source")
        )
        return lookup(self.classes, reached, "leader").selectExpr(
            "source AS item", "item AS partner"
        )


def build_pair_lists(
    baskets: Baskets,
    countings: Sequence[str] = ("playlists",),
    min_shared: int | None = None,
    min_jaccard: float = 0.0,
    once: bool = False,
) -> DataFrame:
    """Score the item pairs that meet the thresholds and return them packed into arrays.

    If the members have a ``copies`` column, it weights each playlist. It must be constant within a
    playlist and may be negative. If they have a ``depth`` column, partners are computed only for
    members where it is set.

    Returns item and parallel arrays: ``partner`` and one per counting method. Each pair appears in
    both directions unless ``once`` is set.
    """
    has_copies = "copies" in baskets.members.columns
    if (min_shared or min_jaccard) and (countings[0] != "playlists" or has_copies):
        raise ValueError(
            "Thresholds need 'playlists' as the first counting, and no copies"
        )
    baskets = _with_measure_columns(
        baskets, [*countings, *(["jaccard"] if min_jaccard else [])]
    )
    # With fewer oversized playlists than min_shared, no pair can qualify through them alone.
    stripes, _ = _build_stripes(
        baskets, giants_allowed=(min_shared or 1) - 1, once=once
    )
    return stripes.totals(countings, min_shared, min_jaccard, once)


def explode_pair_lists(pair_lists: DataFrame) -> DataFrame:
    """Explode the output of ``build_pair_lists`` into one row per pair."""
    item, _, *countings = pair_lists.columns
    exploded = pair_lists.selectExpr(
        item, *countings, "posexplode(partner) AS (place, partner)"
    )
    return exploded.selectExpr(
        item, "partner", *(f"{name}[place] AS {name}" for name in countings)
    )


def score_pairs_with_uris(baskets: Baskets, countings: Sequence[str]) -> DataFrame:
    """Return all pairs in both directions, with both URIs and a score per counting method.

    Pairs are batched into arrays and joined back to one playlist that contains them to resolve
    both URIs. This avoids shuffling one row per pair, and adjacent output rows share URIs, which
    compresses well.
    """
    baskets = _with_measure_columns(baskets, countings).staged()
    long_playlists = compute_basket_sizes(baskets.members).filter(
        col("size") > NAME_TILE_SIZE
    )
    members = (
        lookup(baskets.members, stage(long_playlists), "pid", "left")
        .withColumn("parts", expr(f"ceil(nvl(size, 1) / {NAME_TILE_SIZE})"))
        .withColumn("source", col("pid"))
        .drop("size")
    )
    stripes, _ = _build_stripes(baskets.with_members(members), giants_allowed=0)
    join_keys = ["source", "low", "high"]

    def repartition_by_tile_pair(df: DataFrame) -> DataFrame:
        tile_ids = col("item") % col("parts"), col("tile")
        keyed = df.withColumns({"low": least(*tile_ids), "high": greatest(*tile_ids)})
        return keyed.drop("parts", "tile").repartition(
            estimate_task_count(df, 2 * stripes.cells), *join_keys
        )

    uri_lookup = lookup(
        members.select("source", "parts", "item"), baskets.items, "item", "left"
    )
    uri_lookup = (
        repartition_by_tile_pair(
            uri_lookup.withColumn("tile", expr("explode(sequence(0L, parts - 1))"))
        )
        .groupBy(*join_keys)
        .agg(map_from_entries(collect_list(struct("item", "uri"))).alias("uris"))
    )
    score_exprs = (f"nvl(get({name}, place), 1) AS {name}" for name in countings)
    return (
        repartition_by_tile_pair(stripes.totals_by_source(countings))
        .join(uri_lookup.hint("merge"), join_keys)
        .withColumn("item", expr("uris[item]"))
        .selectExpr(
            "item", "uris", *countings, "posexplode(partner) AS (place, partner)"
        )
        .selectExpr("item", "uris[bigint(partner)] AS partner", *score_exprs)
    )


def count_shared_playlists(
    baskets: Baskets,
    min_shared: int | None = None,
    min_jaccard: float = 0.0,
    once: bool = False,
) -> DataFrame:
    """Count the playlists shared by each pair, returning (item, partner, playlists) rows."""
    return explode_pair_lists(
        build_pair_lists(baskets, ["playlists"], min_shared, min_jaccard, once)
    )


def find_strong_links(
    baskets: Baskets, min_shared: int, min_jaccard: float = 0.0, once: bool = False
) -> Links:
    """Return the same pairs as ``count_shared_playlists``, in compact form.

    The result does not grow quadratically with the length of an oversized playlist.
    """
    baskets = _with_measure_columns(
        baskets, ["jaccard" if min_jaccard else "playlists"], min_shared
    )
    stripes, oversized = _build_stripes(baskets, once=once)
    pairs = explode_pair_lists(
        stripes.totals(["playlists"], min_shared, min_jaccard, once)
    )
    class_links = (
        _build_class_links(oversized, min_shared, min_jaccard) if oversized else ()
    )
    return Links(pairs.drop("playlists"), *class_links)


def count_recurring_partners(baskets: Baskets) -> DataFrame:
    """Count, per (pid, item), the ``partners`` that also co-occur with it in another playlist.

    In a regular playlist, these are all other items except those it co-occurs with only once. In
    an oversized playlist, they are the items that share a second oversized playlist with it, plus
    those that share only this one but also co-occur with it in a stripe.
    """
    members = baskets.members.selectExpr("pid", "item", "pid AS source")
    stripes, oversized = _build_stripes(baskets.with_members(members))
    oversized_pids = find_oversized_playlists(baskets)
    is_oversized = col("pid").isin(oversized_pids)
    single_cooccurrences = stripes.single_meetings(oversized_pids).withColumnRenamed(
        "source", "pid"
    )
    base_count = when(is_oversized, 0).otherwise(col("size") - 1)
    partial_counts = [
        lookup(members, compute_basket_sizes(members), "pid").withColumn(
            "partners", base_count
        ),
        single_cooccurrences.withColumn(
            "partners", when(is_oversized, 1).otherwise(-1) * col("partners")
        ),
    ]
    if oversized:
        classes, class_pairs = _build_class_links(oversized, min_shared=2)
        class_members = lookup(oversized.members.select("pid", "item"), classes, "item")
        class_sizes = class_members.groupBy(
            "pid", col("leader").alias("partner")
        ).count()
        class_partner_counts = (
            class_pairs.join(class_sizes, "partner")
            .groupBy("pid", col("item").alias("leader"))
            .agg(expr("sum(count - int(item = partner)) AS partners"))
        )
        partial_counts.append(
            lookup(class_members, class_partner_counts, ["pid", "leader"])
        )
    return (
        union_all(partial_counts)
        .groupBy("pid", "item")
        .agg(F.sum("partners").alias("partners"))
    )


def find_top_partners(
    baskets: Baskets, measures: Sequence[str], depth: int | Column, min_shared: int = 1
) -> DataFrame:
    """Find each item's top ``depth`` partners for each of the requested ``MEASURES``.

    ``depth`` may be a column of the members that varies by item. An item with a null depth gets no
    results but can still be a partner of other items. A negative item is the reverse: it represents
    a playlist tag, such as the name, which gets results but never appears as a partner.

    Returns measure, item, partner, count, score and rank. Ties are broken by smallest partner.
    """
    baskets = baskets.with_members(baskets.members.withColumn("depth", lit(depth)))
    stripes, oversized = _build_stripes(
        _with_measure_columns(baskets, measures, min_shared)
    )
    if oversized is not None:
        return _with_candidate_stripes(stripes, oversized, measures, min_shared).best(
            measures, min_shared
        )
    # Each member contributes one stripe, and one cell to the value shared by its playlist's stripes.
    repetition = RepetitionStats(
        stripes=baskets.lengths.total, cells=baskets.lengths.total
    )
    return replace(stripes, repetition=repetition).best(measures, min_shared)


def find_oversized_playlists(baskets: Baskets) -> list[int]:
    """Return the pids of playlists that are too large to expand into pairs efficiently."""
    if baskets.lengths.largest <= _compute_oversized_threshold(baskets.lengths.total):
        return []
    _, oversized, _ = _measure_lengths(baskets)
    return [row.pid for row in oversized]


def _compute_oversized_threshold(total: int) -> int:
    return max(TILE, math.isqrt(GIANT_FACTOR * total))


def _measure_lengths(
    baskets: Baskets, giants_allowed: int | None = None
) -> tuple[DataFrame, list[Row], float]:
    """Return the playlist sizes, the oversized playlists, and the cell count of all the others.

    Each oversized playlist widens the remaining cells, so their number is chosen to minimize the
    estimated cost. It is always less than the square root of the entry count.
    """
    total = baskets.lengths.total
    lengths, metrics = stage_with_metrics(
        compute_basket_sizes(baskets.members),
        squares=expr("coalesce(sum(double(size) * size), 0)"),
    )
    longest = lengths.filter(
        col("size") > _compute_oversized_threshold(total)
    ).collect()
    longest = sorted(longest, key=lambda row: (-row.size, row.pid))[:giants_allowed]
    cell_counts = list(
        accumulate((-(row.size**2) for row in longest), initial=metrics["squares"])
    )
    num_oversized = min(
        range(len(cell_counts)),
        key=lambda n: (cell_counts[n] + total) * (CELL_COST + n),
    )
    return lengths, longest[:num_oversized], cell_counts[num_oversized]


def _with_measure_columns(
    baskets: Baskets, measures: Sequence[str], min_shared: int = 1
) -> Baskets:
    """Return baskets whose members have only the columns required by ``measures``.

    If popularity is required, items in fewer than ``min_shared`` playlists are filtered out.
    """
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"Measures must be among {MEASURES}, not {sorted(unknown)}")
    required_cols = {"pid", "item", "copies", "depth"}
    if {"pairs", "occurrences"} & set(measures):
        required_cols.add("repeats")
    selected_cols = [name for name in baskets.members.columns if name in required_cols]
    baskets = baskets.with_members(baskets.members.selectExpr(*selected_cols))
    if "jaccard" not in measures:
        return baskets
    baskets = baskets.staged()
    frequent_items = stage(
        compute_item_popularity(baskets.members).filter(col("popularity") >= min_shared)
    )
    frequent_items = hint_shuffle_hash_if_large(frequent_items, baskets.last_item)
    return baskets.with_members(lookup(baskets.members, frequent_items, "item"))


def _get_cell_fields(members: DataFrame) -> dict[str, Column | str]:
    """Return the fields encoded in each member's cell. Tags have no cell."""
    stripe_cols = ("pid", "item", "copies", "depth", "source", "parts")
    attribute_cols = [name for name in members.columns if name not in stripe_cols]
    return {
        "partner": expr("if(item >= 0, item, NULL)"),
        **dict(zip(attribute_cols, attribute_cols)),
    }


def _choose_cell_format(baskets: Baskets, num_oversized: int = 0) -> CellFormat:
    """Size each cell field by its upper bound. Unlisted fields are per-playlist repeat counts."""
    bounds = {"partner": baskets.last_item, "popularity": baskets.lengths.total}
    fields = [*_get_cell_fields(baskets.members), *["giants"] * bool(num_oversized)]
    return CellFormat(
        num_oversized,
        **{name: bounds.get(name, baskets.lengths.largest) for name in fields},
    )


def _compute_cell_bounds(baskets: Baskets) -> DataFrame | None:
    """Return each item's maximum cell count (``most_cells``), or None without entry counts."""
    if "entries" not in baskets.items.columns:
        return None
    return baskets.items.selectExpr(
        "item", f"entries * {baskets.lengths.largest}D AS most_cells"
    )


def _build_stripes(
    baskets: Baskets, giants_allowed: int | None = None, once: bool = False
) -> tuple[Stripes, Baskets | None]:
    """Convert playlists to stripes, and also return any oversized playlists that were excluded.

    With ``once``, an item's stripes may omit the cells of partners with smaller ids.
    """
    total, max_length, sum_of_squares = baskets.lengths
    if max_length <= TILE:
        cell_format = _choose_cell_format(baskets)
        stripe_rows = _build_untiled_stripes(baskets, cell_format, once)
        return (
            Stripes(
                stripe_rows,
                cell_format,
                sum_of_squares,
                total,
                _compute_cell_bounds(baskets),
            ),
            None,
        )

    baskets = baskets.staged()
    lengths, oversized, cell_count = _measure_lengths(baskets, giants_allowed)
    long_playlists = stage(lengths.filter(col("size") > TILE))
    members = baskets.members
    oversized_baskets = None
    cell_format = _choose_cell_format(baskets, len(oversized))
    if oversized:
        pids = [row.pid for row in oversized]
        members = _with_oversized_profiles(members, pids, cell_format.widths["giants"])
        oversized_baskets = baskets.with_members(members.filter(col("pid").isin(pids)))
        members = members.filter(~col("pid").isin(pids))

    regular_baskets = baskets.with_members(
        lookup(members, long_playlists, "pid", "left_anti")
    )
    tiled = _build_tiled_stripes(
        members, long_playlists, cell_format, estimate_task_count(members, cell_count)
    )
    stripe_rows = _build_untiled_stripes(
        regular_baskets, cell_format, once
    ).unionByName(tiled)
    return (
        Stripes(
            stripe_rows,
            cell_format,
            cell_count + total,
            total,
            _compute_cell_bounds(baskets),
        ),
        oversized_baskets,
    )


def _build_packing_aggregates(
    members: DataFrame, cell_format: CellFormat
) -> list[Column]:
    """Build aggregates that collect ``owners`` (members that get a stripe) and all ``cells``."""
    owner = struct(
        "item", *(name for name in members.columns if name not in ("pid", "item"))
    )
    if "depth" in members.columns:
        owner = when(col("depth") > 0, owner)
    return [
        collect_list(owner).alias("owners"),
        cell_format.collect(**_get_cell_fields(members)).alias("cells"),
    ]


def _explode_stripes(packed: DataFrame) -> DataFrame:
    """Explode packed rows into one stripe per owner."""
    return packed.filter("cells IS NOT NULL").selectExpr("inline(owners)", "cells")


def _build_untiled_stripes(
    baskets: Baskets, cell_format: CellFormat, once: bool
) -> DataFrame:
    """Build stripes for playlists known to have at most ``TILE`` members."""
    partitioned = repartition_by_key(baskets.members, "pid", baskets.lengths.total)
    upper_triangle_only = once and "depth" not in partitioned.columns
    owners, cells = _build_packing_aggregates(partitioned, cell_format)
    if upper_triangle_only:
        owners = sort_array(owners)
        cells = cell_format.collect_sorted(**_get_cell_fields(partitioned))
    packed = partitioned.groupBy("pid").agg(
        owners.alias("owners"), cells.alias("cells")
    )
    packed = packed if fits_one_task(baskets.lengths.total) else stage(packed)
    if not upper_triangle_only:
        return _explode_stripes(packed)
    # Owners and cells are both sorted by item, so cells with larger ids follow the owner's own.
    suffix_expr = f"substring(cells, (place + 1) * {cell_format.numpy_type.itemsize} + 1) AS cells"
    exploded = packed.selectExpr("posexplode(owners) AS (place, owner)", "cells")
    return exploded.selectExpr("owner.*", suffix_expr).filter("length(cells) > 0")


def _build_tiled_stripes(
    members: DataFrame, long_playlists: DataFrame, cell_format: CellFormat, tasks: int
) -> DataFrame:
    """Build stripes for long playlists by joining each tile's owners to every tile's cells."""
    tile_counts = long_playlists.select("pid", ceil(col("size") / TILE).alias("tiles"))
    tiles = (
        lookup(members, tile_counts, "pid")
        .groupBy("pid", "tiles", expr("pmod(xxhash64(item), tiles) AS tile"))
        .agg(*_build_packing_aggregates(members, cell_format))
    )
    owners = tiles.selectExpr(
        "pid", "owners", "tile AS own_tile", "explode(sequence(0L, tiles - 1)) AS tile"
    )
    tile_pairs = owners.join(tiles.drop("owners"), ["pid", "tile"])
    return _explode_stripes(tile_pairs.repartition(tasks, "pid", "tile", "own_tile"))


def _with_oversized_profiles(
    members: DataFrame, oversized_pids: list[int], width: int
) -> DataFrame:
    """Add ``giants``: the item's repeat count per oversized playlist, in ``width`` bytes total."""
    hex_digits = 2 * width // len(oversized_pids)
    repeats_expr = "repeats" if "repeats" in members.columns else "1"
    position_expr = f"int(array_position(array({', '.join(f'{pid}L' for pid in oversized_pids)}), pid))"
    # Left-pad each count with zeros for the oversized playlists skipped since the previous count.
    padded_expr = f"lpad(hex(one.repeats), {hex_digits} * (one.place - nvl(get(held, n - 1).place, 0)), '0')"
    profiles = (
        members.filter(col("pid").isin(oversized_pids))
        .groupBy("item")
        .agg(
            expr(
                f"sort_array(collect_list(({position_expr} AS place, {repeats_expr} AS repeats))) AS held"
            )
        )
        .selectExpr(
            "item",
            f"array_join(transform(held, (one, n) -> {padded_expr}), '') AS giants",
        )
    )
    profile_bytes = expr(f"unhex(rpad(nvl(giants, ''), {2 * width}, '0'))")
    return stage(
        lookup(members, profiles, "item", "left").withColumn("giants", profile_bytes)
    )


def _build_equivalence_classes(members: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Group the items of oversized playlists by the attributes that determine their scores there.

    Returns the items (with attributes, depth, ``leader`` and ``tag``), the classes (with depth,
    ``leader`` and ``tag``) and the maximum depth. A class's depth is one more than that of its
    items, because its own items are also among its partners.
    """
    class_keys = [name for name in ("popularity", "giants") if name in members.columns]
    items = stage(
        members.groupBy("item", *class_keys).agg(F.max("depth").alias("depth"))
    )
    classes, metrics = stage_with_metrics(
        items.groupBy(*class_keys)
        .agg(F.min("item").alias("leader"), expr("nullif(max(depth), 0) + 1 AS depth"))
        .withColumn("tag", -1 - monotonically_increasing_id()),
        depth=expr("coalesce(max(depth), 0)"),
    )
    return (
        stage(lookup(items, classes.drop("depth"), class_keys)),
        classes,
        metrics["depth"],
    )


def _build_class_stripes(
    oversized: Baskets, classes: DataFrame, partners: DataFrame
) -> Stripes:
    """Build stripes for oversized playlists reduced to one tag per class plus ``partners``."""
    members = oversized.members.drop("giants", "depth")
    tags = lookup(members, classes.selectExpr("leader AS item", "tag", "depth"), "item")
    tags = tags.withColumn("item", col("tag")).drop("tag")
    reduced = stage(union_all([tags, lookup(members, partners, "item", "left_semi")]))
    # The original total and maximum length are still the upper bounds for popularity and repeats.
    size_stats = measure_spread(reduced, "pid")
    lengths = size_stats._replace(
        total=max(size_stats.total, oversized.lengths.total),
        largest=max(size_stats.largest, oversized.lengths.largest),
    )
    stripes, _ = _build_stripes(
        replace(oversized, members=reduced, lengths=lengths), giants_allowed=0
    )
    return stripes


def _build_class_links(
    oversized: Baskets, min_shared: int, min_jaccard: float = 0.0
) -> tuple[DataFrame, DataFrame]:
    """Build the ``classes`` and ``class_pairs`` fields of ``Links``."""
    items, classes, _ = _build_equivalence_classes(
        oversized.members.withColumn("depth", lit(1))
    )
    stripes = _build_class_stripes(
        oversized, classes, classes.selectExpr("leader AS item")
    )
    tag_pairs = explode_pair_lists(
        stripes.totals(["playlists"], min_shared, min_jaccard)
    )
    pairs = lookup(tag_pairs, classes.selectExpr("tag AS item", "leader"), "item")
    return items.select("item", "leader"), stage(
        pairs.selectExpr("leader AS item", "partner")
    )


def _with_candidate_stripes(
    stripes: Stripes, oversized: Baskets, measures: Sequence[str], min_shared: int
) -> Stripes:
    """Add zero-weight stripes for partners that could rank through oversized playlists alone.

    An item's candidates are the top partners of its class. Among items with equal profiles, the
    smallest ids rank highest (the least popular for Jaccard), so only the first few are considered.
    """
    items, classes, max_depth = _build_equivalence_classes(oversized.members)
    partners = items.filter("item >= 0")
    sort_orders = {
        ("popularity", "item") if name == "jaccard" else ("item",) for name in measures
    }
    ranked = (
        with_group_row_number(partners, ["giants"], order, "place")
        for order in sorted(sort_orders)
    )
    candidates = union_all(ranked).filter(col("place") <= max_depth).select("item")
    top_partners = _build_class_stripes(oversized, classes, candidates).best(
        measures, min_shared
    )

    zero_weight_items = items.withColumns({"repeats": lit(1), "copies": lit(0)})
    cell = stripes.cell_format.encode(**_get_cell_fields(oversized.members))
    cells = lookup(
        top_partners,
        zero_weight_items.select("item", cell).toDF("partner", "cells"),
        "partner",
    )
    candidate_cells = stage(cells.selectExpr("item AS tag", "rank", "cells").distinct())
    item_ranks = explode_range(
        zero_weight_items.filter("depth > 0"), col("depth") + 1, "rank"
    )
    stripe_rows = with_copies(stripes.rows)
    return replace(
        stripes,
        rows=stripe_rows.unionByName(
            lookup(item_ranks, candidate_cells, ["tag", "rank"]).select(
                *stripe_rows.columns
            )
        ),
        max_item_cells=stripes.max_item_cells * len(measures),
    )
