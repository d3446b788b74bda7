"""Aggregate pair scores without materializing one row per pair.

A stripe is a row that represents many pairs: an ``item`` and a bounded number of ``cells``, each
identifying a partner (Lin and Dyer, "Data-Intensive Text Processing with MapReduce", section 3.2).
Spark shuffles the stripes by item. Each task then aggregates whole items with NumPy and emits only
the requested pairs, so a top-k search never outputs the rest.

Stripes may have these optional columns, and cells may have matching fields. None may be null.

* ``repeats`` is each side's weight, for counting methods that use it.
* ``popularity`` is each side's playlist count, for the Jaccard index.
* ``giants`` holds each side's binary-encoded repeats in playlists that have no stripes of their
  own. Those playlists' contributions are added to every pair that appears in a stripe.
* ``copies`` (stripe only) is a multiplier for the whole stripe.
* ``depth`` (stripe only) is the number of partners to keep for the item.
* ``source`` (stripe only) is the numeric ID of the source playlist.
* ``parts`` (stripe only) is the number of tiles that playlist's members are split into.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    length,
    listagg,
    lit,
    lpad,
    pmod,
    sequence,
    sort_array,
    substring,
    unhex,
    when,
    xxhash64,
)

from mixlens.in_task import stripe_parcels, stripe_sums
from mixlens.plans.joins import lookup, union_all
from mixlens.plans.partitioning import TASK_ROWS, task_count
from mixlens.plans.ranking import with_group_row_number
from mixlens.plans.staging import stage, stage_counted

# Maximum number of cells for a single item in one task.
MAX_ITEM_CELLS = 5_000_000
# Target (minimum, maximum) number of cells per task.
TASK_CELLS = (1_000_000, 32_000_000)
# Maximum size of the deduplicated cells that a task should buffer.
MAX_BUFFER_BYTES = 256 << 20

_RANKED_SCHEMA = "measure string, item long, partner long, count long, score double, rank long, depth long"
_INTEGER_TYPES_BY_WIDTH = {1: "byte", 2: "short", 4: "int", 8: "long"}


class CellFormat:
    """Fixed-width encoding that packs a stripe's cells into one binary value.

    Spark copies a binary value in bulk through the shuffle and into Arrow, whereas it would
    process an array element by element.
    """

    def __init__(self, giant_count: int = 0, **largest: int):
        """Size each field, starting with ``partner``, to the narrowest type that fits its maximum.

        The ``giants`` field holds ``giant_count`` such values.
        """
        fields = []
        for name, max_value in largest.items():
            width = next(
                width for width in (1, 2, 4, 8) if max_value.bit_length() < 8 * width
            )
            fields.append(
                (name, f">i{width}", (giant_count,) if name == "giants" else ())
            )
        self.numpy_type = np.dtype(fields)
        self.widths = {name: self.numpy_type[name].itemsize for name in largest}

    def encode(self, **values: Column | str) -> Column:
        """Encode one cell as binary. Only eight-byte fields may be negative."""
        hex_fields = (
            lpad(F.hex(values[name]), 2 * width, "0")
            for name, width in self.widths.items()
        )
        return unhex(concat(*hex_fields))

    def collect(self, **values: Column | str) -> Column:
        """Aggregate a group's rows into concatenated cells, skipping rows with a null value."""
        return listagg(self.encode(**values))

    def collect_sorted(self, **values: Column | str) -> Column:
        """Like ``collect``, but sort the cells by partner."""
        cells = sort_array(collect_list(F.hex(self.encode(**values))))
        return unhex(array_join(cells, ""))


class RepetitionStats(NamedTuple):
    """Estimated number of ``stripes``, and of ``cells`` after deduplicating identical values."""

    stripes: int
    cells: int


@dataclass(frozen=True)
class Stripes:
    """Stripe rows with an estimated total cell count and an upper bound on cells per item.

    ``cell_bounds`` (item, most_cells) optionally gives per-item bounds, except for negative IDs.
    ``repetition`` indicates that adjacent rows have identical cells, which ``best`` then sends only
    once to each task.
    """

    rows: DataFrame
    cell_format: CellFormat
    cells: float
    max_item_cells: float
    cell_bounds: DataFrame | None = None
    repetition: RepetitionStats | None = None

    def totals(
        self,
        countings: Sequence[str],
        min_count: int | None = None,
        min_jaccard: float = 0.0,
        once: bool = False,
    ) -> DataFrame:
        """Aggregate all pairs, or only those with item < partner if ``once`` is set.

        Returns item and arrays of equal, bounded length: ``partner`` and one per counting method.
        """
        agg_fn = partial(
            stripe_sums.all_totals,
            countings=countings,
            min_count=min_count,
            min_jaccard=min_jaccard,
            once=once,
        )
        array_fields = ", ".join(
            f"{name} array<long>" for name in ("partner", *countings)
        )
        return self._summed(self._heavy_items(), agg_fn, f"item long, {array_fields}")

    def totals_by_source(self, countings: Sequence[str]) -> DataFrame:
        """Aggregate all pairs into the arrays returned by ``stripe_sums.totals_by_source``."""
        agg_fn = partial(stripe_sums.totals_by_source, countings=countings)
        partner_field = f"partner array<{_INTEGER_TYPES_BY_WIDTH[self.cell_format.widths['partner']]}>"
        score_fields = ", ".join(f"{name} array<long>" for name in countings)
        schema = f"item long, source long, parts long, tile long, {partner_field}, {score_fields}"
        return self._summed(self._heavy_items(), agg_fn, schema)

    def best(
        self, measures: Sequence[str], min_count: int = 1, skip_self: bool = True
    ) -> DataFrame:
        """Return each item's top ``depth`` partners: measure, item, partner, count, score, rank."""
        agg_fn = partial(
            stripe_sums.best_totals,
            measures=measures,
            min_count=min_count,
            skip_self=skip_self,
        )
        hot_items = self._heavy_items()
        run_aggregation = self._summed_from_parcels if self.repetition else self._summed
        ranked = run_aggregation(hot_items, agg_fn, _RANKED_SCHEMA)
        return (
            ranked
            if hot_items is None
            else _merge_shard_rankings(stage(ranked), hot_items)
        ).drop("depth")

    def single_meetings(self, giant_sources: Sequence[int]) -> DataFrame:
        """Return partial counts (item, source, partners) from ``stripe_sums.single_meetings``."""
        agg_fn = partial(stripe_sums.single_meetings, giant_sources=giant_sources)
        return self._summed(
            self._heavy_items(), agg_fn, "item long, source long, partners long"
        )

    def changes(self) -> DataFrame:
        """Return (item, partner, before, after) rows from ``stripe_sums.changed_totals``."""
        schema = "item long, partner long, before long, after long"
        return self._summed(self._heavy_items(), stripe_sums.changed_totals, schema)

    def _heavy_items(self) -> DataFrame | None:
        """Find items with too many cells for one task, and the number of ``shards`` each needs."""
        if fits_one_task(self.max_item_cells):
            return None
        shard_bytes = MAX_ITEM_CELLS * self.cell_format.numpy_type.itemsize
        num_shards = ceil(F.sum("bytes") / shard_bytes).alias("shards")
        rows = self.rows.select("item", length("cells").alias("bytes"))
        if self.cell_bounds is not None:
            candidates = stage(
                self.cell_bounds.filter(col("most_cells") > MAX_ITEM_CELLS)
            )
            rows = lookup(rows, candidates, "item", "left").filter(
                "item < 0 OR most_cells > 0"
            )
        hot_items, count = stage_counted(
            rows.groupBy("item").agg(num_shards).filter("shards > 1")
        )
        return hot_items if count else None

    def _sharded(self, hot_items: DataFrame) -> DataFrame:
        """Pre-aggregate identical cells of hot items before the shuffle, and shard by partner.

        Cells stay packed in stripes, unless each one needs to retain its own ``source``.
        """
        rows = lookup(with_copies(self.rows), hot_items, "item")
        if "source" not in rows.columns:
            passthrough_fields = map(
                " ".join, rows.drop("cells", "copies", "shards").dtypes
            )
            schema = ", ".join(
                [*passthrough_fields, "cells binary", "copies long", "shard long"]
            )
            shard_fn = partial(
                stripe_sums.dealt_to_shards, cell_type=self.cell_format.numpy_type
            )
            return rows.mapInArrow(shard_fn, schema)
        cell_size = self.cell_format.numpy_type.itemsize
        offsets = sequence(lit(1), length("cells"), lit(cell_size))
        partner = substring("cells", 1, self.cell_format.widths["partner"])
        agg_fns = {"copies": F.sum, "source": F.min}
        return (
            rows.withColumn("offset", explode(offsets))
            .withColumn("cells", substring("cells", col("offset"), cell_size))
            .groupBy(*(name for name in rows.columns if name not in agg_fns))
            .agg(
                *(
                    agg_fns[name](name).alias(name)
                    for name in rows.columns
                    if name in agg_fns
                )
            )
            .withColumn("shard", pmod(xxhash64(partner), col("shards")))
            .drop("shards")
        )

    def _with_shards(self, hot_items: DataFrame | None) -> DataFrame:
        rows = self.rows.withColumn("shard", lit(0))
        if hot_items is None:
            return rows
        unsharded = lookup(with_copies(rows), hot_items, "item", "left_anti")
        return unsharded.unionByName(self._sharded(hot_items))

    def _parcel_tasks(self, num_shards: int = 0) -> int:
        """Target one task per core, or more if memory requires, as cells are replicated per task.

        Cells shared by n stripes reach a given one of t tasks with probability
        1 - (1 - 1 / t) ** n. Each of the ``num_shards`` hot-item shards has its own cells.
        """
        num_stripes, distinct_cells = self.repetition
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        lower_bounds = [
            min(cores, estimate_task_count(self.rows, self.cells)),
            num_stripes / max(TASK_ROWS),
        ]
        capacity = MAX_BUFFER_BYTES / self.cell_format.numpy_type.itemsize
        lower_bounds.append(num_shards * MAX_ITEM_CELLS / capacity)
        if distinct_cells > capacity:
            lower_bounds.append(
                1
                / (1 - (1 - capacity / distinct_cells) ** (distinct_cells / self.cells))
            )
        return math.ceil(max(lower_bounds))

    def _summed_from_parcels(
        self, hot_items: DataFrame | None, agg_fn: Callable, schema: str
    ) -> DataFrame:
        num_shards = (
            0 if hot_items is None else hot_items.agg(F.sum("shards")).first()[0]
        )
        num_tasks = self._parcel_tasks(num_shards)
        cell_type = self.cell_format.numpy_type
        deserialize = stripe_parcels.unwrapped
        return (
            self._with_shards(hot_items)
            .mapInArrow(
                partial(stripe_parcels.wrapped, tasks=num_tasks),
                "task int, parcel binary",
            )
            .repartitionById(num_tasks, "task")
            .mapInArrow(lambda batches: agg_fn(deserialize(batches), cell_type), schema)
        )

    def _summed(
        self, hot_items: DataFrame | None, agg_fn: Callable, schema: str
    ) -> DataFrame:
        rows = self._with_shards(hot_items)
        return (
            rows.repartition(estimate_task_count(rows, self.cells), "item", "shard")
            .sortWithinPartitions("item", "shard")
            .mapInArrow(partial(agg_fn, cell_type=self.cell_format.numpy_type), schema)
        )


def apply_count_deltas(
    counts: DataFrame, deltas: DataFrame, max_item_id: int
) -> DataFrame:
    """Return the ``before`` (default 0) and ``after`` counts of each pair with a ``difference``.

    Both tables must be unique on (item, partner) and are read several times. Adjacent rows of the
    same item are packed into stripes, so each count takes only a few bytes in the shuffle.
    """
    pairs = union_all([counts, deltas]).fillna(0, ["before", "difference"])
    num_cells, max_abs_value = pairs.selectExpr(
        "count(*)", "nvl(max(greatest(abs(before), abs(difference))), 0)"
    ).first()
    cell_format = CellFormat(
        partner=max_item_id, before=max_abs_value, difference=max_abs_value
    )
    pack = partial(stripe_sums.packed_pairs, cell_type=cell_format.numpy_type)
    rows = with_copies(pairs.mapInArrow(pack, "item long, cells binary"))
    return Stripes(rows, cell_format, num_cells, 2 * (max_item_id + 1)).changes()


def fits_one_task(item_cells: float) -> bool:
    """Return whether a single task can aggregate an item with ``item_cells`` cells.

    If not, ``Stripes`` reads its rows several times, so they should come from a staged table.
    """
    return item_cells <= MAX_ITEM_CELLS


def estimate_task_count(rows: DataFrame, cells: float) -> int:
    """Estimate how many tasks are needed to process the given number of cells."""
    return task_count(rows.sparkSession, cells, TASK_CELLS)


def with_copies(rows: DataFrame) -> DataFrame:
    """Add a ``copies`` column with a default of 1 if it is missing."""
    return rows if "copies" in rows.columns else rows.withColumn("copies", lit(1))


def _merge_shard_rankings(ranked: DataFrame, hot_items: DataFrame) -> DataFrame:
    """Merge each hot item's per-shard top-k results into a single ranking."""
    exact_count = when(col("measure") != "jaccard", col("count"))
    order = [desc("score"), exact_count.desc(), "partner"]
    candidates = lookup(ranked, hot_items, "item", "left_semi")
    merged = with_group_row_number(
        candidates, ["measure", "item"], order, "rank"
    ).filter("rank <= depth")
    return (
        lookup(ranked, hot_items, "item", "left_anti")
        .unionByName(merged)
        .select(*ranked.columns)
    )
