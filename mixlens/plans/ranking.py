"""Ranks, running totals and medians that never sort a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from mixlens.plans.joins import lookup
from mixlens.plans.staging import checkpoint, stage_with_metrics

Order = Sequence[str | Column]

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
ROW_BITS = 33
# A running total is computed in blocks that span 2 ** BLOCK_BITS values of the order column.
BLOCK_BITS = 16


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies a constant limit in every task before the shuffle, so a skewed group shuffles at
    most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= limit)


def first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group_cols, order, 1, "_place").drop("_place")


def sort_balanced(rows: DataFrame, order: Order) -> DataFrame:
    """Sort globally, salting the sort key so that tied rows can span multiple partitions."""
    return (
        rows.withColumn("_split", spark_partition_id())
        .orderBy(*order, "_split")
        .drop("_split")
    )


def ordered_ids(rows: DataFrame, order: Order, name: str) -> tuple[DataFrame, int]:
    """Stage distinct rows with IDs that increase with ``order``; also return an ID upper bound.

    Unlike ``with_row_number``, this takes a single pass but may leave a gap after each partition.
    """
    row_index = col(name).bitwiseAND((1 << ROW_BITS) - 1)
    partition_id = shiftright(name, ROW_BITS)
    staged, max_values = stage_with_metrics(
        rows.orderBy(*order).withColumn(name, monotonically_increasing_id()),
        place=coalesce(F.max(row_index), lit(0)),
        partition=coalesce(F.max(partition_id), lit(0)),
    )
    stride = max_values["place"] + 1
    return (
        staged.withColumn(name, partition_id * stride + row_index),
        (max_values["partition"] + 1) * stride,
    )


def with_row_number(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at 1.

    The sorted partitions are checkpointed, then numbered independently from per-partition offsets.
    Only one count per partition is collected to the driver.
    """
    checkpointed = checkpoint(
        sort_balanced(rows, order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, ROW_BITS).cast("int")
    sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = ", ".join(f"{offset}L" for offset in accumulate(ordered_sizes, initial=1))
    row_index = col(name).bitwiseAND((1 << ROW_BITS) - 1)
    return checkpointed.withColumn(
        name, expr(f"array({offsets})")[partition_id] + row_index
    )


def with_group_row_number(
    rows: DataFrame, group_cols: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add 1-based row numbers within groups of any size. Group keys must not be null."""
    numbered = with_row_number(rows, [*group_cols, *order], name)
    group_starts = numbered.groupBy(*group_cols).agg(F.min(name).alias("_first"))
    row_number = col(name) - col("_first") + 1
    return (
        lookup(numbered, group_starts, group_cols)
        .withColumn(name, row_number)
        .drop("_first")
    )


def with_running_total(
    rows: DataFrame, group_cols: Sequence[str], order: str, amount: Column
) -> DataFrame:
    """Add ``running_total`` (including the current row) and ``group_total`` of ``amount``.

    ``order`` must be an integer column that is unique within each group, so a block of consecutive
    values has a bounded number of rows. Blocks are summed independently, and only their subtotals
    are combined in a single task.
    """
    keys = [*group_cols, "_block"]
    bucketed = rows.withColumn("_block", shiftright(order, BLOCK_BITS))
    group_window = Window.partitionBy(*group_cols)
    block_totals = (
        bucketed.groupBy(*keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *keys,
            (
                F.sum("_amount").over(group_window.orderBy("_block")) - col("_amount")
            ).alias("_before"),
            F.sum("_amount").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(block_totals, keys)
        .withColumn(
            "running_total", col("_before") + F.sum(amount).over(running_window)
        )
        .drop("_block", "_before")
    )


def compute_group_medians(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute the exact median of an integer column per group, using the group's histogram.

    For an even number of values, return the mean of the middle two. Nulls are ignored.
    """
    histogram = (
        rows.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    return (
        with_running_total(histogram, group_cols, value_col, col("count"))
        .filter(
            "2 * running_total >= group_total AND 2 * (running_total - count) <= group_total"
        )
        .groupBy(*group_cols)
        .agg(avg(value_col).alias(name))
    )
