"""Choose partitioning based on row counts and the measured key distribution."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Target (minimum, maximum) number of rows per task.
TASK_ROWS = (50_000, 4_000_000)


class KeyDistribution(NamedTuple):
    """The sum, maximum and sum of squares of the per-key row counts."""

    total: int
    largest: int
    squares: float


def measure_spread(rows: DataFrame, key: str) -> KeyDistribution:
    """Compute per-key row count statistics, reading only the key column."""
    key_counts = rows.groupBy(key).count()
    stats = key_counts.selectExpr(
        "sum(count)", "max(count)", "sum(double(count) * count)"
    ).first()
    return KeyDistribution(*(value or 0 for value in stats))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count(spark: SparkSession, work: float, per_task: tuple[int, int]) -> int:
    """Return a task count for ``work`` that fills the cluster, within the ``per_task`` bounds.

    AQE sizes partitions by shuffle bytes, so it underestimates steps that expand their input.
    """
    min_work, max_work = per_task
    return max(
        1,
        min(get_parallelism(spark), math.ceil(work / min_work)),
        math.ceil(work / max_work),
    )


def block_count(spark: SparkSession, work: float, per_block: tuple[int, int]) -> int:
    """Like ``task_count``, but target one block per core, for steps where more blocks add I/O."""
    min_work, max_work = per_block
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(cores, math.ceil(work / min_work)), math.ceil(work / max_work))


def repartition_by_key(rows: DataFrame, key: str, total: int) -> DataFrame:
    """Repartition approximately ``total`` rows by a key that is known not to be skewed."""
    return rows.repartition(task_count(rows.sparkSession, total, TASK_ROWS), key)


def repartition_unless_skewed(
    rows: DataFrame, key: str, distribution: KeyDistribution
) -> DataFrame:
    """Repartition by ``key`` so later aggregations or windows within that key share one shuffle.

    If any key has more rows than the average task, return the input unchanged. Each downstream
    step then pre-aggregates and shuffles by its own finer-grained key, which distributes the hot
    key across all tasks.
    """
    rows_per_task = distribution.total / task_count(
        rows.sparkSession, distribution.total, TASK_ROWS
    )
    return (
        rows
        if distribution.largest > rows_per_task
        else repartition_by_key(rows, key, distribution.total)
    )
