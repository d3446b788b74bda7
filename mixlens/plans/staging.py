"""Truncate lineage by writing intermediate tables to the cluster's shared checkpoint directory.

A staged table survives executor loss, is computed only once, and gives the optimizer accurate size
statistics for choosing broadcast joins.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from mixlens.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="mixlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@cache
def _create_scratch_root(spark: SparkSession, parent: str) -> str:
    return files.create_application_folder(spark, parent)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, valid until the application or ``scratch_scope`` ends."""
    scratch_dir = _scoped_folder.get() or _create_scratch_root(
        spark, get_checkpoint_dir(spark)
    )
    return files.join_path(scratch_dir, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged inside the block on exit, so scratch data does not accumulate.

    DataFrames built inside the block must not be used after it exits.
    """
    with files.temporary_folder(
        spark, _create_scratch_root(spark, get_checkpoint_dir(spark))
    ) as scratch_dir:
        token = _scoped_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def stage(
    rows: DataFrame, spark: SparkSession | None = None, hashes: bool = False
) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame that reads the result.

    ``spark`` is the session used for the read. Streaming micro-batches should pass the
    application's session, because their own has AQE disabled. Set ``hashes`` for tables of mostly
    hash values to disable dictionary encoding, since Parquet would build a dictionary for every
    file only to discard it.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "stage")
    writer = (
        rows.write.option("parquet.enable.dictionary", False) if hashes else rows.write
    )
    writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return stage(rows.observe(observation, *metric_exprs)), observation.get


def stage_counted(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage ``rows`` and count them. If ``condition`` is given, count only matching rows."""
    count_expr = count("*") if condition is None else count_if(condition)
    staged, metrics = stage_with_metrics(rows, rows_counted=count_expr)
    return staged, metrics["rows_counted"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like ``stage``, but preserve the partitioning and the row order within each partition."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]
